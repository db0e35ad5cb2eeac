"""MinHash samples of word sets, and the groups of sets that may be similar."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import stored
from civicflow.llm.words import BASE, mixed
from civicflow.operators.components import connected_components

#: samples that make up one band key
BAND_SAMPLES = 8
SEEDS = mixed(np.arange(1, 2049, dtype=np.uint64) * np.uint64(BASE)).astype(np.uint32).reshape(2, -1)


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of ``count`` samples for each set; no set may be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(s.size for s in sets[:-1])])
    out, room = np.empty((count, len(sets)), np.uint32), np.empty_like(values)
    for i in range(count):
        np.bitwise_xor(values, SEEDS[0, i], out=room)
        np.multiply(room, SEEDS[1, i] | np.uint32(1), out=room)
        out[i] = np.minimum.reduceat(room, starts)
    return out.T.astype(np.uint64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each BAND_SAMPLES samples of a row. Sets with a similarity J agree in a given key with
    the probability J ** BAND_SAMPLES."""
    bands = samples.reshape(len(samples), -1, BAND_SAMPLES)
    keys = np.arange(bands.shape[1], dtype=np.uint64) + np.zeros((len(samples), 1), np.uint64)
    for column in bands.transpose(2, 0, 1):
        keys = mixed(keys * np.uint64(BASE) + column)
    return keys


def shared_bands(sets: DataFrame) -> DataFrame:
    """short_key, first: each set with the first set of every band key that it shares.

    The keys take about as much room as the texts, so they are shuffled once, for the minimum and the join."""
    bands = sets.select(F.explode("bands").alias("band"), "short_key").where("band IS NOT NULL").repartition("band")
    shared = bands.groupBy("band").agg(F.min("short_key").alias("first"), F.max("short_key").alias("last"))
    return bands.join(shared.where("first < last"), "band").select("short_key", "first")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """short_key, group: the sets (short_key, bands) that share a band key with another set.

    The first set of each key comes from a grouped minimum, so the sets of a key are never held
    together."""
    met = stored(shared_bands(sets).groupBy("short_key").agg(
        F.array_sort(F.collect_set("first")).alias("firsts")), "shared-bands")
    # one edge for each set; what joins the first sets of its keys is the same for most of a group
    edges = met.select(F.col("short_key").alias("a"), F.col("firsts")[0].alias("b")).unionByName(
        met.select(F.col("firsts")[0].alias("a"), F.explode("firsts").alias("b")).distinct())
    return connected_components(edges).select(F.col("node").alias("short_key"), F.col("label").alias("group"))
