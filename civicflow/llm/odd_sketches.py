"""Near duplicates by MinHash bands and odd sketches.

A text's set of word shingles gets 512 MinHash samples. They serve twice:

1. *Bands.* Eight samples at a time make a key. Texts that share 85 % of their shingles miss each
   other in all 64 keys once in 10^9 pairs. Texts that hang together by keys form a candidate group.
2. *Odd sketches.* All samples are folded into a bitmap of 2,048 bits, each of which tells whether an
   odd number of samples fell on it. Where two bitmaps differ, samples do, so one XOR and a count of
   bits estimate the similarity within 0.02, and most precisely where it is high.

In a candidate group every pair whose sketches allow a link is confirmed on the full sets, except
where both texts are in one component already. The search starts with the text nearest to the group's
majority bitmap, which is as a rule the one that the others were copied from, so most members are
settled after one pass. Groups over a few hundred sets are dealt into pieces. The pieces are joined by
some central texts that meet all members, and then by those members that are outside the group's
main component after that. No link between components is left out and no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import screened, sliced, stored
from civicflow.llm.minhash import BAND_SAMPLES, band_keys, candidate_groups, minhashes
from civicflow.llm.ngram_join import set_key, shingle_sets, short_key
from civicflow.llm.pieces import ragged
from civicflow.llm.words import BASE, mixed
from civicflow.operators.components import connected_components
from civicflow.session import read_table

SHINGLE_WORDS = 5
PERCENT = 85
SAMPLES = 64 * BAND_SAMPLES
BITS = 2048
#: a piece of a group has about so many sets, or fewer if they hold more shingles than that
PIECE_SETS, PIECE_SHINGLES = 256, 400_000
#: so many central texts of a group in pieces meet all its members first
PIVOTS = 16


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap a row, as bytes."""
    place = mixed(samples * np.uint64(BASE) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)
    row = np.arange(len(samples), dtype=np.int64)[:, None] * BITS
    counts = np.bincount((row + place.astype(np.int64)).ravel(), minlength=len(samples) * BITS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, BITS), axis=1)


def most_bits_apart(percent: int) -> int:
    """In how many bits the sketches of two linked sets differ, but for one pair in 10^9.

    Two sets of samples differ in 2 (1 - J) SAMPLES elements, with the deviation of as many draws;
    m elements set BITS / 2 (1 - exp(-2 m / BITS)) bits, give or take at most the root of their count."""
    similar = percent / 100
    apart = 2 * SAMPLES * (1 - similar) + 6.5 * 2 * math.sqrt(SAMPLES * similar * (1 - similar))
    bits = BITS / 2 * (1 - math.exp(-2 * apart / BITS))
    return math.ceil(bits + 3 * math.sqrt(bits))


def _sketch_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 << 20):
            sets = shingle_sets(batch.column(1), size)
            full = [i for i, s in enumerate(sets) if s.size]
            keys = [set_key(s) for s in sets]
            sketches, bands = [None] * len(sets), [[]] * len(sets)
            if full:
                samples = minhashes([sets[i] for i in full], SAMPLES)
                for i, sketch, own in zip(full, odd_sketches(samples), band_keys(samples).view(np.int64)):
                    sketches[i], bands[i] = sketch.tobytes(), own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([s.size for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(map(short_key, keys), pa.int64()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "short_key", "sketch", "bands"])
    return rows


def _member_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 << 20):
            sets = shingle_sets(batch.column(0), size)
            bounds = np.cumsum([0, *(s.size for s in sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], shingles], names=[*batch.schema.names[1:], "shingles"])
    return rows


class Sets:
    """Some sets with their sketches."""

    def __init__(self, rows: pa.Table):
        self.sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
        shingles = rows["shingles"].combine_chunks()
        self.sizes = np.diff(np.asarray(shingles.offsets, np.int64))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.values = np.asarray(shingles.flatten()).view(np.uint64)

    def linked(self, other: Sets, i: int, among: np.ndarray, percent: int) -> np.ndarray:
        """Which of the own sets ``among`` link to set i of ``other``."""
        apart = np.bitwise_count(self.sketches[among] ^ other.sketches[i]).sum(axis=1, dtype=np.int64)
        among = among[apart <= most_bits_apart(percent)]
        if not among.size:
            return among
        wanted = other.values[other.starts[i]:other.starts[i] + other.sizes[i]]
        own = self.values[ragged(self.starts[among], self.sizes[among])]
        hit = wanted[np.minimum(np.searchsorted(wanted, own), wanted.size - 1)] == own
        common = np.add.reduceat(hit.astype(np.int64), np.cumsum(self.sizes[among]) - self.sizes[among])
        return among[100 * common >= percent * (self.sizes[among] + wanted.size - common)]

    def central_first(self) -> np.ndarray:
        """All sets, those nearest to the majority of the sketches first."""
        bits = np.unpackbits(self.sketches.view(np.uint8), axis=1)
        return np.argsort((bits != (2 * bits.sum(axis=0, dtype=np.int64) > len(bits))).sum(axis=1), kind="stable")


def _components(percent: int):
    """The sets of a piece with their components, each named by its most central set."""
    def components(rows: pa.Table) -> pa.Table:
        keys = rows["set_key"].to_pylist()
        rows = rows.take(sorted({key: i for i, key in enumerate(keys)}.values()))  # each set once
        sets, keys = Sets(rows), rows["set_key"].to_pylist()
        label = np.full(len(keys), -1)
        for first in sets.central_first():
            reached = [first] if label[first] < 0 else []
            label[reached] = first
            while reached:
                new = sets.linked(sets, reached.pop(), np.flatnonzero(label < 0), percent)
                label[new] = first
                reached += new.tolist()
        return pa.table({"set_key": pa.array(keys, pa.binary()), "label": pa.array([keys[i] for i in label], pa.binary())})
    return components


def _bridges(percent: int):
    """Pairs of components that a visitor links to each other, enough to connect them all."""
    def bridges(members: pa.Table, visitors: pa.Table) -> pa.Table:
        found = {"a": [], "b": []}
        if members.num_rows and visitors.num_rows:
            own, others = Sets(members), Sets(visitors)
            labels = members["label"].to_pylist() + visitors["label"].to_pylist()
            names = list(dict.fromkeys(labels))
            number = {name: i for i, name in enumerate(names)}
            merged = np.arange(len(names))
            labels = np.array([number[name] for name in labels])
            labels, guests = labels[:members.num_rows], labels[members.num_rows:]
            for i, guest in enumerate(guests):
                apart = np.flatnonzero(merged[labels] != merged[guest])
                for other in np.unique(merged[labels[own.linked(others, i, apart, percent)]]):
                    found["a"].append(names[merged[guest]])
                    found["b"].append(names[other])
                    merged[merged == other] = merged[guest]
        return pa.table({k: pa.array(v, pa.binary()) for k, v in found.items()})
    return bridges


def _loads(sets: DataFrame, size: str, name: str) -> DataFrame:
    """Into how many pieces each group is dealt."""
    most = F.greatest(F.count("*") / PIECE_SETS, F.sum(size) / PIECE_SHINGLES)
    return sets.groupBy("group").agg((1 + F.floor(most)).cast("int").alias(name))


def _group_members(texts: DataFrame, sketches: DataFrame, size: int) -> DataFrame:
    """The distinct sets of all candidate groups with their shingles, read from one text each."""
    sets = sketches.where("n_shingles > 0").groupBy("short_key", "set_key", "n_shingles").agg(
        F.min(F.struct("text_key", "doc_id")).alias("from"), F.min("sketch").alias("sketch"))
    grouped = stored(sets.join(candidate_groups(sketches), "short_key"), "sketch-groups")
    dealt = stored(grouped.join(_loads(grouped, "n_shingles", "pieces"), "group").select(
        F.col("from.text_key").alias("own_text"), F.col("from.doc_id").alias("own_id"), "set_key", "group",
        F.pmod(F.hash("set_key"), "pieces").alias("piece"), "pieces", "sketch"), "sketch-dealt")
    found = screened(texts, "doc_id", dealt.select("own_id")).where("_maybe").join(
        dealt, (F.col("text_key") == F.col("own_text")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    return stored(found.select("text", "set_key", "group", "piece", "pieces", "sketch").mapInArrow(
        _member_rows(size), "set_key binary, group long, piece int, pieces int, sketch binary, shingles array<long>"),
        "sketch-members")


def _joined_by(visitors: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``members`` with the labels that hold after ``visitors`` have met all members of their groups."""
    blocks = _loads(visitors.withColumn("n", F.size("shingles")), "n", "blocks")
    columns = ["group", "piece", "block", "label", "sketch", "shingles"]
    guests = visitors.join(blocks, "group").withColumn("block", F.pmod(F.hash("set_key"), "blocks")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    hosts = members.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    by = ["group", "piece", "block"]
    edges = hosts.select(*columns).groupBy(*by).cogroup(guests.select(*columns).toDF(*columns).groupBy(*by)).applyInArrow(
        _bridges(percent), "a binary, b binary")
    names = connected_components(edges).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    return stored(members.join(names, "label", "left").withColumn("label", F.coalesce("joined", "label")).drop("joined"),
                  "sketch-joined")


def set_labels(members: DataFrame, percent: int) -> DataFrame:
    """set_key, label: each set of the candidate groups with the name of its component."""
    labels = stored(members.groupBy("group", "piece").applyInArrow(
        _components(percent), "set_key binary, label binary"), "sketch-components")
    large = members.where("pieces > 1").join(labels, "set_key")
    if large.isEmpty():
        return labels
    large = stored(large.dropDuplicates(["set_key"]), "sketch-large-groups")
    central = large.groupBy("group", "piece", "label").agg(F.count("*").alias("n")).groupBy(
        "group", F.pmod("piece", F.lit(PIVOTS))).agg(F.max(F.struct("n", "label"))["label"].alias("set_key"))
    large = _joined_by(large.join(central.select("set_key"), "set_key", "left_semi"), large, percent)
    main = large.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"))
    outside = large.join(main, "group").where("label != main").drop("main")
    large = _joined_by(stored(outside, "sketch-outside"), large, percent).select("set_key", F.col("label").alias("joined"))
    return labels.join(large, "set_key", "left").select("set_key", F.coalesce("joined", "label").alias("label"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id: every document with the smallest id that it reaches by links.

    Two documents link when their sets of ``size``-word shingles (A-Z lower-cased, words parted by
    ASCII white space) have ``100 * intersection >= percent * union``; ``percent`` should be 80 or more,
    or bands miss pairs. A text with fewer words has one shingle, all its words. A null or blank text
    has none and links with nothing. One row per row; rows that repeat an id with other texts are
    documents of their own, and a null id counts as no id when the smallest is taken. Other columns are
    not read."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                        F.xxhash64(F.col(text_column).cast("string")).alias("text_key"))
    sketches = stored(texts.mapInArrow(
        _sketch_rows(size), "doc_id long, text_key long, n_shingles long, set_key binary, short_key long, sketch binary, "
        "bands array<long>"), "sketches")
    labels = set_labels(_group_members(texts, sketches, size), percent)
    placed = stored(sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_key").alias("label")), "sketch-labels")
    smallest = stored(placed.groupBy("label").agg(F.min("doc_id").alias("component_id")), "sketch-smallest")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed.join(smallest, "label").select("doc_id", "n_shingles", own.alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents``; of each component the smallest id is kept."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
