"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import fresh_folder

SLICE_BYTES = 8 << 20
#: a filter of keys has so many bitmaps of so many bits (the size that Spark gives a bitmap), 4 MB in all
BITMAPS, BITMAP_BITS = 1_024, 32_768


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once below ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: later steps do not repeat the work, and a lost executor costs a read.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes, so that what a task derives from a
    slice stays small even where texts are very long. A single row is never cut."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, rows * limit // max(1, batch.get_total_buffer_size()))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def screened(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``, which is false only where ``column`` is not among ``keys``, a single column
    of the same type.

    Joins that pick a few texts by their ids need this first, or all texts are shuffled for them. The
    filter has the same size for any number of keys; the more there are, the more other rows pass."""
    def place(name: str):
        return F.pmod(F.xxhash64(name), F.lit(BITMAPS * BITMAP_BITS))

    at = place(keys.columns[0])
    bitmaps = keys.select((at % BITMAP_BITS).alias("_bit"), F.floor(at / BITMAP_BITS).alias("_bitmap")).repartition(
        "_bitmap").groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = place(column) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), F.floor(place(column) / BITMAP_BITS) == F.col("_bitmap"), "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("_maybe"))
