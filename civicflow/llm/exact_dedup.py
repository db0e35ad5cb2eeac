"""Exact de-duplication of an incoming batch against an immutable snapshot.

Texts are equal when they are identical after deleting ASCII white space. The snapshot's
distinct texts are described by SHA-256 digests, dealt into buckets by digest, and each bucket
gets a static binary-fuse filter. Incoming digests are grouped among themselves first; a bucket's
filter then screens them, and only those that may be known go to the exact comparison of the
whole 32-byte digest and length with the snapshot. Of equal texts the one with the most
characters stays, then the smallest id.

Only digests move between tasks, never texts, and every group is summed up before it moves, so
a text with millions of copies costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import fuse_filter
from civicflow.llm.common import sliced, stored
from civicflow.session import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_KEYS = 500_000


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        ids, texts = batch.column(0), pc.fill_null(batch.column(1), "")
        bare = [t.encode().translate(None, WHITE_SPACE) for t in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([hashlib.sha256(t).digest() for t in bare], pa.binary()),
             pa.array(map(len, bare), pa.int64()), pc.cast(pc.utf8_length(texts), pa.int64())],
            names=["doc_id", "digest", "n_bytes", "n_chars"])


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space), n_bytes (its length) and n_chars
    (code points of the original text), one row per row; a null text counts as empty."""
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _digest_batches, "doc_id long, digest binary, n_bytes long, n_chars long")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per distinct text: how many rows have it, and the row that stays."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id")))
    return digests.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("group_size"), best.alias("best"))


def _bucket(buckets: int):
    """Bucket number from the digest's first four bytes."""
    return (F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % buckets).cast("int")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digests), np.uint64)


def _build_filter(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": [key[0]], "filter": [fuse_filter.build(_keys(rows["digest"]))]})


def _screen(key: tuple, new: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
    known = fuse_filter.may_contain(built["filter"][0], _keys(new["digest"])) if len(built) else False
    return new[["digest"]].assign(maybe=known)


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """bucket, filter: one binary-fuse filter per bucket of a snapshot's distinct texts."""
    return snapshot.select(_bucket(buckets).alias("bucket"), "digest").groupBy("bucket").applyInPandas(
        _build_filter, "bucket int, filter binary")


def screened(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """digest, maybe: for each distinct incoming text, whether the snapshot may hold it."""
    new = incoming.select(_bucket(buckets).alias("bucket"), "digest")
    return new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        _screen, "digest binary, maybe boolean")


def exact_duplicates(snapshot: DataFrame, incoming: DataFrame,
                     bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Verdict for each row of both inputs, which have the columns of ``text_digests``.

    Returns doc_id, keep_id (the row that stays), group_size, kept and digest. Rows that repeat an
    id with an equal text are copies like any other: one of them is kept. A null id sorts last.
    Empty inputs give an empty result. ``bucket_keys`` bounds the distinct texts of a bucket.
    """
    known = stored(distinct_texts(snapshot), "dedup-snapshot")
    new = stored(distinct_texts(incoming), "dedup-incoming")
    buckets = 1 + max(known.count(), new.count()) // bucket_keys
    maybe = screened(new, snapshot_filters(known, buckets), buckets).where("maybe").select("digest")
    candidates = new.join(maybe, "digest")
    old = known.select("digest", "n_bytes", F.col("group_size").alias("old_size"), F.col("best").alias("old_best"))
    both = stored(candidates.join(old, ["digest", "n_bytes"]).select(
        "digest", "n_bytes", (F.col("group_size") + F.col("old_size")).alias("group_size"),
        F.greatest("best", "old_best").alias("best")), "dedup-matches")
    alone = known.unionByName(new).join(both.select("digest"), "digest", "left_anti")
    verdicts = stored(both.unionByName(alone).select(
        "digest", "group_size", "best.n_chars", (-F.col("best.minus_id")).alias("keep_id")), "dedup-verdicts")

    # equal rows that share an id are interchangeable: counted once, then told apart by a number
    rows = snapshot.unionByName(incoming).groupBy("doc_id", "digest", "n_chars").agg(F.count("*").alias("times"))
    stays = (F.col("r.doc_id").eqNullSafe(F.col("v.keep_id"))
             & (F.col("r.n_chars") == F.col("v.n_chars")) & (F.col("copy") == 1))
    return (rows.alias("r").join(verdicts.alias("v"), F.col("r.digest") == F.col("v.digest"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
            .select("r.doc_id", "v.keep_id", "v.group_size", stays.alias("kept"), "r.digest"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``.

    Half of the documents, by a hash of the id, stand for the published snapshot and the other
    half for the batch that arrives; the verdicts do not depend on where the line is drawn.
    """
    digests = stored(text_digests(read_table(spark, folder, "documents")), "dedup-digests")
    arrives = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    found = exact_duplicates(digests.where(~arrives), digests.where(arrives))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
