"""Jaccard join of texts on their word 4-grams, as a metric-space join.

Jaccard distance is a metric, so a document's distances to a few pivots bound its distance to any
other document. The join works in four steps:

1. *Candidate groups.* Sets that share one of 96 MinHash band keys fall into one group; nearly all
   other documents are alone and done. Sets with 80 % in common miss each other in all keys once in
   10^7 pairs, those with 85 % once in 10^13. From here on the join is exact.
2. *Pivots.* In each group a few documents are pivots, and every member is compared with them.
   A member within the distance links to the pivot. Members that hang together through pivots
   need no further comparison: only whether a link exists between components matters.
3. *Regions.* A member outside its group's main component belongs to the Voronoi region of its
   nearest pivot. Other members join a region only if the triangle inequality leaves room for a
   link: their distance to its pivot must lie within the join distance of the region's own.
4. *Recursion.* In each region the join is applied again with its unsettled members as pivots.
   Each of them then has met every member it can link to, so no link between components is lost.

Large groups are dealt to many tasks: a task holds a bounded piece of the members and a bounded
block of pivots, and identical sets are joined once. Small regions of a group share a block, so a
member that is near several of them is sent there once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.common import screened, sliced, stored
from civicflow.llm.minhash import BAND_SAMPLES, band_keys, candidate_groups, minhashes
from civicflow.llm.words import NOT_SPACE, hashed_words
from civicflow.operators.components import connected_components
from civicflow.session import read_table

SHINGLE_WORDS = 4
PERCENT = 85
SAMPLES = 96 * BAND_SAMPLES
PIVOTS = 8
PIECE_SHINGLES = 400_000
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in rising order. A text with fewer than ``size`` words
    has one shingle, all its words; a text without words has none."""
    words = hashed_words(texts, NOT_SPACE)
    grams, bounds = words.grams(size), words.bounds.tolist()
    return [np.unique(grams[a:max(a + 1, b - size + 1)]) if b > a else grams[:0]
            for a, b in zip(bounds, bounds[1:])]


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def short_key(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 << 20):
            sets = shingle_sets(batch.column(1), size)
            keys, full, bands = [set_key(s) for s in sets], [i for i, s in enumerate(sets) if s.size], [[]] * len(sets)
            if full:
                for i, own in zip(full, band_keys(minhashes([sets[i] for i in full], SAMPLES)).view(np.int64)):
                    bands[i] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.size for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(map(short_key, keys), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "short_key", "bands"])
    return rows


def _member_rows(size: int):
    """Recomputes the shingles of chosen documents; rows of an id whose text is another are left out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 << 20):
            sets = shingle_sets(batch.column(0), size)
            same = [i for i, key in enumerate(batch.column(1).to_pylist()) if set_key(sets[i]) == key]
            offsets = np.cumsum([0, *(sets[i].size for i in same)]).astype(np.int32)
            values = np.concatenate([sets[i] for i in same]) if same else np.zeros(0, np.uint64)
            kept = [column.take(pa.array(same, pa.int64())) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))],
                names=["set_key", "group", "piece", "pieces", "is_pivot", "shingles"])
    return rows


NEAR = pa.schema([("set_key", pa.binary()), ("near", pa.list_(pa.struct(
    [("pivot", pa.binary()), ("linked", pa.bool_()), ("distance", pa.float64())])))])


def _compare(percent: int, only_links: bool):
    """Each member of a piece with the pivots of a block: the distance, and whether a link joins the two.
    Links between sets that earlier ones have joined are left out, so they are never more than the sets."""
    def compare(members: pa.Table, pivots: pa.Table) -> pa.Table:
        if not members.num_rows or not pivots.num_rows:
            return NEAR.empty_table()
        own, others = (t["shingles"].combine_chunks() for t in (members, pivots))
        sizes, lengths = (np.asarray(pc.list_value_length(x), np.int64) for x in (own, others))
        own, others = (np.asarray(x.flatten()) for x in (own, others))
        known = np.unique(others)
        at = np.minimum(np.searchsorted(known, own), known.size - 1)
        at[known[at] != own] = known.size  # in no pivot
        starts, ends = np.cumsum(sizes) - sizes, np.cumsum(lengths)
        near = [[] for _ in sizes]
        # what each member is joined to: the last of the pivots that hang together with it
        joined = np.full(sizes.size, -1)
        for pivot, (key, length, end) in enumerate(zip(pivots["set_key"].to_pylist(), lengths, ends)):
            mark = np.zeros(known.size + 1, np.int64)
            mark[np.searchsorted(known, others[end - length:end])] = 1
            common = np.add.reduceat(mark[at], starts)
            union = sizes + length - common
            linked = np.flatnonzero(100 * common >= percent * union)
            before, first = np.unique(joined[linked], return_index=True)
            needed = np.zeros(sizes.size, bool)
            needed[linked[joined[linked] < 0]] = True
            needed[linked[first]] = True  # one link for all that hangs together already
            joined[np.isin(joined, before[before >= 0])] = pivot
            joined[linked] = pivot
            for i in np.flatnonzero(needed) if only_links else range(sizes.size):
                near[i].append({"pivot": key, "linked": bool(needed[i]), "distance": 1 - common[i] / union[i]})
        return pa.table([members["set_key"], pa.array(near, NEAR.field("near").type)], schema=NEAR)
    return compare


def _met(members: DataFrame, pivots: DataFrame, by: list[str], percent: int, only_links: bool) -> DataFrame:
    columns = ["set_key", "shingles", *by]
    # toDF gives the pivots columns of their own: both sides stem from one table
    left, right = members.select(*columns), pivots.select(*columns).toDF(*columns)
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(
        _compare(percent, only_links),
        "set_key binary, near array<struct<pivot:binary,linked:boolean,distance:double>>")


def _links(near: DataFrame) -> DataFrame:
    """a, b: each member with the pivots that a link joins it to."""
    linked = near.select("set_key", F.explode(F.filter("near", lambda n: n["linked"])).alias("n"))
    return linked.select(F.col("set_key").alias("a"), F.col("n.pivot").alias("b"))


def _group_members(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """The distinct sets of all candidate groups with their shingles, dealt into pieces, some as pivots."""
    grouped = stored(sets.groupBy("set_key", "short_key", "n_shingles").agg(F.min("doc_id").alias("doc_id")).join(
        candidate_groups(sets), "short_key"), "join-groups")
    loads = grouped.groupBy("group").agg(
        F.count("*").alias("members"), F.min("set_key").alias("first"),
        (1 + F.sum("n_shingles") / PIECE_SHINGLES).cast("int").alias("pieces"))
    chance = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("members") / PIVOTS)) == 0
    dealt = stored(grouped.join(loads.where("members > 1"), "group").select(
        F.col("doc_id").alias("member_id"), "set_key", "group",
        F.pmod(F.hash("set_key"), "pieces").alias("piece"), "pieces",
        ((F.col("set_key") == F.col("first")) | chance).alias("is_pivot")), "join-dealt")
    texts = screened(docs, "doc_id", dealt.select("member_id")).where("_maybe").join(
        dealt, F.col("doc_id").eqNullSafe(F.col("member_id")))
    return stored(texts.select("text", "set_key", "group", "piece", "pieces", "is_pivot").mapInArrow(
        _member_rows(size), "set_key binary, group long, piece int, pieces int, is_pivot boolean, "
        "shingles array<long>"), "join-members")


def linked_sets(members: DataFrame, percent: int) -> DataFrame:
    """a, b: links between sets, enough of them to connect all sets that are linked."""
    each_piece = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    pivots = members.where("is_pivot").withColumn("piece", each_piece)
    near = stored(_met(members, pivots, ["group", "piece"], percent, only_links=False), "join-pivots")
    links = _links(near)
    labels = connected_components(links).withColumnRenamed("node", "set_key")
    placed = stored(members.select("set_key", "group", "is_pivot").join(labels, "set_key", "left").withColumn(
        "label", F.coalesce("label", "set_key")), "join-placed")
    main = placed.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"))
    unsettled = placed.join(main, "group").where((F.col("label") != F.col("main")) & ~F.col("is_pivot")).select("set_key")

    distances = near.select("set_key", F.explode("near").alias("n")).select("set_key", "n.pivot", "n.distance")
    nearest = F.array_min(F.transform("near", lambda n: F.struct(n["distance"], n["pivot"])))
    regions = stored(near.join(unsettled, "set_key").select("set_key", nearest.alias("n")).select(
        "set_key", F.col("n.pivot").alias("region"), F.col("n.distance").alias("distance")), "join-regions")
    if regions.isEmpty():
        return links
    sized = regions.join(members.select("set_key", "group", F.size("shingles").alias("size")), "set_key")
    load = F.col("load") / BLOCK_SHINGLES
    shapes = sized.groupBy("group", "region").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.sum("size").alias("load")).select(
        "region", "low", "high", (1 + load).cast("int").alias("parts"),
        F.pmod(F.hash("region"), (1 + F.sum(load).over(Window.partitionBy("group"))).cast("int")).alias("block"))
    reach = 1 - percent / 100 + 1e-9
    inside = distances.join(shapes, distances.pivot == shapes.region).where(
        F.col("distance").between(F.col("low") - reach, F.col("high") + reach))
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    visitors = members.join(inside.select("set_key", "block", each_part).distinct(), "set_key")
    hosts = members.join(regions.join(shapes, "region").select(
        "set_key", "block", F.pmod(F.hash("set_key"), "parts").alias("part")), "set_key").withColumn("piece", each_piece)
    again = _met(visitors, hosts, ["group", "block", "part", "piece"], percent, only_links=True)
    return links.unionByName(_links(again))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id: every document with the smallest id that it reaches by links.

    Two documents link when their sets of ``size``-word shingles (A-Z lower-cased, words parted by
    ASCII white space) have ``100 * intersection >= percent * union``. A text with fewer words has
    one shingle, all its words. A null or blank text has none and links with nothing. One row per
    row; rows that repeat an id with other texts are documents of their own, and a null id counts
    as no id when the smallest is taken. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = stored(docs.mapInArrow(
        _set_rows(size), "doc_id long, n_shingles long, set_key binary, short_key long, bands array<long>"), "join-sets")
    members = _group_members(docs, rows.where("n_shingles > 0"), size)
    labels = connected_components(linked_sets(members, percent)).withColumnRenamed("node", "set_key")
    placed = stored(rows.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_key").alias("label")), "join-labels")
    smallest = stored(placed.groupBy("label").agg(F.min("doc_id").alias("component_id")), "join-components")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed.join(smallest, "label").select("doc_id", "n_shingles", own.alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components among all ``documents``: four-word shingles, Jaccard 0.85 or more."""
    return similar_documents(read_table(spark, folder, "documents"))
