"""Byte strings that occur more than once in a corpus, found by merging Burrows-Wheeler transforms.

A string of ``length`` bytes that occurs twice has the same smallest k-gram hash in both places.
So every text is cut into contexts, the stretches whose windows share that hash, and only contexts
with one hash can have a window in common. Equal contexts are counted, not repeated; a hash that
occurs once is done. What is left is sorted shard by shard, each shard giving its transform, and
the transforms are merged: starting from shards laid end to end, each round stably deals the merged
column of preceding symbols by symbol, which orders the suffixes by one more symbol. Suffixes that
no round has parted share as many symbols as there were rounds. No suffix is sorted twice.

A symbol is eight bytes, counted from the k-gram that gives the context its hash, so equal strings
fall into equal symbols. A last check compares the few bytes beside the shared symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import sliced, stored
from civicflow.llm.words import mixed, utf8
from civicflow.session import read_table

LENGTH = 400
GRAM = 32
PLACE_BITS = 21
#: bytes in a symbol
WIDTH = 8
SHARD_SYMBOLS = 8_192
#: contexts merged in one task; a k-gram whose contexts hold more is settled by hashes of its windows
BUCKET_BYTES = 512 << 10
HOT_BYTES = 16 << 20


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, by doubling."""
    hashes, width = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while width < GRAM:
        hashes = mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        width *= 2
    return hashes


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts with the same smallest k-gram: row, first start, number of starts,
    the k-gram's hash, and its place after the first start."""
    grams, low = length - GRAM + 1, np.uint64((1 << PLACE_BITS) - 1)
    row = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))[:max(0, data.size - length + 1)]
    starts = np.flatnonzero(np.arange(row.size) + length <= offsets[1:][row])
    if not starts.size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = gram_hashes(data)
    smallest, width = hashes & ~low | np.arange(hashes.size, dtype=np.uint64) & low, 1
    while 2 * width <= grams:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[:row.size], smallest[grams - width:])[starts]
    row = row[starts]
    new = np.flatnonzero((np.diff(smallest, prepend=smallest[0] + np.uint64(1)) != 0) | (np.diff(row, prepend=-1) != 0))
    place = ((smallest[new] & low).astype(np.int64) - starts[new]) % (1 << PLACE_BITS)
    return row[new], starts[new] - offsets[row[new]], np.diff(new, append=row.size), (smallest[new] >> np.uint64(PLACE_BITS)).astype(np.int64), place


def _context_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1 << 20):
            data, offsets = utf8(batch.column(2))
            row, first, count, key, place = contexts(data, offsets, length)
            begin, held, rows = offsets[row] + first, data.tobytes(), pa.array(row)
            hashes = [xxhash.xxh3_64_intdigest(held[a:b]) for a, b in zip(begin.tolist(), (begin + count + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(first), pa.array(count), pa.array(place)],
                names=["doc_id", "text_key", "key", "context", "first", "starts", "place"])
    return rows


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of a shard's symbols in the order of their suffixes. Each string ends with a zero, and
    these count as different symbols, smaller than all others, in the order of the strings."""
    rank = symbols.astype(np.int64) + ends.size
    rank[ends] = np.arange(ends.size)
    width = 1
    while True:
        after = np.append(rank[width:] + 1, np.zeros(min(width, rank.size), np.int64))
        key = rank * (rank.size + int(symbols.max(initial=0)) + ends.size + 2) + after
        order = np.argsort(key)
        changes = np.diff(key[order], prepend=-1) != 0
        if changes.all():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changes) - 1
        width *= 2


def merged_groups(symbols: np.ndarray, ends: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges the transforms of shards of strings: places in suffix order, and a number for each that
    it shares with the places whose suffixes begin with the same ``rounds`` symbols."""
    cuts = np.append(0, ends[np.flatnonzero(np.diff(ends // SHARD_SYMBOLS))] + 1)
    cuts = np.append(cuts, symbols.size)
    places = np.concatenate([a + suffix_order(symbols[a:b], ends[(ends >= a) & (ends < b)] - a) for a, b in zip(cuts, cuts[1:])])
    before = symbols[places - 1]  # the transform; a string's first symbol has a zero before it
    small = np.uint16 if symbols.max(initial=0) < 1 << 16 else np.int64
    before = before.astype(small)
    shard = np.repeat(np.arange(cuts.size - 1), np.diff(cuts)).astype(np.uint16)
    group, row = np.zeros(places.size, np.int64), np.arange(places.size)
    for _ in range(rounds):
        column = before[row]
        dealt = np.argsort(column, kind="stable")
        shard, column, group = shard[dealt], column[dealt], group[dealt]
        new = (np.diff(column, prepend=column[:1]) != 0) | (np.diff(group, prepend=-1) != 0) | (column == 0)
        group = np.cumsum(new)
        row[np.argsort(shard, kind="stable")] = np.arange(places.size)
    return places[row], group


def repeated_starts(texts: list[bytes], leads: list[int], length: int) -> list[np.ndarray]:
    """For each context the window starts whose ``length`` bytes begin another window, too.

    ``leads`` are the places of the contexts' k-grams, which set where symbols begin."""
    rounds, pad = length // WIDTH - 1, b"\0" * WIDTH
    # strings in lexicographic order, as the order of their ends must follow that of the strings
    parts = [np.frombuffer(t, np.uint8)[lead % WIDTH:] for t, lead in zip(texts, leads)]
    parts = [np.ascontiguousarray(p[:p.size // WIDTH * WIDTH]).view(np.uint64) for p in parts]
    known, ids = np.unique(np.concatenate(parts), return_inverse=True)
    sizes = np.array([p.size for p in parts])
    ids = [i + 1 for i in np.split(ids, np.cumsum(sizes)[:-1])]
    order = sorted(range(len(texts)), key=lambda i: ids[i].astype(">u4").tobytes())
    symbols = np.concatenate([np.append(ids[i], 0) for i in order])
    ends = np.cumsum(sizes[order] + 1) - 1
    places, group = merged_groups(symbols, ends, rounds)

    count = np.bincount(group)
    shared = np.flatnonzero(count[group] > 1)
    places, group = places[shared], group[shared]
    owner = np.searchsorted(ends, places)
    # bytes beside the shared symbols, from the contexts laid end to end with room between them
    laid = np.frombuffer(pad + b"".join(texts[i] + pad for i in order), np.uint8)
    lengths = np.array([len(texts[i]) for i in order])
    base = np.cumsum(lengths + WIDTH) - lengths
    inside = (places - np.append(0, ends[:-1] + 1)[owner]) * WIDTH + np.array(leads)[order][owner] % WIDTH
    at = (base[owner] + inside)[:, None] + np.arange(WIDTH)
    prior = np.ascontiguousarray(laid[at - WIDTH]).view(np.uint64).ravel()
    later = np.ascontiguousarray(laid[np.minimum(at + rounds * WIDTH, laid.size - 1)]).view(np.uint64).ravel()
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for back in range(WIDTH):
        start = inside - back
        fits = np.flatnonzero((start >= 0) & (start + length <= lengths[owner]))
        low = np.uint64((1 << 8 * (WIDTH - back)) - 1)
        rest = later[fits] & low | prior[fits] & ~low
        by = np.lexsort((rest, group[fits]))
        same = (np.diff(rest[by]) == 0) & (np.diff(group[fits][by]) == 0)
        twice = fits[by[np.append(same, False) | np.append(False, same)]] if by.size else by
        for i in np.unique(owner[twice]):
            found[order[i]].append(start[twice[owner[twice] == i]])
    return [np.unique(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def _bucket_starts(length: int):
    """Ranges of repeated window starts of the contexts of some keys."""
    def starts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("context", "ascending")])
        texts, places = rows["content"].to_pylist(), rows["place"].to_pylist()
        out: list[tuple[int, int, int]] = []
        for i, found in enumerate(repeated_starts(texts, places, length) if texts else []):
            if found.size:
                cuts = np.flatnonzero(np.diff(found) > 1)
                out += [(i, int(a), int(b)) for a, b in zip(found[np.append(0, cuts + 1)], found[np.append(cuts, found.size - 1)])]
        at = pa.array([i for i, _, _ in out], pa.int64())
        return pa.table({"key": rows["key"].take(at), "context": rows["context"].take(at),
                         "low": pa.array([a for _, a, _ in out], pa.int64()), "high": pa.array([b for _, _, b in out], pa.int64())})
    return starts


def _cut_rows(length: int):
    """The bytes of chosen contexts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = text.encode()
                found += [(w["key"], w["context"], w["place"], data[w["first"]:w["first"] + w["starts"] + length - 1]) for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["key", "context", "place", "content"])
    return rows


def _window_rows(length: int):
    """A hash of every window of a context: for k-grams with too many contexts for one task."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1 << 16):
            found = [(key, context, i, xxhash.xxh3_128_digest(content[i:i + length]))
                     for key, context, content in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)))
                     for i in range(len(content) - length + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["key", "context", "low", "window"])
    return rows


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text_key, spans (first, end in bytes): what is covered by strings of ``length`` bytes that
    start more than once in the corpus; texts without any have no row. ``docs`` has doc_id, text_key and text."""
    found = stored(docs.select("doc_id", "text_key", "text").mapInArrow(
        _context_rows(length), "doc_id long, text_key long, key long, context long, first long, starts long, place long"), "contexts")
    one = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "first", "starts", "place")).alias("one")
    sums = stored(found.groupBy("key", "context").agg(F.count("*").alias("copies"), one), "contexts-counted")
    loads = sums.groupBy("key").agg((F.min("context") != F.max("context")).alias("open"),
                                    F.sum(F.col("one.starts") + length).alias("load"))
    distinct = stored(sums.join(loads, "key").where("copies > 1 or open"), "contexts-distinct")

    wanted = distinct.where("open").groupBy(F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key")).agg(
        F.collect_list(F.struct("key", "context", "one.first", "one.starts", "one.place")).alias("wanted"))
    cut = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).select(
        "text", "wanted").mapInArrow(_cut_rows(length), "key long, context long, place long, content binary")
    cut = stored(cut.dropDuplicates(["key", "context"]), "contexts-open")
    hot = distinct.where(F.col("open") & (F.col("load") > HOT_BYTES)).select("key").distinct()
    size = cut.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    ranges = "key long, context long, low long, high long"
    merged = cut.join(hot, "key", "left_anti").groupBy(
        F.pmod(F.xxhash64("key"), F.lit(1 + size // BUCKET_BYTES)).alias("bucket")).applyInArrow(_bucket_starts(length), ranges)
    windows = cut.join(hot, "key", "left_semi").select("key", "context", "place", "content").mapInArrow(
        _window_rows(length), "key long, context long, low long, window binary")
    again = windows.join(windows.groupBy("window").count().where("count > 1").select("window"), "window").select(
        "key", "context", "low", F.col("low").alias("high"))
    whole = distinct.where("copies > 1").select("key", "context", F.lit(0).cast("long").alias("low"), (F.col("one.starts") - 1).alias("high"))
    starts = stored(whole.unionByName(merged).unionByName(again).groupBy("key", "context").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges")), "contexts-repeated")
    placed = found.join(starts, ["key", "context"]).select(
        "doc_id", "text_key", F.transform("ranges", lambda r: F.struct(
            (F.col("first") + r["low"]).alias("first"), (F.col("first") + r["high"] + length).alias("end"))).alias("spans"))
    return placed.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [(a, b) for a, b in out]


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data, gone = (text or "").encode(), merged_spans(spans)
            edges = [0, *(edge for span in gone for edge in span), len(data)]
            out.append((doc, len(data), gone, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()),
             pa.array([[{"first": a, "end": b} for a, b in x[2]] for x in out], span), pa.array([x[3] for x in out], pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (spans in UTF-8 bytes) and kept (the other bytes), one row per row.

    Each byte goes that is covered by a string of ``length`` bytes that also starts elsewhere in the
    corpus, the same text included; both places lose it. Null and short texts lose nothing, repeated
    rows are copies of each other and lose all from ``length`` bytes on. A cut may part a character."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    return docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "text", "spans").mapInArrow(
            _kept_rows, "doc_id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary")


def document_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the 400-byte strings that occur more than once: how much went, and a
    digest of what stays."""
    found = without_repeated_spans(read_table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
