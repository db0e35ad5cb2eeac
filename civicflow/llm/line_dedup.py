"""Lines that repeat elsewhere in a corpus, word for word or with a few edits, and texts without them.

Two lines within ``edits`` edits of each other share one of ``edits + 1`` segments, moved by no more
than the edits before it. So every line looks up the substrings that could be a segment of a line of
its own length or of one up to ``edits`` shorter; lines that meet in a substring are compared by a
banded, bit-parallel edit distance. Equal lines are one line throughout, and a substring that very
many lines share is dealt into blocks, each pair of blocks being compared in a place of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.common import sliced, stored
from civicflow.session import read_table

EDITS = 2
#: a shorter line counts as a repeat only if it is the same word for word
LEAST_CHARS = 20
BLOCK_LINES = 500


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``edits + 1`` segments of a line, as even as can be."""
    count = edits + 1
    return [(i * length // count, (i + 1) * length // count) for i in range(count)]


def lookups(line: str, edits: int) -> Iterator[int]:
    """Keys of the substrings of ``line`` that can be a segment of a near line that is not longer.

    A segment i of a line that is ``shorter`` by so many characters can stand at most i places
    away by edits before it, and what the edits after it must make up limits it further."""
    for shorter in range(min(edits, len(line)) + 1):
        length = len(line) - shorter
        for i, (start, end) in enumerate(segments(length, edits)):
            first = max(start - i, start + shorter - (edits - i), 0)
            last = min(start + i, start + shorter + (edits - i), len(line) - (end - start))
            for at in range(first, last + 1):
                yield signed(xxhash.xxh3_64_intdigest(line[at:at + end - start].encode(), length * (edits + 1) + i))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions and substitutions.

    Bit j of ``states[e]`` says that the part of ``a`` read so far becomes the part of ``b`` that
    ends j - edits characters off, with e edits. Only this band of bits is kept."""
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << 2 * edits + 1) - 1
    padded = "\0" * edits + b
    states = [1 << edits]
    for _ in range(edits):
        states.append(states[-1] | states[-1] << 1 & band)
    for i, letter in enumerate(a):
        near = padded[i:i + 2 * edits + 1]
        fits = sum(1 << j for j, c in enumerate(near) if c == letter and i + j >= edits)
        new = [states[0] & fits]
        for e in range(1, edits + 1):
            # match, substitution, deletion from a, insertion from b
            reached = states[e] & fits | states[e - 1] | states[e - 1] >> 1 | new[e - 1] << 1 & band
            new.append(reached)
        states = new
        if not states[-1]:
            return False
    return bool(states[-1] >> edits + len(b) - len(a) & 1)


def near(a: str, b: str, edits: int) -> bool:
    """``within``, after the longest common start and end have been set aside."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[-middle:] == b[-middle:] else (low, middle - 1)
    return within(a[:len(a) - low], b[:len(b) - low], edits)


def lines_of(text: str | None, least: int = 1) -> list[tuple[int, str]]:
    """Number and content of the lines of at least ``least`` characters; space around them is ignored."""
    return [(i, bare) for i, line in enumerate((text or "").split("\n")) if len(bare := line.strip()) >= least]


def line_key(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line.encode())


def short(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        found = [(row, i, line_key(line)) for row, text in enumerate(batch.column(2).to_pylist())
                 for i, line in lines_of(text)]
        rows = pa.array([row for row, _, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array([i for _, i, _ in found], pa.int32()),
             pa.array([key for _, _, key in found], pa.binary())], names=["doc_id", "text_key", "line_no", "line"])


def _distinct_lines(batch: pa.RecordBatch) -> dict[bytes, str]:
    """The lines that may have near ones."""
    return {line_key(line): line for text in batch.column(0).to_pylist() for _, line in lines_of(text, LEAST_CHARS)}


def _lookup_rows(edits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [(key, short(line)) for line, text in _distinct_lines(batch).items() for key in set(lookups(text, edits))]
            yield pa.RecordBatch.from_arrays([pa.array([x[side] for x in found], pa.int64()) for side in (0, 1)],
                                             names=["substring", "short"])
    return rows


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        found = _distinct_lines(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(short, found), pa.int64()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.string())],
            names=["short", "line", "content"])


def _later_ones(edits: int):
    """Of each place's lines, which come in order, those near an earlier one."""
    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            found = []
            for own, line, content in zip(*(c.to_pylist() for c in batch.columns)):
                if own != place:
                    place, held = own, []
                if any(near(before, content, edits) for before in held):
                    found.append(line)
                held.append(content)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["line"])
    return later


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """doc_id, text_key, removed: numbers of the lines of each text that repeat an earlier line.

    ``docs`` has doc_id, text_key and text. Of equal lines the first stays, by doc_id (null last),
    text_key and line number; a line within ``edits`` edits of one that comes first earlier goes."""
    lines = stored(docs.mapInArrow(_line_rows, "doc_id long, text_key long, line_no int, line binary"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "line_no")
    firsts = stored(lines.groupBy("line").agg(F.min(place).alias("first")), "lines-first")

    texts = docs.select("text")
    meet = Window.partitionBy("substring")
    shared = texts.mapInArrow(_lookup_rows(edits), "substring long, short long").withColumn(
        "alone", F.min("short").over(meet) == F.max("short").over(meet)).where("not alone")
    shared = stored(shared.select("substring", "short").distinct(), "lines-shared")
    blocks = shared.groupBy("substring").agg((1 + F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("short"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    places = shared.join(blocks, "substring").select("short", "substring", own.alias("own"), other.alias("other")).select(
        "short", F.xxhash64("substring", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
    contents = texts.mapInArrow(_text_rows, "short long, line binary, content string").join(
        shared.select("short").distinct(), "short", "left_semi").dropDuplicates(["line"]).join(firsts, "line")
    later = places.join(contents, "short").repartition("place").sortWithinPartitions("place", "first").select(
        "place", "line", "content").mapInArrow(_later_ones(edits), "line binary").distinct()

    verdict = firsts.join(stored(later, "lines-near").withColumn("near", F.lit(True)), "line", "left")
    goes = F.col("near") | (place != F.col("first"))
    return lines.join(stored(verdict, "lines-verdict"), "line").where(F.coalesce(goes, place != F.col("first"))).groupBy(
        "doc_id", "text_key").agg(F.collect_list("line_no").alias("removed"))


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, removed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            gone = set(removed or ())
            texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[2:], pa.array(texts, pa.string()), pa.array([len(r or ()) for r in batch.column(1).to_pylist()], pa.int32())],
            names=[*batch.schema.names[2:], "text", "lines_removed"])


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The rows of ``docs`` with ``text`` shortened and a last column ``lines_removed``.

    No row goes: a text of which every line repeats stays as an empty one. Null and empty texts stay
    as they are, and so do blank lines. Lines under LEAST_CHARS characters go only if they equal an
    earlier one. Rows that repeat both id and text count as
    one text, so neither loses a line to the other. Other columns pass through, but for one called lines_removed."""
    docs = docs.drop("lines_removed")
    names = docs.columns
    keyed = docs.select("*", F.xxhash64("text").alias("_text_key"))
    removed = repeated_lines(keyed.select(F.col("doc_id").cast("long"), F.col("_text_key").alias("text_key"), "text"), edits)
    removed = removed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("removed").alias("_removed"))
    joined = keyed.join(removed, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["_text_key"] == F.col("_key")), "left")
    others = [name for name in names if name != "text"]
    shape = docs.select(*others, "text", F.lit(0).alias("lines_removed")).schema
    return joined.select(F.col("text"), "_removed", *others).mapInArrow(_shortened, shape).select(*names, "lines_removed")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines that repeat an earlier one: doc_id, text, lines_removed."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
