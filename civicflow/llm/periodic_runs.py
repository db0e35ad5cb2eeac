"""Stretches of words that repeat with a period, found by string synchronising sets.

A run is a stretch of consecutive words in which words one period apart are equal, at least two
periods long, and which no neighbouring word continues. All runs of a text are found, scale by scale.

At the scale t = 2, 4, 8, ... hashes select positions by what follows them alone, at least one among
any t neighbours: a position is selected if the smallest hash of the windows of t words that begin
there or up to t words later is that of the first or the last window. Where a stretch repeats with a
period between 3 t and 6 t, selected positions repeat, too. So two selected positions that are
followed by the same 2 t words, at such a distance, propose a period.

Windows that have a period of t / 3 or less are never selected, or long repetitions of a few words
would give too many positions. Runs that consist of such windows are supplied apart: periods under 6
are read off directly, and a larger period that arises between two neighbouring stretches of one small
period follows from how these are aligned. Every proposal is extended both ways as far as it holds,
which takes no more than a comparison of hashes per power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import sliced
from civicflow.llm.pieces import ragged
from civicflow.llm.words import BASE, NOT_SPACE, hashed_words, mixed, utf8

#: runs shorter than this are not reported
SHORTEST = 12
#: periods below this are read off directly
DIRECT = 6
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class Runs:
    """All runs of a sequence in which no item of value is parted from its like by a unique item."""

    def __init__(self, items: np.ndarray, longest: int):
        """``items`` are 64-bit hashes; no stretch that repeats is longer than ``longest``."""
        self.size = items.size
        self.windows = [items]  # hashes of all windows of 1, 2, 4, ... items
        while 2 << len(self.windows) - 1 <= max(longest, 4) and 2 << len(self.windows) - 1 <= items.size:
            last, half = self.windows[-1], 1 << len(self.windows) - 1
            self.windows.append(mixed(last[:-half] * np.uint64(BASE) + last[half:]))
        self.found = np.zeros((0, 3), np.int64)  # start, end, period
        for period in range(1, DIRECT):
            self._read_off(period)
        scale = 1
        while 6 << scale <= longest and scale + 1 < len(self.windows):
            at, periods = self._selected_pairs(scale)
            between, more = self._aligned_pairs(scale)
            self._extend(np.append(at, between), np.append(periods, more))
            scale += 1

    def _add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Keeps stretches of at least two periods; of equal ones that with the smallest period."""
        new = np.stack([start, end, period], axis=1)[end - start >= 2 * period]
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        self.found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[:len(found)]]

    def _read_off(self, period: int) -> None:
        items = self.windows[0]
        same = np.zeros(max(0, items.size - period) + 2, bool)
        same[1:-1] = items[:-period] == items[period:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        self._add(edges[::2], edges[1::2] + period, np.full(edges.size // 2, period))

    def _selected_pairs(self, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions that are followed by the same items, and their distances."""
        t = 1 << scale
        hashes = self.windows[scale].copy()
        start, end, period = self.found[(3 * self.found[:, 2] <= t) & (self.found[:, 1] - self.found[:, 0] >= t)].T
        change = np.zeros(hashes.size + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, end - t + 1, -1)
        hashes[np.cumsum(change[:-1]) > 0] = NEVER
        least, width = hashes, 1
        while 2 * width <= t + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        count = hashes.size - t
        least = np.minimum(least[:count], least[t + 1 - width:t + 1 - width + count])
        position = np.flatnonzero((least != NEVER) & ((least == hashes[:count]) | (least == hashes[t:])))
        context = self.windows[scale + 1][position]
        order = np.argsort(context, kind="stable")
        position, context = position[order], context[order]
        at, periods, step = [], [], 1
        while step < position.size:
            gap = position[step:] - position[:-step]
            near = (context[step:] == context[:-step]) & (gap < 6 * t)
            if not near.any():
                break
            near &= gap >= 3 * t
            at.append(position[:-step][near])
            periods.append(gap[near])
            step += 1
        nothing = np.zeros(0, np.int64)
        return np.concatenate([nothing, *at]), np.concatenate([nothing, *periods])

    def _aligned_pairs(self, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Larger periods that two touching stretches with one small period may have together."""
        t = 1 << scale
        small = self.found[(3 * self.found[:, 2] <= t) & (self.found[:, 1] - self.found[:, 0] >= 3 * t)]
        small = small[np.lexsort((small[:, 0], small[:, 2]))]
        at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        touching = (small[1:, 2] == small[:-1, 2]) & (small[1:, 0] <= small[:-1, 1])
        for i in np.flatnonzero(touching):
            (first, _, p), second = small[i], small[i + 1, 0]
            shifts = np.arange(p)
            shifts = shifts[self._forward(first + shifts, np.full(p, second)) >= p]
            for shift in shifts[:1]:
                found = np.arange(3 * t + (second - first - shift - 3 * t) % p, 6 * t, p)
                at.append(np.maximum(first, second - found))
                periods.append(found)
        return np.concatenate(at), np.concatenate(periods)

    def _forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` on equal those from ``b`` on; ``b`` lies behind ``a``."""
        length = np.zeros(a.size, np.int64)
        for level in range(len(self.windows) - 1, -1, -1):
            hashes, last = self.windows[level], self.windows[level].size - 1
            there = b + length <= last
            same = hashes[np.minimum(a + length, last)] == hashes[np.minimum(b + length, last)]
            length += (there & same) * (1 << level)
        return length

    def _backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before ``a`` equal those before ``b``."""
        length = np.zeros(a.size, np.int64)
        for level in range(len(self.windows) - 1, -1, -1):
            hashes, width = self.windows[level], 1 << level
            left, right = a - length - width, b - length - width
            length += ((left >= 0) & (hashes[np.maximum(left, 0)] == hashes[np.maximum(right, 0)])) * width
        return length

    def _extend(self, at: np.ndarray, periods: np.ndarray) -> None:
        inside = (at >= 0) & (at + periods < self.size)
        at, periods = at[inside], periods[inside]
        self._add(at - self._backward(at, at + periods), at + periods + self._forward(at, at + periods), periods)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def text_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the words that repeat an earlier period."""
    words = hashed_words(texts, NOT_SPACE, lower=False)
    counts = np.diff(words.bounds)
    part = np.arange(1, counts.size + 1)  # one unique item behind each text keeps runs inside it
    items = np.insert(words.hashes, words.bounds[1:], mixed(part.astype(np.uint64) * np.uint64(BASE)))
    found = Runs(items, int(counts.max(initial=0))).found
    found = found[found[:, 1] - found[:, 0] >= SHORTEST]
    owner = np.searchsorted(words.bounds[1:] + part, found[:, 0], "right")
    start, end, period = (found - np.stack([owner, owner, np.zeros_like(owner)], axis=1)).T  # as words

    change = np.zeros(words.hashes.size + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    lengths = words.ends[kept] - words.starts[kept] + 1
    data = np.append(utf8(texts)[0], np.uint8(0x20))[ragged(words.starts[kept], lengths)]
    after = np.cumsum(np.append(0, lengths))
    data[after[1:] - 1] = 0x20  # one space behind each word but the last of a text
    ends = after[np.searchsorted(kept, words.bounds)]
    filled = ends[1:] > ends[:-1]
    data = np.delete(data, ends[1:][filled] - 1)
    ends = ends - np.append(0, np.cumsum(filled))
    collapsed = pa.LargeStringArray.from_buffers(counts.size, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))

    values = pa.StructArray.from_arrays(
        [pa.array(start - words.bounds[owner]), pa.array(end - start), pa.array(period)], fields=list(RUNS.value_type))
    bounds = np.searchsorted(owner, np.arange(counts.size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, values), collapsed.cast(pa.string())


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 2 << 20):
        runs, collapsed = text_runs(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, runs (start, length, period; in words, by start and period) and collapsed, one row per row.

    Words are parted by ASCII white space and compared as they stand. A run has at least 12 words and
    two periods. ``collapsed`` is the text with one space between words, without the words that any run
    holds after its first period. A null, empty or blank text has no runs and collapses to an empty one.
    Other columns are not read."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(
        _run_rows, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, the longest one with how often its period fits into it (in
    thousandths), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
