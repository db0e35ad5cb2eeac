"""Words of many texts as arrays: positions and 64-bit hashes, without one Python object a word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes in the given ranges, ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: all bytes but ASCII white space
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: digits, lower-case ASCII letters and all bytes of other scripts
ALPHANUMERIC = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each text starts (and the last one ends);
    a null text is empty."""
    texts = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, for one block and some room."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(2 * BLOCK_BYTES, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string ``data[start:end]``; starts must rise."""
    powers, inverse = _powers()
    hashes = np.zeros(starts.size, np.uint64)
    at = 0
    while at < starts.size:
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        block = data[first:ends[upto - 1]]
        if block.size >= powers.size:  # a single string longer than a block
            total = 0
            for piece in range(0, block.size, BLOCK_BYTES):
                part = block[piece:piece + BLOCK_BYTES]
                value = int(np.sum((part + np.uint64(1)) * powers[:part.size], dtype=np.uint64))
                total = (total * BASE + value) % (1 << 64)
            hashes[at] = total
        else:
            sums = np.zeros(block.size + 1, np.uint64)
            np.cumsum((block + np.uint64(1)) * powers[:block.size], out=sums[1:])
            s, e = starts[at:upto] - first, ends[at:upto] - first
            hashes[at:upto] = (sums[e] - sums[s]) * inverse[s]
        at = upto
    return mixed(hashes ^ (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """All words of some texts: text i has the words bounds[i] up to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def grams(self, size: int) -> np.ndarray:
        """For each word a hash of it and the following words of its text, ``size`` in all;
        past the text's end zeros stand in."""
        count = self.hashes.size
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        gram = self.hashes.copy()
        for step in range(1, size):
            there = np.where(np.arange(step, count + step) < end, padded[step:count + step], np.uint64(0))
            gram = mixed(gram * np.uint64(BASE) + there)
        return gram


def hashed_words(texts: pa.Array, letters: np.ndarray, lower: bool = True) -> Words:
    """The words of each text: the longest runs of the bytes in ``letters``, after A-Z have been
    lower-cased unless ``lower`` is false. No word spans two texts."""
    data, offsets = utf8(texts)
    data = LOWER[data] if lower else data
    inside = np.zeros(data.size + 2, bool)
    inside[1:-1] = letters[data]
    begins, stops = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    begins[offsets] |= inside[1:][offsets]
    stops[offsets] |= inside[:-1][offsets]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, string_hashes(data, starts, ends), np.searchsorted(starts, offsets))
