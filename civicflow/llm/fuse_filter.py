"""Static binary-fuse filters (three-wise, 16-bit fingerprints) over 64-bit keys.

A filter answers "maybe in the set" or "certainly not"; about one absent key in 65,536 gets a
"maybe". It is built once for a fixed set and never changes. Peeling works in whole layers of
keys, each layer as array operations.
"""

from __future__ import annotations

import math
import struct

import numpy as np

HEADER = struct.Struct("<QII")
MAX_SEEDS = 100


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(multiplier)
    return h ^ (h >> np.uint64(32))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash: one in each of three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    base = first.astype(np.int64) * segment
    mask = np.uint64(segment - 1)
    offsets = [(h >> np.uint64(shift)) & mask for shift in (0, 18, 36)]
    return np.stack([base + i * segment + o.astype(np.int64) for i, o in enumerate(offsets)])


def _prints(h: np.ndarray) -> np.ndarray:
    return ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def _layers(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in the order in which each one alone holds a slot, with that slot; None if stuck."""
    keys = slots.shape[1]
    held = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, np.int64)
    for row in slots:
        np.add.at(total, row, np.arange(keys))
    layers, left = [], keys
    single = np.flatnonzero(held == 1)
    while single.size:
        peeled, at = np.unique(total[single], return_index=True)
        layers.append((peeled, single[at]))
        left -= peeled.size
        touched = slots[:, peeled]
        np.subtract.at(held, touched.ravel(), 1)
        np.subtract.at(total, touched.ravel(), np.tile(peeled, 3))
        near = np.unique(touched)
        single = near[held[near] == 1]
    return None if left else layers


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of uint64 keys; repeated keys count once, an empty set is allowed."""
    keys = np.unique(np.asarray(keys, np.uint64))
    n = max(2, keys.size)
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, MAX_SEEDS):
        size = (segments + 2) * segment
        h = _mixed(keys, seed)
        slots = _slots(h, segment, segments)
        layers = _layers(slots, size)
        if layers is not None:
            break
        segments += 1 + segments // 50
    else:
        raise ValueError("no seed gives a filter for these keys")
    table, prints = np.zeros(size, np.uint16), _prints(h)
    for peeled, at in reversed(layers):
        a, b, c = slots[:, peeled]
        table[at] = 0
        table[at] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
    return HEADER.pack(seed, segment, segments) + table.tobytes()


def may_contain(built: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, False if it is certainly not in the filter's set."""
    seed, segment, segments = HEADER.unpack_from(built)
    table = np.frombuffer(built, np.uint16, offset=HEADER.size)
    h = _mixed(np.asarray(keys, np.uint64), seed)
    a, b, c = _slots(h, segment, segments)
    return _prints(h) == table[a] ^ table[b] ^ table[c]
