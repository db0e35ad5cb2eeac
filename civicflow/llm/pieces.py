"""Encoding texts into the pieces of a SentencePiece model, and decoding them, a batch at a time.

The distinct words of a batch are laid end to end and indexed by a suffix array. A binary search
finds where each piece of the vocabulary occurs, which gives the edges of a graph over text
positions. The edges are relaxed in the order of their ends, for all words at once.

The model's pieces were made by merging pairs, best piece first, and an encoding must be the one
that merging gives. That holds exactly when every two neighbouring pieces would stay apart if
merged alone. So an edge relaxes its end only if its piece stays apart from the last piece at its
start, and each position is reached by just one edge.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import sliced
from civicflow.llm.words import string_hashes, utf8
from civicflow.session import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NEVER = 1 << 30
#: texts of about so many bytes are encoded at once; this needs some hundred bytes of memory each
SLICE_BYTES = 2 << 20


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs that begin at ``starts``, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


@dataclass
class Vocabulary:
    """A model's pieces as arrays. ``rank`` orders merges, the best first; ``left`` and ``right``
    are the two pieces that merge into a piece (-1: a single character); the pair table maps two
    pieces to the one they merge into."""

    codes: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    raw: np.ndarray
    raw_starts: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a pair-merging model with byte fallback and no text normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    text = [model.id_to_piece(i) for i in range(size)]
    byte_ids, raw = np.zeros(256, np.int32), []
    usable = []
    for i, piece in enumerate(text):
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            raw.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            raw.append(b"")
        else:
            raw.append(piece.replace(SPACE, " ").encode())
            usable.append((i, piece))
            if SPACE in piece.lstrip(SPACE):
                raise ValueError("a piece of this model spans two words")
    number = {piece: n for n, (_, piece) in enumerate(usable)}
    order = np.argsort([-model.get_score(i) for i, _ in usable], kind="stable")
    rank = np.empty(len(usable), np.int64)
    rank[order] = np.arange(len(usable))
    left, right = np.full(len(usable), -1), np.full(len(usable), -1)
    pairs = {}
    for n, (_, piece) in enumerate(usable):
        for cut in range(1, len(piece)):
            a, b = number.get(piece[:cut]), number.get(piece[cut:])
            if a is not None and b is not None:
                pairs[a << 32 | b] = n
        if len(piece) > 1:
            a, b = last_merge(piece, number, rank)
            left[n], right[n] = number.get(a, -1), number.get(b, -1)
    keys = np.array(sorted(pairs), np.int64)
    lengths = np.array([len(p) for _, p in usable])
    return Vocabulary(
        np.array([ord(c) for _, p in usable for c in p], np.int32), np.cumsum([0, *lengths]),
        np.array([i for i, _ in usable], np.int32), rank, left, right, keys,
        np.array([pairs[int(k)] for k in keys]), byte_ids,
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))


def last_merge(piece: str, number: dict[str, int], rank: np.ndarray) -> tuple[str, str]:
    """The two parts that the last merge joins when ``piece`` is built from its characters."""
    parts = list(piece)
    while len(parts) > 2:
        joined = [(rank[number[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number]
        if not joined:
            return "", ""
        at = min(joined)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` sorted by at least the ``depth`` codes that follow each.

    As many codes as fit into 63 bits are sorted at once; then the width doubles each round."""
    alphabet = np.zeros(int(codes.max(initial=0)) + 2, np.int64)
    alphabet[codes + 1] = 1
    rank = np.cumsum(alphabet)[codes + 1]
    bits = int(rank.max(initial=1)).bit_length()
    width = min(depth, 63 // bits)
    padded, key = np.append(rank, np.zeros(width, np.int64)), np.zeros(rank.size, np.int64)
    for step in range(width):
        key = key << bits | padded[step:step + rank.size]
    order = np.argsort(key)
    while width < depth:
        rank = np.empty(key.size, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        after = np.append(rank[width:], np.zeros(min(width, rank.size), np.int64))
        key = rank << 32 | after
        order = np.argsort(key)
        width *= 2
    return order


def occurrences(codes: np.ndarray, order: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the range of ``order`` whose suffixes begin with it: binary searches for
    all pieces at once, one more character a round."""
    padded = np.append(codes, np.zeros(64, codes.dtype))
    lengths = np.diff(words.starts)
    low, high = np.zeros(lengths.size, np.int64), np.full(lengths.size, order.size)
    for depth in range(lengths.max()):
        live = np.flatnonzero((lengths > depth) & (low < high))
        wanted = words.codes[words.starts[live] + depth]
        ends = []
        for bound in (wanted, wanted + 1):
            a, b = low[live], high[live]
            while (a < b).any():
                middle = (a + b) // 2
                less = (a < b) & (padded[order[np.minimum(middle, order.size - 1)] + depth] < bound)
                a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
            ends.append(a)
        low[live], high[live] = ends
    return low, high


class Encoder:
    """Encodes batches of texts; remembers which pairs of pieces stay apart."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.depth = 1 << int(np.diff(words.starts).max() - 1).bit_length()
        self.seen, self.apart = np.zeros(0, np.int64), np.zeros(0, bool)

    def _stay_apart(self, keys: np.ndarray) -> np.ndarray:
        """Whether merging leaves the two pieces of each key as they are. A merge across their
        border takes a piece x at the end of the first and y at the start of the second, as they
        were at some time, and must come before the merges that take up x and y."""
        w, ok = self.words, np.ones(keys.size, bool)
        x, x_until = keys >> 32, np.full(keys.size, NEVER)
        while (x >= 0).any():
            y, y_until = keys & 0xFFFFFFFF, np.full(keys.size, NEVER)
            while ((x >= 0) & (y >= 0)).any():
                pair = np.where((x >= 0) & (y >= 0), x << 32 | y, -1)
                at = np.minimum(np.searchsorted(w.pairs, pair), w.pairs.size - 1)
                rank = np.where(w.pairs[at] == pair, w.rank[w.merged[at]], NEVER)
                ok &= ~((rank < x_until) & (rank <= y_until) & (rank < NEVER))
                y_until, y = np.where(y >= 0, w.rank[y], y_until), np.where(y >= 0, w.left[y], -1)
            x_until, x = np.where(x >= 0, w.rank[x], x_until), np.where(x >= 0, w.right[x], -1)
        return ok

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        at = np.minimum(np.searchsorted(self.seen, keys), max(0, self.seen.size - 1))
        known = self.seen[at] == keys if self.seen.size else np.zeros(keys.size, bool)
        if not known.all():
            new = np.unique(keys[~known])
            seen = np.concatenate([self.seen, new])
            order = np.argsort(seen, kind="stable")
            self.seen, self.apart = seen[order], np.concatenate([self.apart, self._stay_apart(new)])[order]
            at = np.searchsorted(self.seen, keys)
        return self.apart[at]

    def _word_ids(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words laid end to end, each followed by one zero, and the words' bounds."""
        w = self.words
        # edges are several times as many as characters, so 32 bits a number save much memory
        order = suffix_order(codes, self.depth).astype(np.int32)
        low, high = occurrences(codes, order, w)
        start, piece = order[ragged(low, high - low)], np.repeat(np.arange(low.size, dtype=np.int32), high - low)
        del order
        end = start + np.diff(w.starts).astype(np.int32)[piece]
        begins, stops = bounds[:-1], bounds[1:] - 1
        lone = np.ones(codes.size, bool)  # characters that are no piece stand alone, as piece -1
        lone[start[end == start + 1]] = False
        lone[stops] = False
        lone = np.flatnonzero(lone).astype(np.int32)
        start, end = np.append(start, lone), np.append(end, lone + 1)
        piece = np.append(piece, np.full(lone.size, -1, np.int32))

        into_word = (np.arange(codes.size) - np.repeat(begins, np.diff(bounds))).astype(np.int32)
        depth = into_word[end]
        by_end = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        start, end, piece = start[by_end], end[by_end], piece[by_end]
        steps = np.flatnonzero(np.diff(depth[by_end], prepend=np.int32(-1)))
        del depth, by_end
        last, origin = np.full(codes.size, -2), np.zeros(codes.size, np.int64)
        for a, b in zip(steps, np.append(steps[1:], end.size)):
            before, now = last[start[a:b]], piece[a:b]
            free = (before < 0) | (now < 0)
            free[~free] = self.stay_apart(before[~free], now[~free])
            reached = end[a:b][free]
            last[reached], origin[reached] = now[free], start[a:b][free]

        taken, at = np.full(codes.size, -2), stops[stops > begins]
        first = begins[stops > begins]
        while at.size:
            taken[origin[at]] = last[at]
            at, first = origin[at], first
            going = at > first
            at, first = at[going], first[going]
        where = np.flatnonzero(taken > -2)
        ids, counts = np.where(taken[where] >= 0, w.ids[taken[where]], -1), np.ones(where.size, np.int64)
        spelled = {i: [*chr(codes[where[i]]).encode()] for i in np.flatnonzero(ids < 0)}
        for i, data in spelled.items():
            counts[i] = len(data)
        after = np.cumsum(counts)
        ids = np.repeat(ids, counts)
        for i, data in spelled.items():
            ids[after[i] - len(data):after[i]] = w.byte_ids[data]
        return ids.astype(np.int32), np.append(0, after)[np.searchsorted(where, bounds)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts and each text's bounds among them; an empty text has none."""
        data, offsets = utf8(texts)
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 0x20)  # a text is led by one space
        offsets = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
        space = data == 0x20
        begins = space & ~np.append(False, space[:-1])
        begins[offsets[:-1][full]] = True
        starts = np.flatnonzero(begins)
        if not starts.size:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], data.size)
        _, first, word = np.unique(string_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lengths = ends[first] - starts[first]
        laid = data[ragged(starts[first], lengths)]
        laid = np.insert(laid, np.cumsum(lengths), 0)
        character = (laid & 0xC0) != 0x80
        bounds = np.append(0, np.cumsum(character)[np.cumsum(lengths + 1) - 1])
        codes = np.frombuffer(laid.tobytes().decode().encode("utf-32-le"), np.int32)
        ids, own = self._word_ids(np.where(codes == 0x20, ord(SPACE), codes), bounds)
        counts = np.diff(own)[word]
        return ids[ragged(own[:-1][word], counts)], np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The text of each run of ids, as UTF-8 bytes, without the leading space."""
        lengths = np.diff(self.words.raw_starts)[ids]
        data = self.words.raw[ragged(self.words.raw_starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[bounds].tolist()
        return [data[a + (data[a:a + 1] == b" "):b] for a, b in zip(ends, ends[1:])]


def _encoded(vocabulary):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in sliced(batches, SLICE_BYTES):
            ids, bounds = encoder.encode(batch.column(1))
            same = [a == (b or "").encode() for a, b in zip(encoder.decode(ids, bounds), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)),
                 pa.array(np.diff(bounds)), pa.array(same, pa.bool_())],
                names=["doc_id", "token_ids", "n_tokens", "decodes"])
    return encoded


def encoded_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, token_ids, n_tokens and decodes (whether the ids decode to the very text), one row per row.

    Null and empty texts have no ids. The one text that does not come back is one that holds the
    model's own mark for a space, which decodes to a space. ``model_path`` is read by the driver only.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _encoded(vocabulary), "doc_id long, token_ids array<int>, n_tokens long, decodes boolean")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all ``documents``."""
    return encoded_texts(read_table(spark, folder, "documents"), default_model())
