"""Near duplicates against all pairs, on made-up texts, also where a group is dealt into many pieces."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from civicflow.llm import odd_sketches


def shingles(text: str | None, size: int = 5) -> set:
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 85 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = {x: min((rows[i][0] for i, own in enumerate(label) if own == x and rows[i][0] is not None), default=None) for x in label}
    return sorted(((doc, len(s), ids[x] if s else doc) for (doc, _), s, x in zip(rows, sets, label)), key=str)


def changed(draw: random.Random, words: list[str], times: int) -> str:
    words = list(words)
    for _ in range(times):
        words[draw.randrange(len(words))] = f"W{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("piece_sets", [odd_sketches.PIECE_SETS, 8])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, piece_sets):
    monkeypatch.setattr(odd_sketches, "PIECE_SETS", piece_sets)
    draw = random.Random(3)
    texts = [None, "", "  ", "one two", "One  two", "one two three", "ÉTÉ one two three four five", "été one two three four five"]
    for group in range(5):
        words = [f"w{draw.randrange(5000)}" for _ in range(90 + 60 * group)]
        texts += [changed(draw, words, draw.randint(0, 4 + group)) for _ in range(30)]
    chain = [f"c{i}" for i in range(400)]
    texts += [" ".join(chain[i:i + 300]) for i in range(0, 100, 9)]  # each links to its neighbours only
    rows = [(i, text) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    rows += rows[:3] + [(None, texts[40]), (None, None), (7, texts[60])]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, label string, group string")
    got = sorted((tuple(r) for r in odd_sketches.near_duplicates(docs).collect()), key=str)
    assert got == components(rows)
    assert odd_sketches.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_tell_linked_sets_from_others():
    draw = np.random.default_rng(1)
    missed = passed = 0
    for _ in range(200):
        values = draw.integers(0, 1 << 63, 2000, dtype=np.uint64)
        like, unlike = values.copy(), values.copy()
        like[:162] = draw.integers(0, 1 << 63, 162, dtype=np.uint64)  # 85 % in common
        unlike[:800] = draw.integers(0, 1 << 63, 800, dtype=np.uint64)  # 43 %
        own, near, far = odd_sketches.odd_sketches(odd_sketches.minhashes([values, like, unlike], odd_sketches.SAMPLES))
        limit = odd_sketches.most_bits_apart(85)
        missed += np.bitwise_count(own ^ near).sum(dtype=int) > limit
        passed += np.bitwise_count(own ^ far).sum(dtype=int) <= limit
    assert (missed, passed) == (0, 0)
