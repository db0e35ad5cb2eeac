"""Periodic runs against a version that tries every period, on made-up texts full of repetitions."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa

from civicflow.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items() if b - a >= 12)


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(draw: random.Random) -> list[str]:
    size, kind = draw.randint(0, 260), draw.randrange(5)
    if kind == 0:
        return draw.choices("abcd"[:draw.randint(1, 4)], k=size)
    if kind == 1:  # every prefix of this word has runs of ever longer periods
        a, b = ["a"], ["a", "b"]
        while len(b) < size:
            a, b = b, b + a
        return b[:size]
    if kind == 2:  # stretches of one small period that are out of step with each other
        unit, out = draw.choices("ab", k=draw.randint(1, 4)), []
        while len(out) < size:
            out += unit * draw.randint(1, 30) + unit[:draw.randint(0, len(unit))]
        return out
    if kind == 3:
        return (["x"] * draw.randint(0, 3) + draw.choices("abc", k=draw.randint(1, 60)) * draw.randint(1, 5)) * draw.randint(1, 3)
    out = list("The quick brown fox jumps over the lazy dog".split()) * draw.randint(0, 20)
    for _ in range(min(len(out), draw.randint(0, 3))):
        out[draw.randrange(len(out))] = "fOx"
    return out


def test_runs_equal_those_of_every_period():
    for seed in range(60):
        draw = random.Random(seed)
        texts = [draw.choice(["", " ", "\n"]) + draw.choice([" ", " \n", "\t"]).join(repetitive(draw)) for _ in range(12)]
        runs, collapsed = periodic_runs.text_runs(pa.array([*texts, None, texts[0]]))
        for text, own, short in zip([*texts, "", texts[0]], runs.to_pylist(), collapsed.to_pylist()):
            words = re.findall(r"[^ \t-\r]+", text)
            expected = all_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in own] == expected
            assert short == without_repeats(words, expected)


def test_columns_of_documents(spark):
    texts = {0: "a b c " * 5, 1: None, 2: "", 3: " no runs here ", 4: "x " * 12 + "y " * 12}
    rows = spark.createDataFrame([(i, t, "own", "own") for i, t in texts.items()] + [(None, "z", "", "")],
                                 "doc_id long, text string, runs string, collapsed string")
    got = {r.doc_id: r for r in periodic_runs.document_runs(rows).collect()}
    empty = sha256(b"").hexdigest()
    assert tuple(got[0])[1:] == (1, 0, 15, 3, 5000, sha256(b"0,15,3\n").hexdigest(), sha256(b"a b c").hexdigest())
    assert tuple(got[1])[1:] == tuple(got[2])[1:] == (0, None, None, None, None, empty, empty)
    assert got[3].collapsed_sha256 == sha256(b"no runs here").hexdigest()
    assert tuple(got[4])[1:7] == (2, 0, 12, 1, 12000, sha256(b"0,12,1\n12,12,1\n").hexdigest())
    assert len(got) == 6 and periodic_runs.document_runs(rows.limit(0)).count() == 0
