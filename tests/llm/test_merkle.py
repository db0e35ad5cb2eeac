"""The manifest against a tree built level by level, and what tampering does to a row's proof."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civicflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree string"
VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climbed(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some leaves and each leaf's siblings from its level up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            first = at[i] // merkle.FANOUT * merkle.FANOUT
            proof += [n for j, n in enumerate(nodes[first:first + merkle.FANOUT], first) if j != at[i]]
            at[i] //= merkle.FANOUT
        nodes = [digest(nodes[i:i + merkle.FANOUT]) for i in range(0, len(nodes), merkle.FANOUT)]
    return nodes[0], proofs


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows) -> dict:
    """doc_id and leaf to subroot, root and proof digest."""
    leaves = sorted(((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0] or 0), digest(map(written, r[:5])))
                    for r in rows)
    groups = sorted({g for g, _, _ in leaves})
    inner = {g: climbed([leaf for own, _, leaf in leaves if own == g]) for g in groups}
    root, upper = climbed([inner[g][0] for g in groups])
    out = {}
    for g, above in zip(groups, upper):
        own = [(i, leaf) for name, i, leaf in leaves if name == g]
        for (i, leaf), proof in zip(own, inner[g][1]):
            out.setdefault((i[1] if i[0] else None, leaf), set()).add((inner[g][0], root, digest(proof + above)))
    return out


@pytest.mark.parametrize("block_levels, sizes", [
    (4, [1, 8, 9, 40]), (1, [1, 2, 8, 9, 64, 65, 80]), (1, [513, 70, 3]), (2, [64, 65, 600]), (1, [1]), (1, [20])])
def test_manifest_equals_plain_tree(spark, monkeypatch, block_levels, sizes):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT ** block_levels)
    draw, rows = random.Random(len(sizes)), []
    for group, size in zip([None, "", "é", "de", "en", "ü", "zz"], sizes):
        rows += [(len(rows) + i, draw.choice([None, "", "web"]), group, draw.choice([None, 5]),
                  draw.choice([None, "", "Grüße", "A b"]), "own", "own") for i in range(size)]
    rows += rows[:3] + [(None, None, rows[0][2], None, None, None, None)] * 2 if len(rows) > 100 else []
    draw.shuffle(rows)
    got = {}
    made = merkle.manifest(spark.createDataFrame(rows, SCHEMA), VALUES, "doc_id", "lang", ["doc_id"])
    made = made.withColumn("again", merkle.folded("leaf", "proof")).withColumn("digest", merkle.proof_hash("proof"))
    found = made.collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.again == r.root
        got.setdefault((r.doc_id, r.leaf), set()).add((r.subroot, r.root, r.digest))
    assert got == expected(rows)


def test_tampered_rows_are_found(spark):
    rows = spark.createDataFrame([(i, "web", "en", 3, text, "own", "own") for i, text in enumerate(["Ab", "ab", None, ""] * 5)], SCHEMA)
    lowered = merkle.leaf_hash("doc_id", "source", "lang", "n_chars", F.lower("text"))
    got = merkle.document_manifest(rows.withColumn("received", lowered), "received").collect()
    assert sorted(r.doc_id for r in got if not r.verified) == [0, 4, 8, 12, 16]
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_table_has_no_root(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(rows, VALUES, "doc_id", "lang", ["doc_id"]).count() == 0
