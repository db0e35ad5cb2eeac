"""Ancestry depth and family clusters against plain-Python graph walks.

The small registries here are made up for the test: a three-generation family, a parent
who is not registered, and a cycle of two people recorded as each other's parent.
"""

from __future__ import annotations

import collections

from civicflow.operators import lineage

COLS = "National_Number string, Father_National_Number string, Mother_National_Number string"


def python_depths(rows):
    citizens = {int(r[0]) for r in rows}
    parents = collections.defaultdict(set)
    for child, *ps in rows:
        for p in ps:
            if p is not None and int(p) in citizens:
                parents[int(child)].add(int(p))
    memo, state = {}, {}

    def depth(n):
        if n in memo:
            return memo[n]
        if state.get(n) == "open":
            return None
        state[n] = "open"
        ds = [depth(p) for p in parents[n]]
        state[n] = "done"
        memo[n] = 0 if not ds else (None if any(d is None for d in ds) else 1 + max(ds))
        return memo[n]

    out = {}
    for n in citizens:
        out[n] = (depth(n), len(parents[n]))
    # anything reaching a cycle is NULL; repeat until stable so memo order cannot hide it
    changed = True
    while changed:
        changed = False
        for n in citizens:
            if out[n][0] is not None and any(out[p][0] is None for p in parents[n]):
                out[n] = (None, out[n][1])
                changed = True
    return out


def python_components(rows):
    adj = collections.defaultdict(set)
    nodes, registered = set(), set()
    for child, *ps in rows:
        c = int(child)
        nodes.add(c)
        registered.add(c)
        for p in ps:
            if p is not None:
                adj[c].add(int(p))
                adj[int(p)].add(c)
                nodes.add(int(p))
    out = {}
    for n in nodes:
        if n in out:
            continue
        seen, stack = {n}, [n]
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        for m in seen:
            out[m] = (min(seen), len(seen), m in registered)
    return out


MADE_UP = [
    ("100", None, None), ("101", "100", "0000000900"), ("102", "101", None), ("0000000102", "101", None),
    ("200", "201", None), ("201", "200", None), ("202", "201", None), ("300", "999", None), ("301", None, None),
]


def test_depths_on_made_up_families(spark):
    got = {r.National_Number: (r.depth, r.parents) for r in lineage.family_generations(spark.createDataFrame(MADE_UP, COLS)).collect()}
    assert got == python_depths(MADE_UP)
    assert got[102] == (2, 1) and got[200][0] is None and got[202][0] is None and got[300] == (0, 0)


def test_components_on_made_up_families(spark):
    got = {r.National_Number: (r.component, r.component_size, r.registered)
           for r in lineage.household_components(spark.createDataFrame(MADE_UP, COLS)).collect()}
    assert got == python_components(MADE_UP)


def _registry_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/personal_info.parquet")
            .select("National_Number", "Father_National_Number", "Mother_National_Number").collect()]


def test_depths_on_the_registry(spark, sf001):
    rows = _registry_rows(spark, sf001)
    df = spark.createDataFrame(rows, COLS)
    got = {r.National_Number: (r.depth, r.parents) for r in lineage.family_generations(df).collect()}
    assert got == python_depths(rows)


def test_components_on_the_registry(spark, odd):
    rows = _registry_rows(spark, odd)
    df = spark.createDataFrame(rows, COLS)
    got = {r.National_Number: (r.component, r.component_size, r.registered) for r in lineage.household_components(df).collect()}
    assert got == python_components(rows)


def test_components_on_long_and_scrambled_chains(spark):
    import random

    rnd = random.Random(5)
    rows = []
    # made-up families: one line of 80 generations numbered upwards, one numbered downwards
    for i in range(1, 80):
        rows.append((str(1000 + i), str(1000 + i + 1), None))
        rows.append((str(5000 - i), None, str(5000 - i - 1)))
    # and a scrambled line whose numbers follow no order, linked to the first by a marriage child
    line = rnd.sample(range(7000, 7100), 100)
    for child, parent in zip(line, line[1:]):
        rows.append((str(child), str(parent), None))
    rows.append(("9999", str(line[-1]), "1040"))
    got = {r.National_Number: (r.component, r.component_size, r.registered)
           for r in lineage.household_components(spark.createDataFrame(rows, COLS)).collect()}
    assert got == python_components(rows)
