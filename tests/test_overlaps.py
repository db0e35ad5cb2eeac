"""Period reports (overlaps, coverage spells) against brute-force versions on small, odd tables."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import types as T

from civicflow.operators.analytics import coverage_spells, overlapping_transactions

SCHEMA = T.StructType([
    T.StructField("Social_Security_Number", T.DecimalType(10, 0), False),
    T.StructField("Start_Date", T.DateType(), False),
    T.StructField("End_Date", T.DateType(), True),
    T.StructField("Salary_Amount", T.DecimalType(9, 1), True),
    T.StructField("message_num", T.IntegerType(), True),
])
FAR = dt.date(9999, 12, 31)


def brute_force(rows):
    distinct = {(r[0], r[4], r[1], r[2]) for r in rows if r[4] is not None}
    best = {}
    for a in distinct:
        for b in distinct:
            if a[0] != b[0] or a[1] >= b[1]:
                continue
            lo = max(a[2], b[2])
            hi = min(a[3] or FAR, b[3] or FAR)
            if lo > hi:
                continue
            days = None if a[3] is None and b[3] is None else (hi - lo).days + 1
            key = (a[0], a[1], b[1])
            if key not in best:
                best[key] = days
            elif days is not None and (best[key] is None or days > best[key]):
                best[key] = days
    return {k: v for k, v in best.items()}


def periods(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.date(2020, 1, 1)
    out = []
    for _ in range(n):
        # one person holds most rows, as a hot key would
        person = decimal.Decimal(1 if rnd.random() < 0.6 else rnd.randint(2, 6))
        start = base + dt.timedelta(days=rnd.randint(0, 120))
        kind = rnd.random()
        if kind < 0.15:
            end = None
        elif kind < 0.2:
            end = start - dt.timedelta(days=3)  # ends before it starts
        else:
            end = start + dt.timedelta(days=rnd.randint(0, 40))
        msg = None if rnd.random() < 0.05 else rnd.randint(1, n // 2)
        out.append((person, start, end, decimal.Decimal("10.0"), msg))
    out += out[:5]  # repeated rows
    return out


def test_overlaps_match_brute_force(spark):
    for seed in range(3):
        rows = periods(seed, 160)
        got = {
            (r[0], r[1], r[2]): r[3]
            for r in overlapping_transactions(spark.createDataFrame(rows, SCHEMA)).collect()
        }
        assert got == brute_force(rows)


def test_touching_equal_and_open_periods(spark):
    d = dt.date
    one = decimal.Decimal(7)
    rows = [
        (one, d(2021, 1, 1), d(2021, 1, 31), None, 1),
        (one, d(2021, 1, 31), d(2021, 2, 28), None, 2),  # shares its first day with 1
        (one, d(2021, 3, 1), None, None, 3),
        (one, d(2021, 3, 1), None, None, 4),  # same start, both open
        (one, d(2021, 3, 1), None, None, 4),
        (one, d(2021, 2, 1), d(2021, 2, 28), None, 2),  # same message number as another row
    ]
    got = {
        (r[1], r[2]): r[3] for r in overlapping_transactions(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == {(1, 2): 1, (3, 4): None}


def brute_spells(rows):
    by_person = {}
    for r in rows:
        end = r[2] or FAR
        if end >= r[1]:
            by_person.setdefault(r[0], []).append((r[1], end))
    out = set()
    for person, items in by_person.items():
        items.sort()
        start, end, n = items[0][0], items[0][1], 1
        for s, e in items[1:]:
            if (s - end).days > 1:
                out.add((person, start, end, n))
                start, end, n = s, e, 1
            else:
                end, n = max(end, e), n + 1
        out.add((person, start, end, n))
    return {(p, s, e, n, None if e == FAR else (e - s).days + 1) for p, s, e, n in out}


def test_spells_match_brute_force(spark):
    for seed in range(3):
        rows = periods(seed + 10, 200)
        got = {tuple(r) for r in coverage_spells(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == brute_spells(rows)
