"""Tables that keep the newest entry of a key: deletions and the live yearly salaries."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from civicflow.plans import deletions

DAYS = [dt.datetime(2026, 1, day) for day in range(1, 6)]


def expected(events) -> set:
    newest = {}
    for person, year, amount, stamp, deleted in events:
        entry = (stamp, deleted, amount is not None, amount or 0)
        newest[person, year] = max(newest.get((person, year), entry), entry)
    return {(*key, e[3] if e[2] else None, e[0]) for key, e in newest.items() if not e[1]}


@pytest.mark.parametrize("seed", range(3))
def test_any_split_of_the_events_gives_the_same_gold(spark, scratch, seed):
    draw = random.Random(seed)
    events = [(draw.randint(1, 12), Decimal(2025), draw.choice([None, Decimal("1.5"), Decimal(3)]), draw.choice(DAYS), draw.random() < 0.3)
              for _ in range(60)]
    draw.shuffle(events)
    cut, other = sorted(draw.sample(range(len(events)), 2))
    for i, load in enumerate([events[:cut], events[cut:other], events[other:] + events[:5]]):
        gold = deletions.load_events(spark, spark.createDataFrame(load, deletions.EVENTS), scratch, dt.datetime(2026, 2, 1 + i))
        if i == 0:
            first = gold
    assert {tuple(r) for r in gold.collect()} == expected(events)
    assert {tuple(r) for r in first.collect()} == expected(events[:cut])  # earlier versions stay as they were


def body(year, amount, time, **other):
    return {"Social_Security_Number": 5, "Salary_Year": year, "Salary_Amount": amount, "event_time": time, **other}


# made-up messages: valid ones first, then one for each way to be invalid
VALID = [body(2024, 7.5, "2026-01-02T10:00:00"), body(2024, 9, "2026-01-01T10:00:00"), body(2025, None, None),
         {"Social_Security_Number": 5, "Salary_Year": 2023}]
INVALID = {"not_object": [None, "", "[1]", '{"a": 1} x', '{"Social'], "not_null": [{"Salary_Year": 2024}],
           "type": [body(2024, 7.55, None), body("2024", 1, None), body(20240, 1, None), body(2024, 1, "yesterday"),
                    body(2024, 1, "2026-01-02T10:00:00Z"), body(2024.5, 1, None)]}
