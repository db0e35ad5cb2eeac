"""Audits on small made-up tables: staging rules, backup reconciliation and changes between runs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from civicflow.operators import capture, constraints, history, layers
from civicflow.plans import warehouse
from civicflow.sources.landing import SNAPSHOT_HEADER
from civicflow.tables import INSURED_INFO, INSURED_TRANSACTION, PERSONAL_INFO
from staged import staged


def test_every_violation_is_counted_and_quarantined(spark, scratch):
    rows = [(1, "12"), (None, "12345678901"), (2, None), (3, " x "), (None, "12345678901x")]
    df = staged(spark, INSURED_INFO, [{"Social_Security_Number": s, "National_Number": n} for s, n in rows])
    got = {(r.column_name, r.rule): (r.checked, r.violations, r.longest) for r in constraints.audit(df, INSURED_INFO, f"{scratch}/bad").collect()}
    assert got == {("Social_Security_Number", "not_null"): (5, 2, None), ("National_Number", "length"): (4, 2, 12),
                   ("National_Number", "cast"): (4, 2, None)}
    bad = sorted((str(r.National_Number), r.column_name, r.rule) for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert bad == sorted([("12345678901", "Social_Security_Number", "not_null"), ("12345678901", "National_Number", "length"),
                          (" x ", "National_Number", "cast"), ("12345678901x", "Social_Security_Number", "not_null"),
                          ("12345678901x", "National_Number", "length"), ("12345678901x", "National_Number", "cast")])
    empty = constraints.audit(df.limit(0), INSURED_INFO, f"{scratch}/none").collect()
    assert [(r.checked, r.violations, r.longest) for r in empty] == [(0, 0, None)] * 3


def test_reconciliation_with_the_newest_backup(spark):
    taken = "insured_transaction_20260201_120000"
    before, after = dt.datetime(2026, 2, 1, 11), dt.datetime(2026, 2, 1, 12)
    held = [(1, 9, before), (1, 9, before), (2, 8, before), (3, 7, before), (4, 6, after), (None, 5, before)]
    df = staged(spark, INSURED_TRANSACTION, [
        {"Social_Security_Number": ssn, "Start_Date": dt.date(2020, 1, 1), "Load_Date": stamp, "message_num": num} for num, ssn, stamp in held])
    lines = [SNAPSHOT_HEADER, r"9,2020-01-01,\N,\N,1", r"8,2020-01-01,\N,5.5,2" + "\r", r"4,2020-01-01,\N,\N,5", r"4,2020-01-01,\N,\N,5",
             r"4,2020-01-01,\N,\N,\N", "cut off,"]
    backup = [(taken, i, line) for i, line in enumerate(lines)] + [("insured_transaction_20260101_000000", 0, r"1,2020-01-01,\N,\N,77")]
    differences, lost = capture.reconcile_with_backup(df, spark.createDataFrame(backup, "snapshot_name string, line_no bigint, line string"))
    assert {tuple(r) for r in differences.collect()} == {(2, "differs", 1, 1), (3, "not_in_backup", 1, 0), (5, "lost", 0, 2)}
    assert [(r.Social_Security_Number, r.message_num) for r in lost.collect()] == [(4, 5), (4, 5)]


def test_changes_between_two_runs(spark):
    def run(*rows):
        names = ("National_Number", "Social_Status_Code", "Mother_Name", "Load_Date")
        return warehouse.type_bronze(PERSONAL_INFO, staged(spark, PERSONAL_INFO, [dict(zip(names, row)) for row in rows]))

    one, two = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    earlier = run(("1", "1", "A", one), ("2", "1", None, one), ("3", "1", "A", None), ("9", "1", "A", one))
    later = run(("1", "1", "A", one), ("01", "1", "A", two), ("2", "1", None, one), ("2", "1", "B", two), ("2", "1", "B", two),
                ("3", "1", "A", None), ("4", "1", "A", None))
    got = {r.National_Number: (r.change, r.delivered_rows) for r in history.registry_changes(earlier, later).collect()}
    assert got == {1: ("unchanged", 1), 2: ("changed", 2), 3: ("unchanged", 0), 4: ("inserted", 1)}


def test_changes_with_nulls_repeats_and_wider_types(spark):
    def run(*rows):
        names = ("National_Number", "First_Name", "Second_Name", "Load_Date")
        return warehouse.type_bronze(PERSONAL_INFO, staged(spark, PERSONAL_INFO, [dict(zip(names, row)) for row in rows]))

    one, two = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    earlier = run(("1", "A", None, one), ("2", "A", "B", one), ("2", "A", "B", one), (None, "A", None, None), ("3", "A", None, two))
    later = run(("1", None, "A", one), ("2", "A", "B", one), (None, "A", None, None), (None, "A", None, one), ("3", "B", None, one))
    expected = {1: ("changed", 1), 2: ("unchanged", 0), 3: ("changed", 1), None: ("unchanged", 1)}
    for then in (earlier, earlier.withColumn("Birth_Kada_Code", F.col("Birth_Kada_Code").cast("int")).withColumn("Gender", F.lit(1))):
        now = later if then is earlier else later.withColumn("Gender", F.lit(1).cast("bigint"))
        got = {r.National_Number: (r.change, r.delivered_rows) for r in history.registry_changes(then, now).collect()}
        assert got == expected


def test_changes_do_not_shuffle_rows_by_their_whole_content(spark, scratch):
    row = {"National_Number": "1", "First_Name": "A", "Load_Date": dt.datetime(2026, 1, 1)}
    for day in (1, 2, 3):
        layers.bronze_write(warehouse.type_bronze(PERSONAL_INFO, staged(spark, PERSONAL_INFO, [row])), scratch, "cspd",
                            "personal_info", dt.datetime(2026, 2, day))
    feed = history.registry_change_feed(spark, scratch)
    assert [(r.run_day.day, r.change, r.delivered_rows) for r in feed.collect()] == [(2, "unchanged", 0), (3, "unchanged", 0)]
    plan = feed._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert keys and not any("First_Name" in key for key in keys)
    assert "ReusedExchange" in plan  # the run in the middle, compared with both its neighbours
