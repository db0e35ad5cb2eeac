"""Cursor polls, marks, the capture store, failover and batch landing."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators import capture
from civicflow.plans import jobs
from civicflow.sources import staging

CLOCK = dt.datetime(2026, 4, 1, 12, 0, 0, 987654)


def _source(spark, folder):
    return staging.read_staging(spark, folder, "insured_transaction")


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_successive_polls_are_disjoint_and_add_up_to_the_table(spark, odd):
    src = _source(spark, odd)
    nums = sorted(r[0] for r in src.where(F.col("message_num").isNotNull()).select("message_num").collect())
    marks = [None, nums[len(nums) // 3], nums[2 * len(nums) // 3]]
    high = nums[-1]
    polls = []
    for low, up in zip(marks, marks[1:] + [high]):
        polls.append(_bag(capture.incremental_capture(src, low, up).collect()))
    total = sum(polls, collections.Counter())
    assert sum(total.values()) == sum(sum(p.values()) for p in polls)
    assert total == _bag(src.where(F.col("message_num").isNotNull()).select(*capture.SOURCE_COLUMNS).collect())


def test_mark_never_decreases_and_empty_poll_keeps_it(spark):
    empty = spark.createDataFrame([], "message_num int")
    assert capture.high_water_mark(empty, "t", 7).first().mark == 7
    assert capture.high_water_mark(empty, "t", None).first().mark is None
    rows = spark.createDataFrame([(3,), (None,)], "message_num int")
    assert capture.high_water_mark(rows, "t", 7).first().mark == 7
    assert capture.high_water_mark(rows, "t", 1).first().mark == 3


def test_stamp_is_whole_seconds_without_zone(spark, sf001):
    out = capture.stamp_load_date(_source(spark, sf001), CLOCK)
    stamps = {r.Load_Date for r in out.select("Load_Date").distinct().collect()}
    assert stamps == {dt.datetime(2026, 4, 1, 12, 0, 0)}
    assert dict(out.dtypes)["Load_Date"] == "timestamp_ntz"
    assert out.columns == _source(spark, sf001).columns


def test_capture_store_advances_the_mark_only_with_rows(spark, scratch, sf001):
    src = _source(spark, sf001)
    store = capture.CaptureStore(spark, scratch)
    high = capture.poll_high(src)
    first = store.poll_live(src, high=high // 2, clock=CLOCK)
    assert first > 0 and store.mark() <= high // 2
    m = store.mark()
    assert store.poll_live(src.where(F.lit(False)), clock=CLOCK) == 0
    assert store.mark() == m
    store.poll_live(src, clock=CLOCK)
    stored = store.staging()
    assert stored.count() == src.where(F.col("message_num").isNotNull()).count()
    assert stored.groupBy("message_num", "Social_Security_Number", "Start_Date").count().count() > 0


def test_failover_names_its_source_and_keeps_the_mark(spark, sf001):
    live = jobs.source_failover(spark, sf001, last_seen=10, probe_ok=True)
    assert {r.source for r in live.select("source").distinct().collect()} == {"live"}
    assert live.where(F.col("message_num") <= 10).count() == 0
    snap = jobs.source_failover(spark, sf001, last_seen=10, probe_ok=False)
    assert {r.source for r in snap.select("source").distinct().collect()} <= {"snapshot"}
    assert snap.where(F.col("message_num") <= 10).count() == 0
    assert live.columns == snap.columns


def test_union_feeds_keeps_both_copies(spark, sf001):
    out = jobs.union_feeds(spark, sf001)
    live = _source(spark, sf001).count()
    snap = capture.snapshot_rows(spark.read.parquet(f"{sf001}/snapshot_lines.parquet")).count()
    assert out.count() == live + snap


def test_landing_round_trip_is_lossless(spark, sf001):
    src = _source(spark, sf001)
    landed = jobs.record_batch_landing(spark, sf001)
    assert _bag(landed.drop("batch_name").collect()) == _bag(
        src.where(F.col("message_num").isNotNull()).select(*capture.SOURCE_COLUMNS).collect()
    )
    for r in landed.select("batch_name", "message_num").collect():
        _, low, high = r.batch_name.rsplit("_", 2)
        assert int(low) < r.message_num <= int(high)


def test_cursor_pushes_into_the_parquet_scan(spark, sf001):
    plan = capture.incremental_capture(_source(spark, sf001), 5, 50)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "message_num" in plan.split("PushedFilters")[1].split("]")[0]
