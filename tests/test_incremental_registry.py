"""The current registry kept up to date run by run, and the mark that each run leaves.

The citizens are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.operators import layers
from civicflow.plans import incremental
from civicflow.tables import PERSONAL_INFO

DAY = dt.datetime(2026, 2, 1)


def staged(spark, *rows):
    """Raw registry rows from (number, status, load date)."""
    spec = {"National_Number": 0, "Social_Status_Code": 1, "Load_Date": 2}
    full = [tuple(row[spec[c]] if c in spec else None for c in PERSONAL_INFO.column_names) for row in rows]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in PERSONAL_INFO.columns)
    return spark.createDataFrame(full, schema)


def current(df):
    return {r.National_Number: r.Social_Status_Code for r in df.collect()}


def test_changes_are_merged_and_the_mark_follows(spark, scratch):
    first = staged(spark, ("0000000007", "1", DAY), ("8", "1", DAY), ("9", "4", None))
    assert incremental.registry_mark(spark, scratch) is None
    assert current(incremental.refresh_current_registry(spark, first, scratch, DAY)) == {7: "1", 8: "1"}
    assert incremental.registry_mark(spark, scratch) == DAY

    # one more row of the mark's own second, a newer status, a new citizen and an old row
    later = first.unionByName(staged(
        spark, ("8", "2", DAY), ("7", "3", DAY + dt.timedelta(hours=5)), ("10", "1", DAY + dt.timedelta(hours=2)),
        ("11", "1", DAY - dt.timedelta(days=3))))
    for hour in (6, 7):  # the second run has nothing new to merge
        done = incremental.refresh_current_registry(spark, later, scratch, DAY + dt.timedelta(hours=hour))
        assert current(done) == {7: "3", 8: "2", 10: "1"}
        assert incremental.registry_mark(spark, scratch) == DAY + dt.timedelta(hours=5)


def test_a_failed_publish_leaves_the_mark(spark, scratch):
    incremental.refresh_current_registry(spark, staged(spark, ("7", "1", DAY)), scratch, DAY)
    junk = staged(spark, ("not a number", "1", DAY + dt.timedelta(days=1)))
    with pytest.raises(Exception, match="strict cast"):
        incremental.refresh_current_registry(spark, junk, scratch, DAY + dt.timedelta(days=1))
    assert incremental.registry_mark(spark, scratch) == DAY
    assert current(layers.gold_read(spark, scratch, incremental.ENTITY, incremental.TABLE)) == {7: "1"}


def test_no_rows_give_an_empty_registry_and_no_mark(spark, scratch):
    empty = staged(spark, ("7", "1", None))
    assert incremental.refresh_current_registry(spark, empty, scratch, DAY).isEmpty()
    assert incremental.registry_mark(spark, scratch) is None
    full = empty.withColumn("Load_Date", F.lit("2026-02-02 00:00:00").cast("timestamp_ntz"))
    assert current(incremental.refresh_current_registry(spark, full, scratch, DAY + dt.timedelta(days=1))) == {7: "1"}
