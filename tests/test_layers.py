"""Bronze runs, Gold day versions and the layer switch, written to a fresh folder per test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from civicflow.operators import history, layers

RUN = dt.datetime(2026, 2, 3, 4, 5, 6)


def _rows(spark, n):
    return spark.createDataFrame([(i, f"r{i}") for i in range(n)], "id bigint, v string")


def test_bronze_path_has_unpadded_month_and_day():
    assert layers.bronze_path("/w", "ssc", "salaries", RUN) == "/w/ssc/salaries/2026/2/3/salaries_20260203_040506"


def test_bronze_write_refuses_an_existing_run(spark, scratch):
    path, rows = layers.bronze_write(_rows(spark, 3), scratch, "ssc", "t", RUN)
    assert rows == 3 and os.path.isdir(path)
    with pytest.raises(Exception):
        layers.bronze_write(_rows(spark, 2), scratch, "ssc", "t", RUN)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("destination", ["staging", "STAGING", "Dwh", "dwh"])
def test_layer_write_ignores_case_and_returns_stored_rows(spark, scratch, destination):
    out = layers.layer_write(spark, destination, _rows(spark, 4), scratch, "ssc", "t", RUN)
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 3]


def test_layer_write_refuses_unknown_destination_and_writes_nothing(spark, scratch):
    with pytest.raises(ValueError):
        layers.layer_write(spark, "bronze", _rows(spark, 1), scratch, "ssc", "t", RUN)
    assert os.listdir(scratch) == []


def test_same_day_publish_replaces_and_other_days_stay(spark, scratch):
    layers.gold_publish(_rows(spark, 1), scratch, "ssc", "t", dt.datetime(2026, 2, 10, 8))
    layers.gold_publish(_rows(spark, 2), scratch, "ssc", "t", dt.datetime(2026, 2, 10, 20))
    layers.gold_publish(_rows(spark, 5), scratch, "ssc", "t", dt.datetime(2026, 2, 11, 8))
    assert layers.gold_read(spark, scratch, "ssc", "t", dt.date(2026, 2, 10)).count() == 2
    assert layers.gold_read(spark, scratch, "ssc", "t").count() == 5
    versions = {r.day: r.rows for r in history.gold_versions(spark, scratch, "ssc", "t").collect()}
    assert versions == {dt.date(2026, 2, 10): 2, dt.date(2026, 2, 11): 5}


def test_snapshot_as_of_skips_incomplete_versions(spark, scratch):
    layers.gold_publish(_rows(spark, 1), scratch, "ssc", "t", dt.datetime(2026, 1, 1, 23))
    path, _ = layers.gold_publish(_rows(spark, 2), scratch, "ssc", "t", dt.datetime(2026, 1, 2, 23))
    os.remove(os.path.join(path, "_SUCCESS"))
    got = layers.snapshot_as_of(spark, scratch, "ssc", "t", dt.datetime(2026, 1, 3, 0))
    assert got.count() == 1
    with pytest.raises(FileNotFoundError):
        layers.snapshot_as_of(spark, scratch, "ssc", "t", dt.datetime(2025, 12, 31))


def test_bronze_replay_tags_run_ids(spark, scratch):
    for ts in (dt.datetime(2026, 1, 5, 3, 4, 5), dt.datetime(2026, 10, 2, 0, 0, 0)):
        layers.bronze_write(_rows(spark, 2), scratch, "ssc", "t", ts)
    got = sorted((r.run_id, r.id) for r in history.bronze_replay(spark, scratch, "ssc", "t").collect())
    assert got == [("20260105_030405", 0), ("20260105_030405", 1), ("20261002_000000", 0), ("20261002_000000", 1)]


def test_bronze_replay_widens_numbers_and_adds_columns(spark, scratch):
    first = spark.sql("SELECT 1 AS id, CAST(2 AS DECIMAL(5,1)) AS pay")
    second = spark.sql("SELECT 5000000000 AS id, CAST(3 AS DECIMAL(9,1)) AS pay, 'x' AS note")
    for rows, day in ((second, 2), (first, 1), (first, 3)):
        layers.bronze_write(rows, scratch, "ssc", "t", dt.datetime(2026, 1, day))
    got = history.bronze_replay(spark, scratch, "ssc", "t")
    assert got.dtypes == [("id", "bigint"), ("pay", "decimal(9,1)"), ("note", "string"), ("run_id", "string")]
    assert sorted((r.run_id[:8], r.id, int(r.pay), r.note) for r in got.collect()) == [
        ("20260101", 1, 2, None), ("20260102", 5_000_000_000, 3, "x"), ("20260103", 1, 2, None)]


def test_runs_with_unlike_types_are_refused(spark, scratch):
    for rows, day in ((spark.sql("SELECT 1 AS id"), 1), (spark.sql("SELECT 'a' AS id"), 2)):
        layers.bronze_write(rows, scratch, "ssc", "t", dt.datetime(2026, 1, day))
    with pytest.raises(TypeError, match="column id"):
        history.bronze_replay(spark, scratch, "ssc", "t")
