"""Null rates, row counts and the gate that keeps failing data out of Gold."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from civicflow.operators import quality
from civicflow.plans import jobs
from civicflow.tables import STAGING_TABLES

RUN = dt.datetime(2026, 3, 1, 2, 0, 0)


def test_null_rates_match_python(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.check_null_rates(spark, odd).collect()}
    assert len(got) == sum(len(s.columns) for s in STAGING_TABLES.values())
    for name in STAGING_TABLES:
        pdf = spark.read.parquet(f"{odd}/{name}.parquet").toPandas()
        for c in pdf.columns:
            r = got[(name, c)]
            assert r.null_count == int(pdf[c].isna().sum()) and r.row_count == len(pdf)
            assert r.null_rate == pytest.approx(r.null_count / len(pdf))


def test_failing_gate_publishes_nothing(spark, sf001, scratch):
    with pytest.raises(quality.QualityGateError):
        quality.quality_gate(spark, sf001, scratch, RUN, max_null_rate=0.0)
    assert os.path.isdir(os.path.join(scratch, "quality"))
    for entity in ("cspd", "ssc", "dimensions"):
        base = os.path.join(scratch, entity)
        gold = [d for d, _, files in os.walk(base) if "_SUCCESS" in files and not os.path.basename(d).startswith(tuple(STAGING_TABLES))]
        assert gold == []


def test_passing_gate_publishes_gold(spark, sf001, scratch):
    report = quality.quality_gate(spark, sf001, scratch, RUN)
    assert report.where("NOT passed").count() == 0
    assert {r.check_name for r in report.select("check_name").distinct().collect()} == {"row_count", "null_rate", "references"}
    assert os.path.isdir(os.path.join(scratch, "dimensions", "dim_country", "2026", "3", "1"))


def test_daily_load_counts(spark, sf001):
    got = {(r.layer, r.table_name): r.row_count for r in jobs.daily_load(spark, sf001, RUN).collect()}
    assert len(got) == 11
    for name in STAGING_TABLES:
        assert got[("bronze", name)] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    assert got[("gold", "personal_info")] == got[("bronze", "personal_info")]
    assert got[("gold", "salaries")] == jobs.gold_salaries(spark, sf001, RUN).count()
    assert got[("gold", "dim_country")] == jobs.gold_dim_country(spark, sf001, RUN).count()


def test_daily_load_refuses_an_empty_table(spark, sf001, scratch):
    import shutil

    folder = os.path.join(scratch, "staging")
    os.makedirs(folder)
    for name in STAGING_TABLES:
        if name != "insured_info":
            os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    empty = spark.read.parquet(f"{sf001}/insured_info.parquet").limit(0)
    empty.write.parquet(f"{folder}/insured_info.parquet")
    with pytest.raises(ValueError) as err:
        jobs.daily_load(spark, folder, RUN)
    assert "insured_info" in str(err.value)
    assert shutil is not None


def test_gate_judges_the_rows_that_get_published(spark, sf001, scratch, monkeypatch):
    folder = os.path.join(scratch, "staging")
    for name in STAGING_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows, report = spark.read.parquet(f"{sf001}/salaries.parquet").count(), quality.gate_report

    def with_late_rows(tables, *limits):
        late = spark.read.parquet(f"{sf001}/salaries.parquet").limit(9)
        late.write.mode("append").parquet(f"{folder}/salaries.parquet")
        return report(tables, *limits)

    monkeypatch.setattr(quality, "gate_report", with_late_rows)
    checks = quality.quality_gate(spark, folder, os.path.join(scratch, "warehouse"), RUN, min_rows=rows // 10)
    observed = checks.where("check_name = 'row_count' AND table_name = 'salaries'").first().observed
    assert observed == rows == spark.read.parquet(f"{folder}/salaries.parquet").count() - 9


def test_gate_counts_nulls_as_staging_has_them(spark, odd):
    raw = {(r.table_name, r.column_name): r.null_rate for r in jobs.check_null_rates(spark, odd).collect()}
    report = jobs.quality_gate(spark, odd).where("check_name = 'null_rate'").collect()
    assert {(r.table_name, r.column_name): r.observed for r in report} == pytest.approx(raw)


def test_reference_check_with_null_repeated_and_no_keys(spark):
    def people(*numbers):
        return spark.createDataFrame([(n,) for n in numbers], "National_Number string")

    registry = people("1", "01", "2", None)
    for table, expected in ((people("1", "1", "0002", None, None, "7", "07", "8"), (8, 2, 3, 2)), (people(None), (1, 1, 0, 0)), (people(), (0, 0, 0, 0))):
        assert [tuple(r) for r in quality.reference_check(registry, table, "t").collect()] == [("t", *expected)]


def test_gate_report_reads_each_table_once_for_its_counts(spark, sf001):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in STAGING_TABLES}
    report = quality.gate_report(tables)
    rows = {r.table_name: r.observed for r in report.collect() if r.check_name == "row_count"}
    assert rows == {name: df.count() for name, df in tables.items()}
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # each table for row count and NULL shares; registry, salaries and insured_info for their keys
    assert plan.count("FileScan parquet") == len(tables) + 3
