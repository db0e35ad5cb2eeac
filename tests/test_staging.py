"""Split-column bounds, the empty-source guard and the range scan."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.plans import jobs
from civicflow.sources import staging
from civicflow.sources.staging import EmptySourceError


def test_guard_names_table_and_column_of_an_all_null_split_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "Birth_Date date")
    with pytest.raises(EmptySourceError) as err:
        staging.empty_source_guard(df, "personal_info", "Birth_Date")
    assert "personal_info" in str(err.value) and "Birth_Date" in str(err.value)


def test_guard_refuses_an_empty_table(spark):
    df = spark.createDataFrame([], "Social_Security_Number decimal(10,0)")
    with pytest.raises(EmptySourceError):
        staging.empty_source_guard(df, "salaries", "Social_Security_Number")


def test_bounds_skip_nulls(spark):
    df = spark.createDataFrame([(None,), (dt.date(2020, 1, 2),), (dt.date(1950, 5, 6),)], "d date")
    row = staging.column_bounds(df, "d").first()
    assert (row.low_bound, row.up_bound) == (dt.date(1950, 5, 6), dt.date(2020, 1, 2))


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.one_of(st.none(), st.integers(-50, 9_999_999_999)), min_size=1, max_size=60),
    st.integers(1, 20), st.booleans(),
)
def test_range_numbers_are_exact(spark, values, count, as_dates):
    if as_dates:
        values = [v if v is None else v % 5000 for v in values]
    present = [v for v in values if v is not None]
    if not present:
        return
    low, high = min(present), max(present)
    day = lambda v: dt.date(1960, 1, 1) + dt.timedelta(days=v) if as_dates else v
    df = spark.createDataFrame([(v, v if v is None else day(v)) for v in values], f"v bigint, x {'date' if as_dates else 'bigint'}")
    for r in df.withColumn("n", staging.range_number("x", day(low), day(high), count)).collect():
        expected = 1 if r.v is None or low == high else min(count, 1 + count * (r.v - low) // (high - low))
        assert r.n == expected


def test_range_skew_counts_every_row_and_names_an_empty_table(spark):
    df = spark.createDataFrame([(v,) for v in [None, 1, 1, 2, 16, 16, 9]], "x bigint")
    got = {r.range_no: r.row_count for r in staging.range_skew(df, "t", "x").collect()}
    assert got == {n: {1: 3, 2: 1, 9: 1, 15: 2}.get(n, 0) for n in range(1, 16)}
    with pytest.raises(EmptySourceError):
        staging.range_skew(df.where("x is null"), "t", "x")


def test_range_scan_equals_plain_scan(spark, odd):
    plain = jobs._t(spark, odd, "personal_info")
    split = jobs.parallel_range_scan(spark, odd)
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_column_bounds_as_text(spark, sf001):
    got = {r.table_name: r for r in jobs.column_bounds(spark, sf001).collect()}
    assert got["personal_info"].split_column == "Birth_Date"
    assert len(got["personal_info"].low_bound) == 10
    assert got["salaries"].low_bound.isdigit() and not got["salaries"].low_bound.startswith("0")
