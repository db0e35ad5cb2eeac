"""Every staging table rejects NULL keys, over-long text and numbers that do not fit.

The rows are made up for the test."""

from __future__ import annotations

import pytest

from civicflow.operators.constraints import fit_to_table
from civicflow.tables import STAGING_TABLES

GOOD = {"string": "a", "int": "7", "date": "2026-01-31", "timestamp_ntz": "2026-01-31 10:00:00"}


def good_row(spec):
    return {name: GOOD.get(kind, "7") for name, kind in spec.columns}


@pytest.mark.parametrize("table", STAGING_TABLES)
def test_rules_of_each_table(spark, table):
    spec = STAGING_TABLES[table]
    rows, expected = [good_row(spec)], []
    for name in spec.not_null:
        rows.append(good_row(spec) | {name: None})
        expected.append((name, "not_null"))
    for name, limit in spec.text_limits:
        rows.append(good_row(spec) | {name: "é" * limit})
        rows.append(good_row(spec) | {name: "é" * (limit + 1)})
        expected.append((name, "length"))
    for name, kind in spec.columns:
        if kind != "string":
            rows.append(good_row(spec) | {name: "junk"})
            expected.append((name, "value"))
        if kind.startswith("decimal"):
            whole, scale = map(int, kind[8:-1].split(","))
            rows.append(good_row(spec) | {name: "9" * (whole - scale) + "." + "9" * scale})
            rows.append(good_row(spec) | {name: "1" + "0" * (whole - scale)})
            rows.append(good_row(spec) | {name: "1." + "0" * scale + "1"})
            expected += [(name, "value")] * 2
    landed = spark.createDataFrame(
        [tuple(row[name] for name in spec.column_names) for row in rows],
        ", ".join(f"`{name}` string" for name in spec.column_names))
    fits, rejected = fit_to_table(landed, spec)
    assert sorted((r.rejected_column, r.reason) for r in rejected.collect()) == sorted(expected)
    assert fits.count() == len(rows) - len(expected)
    assert [(f.name, f.dataType) for f in fits.schema] == [(f.name, f.dataType) for f in spec.schema]


def test_typed_rows_pass_unchanged(spark, sf001):
    for table in ("salaries", "insured_transaction"):
        stored = spark.read.parquet(f"{sf001}/{table}.parquet")
        fits, rejected = fit_to_table(stored, STAGING_TABLES[table])
        assert rejected.isEmpty() and fits.exceptAll(stored).isEmpty() and stored.exceptAll(fits).isEmpty()
