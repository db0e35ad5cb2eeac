"""Employer payroll ranking on a small table with odd rows."""

from __future__ import annotations

import decimal

from civicflow.operators.analytics import top_workplaces_by_payroll

D = decimal.Decimal


def test_usual_name_ties_and_nulls(spark):
    cols = "National_Number string, Workplace_National_Number decimal(10,0), Workplace_Name string, Salary decimal(10,3)"
    rows = [
        ("0012", D(1), " Acme", D("10.000")),
        ("12", D(1), "acme", D("5.000")),  # same person as the row above once cast
        ("13", D(1), "Beta", None),
        ("14", D(1), "beta ", D("1.000")),
        ("15", D(1), None, D("1.000")),
        ("16", D(2), "gamma", D("100.000")),
        ("16", D(2), "gamma", D("100.000")),  # a repeated row counts twice
        ("17", None, "nobody", D("999.000")),
    ]
    got = [tuple(r) for r in top_workplaces_by_payroll(spark.createDataFrame(rows, cols)).collect()]
    assert sorted(got) == [
        (1, D(2), "gamma", D("200.000"), 2, 1),
        (2, D(1), "acme", D("17.000"), 5, 4),
    ]
