"""The incremental warehouse load: what each run merges, what it holds back, and what a failure leaves."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.plans.incremental_load import IncrementalWarehouse
from civicflow.tables import STAGING_TABLES
from staged import staged

JAN, FEB, MAR = (dt.datetime(2026, month, 1) for month in (1, 2, 3))
LATER = dt.datetime(2026, 4, 1)


def staging(spark, **rows):
    return {name: staged(spark, spec, rows.get(name, [])) for name, spec in STAGING_TABLES.items()}


def citizen(number, stamp, status="1", country=("7", "Land")):
    return {"National_Number": number, "Social_Status_Code": status, "Load_Date": stamp,
            "Birth_Country_Code": country[0], "Birth_Country": country[1]}


def person(number, stamp):
    return {"National_Number": number, "Social_Security_Number": 5, "Load_Date": stamp}


def salary(stamp, amount):
    return {"Social_Security_Number": 5, "Salary_Year": 2025, "Salary_Amount": amount, "Load_Date": stamp}


@pytest.fixture()
def tables(spark):
    return staging(
        spark,
        personal_info=[citizen("01", JAN), citizen("1", FEB, "2", ("7", "LAND")), citizen("2", FEB), citizen("3", None)],
        insured_info=[person("1", JAN), person("0002", JAN), person("2", JAN), person("9", JAN), person(None, JAN), person("3", FEB)],
        insured_yearly_salary=[salary(JAN, 10), salary(FEB, None), salary(JAN, 10), salary(None, 99)],
        insured_transaction=[{"Social_Security_Number": 5, "Start_Date": dt.date(2020, 1, 1), "Load_Date": s} for s in (JAN, JAN, FEB)],
    )


def report(rows) -> dict:
    return {r.table_name: (r.read_rows, r.gold_rows, r.replaced_rows) for r in rows.collect()}


def test_each_run_merges_what_was_stamped_since_the_last(spark, scratch, tables):
    first = report(IncrementalWarehouse(spark, scratch).load(tables, FEB))
    assert first == {"personal_info": (1, 1, 0), "insured_info": (5, 1, 0), "salaries": (0, 0, 0),
                     "insured_yearly_salary": (2, 1, 0), "insured_transaction": (2, 2, 0), "dim_country": (0, 1, 0)}
    # citizen 2 arrives, and with them the two rows that were held back; 9 stays unknown
    second = report(IncrementalWarehouse(spark, scratch).load(tables, MAR))
    assert second == {"personal_info": (2, 2, 1), "insured_info": (1, 3, 0), "salaries": (0, 0, 0),
                      "insured_yearly_salary": (1, 1, 1), "insured_transaction": (1, 3, 0), "dim_country": (0, 2, 0)}
    gold = IncrementalWarehouse(spark, scratch)
    assert gold.mark == MAR
    assert {(r.National_Number, r.Social_Status_Code) for r in gold.read("personal_info").collect()} == {(1, 2), (2, 1)}
    assert sorted(r.National_Number for r in gold.read("insured_info").collect()) == [1, 2, 2]
    assert gold.read("insured_yearly_salary").first().Salary_Amount is None
    earlier = IncrementalWarehouse(spark, scratch, gold.runs()[0])
    assert earlier.read("personal_info").first().Social_Status_Code == 1
    assert report(gold.load(tables, LATER))["insured_info"] == (0, 3, 0)  # an empty run changes nothing
    with pytest.raises(ValueError):
        gold.load(tables, MAR)


def test_a_failed_run_leaves_gold_and_the_mark(spark, scratch, tables, monkeypatch):
    IncrementalWarehouse(spark, scratch).load(tables, FEB)

    def fail(*_):
        raise OSError("storage unavailable")

    with monkeypatch.context() as broken:
        broken.setattr(IncrementalWarehouse, "_countries", fail)  # the other five tables get written
        with pytest.raises(OSError):
            IncrementalWarehouse(spark, scratch).load(tables, MAR)
    gold = IncrementalWarehouse(spark, scratch)
    assert gold.mark == FEB and gold.read("personal_info").count() == 1 and gold.read("insured_transaction").count() == 2
    assert report(gold.load(tables, MAR))["personal_info"] == (2, 2, 1)
