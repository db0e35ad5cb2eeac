"""Benefit reports on small made-up tables: families, payments after death, and crossed identities."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from civicflow.operators import benefits
from civicflow.tables import INSURED_INFO, INSURED_TRANSACTION, PERSONAL_INFO, SALARIES
from staged import staged

AS_OF = dt.date(2026, 1, 1)
EARLIER, LATER = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def citizens(spark, *rows):
    names = ("National_Number", "Father_National_Number", "Mother_National_Number", "Birth_Date", "IS_Alive", "Load_Date")
    return staged(spark, PERSONAL_INFO, [dict(zip(names, row)) for row in rows])


def test_children_never_multiply_what_parents_earn(spark):
    adult, minor = dt.date(2008, 1, 1), dt.date(2008, 1, 2)
    registry = citizens(
        spark, ("1", "10", "20", adult, "1", LATER), ("2", "010", "20", minor, "1", LATER), ("3", "10", "20", minor, "0", LATER),
        ("4", "10", "21", None, "1", LATER), ("5", "30", "30", minor, "1", LATER), ("6", "40", None, minor, "1", LATER),
        # moved to another couple by a newer row
        ("7", "10", "20", minor, "1", EARLIER), ("7", "50", "51", minor, "1", LATER))
    pay = staged(spark, SALARIES, [{"National_Number": n, "Salary": s} for n, s in [
        ("10", 100), ("10", 100), ("20", "0.5"), ("21", None), ("30", 7), ("50", None)]])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in benefits.family_income(registry, pay, AS_OF).collect()}
    assert got == {(10, 20): (3, 1, 2, Decimal("200.5")), (10, 21): (1, 0, 2, Decimal(200)),
                   (30, 30): (1, 1, 1, Decimal(7)), (50, 51): (1, 1, 1, None)}
    assert benefits.family_income(registry.limit(0), pay, AS_OF).count() == 0


def test_only_the_dead_with_a_payment_are_reported(spark):
    registry = citizens(
        spark, ("1", None, None, None, "0", LATER), ("1", None, None, None, "0", LATER), ("2", None, None, None, "0", LATER),
        ("3", None, None, None, "1", LATER), ("3", None, None, None, "0", EARLIER), ("4", None, None, None, "0", LATER),
        ("5", None, None, None, None, LATER))
    pay = staged(spark, SALARIES, [{"National_Number": n, "Pension_Active": a, "RATDISB": r} for n, a, r in [
        ("1", " y", 5), ("01", "Y", None), ("1", "N", 9), ("3", "Y", 9), ("4", None, 9), ("5", "Y", 9)]])
    info = staged(spark, INSURED_INFO, [{"Social_Security_Number": s, "National_Number": n} for s, n in [
        (70, "2"), (70, "02"), (71, "2"), (70, "3"), (72, "4"), (None, "4"), (70, None)]])
    day = dt.timedelta(days=1)
    periods = staged(spark, INSURED_TRANSACTION, [{"Social_Security_Number": s, "Start_Date": a, "End_Date": b} for s, a, b in [
        (70, AS_OF, AS_OF), (70, AS_OF - day, None), (71, AS_OF - day, None), (71, AS_OF - day, None),
        (72, AS_OF - 2 * day, AS_OF - day), (72, AS_OF + day, None)]])
    got = {tuple(r) for r in benefits.payments_to_deceased(registry, pay, info, periods, AS_OF).collect()}
    assert got == {(1, 2, Decimal(5), 0), (2, 0, None, 4)}


def test_crossed_identities_count_each_link_once(spark):
    def links(spec, *rows):
        return staged(spark, spec, [{"Social_Security_Number": s, "National_Number": n} for s, n in rows])

    info = links(INSURED_INFO, (70, "1"), (70, "01"), (70, "2"), (71, "3"), (None, "3"), (72, None))
    pay = links(SALARIES, (70, "2"), (70, "4"), (73, "3"), (74, "5"), (75, "5"))
    got = {tuple(r) for r in benefits.identity_link_conflicts(info, pay).collect()}
    assert got == {("insurance", 70, 3, 2), ("national", 3, 2, 1), ("national", 5, 2, 0)}
