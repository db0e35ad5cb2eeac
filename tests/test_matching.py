"""Candidate citizens for salary records without one."""

from __future__ import annotations

from civicflow.operators.matching import fuzzy_citizen_match
from civicflow.tables import PERSONAL_INFO


def test_candidates_are_not_broadcast_through_the_driver(spark, capsys):
    # made-up numbers: the salary record's number has one digit wrong, its insurance number leads to the same citizen
    registry = spark.createDataFrame([("2000000001",), ("2000000555",)], "National_Number string")
    registry = registry.selectExpr("National_Number", *[
        f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in PERSONAL_INFO.schema.fields if f.name != "National_Number"])
    salaries = spark.createDataFrame([("2000000009", 7)], "National_Number string, Social_Security_Number int")
    insured = spark.createDataFrame([(7, "2000000001")], "Social_Security_Number int, National_Number string")
    found = fuzzy_citizen_match(registry, salaries, insured)
    assert [(r.candidate_national_number, r.evidence, r.score) for r in found.collect()] == [
        (2000000001, "bridge+near_number", 3)]
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
