"""Rows of any staging table checked against the table's own rules before they are stored.

A row may come as text (landed files) or typed (another database). Every column is converted to
its staging type without rounding or cutting; the first rule that a row breaks, column by column in
table order, is its reason:

* ``not_null``: a required column is NULL;
* ``length``: a text is longer than its column holds;
* ``value``: a number, date or stamp does not convert or does not fit its type.

``audit`` looks at staging tables as they are: it counts every violation, several in one row included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civicflow.functions.casts import integer_text
from civicflow.sources.landing import DECIMAL_TEXT, exact_decimal
from civicflow.tables import TableSpec


def _converted(text: Column, kind: str) -> Column:
    """The text in the staging type ``kind``; NULL if it does not convert exactly."""
    if kind == "string":
        return text
    if kind.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_TEXT), exact_decimal(text, kind))
    return text.try_cast(kind)


def fit_to_table(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, rejected rows) for the staging table ``spec``.

    Rows that fit have the table's columns, order and types; a column that ``rows`` lacks is NULL.
    Rejected rows keep their own columns as text, with ``rejected_column`` and ``reason``."""
    limits, broken = dict(spec.text_limits), []
    present = {name: F.col(f"`{name}`").cast("string") for name in rows.columns}
    text = {name: present.get(name, F.lit(None).cast("string")) for name in spec.column_names}

    def rule(fails: Column, name: str, reason: str) -> None:
        broken.append(F.when(fails, F.struct(F.lit(name).alias("column"), F.lit(reason).alias("reason"))))

    for name, kind in spec.columns:
        if name in spec.not_null:
            rule(text[name].isNull(), name, "not_null")
        if name in limits:
            rule(F.char_length(text[name]) > limits[name], name, "length")
        if kind != "string":
            rule(text[name].isNotNull() & _converted(text[name], kind).isNull(), name, "value")
    problem = F.coalesce(*broken)
    fits = rows.where(problem.isNull()).select(*[_converted(text[name], kind).alias(name) for name, kind in spec.columns])
    rejected = rows.where(problem.isNotNull()).select(
        *[value.alias(name) for name, value in present.items()],
        problem["column"].alias("rejected_column"), problem["reason"].alias("reason"),
    )
    return fits, rejected


AUDIT = "table_name string, column_name string, rule string, checked bigint, violations bigint, longest int"


def audit_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, what violates it) for every rule of a staging table; ``cast`` stands for the
    strict casts of the load, which would fail."""
    rules = [(name, "not_null", F.col(name).isNull()) for name in spec.not_null]
    rules += [(name, "length", F.char_length(name) > limit) for name, limit in spec.text_limits]
    for kind, names in (("bigint", spec.strict_long), ("int", spec.strict_int)):
        rules += [(name, "cast", F.col(name).isNotNull() & integer_text(name, kind).isNull()) for name in names]
    return rules


def audit(rows: DataFrame, spec: TableSpec, quarantine: str) -> DataFrame:
    """One row per rule of the table: how many rows or values it was held against, how many break it, and
    the greatest length for ``length``.

    Violating rows are written to the folder ``quarantine``, once for each rule that they break, with
    table_name, column_name and rule. One scan does both."""
    rules, seen = audit_rules(spec), Observation()
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, (name, rule, broken) in enumerate(rules):
        counts += [F.count(name).alias(f"values_{i}"), F.count_if(broken).alias(f"broken_{i}")]
        counts += [F.max(F.char_length(name)).alias(f"longest_{i}")] if rule == "length" else []
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"))) for name, rule, broken in rules]))
    broken_rows = rows.observe(seen, *counts).withColumn("_found", found).where(F.size("_found") > 0)
    broken_rows.select(F.lit(spec.name).alias("table_name"), F.inline("_found"), *rows.columns).write.mode(
        "errorifexists").parquet(quarantine)
    got = seen.get
    return rows.sparkSession.createDataFrame([
        (spec.name, name, rule, got["rows" if rule == "not_null" else f"values_{i}"], got[f"broken_{i}"], got.get(f"longest_{i}"))
        for i, (name, rule, _) in enumerate(rules)], AUDIT)
