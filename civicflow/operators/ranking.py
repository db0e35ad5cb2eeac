"""Positions of rows in an exact order, without a task that sees all rows of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.components import stored


def with_positions(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (0, 1, ... within each group, ascending by ``order``, NULL first) and
    ``size`` (the group's rows).

    Rows are dealt by ranges of group and order. A range then needs only the number of rows before it,
    which takes one row per range and group. Rows that tie in the whole order get any positions, but
    always the same ones, as the ranges are stored; they all lie in one range."""
    ranged, _ = stored(stored(rows)[0].repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_held"))
    group = Window.partitionBy(*groups)
    before = F.sum("_held").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", *groups, F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_held").over(group).alias("size"))
    own = F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order))
    found = ranged.withColumn("_own", own).alias("r").join(
        offsets.alias("o"), [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ["_range", *groups]])
    return found.select(*[f"r.{c}" for c in rows.columns], (F.col("_before") + F.col("_own") - 1).alias("position"), "size")
