"""Reading staging tables and planning their parallel read.

The staging tables arrive here as Parquet folders (the landing copy of the staging
database). ``column_bounds`` computes the minimum and maximum of a table's split column
with one global aggregate (partial per task, final over one row per task), and
``empty_source_guard`` refuses a table whose split column has no non-NULL value, which
also refuses an empty table. ``range_scan`` deals the rows of one scan into equal-width ranges
of its split column; NULLs belong to the first range, so every row lies in exactly one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import read_table
from civicflow.tables import STAGING_TABLES, TableSpec


class EmptySourceError(ValueError):
    """A staging table has no non-NULL value in its split column."""


def read_staging(spark: SparkSession, folder: str, spec: TableSpec | str) -> DataFrame:
    """Read one staging table with its columns in staging order."""
    spec = STAGING_TABLES[spec] if isinstance(spec, str) else spec
    return read_table(spark, folder, spec.name).select(*spec.column_names)


def column_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row (low_bound, up_bound): the column's minimum and maximum, NULLs skipped."""
    return df.agg(F.min(column).alias("low_bound"), F.max(column).alias("up_bound"))


def bound_text(c: str, data_type) -> Column:
    """A split bound as text: integers without decimals or leading zeros, dates yyyy-MM-dd."""
    name = data_type.typeName()
    if name == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if name.startswith("decimal") or name in ("integer", "long", "short", "byte"):
        return F.col(c).cast("decimal(38,0)").cast("string")
    return F.col(c).cast("string")


def empty_source_guard(df: DataFrame, table: str, column: str) -> tuple[object, object]:
    """Return the split column's (low, high) bounds, raising when either is NULL."""
    row = column_bounds(df, column).first()
    low, high = row["low_bound"], row["up_bound"]
    if low is None or high is None:
        raise EmptySourceError(
            f"table {table} has no non-NULL value in split column {column}; refusing to read it"
        )
    return low, high


def range_scan(
    spark: SparkSession, folder: str, spec: TableSpec | str, num_partitions: int = 15
) -> DataFrame:
    """Read a staging table dealt into ``num_partitions`` ranges of its split column.

    The files are read once. Rows of one range come together, in more than one partition where
    adaptive execution finds a range too large for one. They are exactly the rows of a plain scan.
    """
    spec = STAGING_TABLES[spec] if isinstance(spec, str) else spec
    base = read_staging(spark, folder, spec)
    low, high = empty_source_guard(base, spec.name, spec.split_column)
    ranged = base.withColumn("_range", range_number(spec.split_column, low, high, num_partitions))
    return ranged.hint("rebalance", "_range").drop("_range")


def range_number(column: str, low, high, count: int = 15) -> Column:
    """The range 1 to ``count``, all equally wide, that a value between ``low`` and ``high`` lies in,
    computed in whole numbers; a date counts as its day. NULL lies in the first range."""
    if isinstance(low, dt.date):
        value, low, high = f"unix_date(`{column}`)", low.toordinal(), high.toordinal()
        above = f"({value} - {low - dt.date(1970, 1, 1).toordinal()})"
    else:
        above, low, high = f"(cast(`{column}` as bigint) - {int(low)})", int(low), int(high)
    if low == high:
        return F.lit(1)
    number = F.expr(f"cast(least({count}, 1 + cast({count} as bigint) * {above} div {high - low}) as int)")
    return F.when(F.col(column).isNull(), 1).otherwise(number)


def range_skew(df: DataFrame, table: str, column: str, count: int = 15) -> DataFrame:
    """How many rows, and which share of them, each of the ``count`` ranges of the split column holds;
    empty ranges included. Fails for a table without any value in it."""
    low, high = empty_source_guard(df, table, column)
    held = df.groupBy(range_number(column, low, high, count).alias("range_no")).agg(F.count(F.lit(1)).alias("n"))
    ranges = df.sparkSession.range(1, count + 1).select(F.col("id").cast("int").alias("range_no"))
    rows = ranges.join(held, "range_no", "left").withColumn("row_count", F.coalesce("n", F.lit(0)))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(table)))
    return rows.select(F.lit(table).alias("table_name"), "range_no", "row_count", (F.col("row_count") / total).alias("share"))
