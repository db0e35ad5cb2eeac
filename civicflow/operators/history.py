"""Reading the layers back over time: Bronze replay, schema and layout evolution, Gold
versions and partitioned exports.

Bronze runs are immutable folders, so history is read, never rewritten: a replay lists
the run folders of a table (folder names only, on the driver) and reads them in one scan,
taking each row's run id from the file it came from. Newer runs may add columns or widen
types; Parquet schema merging reads old files under the newest schema without touching
them.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from civicflow.operators import layers
from civicflow.operators.registry import CURRENT_ORDER, KEY
from civicflow.tables import PERSONAL_INFO

RUN_ID_PATTERN = r"(\d{8}_\d{6})"


def bronze_runs(spark: SparkSession, root: str, entity: str, table: str) -> list[str]:
    """Paths of every complete Bronze run of a table, oldest first."""
    base = f"{root.rstrip('/')}/{entity}/{table}"
    runs = []
    for y in layers.list_folders(spark, base):
        for m in layers.list_folders(spark, f"{base}/{y}"):
            for d in layers.list_folders(spark, f"{base}/{y}/{m}"):
                folder = f"{base}/{y}/{m}/{d}"
                for name in layers.list_folders(spark, folder):
                    if re.fullmatch(rf"{re.escape(table)}_\d{{8}}_\d{{6}}", name) and layers.path_exists(
                        spark, f"{folder}/{name}/_SUCCESS"
                    ):
                        runs.append(f"{folder}/{name}")
    return sorted(runs, key=lambda p: p.rsplit("_", 2)[-2:])


def bronze_replay(
    spark: SparkSession, root: str, entity: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Every row of every earlier Bronze run of a table, tagged with its ``run_id``.

    All runs are read in one scan, under ``schema`` or the one that holds every run's columns:
    newer columns read as NULL in older runs and narrower types widen."""
    runs = bronze_runs(spark, root, entity, table)
    if not runs:
        raise FileNotFoundError(f"no Bronze run of {entity}.{table} under {root}")
    df = read_evolved(spark, runs, schema)
    run = F.regexp_extract(F.col("_metadata.file_path"), rf"/{re.escape(table)}_{RUN_ID_PATTERN}/", 1)
    return df.withColumn("run_id", run)


def read_evolved(spark: SparkSession, paths: list[str], schema: StructType | None = None) -> DataFrame:
    """Read runs written under different schemas as one table.

    Without ``schema`` the runs' own schemas are joined by ``widest``: added columns appear (NULL in
    older files) and int widens to bigint. With ``schema`` (the newest) files are read under it
    directly. No file is rewritten."""
    if schema is None:
        schema = reduce(widest, (spark.read.parquet(path).schema for path in paths))
    return spark.read.schema(schema).parquet(*paths)


def widest(older: StructType, newer: StructType) -> StructType:
    """The columns of both schemas, each in a type that holds the values of either.

    Whole numbers, floats and decimals of one scale widen; other types of one column must be equal."""
    types = {field.name: field.dataType for field in older}
    for field in newer:
        one, other = types.setdefault(field.name, field.dataType), field.dataType
        if one == other:
            continue
        for ladder in ((ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType())):
            if one in ladder and other in ladder:
                types[field.name] = max(one, other, key=ladder.index)
                break
        else:
            if not (isinstance(one, DecimalType) and isinstance(other, DecimalType) and one.scale == other.scale):
                raise TypeError(f"column {field.name} is {one.simpleString()} in one run and {other.simpleString()} in another")
            types[field.name] = max(one, other, key=lambda kind: kind.precision)
    return StructType([StructField(name, kind) for name, kind in types.items()])


def read_mixed_layouts(spark: SparkSession, flat: str, partitioned: str, partition_column: str,
                       schema: StructType) -> DataFrame:
    """Read an unpartitioned snapshot and one partitioned by ``partition_column`` as one table
    in ``schema``'s column order; the partition value keeps its type (NULL partitions
    included)."""
    a = spark.read.schema(schema).parquet(flat)
    part_schema = StructType([f for f in schema.fields if f.name != partition_column])
    b = spark.read.schema(part_schema.add(schema[partition_column])).parquet(partitioned)
    return a.select(*schema.fieldNames()).unionByName(b.select(*schema.fieldNames()))


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` (one folder per value, NULL in Spark's default
    partition folder) and return rows written per partition, read back from the folders.

    Rows are clustered by the column before the write so each task writes few folders; adaptive
    execution splits the rebalanced partition of a value that holds many rows over several tasks."""
    spark = df.sparkSession
    df.hint("rebalance", F.col(column)).write.mode("errorifexists").partitionBy(column).parquet(path)
    written = spark.read.parquet(path)
    return written.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def fingerprint(*columns: str) -> Column:
    """A 64-bit hash of some columns. It marks NULLs, which ``xxhash64`` skips, so a value that moves to
    the next column changes it."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each citizen of the later of two typed registry runs: inserted, changed or unchanged, and how many
    of their rows the earlier run lacks, repeats included.

    A citizen's state in a run is their newest row. A new stamp alone is no change. The newest rows are found
    run by run, so Spark shuffles a run once even if it is compared with both its neighbours; all else is
    compared by fingerprints, and only among the rows of one citizen."""
    types = earlier.unionByName(later).dtypes
    content = [f"_newest.{c}" for c in CURRENT_ORDER if c != "Load_Date"]
    states, rows = [], []
    for run, state, sign in ((earlier, "_was", -1), (later, "_is", 1)):
        # a fingerprint depends on the type, which may have widened between the runs
        run = run.withColumns({c: F.col(c).cast(kind) for c, kind in types if kind != dict(run.dtypes)[c]})
        newest = run.groupBy(KEY).agg(F.max(F.struct(*CURRENT_ORDER)).alias("_newest"))
        states.append(newest.select(KEY, fingerprint(*content).alias(state)))
        rows.append(run.select(KEY, fingerprint(*run.columns).alias("_row"), F.lit(sign).alias("_sign")))
    delivered = rows[0].unionByName(rows[1]).groupBy(KEY, "_row").agg(
        F.greatest(F.sum("_sign"), F.lit(0)).alias("_delivered")).drop("_row")
    citizens = states[0].unionByName(states[1], allowMissingColumns=True).unionByName(delivered, allowMissingColumns=True)
    compared = citizens.groupBy(KEY).agg(
        F.max("_was").alias("_was"), F.max("_is").alias("_is"), F.sum("_delivered").alias("delivered_rows"))
    change = (
        F.when(F.col("_was").isNull(), F.lit("inserted"))
        .when(F.col("_was") == F.col("_is"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return compared.where(F.col("_is").isNotNull()).select(KEY, change.alias("change"), "delivered_rows")


def registry_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The changes of each Bronze run of the registry against the run before, by the day of the run."""
    runs = bronze_runs(spark, root, PERSONAL_INFO.entity, PERSONAL_INFO.name)
    parts = [
        registry_changes(spark.read.parquet(earlier), spark.read.parquet(later)).select(
            F.to_date(F.lit(later.rsplit("_", 2)[-2]), "yyyyMMdd").alias("run_day"), KEY, "change", "delivered_rows")
        for earlier, later in zip(runs, runs[1:])
    ]
    if not parts:
        return spark.createDataFrame([], f"run_day date, {KEY} bigint, change string, delivered_rows bigint")
    return reduce(DataFrame.unionByName, parts)


def gold_versions(spark: SparkSession, root: str, entity: str, table: str) -> DataFrame:
    """One row per day with a visible Gold version: day and the rows readers see for it.

    Each version is counted from its Parquet footers' row counts (a metadata-only count)."""
    parts = []
    for day in layers.gold_days(spark, root, entity, table):
        path = layers.gold_version_path(spark, root, entity, table, day)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(day).alias("day"), "rows"))
    if not parts:
        return spark.createDataFrame([], "day date, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_as_of(spark: SparkSession, root: str, entity: str, table: str, as_of: dt.datetime) -> DataFrame:
    """The Gold table as it stood at ``as_of`` (newest complete version published by then)."""
    return layers.snapshot_as_of(spark, root, entity, table, as_of)
