"""Writing and reading the Bronze and Gold layers.

Bronze: one immutable Parquet folder per table and run,
``{root}/{entity}/{table}/{Y}/{M}/{D}/{table}_{YYYYMMDD_HHMMSS}`` with month and day
not zero-padded. An existing run folder is never overwritten.

Gold: one table per entity, table and day. Each publish writes a new snapshot folder
``{root}/{entity}/{table}/{Y}/{M}/{D}/{YYYYMMDD_HHMMSS}``; readers take, for a day, the
newest snapshot whose write completed (Spark's ``_SUCCESS`` marker). A second publish on
the same day therefore replaces that day's table for readers, while earlier days stay
readable. Only folder names are listed on the driver; no table rows are collected.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BRONZE = "staging"
GOLD = "dwh"
RUN_ID = re.compile(r"\d{8}_\d{6}")


def run_id(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%d_%H%M%S")


def day_path(root: str, entity: str, table: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{entity}/{table}/{day.year}/{day.month}/{day.day}"


def bronze_path(root: str, entity: str, table: str, run_ts: dt.datetime) -> str:
    return f"{day_path(root, entity, table, run_ts.date())}/{table}_{run_id(run_ts)}"


def gold_snapshot_path(root: str, entity: str, table: str, run_ts: dt.datetime) -> str:
    return f"{day_path(root, entity, table, run_ts.date())}/{run_id(run_ts)}"


def write_counted(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def bronze_write(df: DataFrame, root: str, entity: str, table: str, run_ts: dt.datetime) -> tuple[str, int]:
    """Write one Bronze run; fails if the run folder already exists. Returns (path, rows)."""
    path = bronze_path(root, entity, table, run_ts)
    return path, write_counted(df, path, "errorifexists")


def gold_publish(
    df: DataFrame,
    root: str,
    entity: str,
    table: str,
    run_ts: dt.datetime,
    partition_by: list[str] | None = None,
) -> tuple[str, int]:
    """Publish ``df`` as the Gold table of ``run_ts``'s day. Returns (snapshot path, rows)."""
    path = gold_snapshot_path(root, entity, table, run_ts)
    return path, write_counted(df, path, "errorifexists", partition_by)


def gold_publish_to_catalog(df: DataFrame, catalog: str, entity: str, table: str, day: dt.date) -> str:
    """Publish ``df`` as the Gold table of a day in a table catalog (see ``session.catalog_options``),
    replacing that day's earlier one as a whole. Returns the table's name."""
    name = f"{catalog}.{entity}.{table}.`{day.year}`.`{day.month}`.`{day.day}`"
    df.writeTo(name).createOrReplace()
    return name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder written by this job to its final name (one metadata operation)."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def gold_days(spark: SparkSession, root: str, entity: str, table: str) -> list[dt.date]:
    """Every day that has at least one complete Gold snapshot of the table."""
    base = f"{root.rstrip('/')}/{entity}/{table}"
    days = []
    for y in list_folders(spark, base):
        for m in list_folders(spark, f"{base}/{y}"):
            for d in list_folders(spark, f"{base}/{y}/{m}"):
                if not (y.isdigit() and m.isdigit() and d.isdigit()):
                    continue
                day = dt.date(int(y), int(m), int(d))
                if gold_version_path(spark, root, entity, table, day) is not None:
                    days.append(day)
    return sorted(days)


def gold_version_path(
    spark: SparkSession,
    root: str,
    entity: str,
    table: str,
    day: dt.date,
    at_or_before: dt.datetime | None = None,
) -> str | None:
    """The newest complete snapshot of ``day`` (optionally published no later than a time)."""
    folder = day_path(root, entity, table, day)
    limit = run_id(at_or_before) if at_or_before else None
    # Bronze runs lie in the same day folder; their names lead with the table's
    versions = [name for name in list_folders(spark, folder) if RUN_ID.fullmatch(name)]
    for name in sorted(versions, reverse=True):
        if limit is not None and name > limit:
            continue
        if _complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def gold_read(spark: SparkSession, root: str, entity: str, table: str, day: dt.date | None = None) -> DataFrame:
    """Read the Gold table of ``day`` (default: the newest day)."""
    if day is None:
        days = gold_days(spark, root, entity, table)
        if not days:
            raise FileNotFoundError(f"no Gold version of {entity}.{table} under {root}")
        day = days[-1]
    path = gold_version_path(spark, root, entity, table, day)
    if path is None:
        raise FileNotFoundError(f"no Gold version of {entity}.{table} for {day}")
    return spark.read.parquet(path)


def snapshot_as_of(spark: SparkSession, root: str, entity: str, table: str, as_of: dt.datetime) -> DataFrame:
    """Gold as it stood at ``as_of``: the newest complete version published at or before it."""
    for day in sorted(gold_days(spark, root, entity, table), reverse=True):
        if day > as_of.date():
            continue
        path = gold_version_path(spark, root, entity, table, day, at_or_before=as_of)
        if path is not None:
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no Gold version of {entity}.{table} at or before {as_of}")


def layer_write(
    spark: SparkSession,
    destination: str,
    df: DataFrame,
    root: str,
    entity: str,
    table: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Write ``df`` to the layer named by ``destination`` ('staging' = Bronze, 'dwh' = Gold,
    any letter case) and return the data as stored, read back from the written folder."""
    layer = destination.lower() if isinstance(destination, str) else None
    if layer == BRONZE:
        path, _ = bronze_write(df, root, entity, table, run_ts)
    elif layer == GOLD:
        path, _ = gold_publish(df, root, entity, table, run_ts)
    else:
        raise ValueError(f"unknown destination {destination!r}: expected 'staging' or 'dwh'")
    return spark.read.schema(df.schema).parquet(path)
