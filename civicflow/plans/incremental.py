"""Incremental Gold: the current registry kept up to date from the changes since the last run.

A run reads the mark (the latest Load_Date that Gold holds), merges the registry rows stamped at
or after it into the newest published version, publishes the result and only then writes the new
mark. A run that fails before its mark is written leaves the old one, and the next run merges the
same changes again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import layers, registry

ENTITY, TABLE = "cspd", "current_registry"


def _marks(root: str) -> str:
    return f"{root.rstrip('/')}/{ENTITY}/{TABLE}_marks"


def registry_mark(spark: SparkSession, root: str) -> dt.datetime | None:
    """The latest Load_Date that a finished run has merged; None before the first."""
    folder = _marks(root)
    runs = [name for name in layers.list_folders(spark, folder) if layers.path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    return spark.read.parquet(f"{folder}/{max(runs)}").first()["mark"] if runs else None


def refresh_current_registry(spark: SparkSession, staged: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """One run over the raw registry rows ``staged``; the current registry as published.

    The mark's own second is read again, as more rows may have been stamped with it. Rows
    without a Load_Date are never merged; nobody is deleted."""
    mark = registry_mark(spark, root)
    changes = staged.where(F.col("Load_Date").isNotNull())
    if mark is None:
        merged = registry.latest_per_key(changes)
    else:
        changes = changes.where(F.col("Load_Date") >= F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))
        merged = registry.merge_upsert(layers.gold_read(spark, root, ENTITY, TABLE), changes)
    path, _ = layers.gold_publish(merged, root, ENTITY, TABLE, run_ts)
    published = spark.read.parquet(path)
    published.agg(F.max("Load_Date").alias("mark")).write.mode("errorifexists").parquet(
        f"{_marks(root)}/{layers.run_id(run_ts)}"
    )
    return published
