"""The incremental warehouse load: all six Gold tables kept up to date from what staging received.

A run reads the staging rows stamped since the last successful run and merges them into Gold:

* ``personal_info`` holds each citizen's newest row, ``insured_yearly_salary`` the newest row of each
  person and year, ``dim_country`` the distinct countries. Their new version is written as a whole.
* ``insured_transaction`` grows by the new rows, which are written alone.
* ``salaries`` and ``insured_info`` grow by the rows of registered citizens. Other rows are held back,
  and enter Gold with the run that brings their citizen.

All of this goes to a folder of the run. Only then one small table, the run's record, is written: it
names the folders that make up each Gold table, and the new mark. Readers and the next run go by the
newest record, so all six tables and the mark change at once or, if the run fails, not at all. Earlier
records stay, and with them Gold as it was after each run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import layers
from civicflow.plans.warehouse import GOLD_TABLES, _each, gold_dim_country, gold_personal_info, type_bronze
from civicflow.tables import STAGING_TABLES

KEY = "National_Number"
#: tables of which Gold keeps one row a key, the key, and what decides which row is the newest
MERGED = {
    "personal_info": ([KEY], ["Load_Date", "Social_Status_Code"]),
    "insured_yearly_salary": (["Social_Security_Number", "Salary_Year"], ["Load_Date", "Salary_Amount"]),
}
OF_CITIZENS = ("salaries", "insured_info")
RECORD = "table_name string, folders array<string>, held_back string, gold_rows bigint, mark timestamp_ntz"
REPORT = "run_day date, table_name string, read_rows bigint, gold_rows bigint, replaced_rows bigint"


def _stamp(time: dt.datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(time.strftime("%Y-%m-%d %H:%M:%S")))


class IncrementalWarehouse:
    """Gold below ``root``, as of the newest successful run or of the one given by its id."""

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark, self.root = spark, f"{root.rstrip('/')}/incremental"
        self._open(run or max(self.runs(), default=None))

    def _open(self, run: str | None) -> None:
        rows = self.spark.read.parquet(f"{self.root}/records/{run}").collect() if run else []
        self.run, self.tables = run, {r.table_name: r for r in rows}

    def runs(self) -> list[str]:
        """The ids of all successful runs, oldest first."""
        folder = f"{self.root}/records"
        names = layers.list_folders(self.spark, folder)
        return sorted(n for n in names if layers.path_exists(self.spark, f"{folder}/{n}/_SUCCESS"))

    @property
    def mark(self) -> dt.datetime | None:
        """The time up to which staging has been read; None before the first run."""
        return next(iter(self.tables.values())).mark if self.tables else None

    def read(self, table: str) -> DataFrame:
        """A Gold table."""
        return self.spark.read.parquet(*self.tables[table].folders)

    def load(self, staging: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
        """Read staging up to ``now`` and publish Gold. Returns one row per Gold table: the rows read,
        the rows it now has, and how many of its keys were read again.

        Rows without a Load_Date are never read. A run that isn't later than the mark is refused."""
        if self.mark is not None and now <= self.mark:
            raise ValueError(f"staging has been read up to {self.mark}; a run at {now} has nothing to read")
        new = {}
        for name, spec in STAGING_TABLES.items():
            rows = staging[name].where(F.col("Load_Date") < _stamp(now))
            new[name] = type_bronze(spec, rows if self.mark is None else rows.where(F.col("Load_Date") >= _stamp(self.mark)))
        folder = f"{self.root}/data/{layers.run_id(now)}-{uuid.uuid4().hex[:8]}"
        done = {"personal_info": self._merge("personal_info", gold_personal_info(new["personal_info"]), folder)}
        citizens = self.spark.read.parquet(*done["personal_info"]["folders"]).select(KEY)
        work = {
            "insured_yearly_salary": lambda name: self._merge(name, new[name], folder),
            "insured_transaction": lambda name: self._append(name, new[name], folder),
            "dim_country": lambda name: self._countries(gold_dim_country(new["personal_info"]), folder),
            **{name: lambda name: self._admit(name, new[name], citizens, folder) for name in OF_CITIZENS},
        }
        done |= _each(lambda name: work[name](name), work)
        record = [(name, done[name]["folders"], done[name].get("held_back"), done[name]["gold_rows"], now) for name in GOLD_TABLES]
        self._publish(self.spark.createDataFrame(record, RECORD), layers.run_id(now))
        return self.spark.createDataFrame(
            [(now.date(), name, done[name]["read_rows"], done[name]["gold_rows"], done[name].get("replaced_rows", 0))
             for name in GOLD_TABLES], REPORT)

    def _publish(self, record: DataFrame, run: str) -> None:
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/records/{run}")
        self._open(run)

    def _before(self, table: str) -> DataFrame | None:
        return self.read(table) if self.tables else None

    def _write(self, rows: DataFrame, path: str, partition: list[str], **counts: Column) -> dict[str, int]:
        """Write rows and count them on the way."""
        seen = Observation()
        observed = rows.observe(seen, *[F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in counts.items()])
        observed.select(*[c for c in rows.columns if not c.startswith("_")]).write.mode("errorifexists").partitionBy(
            *partition).parquet(path)
        return dict(seen.get)

    def _merge(self, table: str, new: DataFrame, folder: str) -> dict:
        """One row a key: the newest of Gold's and the new ones."""
        keys, order = MERGED[table]
        rows, before = new.withColumn("_new", F.lit(1)), self._before(table)
        if before is not None:
            rows = before.withColumn("_new", F.lit(0)).unionByName(rows)
        values = order + [c for c in new.columns if c not in keys + order]
        best = rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_best"), F.sum("_new").alias("_read"),
                                       F.min("_new").alias("_new"))
        merged = best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in new.columns], "_read", "_new")
        path = f"{folder}/{table}"
        counts = self._write(merged, path, [], gold_rows=F.count(F.lit(1)), read_rows=F.sum("_read"),
                             replaced_rows=F.count_if((F.col("_new") == 0) & (F.col("_read") > 0)))
        return counts | {"folders": [path]}

    def _grown(self, table: str, path: str, added: int) -> dict:
        before = self.tables.get(table)
        return {"folders": [*(before.folders if before else []), path], "gold_rows": (before.gold_rows if before else 0) + added}

    def _append(self, table: str, new: DataFrame, folder: str) -> dict:
        path = f"{folder}/{table}"
        counts = self._write(new, path, [], read_rows=F.count(F.lit(1)))
        return counts | self._grown(table, path, counts["read_rows"])

    def _admit(self, table: str, new: DataFrame, citizens: DataFrame, folder: str) -> dict:
        """New rows and those held back so far, parted by whether their citizen is in Gold."""
        rows = new.withColumn("_new", F.lit(1))
        if self.tables:
            waiting = self.spark.read.schema(new.schema).parquet(self.tables[table].held_back)
            rows = rows.unionByName(waiting.withColumn("_new", F.lit(0)))
        known = citizens.select(F.col(KEY).alias("_citizen"))  # one row a citizen
        parted = rows.join(known, F.col(KEY) == F.col("_citizen"), "left").withColumn("admitted", F.col("_citizen").isNotNull())
        path = f"{folder}/{table}"
        counts = self._write(parted, path, ["admitted"], read_rows=F.sum("_new"), added=F.count_if("admitted"))
        for part in ("true", "false"):  # a part without rows has no folder yet
            if not layers.path_exists(self.spark, f"{path}/admitted={part}"):
                new.limit(0).write.parquet(f"{path}/admitted={part}")
        return counts | self._grown(table, f"{path}/admitted=true", counts["added"]) | {"held_back": f"{path}/admitted=false"}

    def _countries(self, new: DataFrame, folder: str) -> dict:
        before, path = self._before("dim_country"), f"{folder}/dim_country"
        rows = (new if before is None else before.unionByName(new)).distinct()
        return self._write(rows, path, [], gold_rows=F.count(F.lit(1))) | {"folders": [path], "read_rows": 0}


def incremental_gold_load(spark: SparkSession, staging: dict[str, DataFrame], root: str, runs: list[dt.datetime]) -> DataFrame:
    """Several runs in a row over one staging area; the reports of all of them."""
    reports = [IncrementalWarehouse(spark, root).load(staging, now) for now in runs]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


# --- reference SQL (DuckDB): what runs on the first of February, March and April report -----------

INCREMENTAL_LOAD_SQL = """
WITH runs AS (SELECT * FROM (VALUES (TIMESTAMP '1900-01-01', TIMESTAMP '2026-02-01'), (TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01'),
                                    (TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01')) t(since, now)),
c AS (SELECT CAST(trim(National_Number) AS BIGINT) AS k, CAST(trim(Birth_Country_Code) AS INTEGER) AS code, Birth_Country, Load_Date
      FROM personal_info WHERE Load_Date IS NOT NULL),
keyed AS (SELECT 'personal_info' AS table_name, CAST(k AS VARCHAR) AS k, Load_Date FROM c
          UNION ALL SELECT 'insured_yearly_salary', concat(Social_Security_Number, '/', Salary_Year), Load_Date
          FROM insured_yearly_salary WHERE Load_Date IS NOT NULL),
newest AS (SELECT now, table_name, k, count(*) FILTER (WHERE Load_Date >= since) AS n, bool_or(Load_Date < since) AS old
           FROM keyed JOIN runs ON Load_Date < now GROUP BY ALL),
linked AS (SELECT 'salaries' AS table_name, CAST(trim(National_Number) AS BIGINT) AS k, Load_Date FROM salaries
           UNION ALL SELECT 'insured_info', CAST(trim(National_Number) AS BIGINT), Load_Date FROM insured_info),
citizens AS (SELECT k, min(Load_Date) AS first FROM c GROUP BY 1)
SELECT CAST(now AS DATE) AS run_day, table_name, CAST(sum(n) AS BIGINT) AS read_rows, count(*) AS gold_rows,
       count(*) FILTER (WHERE old AND n > 0) AS replaced_rows FROM newest GROUP BY ALL
UNION ALL
SELECT CAST(now AS DATE), table_name, count(*) FILTER (WHERE Load_Date >= since), count(*) FILTER (WHERE first < now), 0
FROM linked LEFT JOIN citizens USING (k) JOIN runs ON Load_Date < now GROUP BY ALL
UNION ALL
SELECT CAST(now AS DATE), 'insured_transaction', count(*) FILTER (WHERE Load_Date >= since), count(*), 0
FROM insured_transaction JOIN runs ON Load_Date < now GROUP BY ALL
UNION ALL
SELECT CAST(now AS DATE), 'dim_country', 0, count(*), 0
FROM (SELECT DISTINCT now, code, Birth_Country FROM c JOIN runs ON Load_Date < now) GROUP BY now
"""
