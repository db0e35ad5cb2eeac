"""Data-quality checks over the staging tables and the gate that guards Gold.

Each check is one aggregate per table (map-side partial counts, then a final merge of
one row per task), so a check costs one scan of the columns it needs:

* row counts of Bronze (staging as stored) against Gold as the daily load publishes it;
* the share of NULLs in every staging column;
* rows whose national number is not in the civil registry.

The gate turns these into pass/fail rows against the caller's limits, writes the
report, and lets the daily load publish Gold only when every check passed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.casts import strict_long
from civicflow.operators import layers
from civicflow.operators.registry import registry_keys
from civicflow.tables import STAGING_TABLES

KEY = "National_Number"
SSN = "Social_Security_Number"

# Tables whose Gold copy keeps only rows of people in the civil registry.
REGISTRY_FILTERED = ("salaries", "insured_info")


def registry_copies(registry: DataFrame) -> DataFrame:
    """Distinct registry keys (strict bigint) with how many registry rows hold each."""
    return (
        registry.select(strict_long(KEY).alias(KEY))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )


def gold_join_count(registry: DataFrame, df: DataFrame) -> DataFrame:
    """One row (rows): the size of the inner join of ``df`` to every registry row on the key,
    computed from key counts on both sides, so no joined row is ever built."""
    per_key = df.select(strict_long(KEY).alias(KEY)).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_key.join(registry_copies(registry), KEY).agg(
        F.coalesce(F.sum(F.col("_n") * F.col("_copies")), F.lit(0)).cast("bigint").alias("rows")
    )


def check_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per staging table: bronze_rows, gold_rows and their ratio (Gold may exceed Bronze)."""
    registry = tables["personal_info"]
    parts = []
    for name in STAGING_TABLES:
        df = tables[name]
        bronze = df.agg(F.count(F.lit(1)).alias("bronze_rows"))
        if name in REGISTRY_FILTERED:
            gold = gold_join_count(registry, df).withColumnRenamed("rows", "gold_rows")
            part = bronze.crossJoin(gold)
        else:
            part = bronze.withColumn("gold_rows", F.col("bronze_rows"))
        parts.append(part.select(F.lit(name).alias("table_name"), "bronze_rows", "gold_rows"))
    counts = reduce(DataFrame.unionByName, parts)
    ratio = F.when(F.col("bronze_rows") == 0, F.lit(None)).otherwise(F.col("gold_rows") / F.col("bronze_rows"))
    return counts.withColumn("ratio", ratio.cast("double"))


def null_rates(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: null_count, row_count, null_rate; one scan of the table."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = counts.select("_rows", F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.when(F.col("_rows") == 0, F.lit(None))
        .otherwise(F.col("null_count") / F.col("_rows"))
        .cast("double")
        .alias("null_rate"),
    )


def check_null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of NULLs in every column of every staging table, raw types."""
    return reduce(DataFrame.unionByName, [null_rates(tables[n], n) for n in STAGING_TABLES])


def reference_check(registry: DataFrame, df: DataFrame, table_name: str) -> DataFrame:
    """rows, null_keys, orphan_rows and orphan_keys of one table against the registry.

    Rows are counted per key before the join, so the table is read once and the join moves one row
    per key. NULL is a key here too, which the registry never has."""
    per_key = df.select(strict_long(KEY).alias(KEY)).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    known = registry_keys(registry).withColumn("_known", F.lit(True))
    missing, orphan = F.col(KEY).isNull(), F.col(KEY).isNotNull() & F.col("_known").isNull()
    counts = {"rows": F.sum("_n"), "null_keys": F.sum(F.when(missing, F.col("_n"))),
              "orphan_rows": F.sum(F.when(orphan, F.col("_n"))), "orphan_keys": F.count_if(orphan)}
    return per_key.join(known, KEY, "left").agg(
        *[F.coalesce(count, F.lit(0)).cast("bigint").alias(name) for name, count in counts.items()]
    ).select(F.lit(table_name).alias("table_name"), *counts)


def check_references(registry: DataFrame, salaries: DataFrame, insured_info: DataFrame) -> DataFrame:
    """Rows of salaries and insured_info whose national number is NULL or unregistered."""
    return reference_check(registry, salaries, "salaries").unionByName(
        reference_check(registry, insured_info, "insured_info")
    )


def orphan_insurance_report(insured_info: DataFrame, yearly: DataFrame, transactions: DataFrame) -> DataFrame:
    """Insurance numbers of yearly salaries and periods with no bridge row naming a national
    number; ``in_bridge`` tells whether insured_info holds the number with NULL keys only."""
    bridge = insured_info.groupBy(SSN).agg(F.max(F.col(KEY).isNotNull()).alias("_linked"))
    parts = []
    for name, df in (("insured_yearly_salary", yearly), ("insured_transaction", transactions)):
        counted = df.groupBy(SSN).agg(F.count(F.lit(1)).alias("rows"))
        joined = counted.join(bridge, SSN, "left").where(~F.coalesce(F.col("_linked"), F.lit(False)))
        parts.append(
            joined.select(
                F.lit(name).alias("table_name"),
                F.col(SSN).cast("bigint").alias(SSN),
                "rows",
                F.col("_linked").isNotNull().alias("in_bridge"),
            )
        )
    return parts[0].unionByName(parts[1])


# --- the gate -------------------------------------------------------------------------


class QualityGateError(RuntimeError):
    """A quality check failed, so no Gold table was published."""


def gate_report(
    tables: dict[str, DataFrame],
    max_null_rate: float | dict[tuple[str, str], float] = 1.0,
    max_orphan_share: float = 1.0,
    min_rows: int = 1,
    raw_nulls: dict[tuple[str, str], int] | None = None,
) -> DataFrame:
    """One row per check: check_name, table_name, column_name, observed, limit, passed.

    ``raw_nulls`` has the NULLs of columns in which a cast has made more of them since.

    ``max_null_rate`` is one limit for every column or a mapping (table, column) -> limit,
    1.0 for columns it does not name."""
    spark = tables["personal_info"].sparkSession
    rates = check_null_rates(tables)
    # the same aggregates as the NULL shares, which the plan therefore computes once
    counts = rates.groupBy("table_name").agg(F.max("row_count").cast("double").alias("observed"))
    for (table, column), nulls in (raw_nulls or {}).items():
        cast = (F.col("table_name") == table) & (F.col("column_name") == column) & (F.col("row_count") > 0)
        rates = rates.withColumn("null_rate", F.when(cast, F.lit(nulls) / F.col("row_count")).otherwise(F.col("null_rate")))
    if isinstance(max_null_rate, dict):
        limits = spark.createDataFrame(
            [(t, c, float(v)) for (t, c), v in max_null_rate.items()],
            "table_name string, column_name string, limit double",
        )
        rates = rates.join(F.broadcast(limits), ["table_name", "column_name"], "left").withColumn(
            "limit", F.coalesce("limit", F.lit(1.0))
        )
    else:
        rates = rates.withColumn("limit", F.lit(float(max_null_rate)))
    null_checks = rates.select(
        F.lit("null_rate").alias("check_name"),
        "table_name",
        "column_name",
        F.coalesce("null_rate", F.lit(0.0)).alias("observed"),
        "limit",
    )
    count_checks = counts.select(
        F.lit("row_count").alias("check_name"),
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        "observed",
        F.lit(float(min_rows)).alias("limit"),
    )
    refs = check_references(tables["personal_info"], tables["salaries"], tables["insured_info"])
    ref_checks = refs.select(
        F.lit("references").alias("check_name"),
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise((F.col("null_keys") + F.col("orphan_rows")) / F.col("rows"))
        .cast("double")
        .alias("observed"),
        F.lit(float(max_orphan_share)).alias("limit"),
    )
    checks = null_checks.unionByName(count_checks).unionByName(ref_checks)
    passed = F.when(F.col("check_name") == "row_count", F.col("observed") >= F.col("limit")).otherwise(
        F.col("observed") <= F.col("limit")
    )
    return checks.withColumn("passed", passed)


def quality_gate(
    spark: SparkSession,
    staging_folder: str,
    root: str,
    run_ts: dt.datetime,
    max_null_rate: float | dict[tuple[str, str], float] = 1.0,
    max_orphan_share: float = 1.0,
    min_rows: int = 1,
) -> DataFrame:
    """Run the daily load with the checks as its gate.

    The checks run over the Bronze runs just written, which are what Gold is built from, so
    rows that reach staging in between are neither judged nor published. The report is
    written to ``{root}/quality/{run id}`` first. When any check fails, the load stops before
    the first Gold write and ``QualityGateError`` is raised; otherwise Gold is published.
    Returns the report as written."""
    from civicflow.plans.warehouse import daily_load

    run_ts = run_ts.replace(microsecond=0)
    report_path = f"{root.rstrip('/')}/quality/{layers.run_id(run_ts)}"

    def gate(bronze: dict[str, DataFrame], raw_nulls: dict[tuple[str, str], int]) -> None:
        tables = {
            name: df.withColumn(KEY, F.col(KEY).cast("string")) if KEY in df.columns else df
            for name, df in bronze.items()
        }
        report = gate_report(tables, max_null_rate, max_orphan_share, min_rows, raw_nulls)
        report.write.mode("errorifexists").parquet(report_path)
        if not spark.read.parquet(report_path).where(~F.col("passed")).isEmpty():
            raise QualityGateError(f"quality checks failed; report at {report_path}; no Gold table published")

    daily_load(spark, staging_folder, root, run_ts, gate=gate)
    return spark.read.parquet(report_path)


# --- reference SQL (DuckDB) over the staging tables ---------------------------------------

REFERENCE_CHECK_SQL = """
WITH reg AS (SELECT DISTINCT CAST(trim(National_Number) AS BIGINT) AS k FROM personal_info),
t AS (SELECT 'salaries' AS table_name, CAST(trim(National_Number) AS BIGINT) AS k FROM salaries
      UNION ALL SELECT 'insured_info', CAST(trim(National_Number) AS BIGINT) FROM insured_info)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM reg)) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM reg)) AS orphan_keys
FROM t GROUP BY 1
"""

ROW_COUNT_CHECK_SQL = """
WITH reg AS (SELECT CAST(trim(National_Number) AS BIGINT) AS k, count(*) AS n FROM personal_info GROUP BY 1),
b AS (SELECT 'personal_info' AS table_name, count(*) AS bronze_rows, count(*) AS gold_rows FROM personal_info
      UNION ALL SELECT 'insured_yearly_salary', count(*), count(*) FROM insured_yearly_salary
      UNION ALL SELECT 'insured_transaction', count(*), count(*) FROM insured_transaction
      UNION ALL SELECT 'salaries', (SELECT count(*) FROM salaries),
             (SELECT coalesce(sum(reg.n), 0) FROM salaries s JOIN reg ON CAST(trim(s.National_Number) AS BIGINT) = reg.k)
      UNION ALL SELECT 'insured_info', (SELECT count(*) FROM insured_info),
             (SELECT coalesce(sum(reg.n), 0) FROM insured_info s JOIN reg ON CAST(trim(s.National_Number) AS BIGINT) = reg.k))
SELECT table_name, bronze_rows, CAST(gold_rows AS BIGINT) AS gold_rows,
       CASE WHEN bronze_rows = 0 THEN NULL ELSE gold_rows / bronze_rows END AS ratio
FROM b
"""

ORPHAN_INSURANCE_SQL = """
WITH br AS (SELECT Social_Security_Number, bool_or(National_Number IS NOT NULL) AS linked
            FROM insured_info GROUP BY 1),
t AS (SELECT 'insured_yearly_salary' AS table_name, Social_Security_Number FROM insured_yearly_salary
      UNION ALL SELECT 'insured_transaction', Social_Security_Number FROM insured_transaction)
SELECT table_name, CAST(t.Social_Security_Number AS BIGINT) AS Social_Security_Number, count(*) AS rows,
       any_value(br.linked IS NOT NULL) AS in_bridge
FROM t LEFT JOIN br USING (Social_Security_Number)
WHERE NOT coalesce(br.linked, false) GROUP BY 1, 2
"""
