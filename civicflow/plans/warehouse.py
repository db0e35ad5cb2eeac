"""Bronze typing, Gold modelling and the full daily load.

Bronze is the staging table with its declared casts applied and nothing else changed.
Gold is built from the Bronze data just written, so each staging table is read once
per run and both layers agree even while staging keeps growing:

* ``personal_info``: every registry row, the diplomat flag appended, the country name
  moved out to the dimension;
* ``salaries`` and ``insured_info``: rows whose national number is in the registry, one
  output row per matching registry row (an inner join with fan-out);
* ``insured_yearly_salary`` and ``insured_transaction``: every row, key retyped;
* ``dim_country``: distinct (code, name) pairs, compared byte-wise.

The registry join ships distinct registry keys with their multiplicity rather than
every registry row; the fan-out is restored by a generator after the join, so the
shuffle carries one row per key. Adaptive execution picks a broadcast at run time only
when the key side is measured small, and splits a skewed key's partition otherwise.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.casts import diplomat_flag, lenient_int, strict_int, strict_long
from civicflow.operators import layers
from civicflow.operators.components import stored
from civicflow.sources.staging import empty_source_guard, read_staging
from civicflow.tables import DIMENSIONS_ENTITY, PERSONAL_INFO, STAGING_TABLES, TableSpec

KEY = "National_Number"


def type_bronze(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Apply a table's Bronze casts in one projection, keeping column order."""
    casts = {}
    for c in spec.strict_long:
        casts[c] = strict_long(c)
    for c in spec.strict_int:
        casts[c] = strict_int(c)
    for c in spec.lenient_int:
        casts[c] = lenient_int(c)
    for c in spec.key_long:
        casts[c] = F.col(c).cast("bigint")
    return df.withColumns(casts) if casts else df


def gold_personal_info(bronze_registry: DataFrame) -> DataFrame:
    """Every registry row, country name dropped, IS_Diplomat appended."""
    return bronze_registry.drop("Birth_Country").withColumn("IS_Diplomat", diplomat_flag("Passport_Number"))


def registry_key_counts(bronze_registry: DataFrame) -> DataFrame:
    """Distinct typed registry keys with how many registry rows hold each."""
    return (
        bronze_registry.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )


def registry_join(bronze_registry: DataFrame, df: DataFrame) -> DataFrame:
    """Inner join of every registry row's key to ``df``: a ``df`` row whose key the registry
    holds n times appears n times. The key becomes the first column.

    The counts are stored first: adaptive execution then splits a key that holds many rows."""
    counts, _ = stored(registry_key_counts(bronze_registry))
    others = [c for c in df.columns if c != KEY]
    joined = df.join(counts, KEY, "inner")
    return joined.select(
        KEY, *others, F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
    ).drop("_copy")


def registry_semi_join(bronze_registry: DataFrame, df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is in the registry, each kept once (a left-semi join)."""
    keys = bronze_registry.select(KEY).where(F.col(KEY).isNotNull())
    return df.join(keys, KEY, "left_semi").select(*df.columns)


def gold_salaries(bronze_registry: DataFrame, bronze_salaries: DataFrame) -> DataFrame:
    return registry_join(bronze_registry, bronze_salaries)


def gold_insured_info(bronze_registry: DataFrame, bronze_insured_info: DataFrame) -> DataFrame:
    return registry_join(bronze_registry, bronze_insured_info).select(
        KEY, "Social_Security_Number", "Personal_Number", "Load_Date"
    )


def gold_dim_country(bronze_registry: DataFrame) -> DataFrame:
    """Distinct (Birth_Country_Code, Birth_Country) pairs; one code may have several names."""
    return bronze_registry.select("Birth_Country_Code", "Birth_Country").distinct()


# Gold tables: entity, builder and the Bronze tables each one reads.
GOLD_TABLES: dict[str, tuple[str, object, tuple[str, ...]]] = {
    "personal_info": ("cspd", gold_personal_info, ("personal_info",)),
    "insured_info": ("ssc", gold_insured_info, ("personal_info", "insured_info")),
    "salaries": ("ssc", gold_salaries, ("personal_info", "salaries")),
    "insured_yearly_salary": ("ssc", lambda b: b, ("insured_yearly_salary",)),
    "insured_transaction": ("ssc", lambda b: b, ("insured_transaction",)),
    "dim_country": (DIMENSIONS_ENTITY, gold_dim_country, ("personal_info",)),
}


def typed_staging(spark: SparkSession, staging_folder: str, table: str) -> DataFrame:
    spec = STAGING_TABLES[table]
    return type_bronze(spec, read_staging(spark, staging_folder, spec))


def build_gold(table: str, bronze: dict[str, DataFrame]) -> DataFrame:
    _, builder, inputs = GOLD_TABLES[table]
    return builder(*[bronze[t] for t in inputs])


def publish_gold_table(
    spark: SparkSession, staging_folder: str, root: str, run_ts: dt.datetime, table: str
) -> DataFrame:
    """Type the staging inputs of one Gold table, publish it for ``run_ts``'s day and return
    it as stored."""
    entity, _, inputs = GOLD_TABLES[table]
    bronze = {t: typed_staging(spark, staging_folder, t) for t in inputs}
    path, _ = layers.gold_publish(build_gold(table, bronze), root, entity, table, run_ts)
    return spark.read.parquet(path)


def daily_load(
    spark: SparkSession,
    staging_folder: str,
    root: str,
    run_ts: dt.datetime,
    gate=None,
) -> DataFrame:
    """Full reload: five Bronze runs, then six Gold tables built from them.

    Every staging table is checked first (empty table or all-NULL split column fails
    before anything is written). Each table is read once, typed and written to Bronze;
    Gold is built from the Bronze folders just written. ``gate``, if given, is called
    with the Bronze frames, and the NULLs that columns with a lenient cast had before it as
    {(table, column): count}, before any Gold write and may raise to publish nothing; the
    first check then follows it, on Bronze, so that the gate also reports empty tables.
    Returns one row per written output: layer, table_name, row_count.
    """
    run_ts = run_ts.replace(microsecond=0)
    sources = {name: read_staging(spark, staging_folder, spec) for name, spec in STAGING_TABLES.items()}

    def guard(tables: dict[str, DataFrame]) -> None:
        _each(lambda name: empty_source_guard(tables[name], name, STAGING_TABLES[name].split_column), tables)

    if gate is None:
        guard(sources)

    raw_nulls: dict[tuple[str, str], int] = {}

    def write_bronze(name: str) -> tuple[str, int]:
        spec, rows = STAGING_TABLES[name], sources[name]
        counted = spec.lenient_int if gate is not None else ()
        if counted:
            seen = Observation()
            rows = rows.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in counted])
        written = layers.bronze_write(type_bronze(spec, rows), root, spec.entity, name, run_ts)
        raw_nulls.update({(name, c): seen.get[c] for c in counted})
        return written

    written = _each(write_bronze, STAGING_TABLES)
    report = [("bronze", name, written[name][1]) for name in STAGING_TABLES]
    bronze = {name: spark.read.parquet(written[name][0]) for name in STAGING_TABLES}

    if gate is not None:
        gate(bronze, raw_nulls)
        guard(bronze)

    def publish(table: str) -> tuple[str, int]:
        return layers.gold_publish(build_gold(table, bronze), root, GOLD_TABLES[table][0], table, run_ts)

    published = _each(publish, GOLD_TABLES)
    report += [("gold", table, published[table][1]) for table in GOLD_TABLES]
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def _each(work, names) -> dict:
    """Run ``work(name)`` for every name as concurrent Spark jobs; results by name.

    The jobs of one phase are independent, so submitting them together lets the
    scheduler fill executor slots that one small table or a stage's tail leaves idle.
    The first failure is raised once every job of the phase has finished."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = {name: pool.submit(work, name) for name in names}
        wait(futures.values())
    return {name: futures[name].result() for name in names}


__all__ = [
    "GOLD_TABLES",
    "PERSONAL_INFO",
    "build_gold",
    "daily_load",
    "gold_dim_country",
    "gold_insured_info",
    "gold_personal_info",
    "gold_salaries",
    "publish_gold_table",
    "registry_join",
    "registry_key_counts",
    "registry_semi_join",
    "type_bronze",
    "typed_staging",
]


# --- reference SQL (DuckDB) over the staging tables ---------------------------------------

GOLD_SALARIES_SQL = """
SELECT CAST(trim(s.National_Number) AS BIGINT) AS National_Number, s.* EXCLUDE (National_Number)
FROM salaries s JOIN personal_info p
  ON CAST(trim(s.National_Number) AS BIGINT) = CAST(trim(p.National_Number) AS BIGINT)
"""

GOLD_INSURED_INFO_SQL = """
SELECT CAST(trim(i.National_Number) AS BIGINT) AS National_Number, i.Social_Security_Number,
       i.Personal_Number, i.Load_Date
FROM insured_info i JOIN personal_info p
  ON CAST(trim(i.National_Number) AS BIGINT) = CAST(trim(p.National_Number) AS BIGINT)
"""

GOLD_DIM_COUNTRY_SQL = """
SELECT DISTINCT CAST(trim(Birth_Country_Code) AS INTEGER) AS Birth_Country_Code, Birth_Country FROM personal_info
"""

REGISTERED_SALARIES_SQL = """
SELECT * REPLACE (CAST(trim(National_Number) AS BIGINT) AS National_Number) FROM salaries
WHERE CAST(trim(National_Number) AS BIGINT) IN (SELECT CAST(trim(National_Number) AS BIGINT) FROM personal_info)
"""

GOLD_YEARLY_SALARY_SQL = """
SELECT * REPLACE (CAST(Social_Security_Number AS BIGINT) AS Social_Security_Number) FROM insured_yearly_salary
"""

GOLD_TRANSACTION_SQL = """
SELECT * REPLACE (CAST(Social_Security_Number AS BIGINT) AS Social_Security_Number) FROM insured_transaction
"""

BRONZE_SALARIES_SQL = """
SELECT * REPLACE (CAST(trim(National_Number) AS BIGINT) AS National_Number) FROM salaries
"""

BRONZE_REGISTRY_SQL = """
SELECT * REPLACE (
    CAST(trim(National_Number) AS BIGINT) AS National_Number,
    CAST(trim(Birth_Liwa_Code) AS BIGINT) AS Birth_Liwa_Code,
    CAST(trim(Birth_Kada_Code) AS BIGINT) AS Birth_Kada_Code,
    CAST(trim(Father_National_Number) AS BIGINT) AS Father_National_Number,
    CAST(trim(Mother_National_Number) AS BIGINT) AS Mother_National_Number,
    CAST(trim(Gender) AS INTEGER) AS Gender,
    CAST(trim(Social_Status_Code) AS INTEGER) AS Social_Status_Code,
    CAST(trim(Birth_Country_Code) AS INTEGER) AS Birth_Country_Code,
    CAST(trim(Birth_Governorate_Code) AS INTEGER) AS Birth_Governorate_Code,
    TRY_CAST(trim(Religion_Code) AS INTEGER) AS Religion_Code)
FROM personal_info
"""

GOLD_REGISTRY_SQL = f"""
SELECT * EXCLUDE (Birth_Country), CASE WHEN Passport_Number LIKE '0000%' THEN 1 ELSE 0 END AS IS_Diplomat
FROM ({BRONZE_REGISTRY_SQL})
"""

TYPED_KEYS_SQL = """
SELECT 'insured_yearly_salary' AS source, Social_Security_Number,
       CAST(Social_Security_Number AS BIGINT) AS ssn_long FROM insured_yearly_salary
UNION ALL
SELECT 'insured_transaction', Social_Security_Number, CAST(Social_Security_Number AS BIGINT) FROM insured_transaction
"""
