"""Registry modelling: current rows, status history, key hygiene, dimensions and bridges.

Staging is insert-only, so a citizen's re-deliveries pile up. "Current" means the row
with the greatest Load_Date (NULL oldest), ties broken by the greatest
Social_Status_Code text and then the remaining columns in staging order, compared
byte-wise, greatest first. That choice is made with ``max`` over a struct of the
ordering columns: a grouped aggregate with map-side partial aggregation, so a key held
by a large share of rows never lands in a single task the way a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.casts import strict_int, strict_long
from civicflow.tables import PERSONAL_INFO

KEY = "National_Number"


def _order_struct(df: DataFrame, first: list[str]) -> Column:
    rest = [c for c in df.columns if c not in first]
    return F.struct(*[F.col(c) for c in first + rest])


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest row by ``order`` then every other column.

    NULL sorts lowest in every position, so NULL stamps are the oldest. Output keeps
    the input's columns and order."""
    value_cols = [c for c in df.columns if c not in keys]
    packed = _order_struct(df.select(*value_cols), order)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]).select(*df.columns)


def keyed_registry(registry: DataFrame) -> DataFrame:
    """Raw registry rows with the citizen key (strict bigint) in ``_key``."""
    return registry.withColumn("_key", strict_long(KEY))


# Order of the "current row" choice after Load_Date: the status text, then every other
# staging column in staging order (the key itself excluded: rows of one citizen share it).
CURRENT_ORDER = ["Load_Date", "Social_Status_Code"] + [
    c for c in PERSONAL_INFO.column_names if c not in ("Load_Date", "Social_Status_Code", KEY)
]


def newest_per_citizen(keyed: DataFrame) -> DataFrame:
    """One row per bigint ``National_Number``: the greatest by ``CURRENT_ORDER`` (NULL lowest).

    Rows of one citizen tie on the key's value, so its raw spelling never decides."""
    packed = F.struct(*[F.col(c) for c in CURRENT_ORDER])
    best = keyed.groupBy(KEY).agg(F.max(packed).alias("_best"))
    cols = [KEY] + [F.col(f"_best.{c}").alias(c) for c in PERSONAL_INFO.column_names if c != KEY]
    return best.select(*cols).select(*PERSONAL_INFO.column_names)


def latest_per_key(registry: DataFrame) -> DataFrame:
    """Current registry: each citizen's newest raw row, National_Number as bigint."""
    return newest_per_citizen(registry.withColumn(KEY, strict_long(KEY)))


def merge_upsert(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply registry changes to the current registry (National_Number bigint in ``current``,
    raw in ``changes``): per citizen the newest of both by the current-row order; new
    citizens are inserted, nobody is deleted, and applying the same changes again changes
    nothing."""
    keyed = changes.withColumn(KEY, strict_long(KEY)).select(*PERSONAL_INFO.column_names)
    return newest_per_citizen(current.select(*PERSONAL_INFO.column_names).unionByName(keyed))


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct non-NULL registry keys as bigint."""
    return registry.select(strict_long(KEY).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def registry_status_history(registry: DataFrame) -> DataFrame:
    """Validity intervals of each citizen's social status over load time.

    Rows with one stamp and different statuses resolve to the greatest status (taken as
    the later one), so each stamp carries one status; runs of equal status then merge
    into versions. Rows are first reduced (before the shuffle) to one per citizen and
    stamp, so a citizen's window holds its distinct load stamps, not its re-delivered
    rows."""
    from pyspark.sql import Window

    per_stamp = (
        registry.where(F.col("Load_Date").isNotNull())
        .select(strict_long(KEY).alias(KEY), strict_int("Social_Status_Code").alias("status"), "Load_Date")
        .groupBy(KEY, "Load_Date")
        .agg(F.max("status").alias("status"))
    )
    w = Window.partitionBy(KEY).orderBy("Load_Date")
    starts = per_stamp.withColumn("_prev", F.lag(F.struct("status")).over(w)).where(
        F.col("_prev").isNull() | ~F.col("status").eqNullSafe(F.col("_prev.status"))
    )
    return starts.select(
        KEY,
        F.col("status").alias("Social_Status_Code"),
        F.col("Load_Date").alias("valid_from"),
        F.lead("Load_Date").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def key_collision_report(registry: DataFrame, salaries: DataFrame, insured_info: DataFrame) -> DataFrame:
    """Cast keys that have two or more distinct raw spellings across the three tables."""
    spelled = None
    for name, df in (("personal_info", registry), ("salaries", salaries), ("insured_info", insured_info)):
        part = (
            df.where(F.col(KEY).isNotNull())
            .select(F.col(KEY).alias("raw"), F.lit(name).alias("table_name"))
            .distinct()
        )
        spelled = part if spelled is None else spelled.unionByName(part)
    keyed = spelled.withColumn(KEY, strict_long("raw", KEY))
    return (
        keyed.groupBy(KEY)
        .agg(
            F.count_distinct("raw").alias("spellings"),
            F.count_distinct("table_name").alias("tables_seen"),
        )
        .where(F.col("spellings") >= 2)
    )


def registry_duplicate_report(registry: DataFrame) -> DataFrame:
    """Citizens with two or more registry rows: rows, distinct rows, first and last stamp."""
    cols = PERSONAL_INFO.column_names
    per_row = keyed_registry(registry).groupBy("_key", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("_key")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("Load_Date").alias("first_load"),
            F.max("Load_Date").alias("last_load"),
        )
        .where(F.col("row_count") >= 2)
        .select(F.col("_key").alias(KEY), "row_count", "distinct_rows", "first_load", "last_load")
    )


def country_dimension(registry: DataFrame) -> DataFrame:
    """Distinct (Birth_Country_Code as int, Birth_Country) pairs, byte-wise."""
    return registry.select(strict_int("Birth_Country_Code").alias("Birth_Country_Code"), "Birth_Country").distinct()


def dimension_lookup(registry: DataFrame) -> DataFrame:
    """Registry rows left-joined to the country dimension on the code.

    The dimension is bounded by the number of country codes times their spellings;
    adaptive execution broadcasts it once its measured size is under the threshold."""
    dim = country_dimension(registry)
    rows = registry.select(
        strict_long(KEY).alias(KEY),
        strict_int("Birth_Country_Code").alias("Birth_Country_Code"),
        F.col("Birth_Country").alias("original_name"),
    )
    return rows.join(dim, "Birth_Country_Code", "left").select(
        KEY, "Birth_Country_Code", "Birth_Country", "original_name"
    )


# Staging compares text ignoring case, accents and trailing spaces; Spark's ICU
# collation with these modifiers gives the same classes for the registry's names.
STAGING_COLLATION = "UNICODE_CI_AI_RTRIM"


def collated_dimension(registry: DataFrame) -> DataFrame:
    """Country dimension under the staging collation: one row per (code, name class)."""
    pairs = registry.select(strict_int("Birth_Country_Code").alias("Birth_Country_Code"), "Birth_Country")
    classed = pairs.withColumn("_class", F.collate(F.col("Birth_Country"), STAGING_COLLATION))
    return (
        classed.groupBy("Birth_Country_Code", "_class")
        .agg(F.min("Birth_Country").alias("Birth_Country"), F.count_distinct("Birth_Country").alias("name_variants"))
        .select("Birth_Country_Code", "Birth_Country", "name_variants")
    )


def insured_person_profile(insured_info: DataFrame, registry: DataFrame) -> DataFrame:
    """Each insurance number with its bridged national number and current registry attributes."""
    bridge = insured_info.select(
        "Social_Security_Number", strict_long(KEY).alias(KEY), "Load_Date"
    )
    people = bridge.select("Social_Security_Number").distinct()
    best = (
        bridge.where(F.col(KEY).isNotNull())
        .groupBy("Social_Security_Number")
        .agg(F.max(F.struct(F.col("Load_Date"), (-F.col(KEY)).alias("neg"))).alias("_b"))
        .select("Social_Security_Number", (-F.col("_b.neg")).alias(KEY))
    )
    current = latest_per_key(registry).select(
        KEY,
        strict_int("Gender").alias("Gender"),
        "Birth_Date",
        strict_int("Birth_Governorate_Code").alias("Birth_Governorate_Code"),
        "IS_Alive",
        F.lit(True).alias("in_registry"),
    )
    return (
        people.join(best, "Social_Security_Number", "left")
        .join(current, KEY, "left")
        .select(
            F.col("Social_Security_Number").cast("bigint").alias("Social_Security_Number"),
            KEY,
            F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
            "Gender",
            "Birth_Date",
            "Birth_Governorate_Code",
            "IS_Alive",
        )
    )


# --- reference SQL (DuckDB) over the staging tables ---------------------------------------

REGISTRY_KEY_COLLISIONS_SQL = """
WITH raw AS (SELECT National_Number AS raw, 'personal_info' AS t FROM personal_info
             UNION SELECT National_Number, 'salaries' FROM salaries
             UNION SELECT National_Number, 'insured_info' FROM insured_info),
k AS (SELECT CAST(trim(raw) AS BIGINT) AS National_Number, raw, t FROM raw WHERE raw IS NOT NULL)
SELECT National_Number, count(DISTINCT raw) AS spellings, count(DISTINCT t) AS tables_seen
FROM k GROUP BY 1 HAVING count(DISTINCT raw) >= 2
"""

REGISTRY_DUPLICATES_SQL = """
WITH k AS (SELECT *, CAST(trim(National_Number) AS BIGINT) AS _k FROM personal_info),
d AS (SELECT _k, count(*) AS n FROM (SELECT DISTINCT * FROM k) GROUP BY _k)
SELECT k._k AS National_Number, count(*) AS row_count, any_value(d.n) AS distinct_rows,
       min(Load_Date) AS first_load, max(Load_Date) AS last_load
FROM k JOIN d USING (_k) GROUP BY k._k HAVING count(*) >= 2
"""

COUNTRY_LOOKUP_SQL = """
WITH dim AS (SELECT DISTINCT CAST(trim(Birth_Country_Code) AS INTEGER) AS code, Birth_Country FROM personal_info)
SELECT CAST(trim(p.National_Number) AS BIGINT) AS National_Number,
       CAST(trim(p.Birth_Country_Code) AS INTEGER) AS Birth_Country_Code,
       dim.Birth_Country, p.Birth_Country AS original_name
FROM personal_info p LEFT JOIN dim ON CAST(trim(p.Birth_Country_Code) AS INTEGER) = dim.code
"""

STATUS_HISTORY_SQL = """
WITH s AS (SELECT CAST(trim(National_Number) AS BIGINT) AS k, Load_Date,
                  max(CAST(trim(Social_Status_Code) AS INTEGER)) AS status
           FROM personal_info WHERE Load_Date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, lag(status) OVER (PARTITION BY k ORDER BY Load_Date) AS prev,
             row_number() OVER (PARTITION BY k ORDER BY Load_Date) AS rn FROM s),
v AS (SELECT * FROM f WHERE rn = 1 OR status IS DISTINCT FROM prev)
SELECT k AS National_Number, status AS Social_Status_Code, Load_Date AS valid_from,
       lead(Load_Date) OVER (PARTITION BY k ORDER BY Load_Date) AS valid_to,
       lead(Load_Date) OVER (PARTITION BY k ORDER BY Load_Date) IS NULL AS is_current
FROM v
"""

INSURED_PROFILE_SQL = """
WITH b AS (SELECT Social_Security_Number, k FROM (
             SELECT Social_Security_Number, CAST(trim(National_Number) AS BIGINT) AS k,
                    row_number() OVER (PARTITION BY Social_Security_Number
                        ORDER BY Load_Date DESC NULLS LAST, CAST(trim(National_Number) AS BIGINT)) AS r
             FROM insured_info WHERE National_Number IS NOT NULL) WHERE r = 1),
c AS (SELECT * FROM (
        SELECT CAST(trim(National_Number) AS BIGINT) AS k, Gender, Birth_Date, Birth_Governorate_Code, IS_Alive,
               row_number() OVER (PARTITION BY CAST(trim(National_Number) AS BIGINT) ORDER BY
                   Load_Date DESC NULLS LAST, Social_Status_Code DESC NULLS LAST, First_Name DESC NULLS LAST,
                   Second_Name DESC NULLS LAST, Third_Name DESC NULLS LAST, Family_Name DESC NULLS LAST,
                   Gender DESC NULLS LAST, Religion_Code DESC NULLS LAST, Nationality_Code DESC NULLS LAST,
                   Birth_Country_Code DESC NULLS LAST, Birth_Governorate_Code DESC NULLS LAST,
                   Birth_Liwa_Code DESC NULLS LAST, Birth_Kada_Code DESC NULLS LAST, Birth_City_Code DESC NULLS LAST,
                   Birth_Date DESC NULLS LAST, Father_National_Number DESC NULLS LAST,
                   Mother_National_Number DESC NULLS LAST, Civil_Reg_Office_Code DESC NULLS LAST,
                   Civil_Registration_Number DESC NULLS LAST, Family_Book_Pub_Office_Code DESC NULLS LAST,
                   Family_Book_Number DESC NULLS LAST, Family_Book_Issue_Date DESC NULLS LAST,
                   Identity_Pub_Office_Code DESC NULLS LAST, Identity_Number DESC NULLS LAST,
                   Identity_Issue_Date DESC NULLS LAST, Identity_Expired_Date DESC NULLS LAST,
                   Passport_Pub_Office_Code DESC NULLS LAST, Passport_Number DESC NULLS LAST,
                   Passport_Issue_date DESC NULLS LAST, Passport_Expired_date DESC NULLS LAST,
                   Passport_File_Office_Code DESC NULLS LAST, Passport_File_Number DESC NULLS LAST,
                   IS_Alive DESC NULLS LAST, FAM_STS DESC NULLS LAST, Mother_Name DESC NULLS LAST,
                   Birth_Country DESC NULLS LAST) AS r
        FROM personal_info) WHERE r = 1)
SELECT CAST(p.Social_Security_Number AS BIGINT) AS Social_Security_Number, b.k AS National_Number,
       c.k IS NOT NULL AS in_registry, CAST(trim(c.Gender) AS INTEGER) AS Gender, c.Birth_Date,
       CAST(trim(c.Birth_Governorate_Code) AS INTEGER) AS Birth_Governorate_Code, c.IS_Alive
FROM (SELECT DISTINCT Social_Security_Number FROM insured_info) p
LEFT JOIN b USING (Social_Security_Number) LEFT JOIN c ON b.k = c.k
"""
