"""Reports for social aid and benefit-fraud review, across the registry and the insurance tables.

Payments are summed per person before they meet families or links, so repeated registry and
insurance rows never multiply them. The summed side is stored first: adaptive execution can then
split a join in which one parent or insurance number holds much of the other side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.casts import strict_long
from civicflow.operators.analytics import CURRENT_REGISTRY_SQL
from civicflow.operators.components import stored
from civicflow.operators.registry import latest_per_key

KEY = "National_Number"
SSN = "Social_Security_Number"
FATHER, MOTHER = "Father_National_Number", "Mother_National_Number"
ADULT_AGE = 18


def family_income(registry: DataFrame, salaries: DataFrame, as_of: dt.date) -> DataFrame:
    """Children, minors and both parents' salaries of each couple that current citizens record.

    Minors are living children under ADULT_AGE on ``as_of``. Parents need not be registered
    themselves, and a person recorded as both parents earns once. ``total_salary`` is NULL where
    neither parent has an amount."""
    minor = (F.col("IS_Alive") == "1") & (F.col("Birth_Date") > F.add_months(F.lit(as_of), -12 * ADULT_AGE))
    couples = latest_per_key(registry).select(
        strict_long(FATHER).alias(FATHER), strict_long(MOTHER).alias(MOTHER), minor.alias("minor")
    ).where(F.col(FATHER).isNotNull() & F.col(MOTHER).isNotNull()).groupBy(FATHER, MOTHER).agg(
        F.count("*").alias("children"), F.count_if("minor").alias("minors"))
    earned = salaries.groupBy(strict_long(KEY).alias("parent")).agg(
        F.count("*").alias("records"), F.sum("Salary").alias("salary"))
    parents = couples.withColumn("parent", F.explode(F.array_distinct(F.array(FATHER, MOTHER))))
    return parents.join(stored(earned)[0], "parent", "left").groupBy(FATHER, MOTHER, "children", "minors").agg(
        F.count("records").cast("int").alias("earners"), F.sum("salary").cast("decimal(20,3)").alias("total_salary"))


def payments_to_deceased(
    registry: DataFrame, salaries: DataFrame, insured_info: DataFrame, transactions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Citizens recorded as dead who still draw a pension or have a salary period running on ``as_of``.

    Periods belong to every citizen whom some row of ``insured_info`` ties to their insurance number."""
    dead = stored(latest_per_key(registry).where(F.col("IS_Alive") == "0").select(KEY))[0]
    pensions = salaries.where(F.upper(F.trim("Pension_Active")) == "Y").select(
        strict_long(KEY).alias(KEY), "RATDISB").join(dead, KEY, "left_semi").select(
        KEY, F.lit(1).cast("long").alias("pensions"), "RATDISB", F.lit(0).cast("long").alias("periods"))
    running = transactions.where(
        (F.col("Start_Date") <= F.lit(as_of)) & (F.col("End_Date").isNull() | (F.col("End_Date") >= F.lit(as_of)))
    ).groupBy(SSN).agg(F.count("*").alias("periods"))
    links = insured_info.select(SSN, strict_long(KEY).alias(KEY)).join(dead, KEY, "left_semi").distinct()
    periods = links.join(stored(running)[0], SSN).select(
        KEY, F.lit(0).cast("long").alias("pensions"), F.lit(None).cast("decimal(10,3)").alias("RATDISB"), "periods")
    return pensions.unionByName(periods).groupBy(KEY).agg(
        F.sum("pensions").alias("active_pensions"), F.sum("RATDISB").cast("decimal(20,3)").alias("pension_total"),
        F.sum("periods").alias("running_periods"))


def identity_link_conflicts(insured_info: DataFrame, salaries: DataFrame) -> DataFrame:
    """Insurance numbers tied to several citizens, and citizens tied to several insurance numbers.

    ``partners`` counts different numbers on the other side over both tables, ``bridge_partners``
    those that ``insured_info`` holds. Each link is reduced to one row before either side is counted."""
    def links(df: DataFrame, bridge: int) -> DataFrame:
        return df.select(F.col(SSN).cast("long").alias("insurance"), strict_long(KEY).alias("national"), F.lit(bridge).alias("bridge"))

    pairs = links(insured_info, 1).unionByName(links(salaries, 0)).where("insurance IS NOT NULL AND national IS NOT NULL")
    pairs = pairs.groupBy("insurance", "national").agg(F.max("bridge").alias("bridge"))
    sides = F.array(*[F.struct(F.lit(side).alias("number_type"), F.col(side).alias("number")) for side in ("insurance", "national")])
    return pairs.select(F.inline(sides), "bridge").groupBy("number_type", "number").agg(
        F.count("*").alias("partners"), F.sum("bridge").alias("bridge_partners")).where("partners >= 2")


FAMILY_INCOME_SQL = """
WITH c AS (""" + CURRENT_REGISTRY_SQL + """),
f AS (SELECT CAST(trim(Father_National_Number) AS BIGINT) AS father, CAST(trim(Mother_National_Number) AS BIGINT) AS mother,
             count(*) AS children,
             count(*) FILTER (IS_Alive = '1' AND Birth_Date > DATE '2008-01-01') AS minors
      FROM c WHERE Father_National_Number IS NOT NULL AND Mother_National_Number IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(trim(National_Number) AS BIGINT) AS k, sum(Salary) AS paid FROM salaries GROUP BY 1)
SELECT father AS Father_National_Number, mother AS Mother_National_Number, children, minors,
       CAST((a.k IS NOT NULL)::INTEGER + (b.k IS NOT NULL)::INTEGER AS INTEGER) AS earners,
       CAST(CASE WHEN a.paid IS NULL AND b.paid IS NULL THEN NULL
                 ELSE coalesce(a.paid, 0) + coalesce(b.paid, 0) END AS DECIMAL(20,3)) AS total_salary
FROM f LEFT JOIN s a ON a.k = father LEFT JOIN s b ON b.k = mother AND mother <> father
"""

PAYMENTS_TO_DECEASED_SQL = """
WITH d AS (SELECT _k AS k FROM (""" + CURRENT_REGISTRY_SQL + """) WHERE IS_Alive = '0'),
p AS (SELECT CAST(trim(National_Number) AS BIGINT) AS k, count(*) AS n, sum(RATDISB) AS total
      FROM salaries WHERE upper(trim(Pension_Active)) = 'Y' GROUP BY 1),
l AS (SELECT DISTINCT CAST(trim(National_Number) AS BIGINT) AS k, Social_Security_Number FROM insured_info),
r AS (SELECT k, count(*) AS n FROM l JOIN insured_transaction USING (Social_Security_Number)
      WHERE Start_Date <= DATE '2026-03-31' AND coalesce(End_Date, DATE '9999-12-31') >= DATE '2026-03-31' GROUP BY 1)
SELECT k AS National_Number, coalesce(p.n, 0) AS active_pensions, CAST(p.total AS DECIMAL(20,3)) AS pension_total,
       coalesce(r.n, 0) AS running_periods
FROM d LEFT JOIN p USING (k) LEFT JOIN r USING (k) WHERE p.n > 0 OR r.n > 0
"""

IDENTITY_LINK_CONFLICTS_SQL = """
WITH b AS (SELECT DISTINCT CAST(Social_Security_Number AS BIGINT) AS s, CAST(trim(National_Number) AS BIGINT) AS k
           FROM insured_info WHERE Social_Security_Number IS NOT NULL AND National_Number IS NOT NULL),
l AS (SELECT * FROM b UNION SELECT CAST(Social_Security_Number AS BIGINT), CAST(trim(National_Number) AS BIGINT)
      FROM salaries WHERE Social_Security_Number IS NOT NULL AND National_Number IS NOT NULL),
m AS (SELECT l.s, l.k, b.s IS NOT NULL AS bridged FROM l LEFT JOIN b ON l.s = b.s AND l.k = b.k)
SELECT 'insurance' AS number_type, s AS number, count(*) AS partners, count(*) FILTER (bridged) AS bridge_partners
FROM m GROUP BY s HAVING count(*) >= 2
UNION ALL
SELECT 'national', k, count(*), count(*) FILTER (bridged) FROM m GROUP BY k HAVING count(*) >= 2
"""
