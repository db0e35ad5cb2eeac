"""Linking salary records whose national number finds no citizen to likely citizens.

Salary records carry no names, so evidence comes from the other keys they share with the
registry:

* bridge: the record's insurance number has insured_info rows whose national number is a
  registered citizen;
* near_number: a registered number differs from the orphan number (as ten digits,
  zero-padded) in one digit, or by swapping two adjacent digits, the usual typing slips.

Both are equi-joins on blocking keys, never a comparison of all pairs: a substitution
candidate shares one of the ten "one digit masked" forms with the orphan, and a swap
candidate equals one of the orphan's nine swapped forms. Orphan records are first
reduced to distinct (number, insurance number) pairs with their record counts.

All joins are sort-merge joins. A size estimate does not see that a number becomes ten forms or
has several candidates, so Spark would take such a side for small and broadcast it through the driver.

Each candidate gets a score (2 for a bridge link, 1 for a near number, added when both
agree) and is described by the citizen's names, birth date, birth place and parents so a
reviewer can confirm it; candidates of one orphan pair are ranked by score, then by the
smaller number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.casts import strict_long
from civicflow.operators.registry import latest_per_key

KEY = "National_Number"
SSN = "Social_Security_Number"
DIGITS = 10


def _padded(c) -> F.Column:
    return F.lpad(c.cast("string"), DIGITS, "0")


def _masked_forms(number: F.Column) -> F.Column:
    """The ten forms of a padded number with one position replaced by '_'."""
    text = _padded(number)
    return F.array(*[F.overlay(text, F.lit("_"), i + 1, 1) for i in range(DIGITS)])


def _swapped_forms(number: F.Column) -> F.Column:
    """The nine forms of a padded number with two adjacent digits swapped."""
    text = _padded(number)
    forms = []
    for i in range(DIGITS - 1):
        forms.append(
            F.concat(
                F.substring(text, 1, i),
                F.substring(text, i + 2, 1),
                F.substring(text, i + 1, 1),
                F.substring(text, i + 3, DIGITS),
            )
        )
    return F.array(*forms)


def orphan_salary_pairs(registry_keys: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct (orphan number, insurance number) of salary records with no citizen, with
    how many records each pair holds."""
    keyed = salaries.select(strict_long(KEY).alias(KEY), SSN).where(F.col(KEY).isNotNull())
    pairs = keyed.groupBy(KEY, SSN).agg(F.count(F.lit(1)).alias("records"))
    return pairs.join(registry_keys.hint("merge"), KEY, "left_anti")


def fuzzy_citizen_match(registry: DataFrame, salaries: DataFrame, insured_info: DataFrame) -> DataFrame:
    """Candidate citizens for salary records whose national number is not registered."""
    citizens = latest_per_key(registry)
    keys = citizens.select(KEY)
    orphans = orphan_salary_pairs(keys, salaries)

    bridge = (
        insured_info.select(SSN, strict_long(KEY).alias("candidate"))
        .where(F.col("candidate").isNotNull())
        .distinct()
        .join(keys.withColumnRenamed(KEY, "candidate").hint("merge"), "candidate", "left_semi")
    )
    by_bridge = orphans.join(bridge.hint("merge"), SSN).select(KEY, SSN, "records", "candidate", F.lit("bridge").alias("method"))

    orphan_numbers = orphans.select(KEY).distinct()
    masked_orphans = orphan_numbers.select(KEY, F.explode(_masked_forms(F.col(KEY))).alias("_form"))
    masked_keys = keys.select(F.col(KEY).alias("candidate"), F.explode(_masked_forms(F.col(KEY))).alias("_form"))
    substituted = masked_orphans.join(masked_keys.hint("merge"), "_form").where(F.col("candidate") != F.col(KEY)).select(
        KEY, "candidate"
    )
    swapped_orphans = orphan_numbers.select(KEY, F.explode(_swapped_forms(F.col(KEY))).alias("_form"))
    swapped = swapped_orphans.join(
        keys.select(F.col(KEY).alias("candidate"), _padded(F.col(KEY)).alias("_form")).hint("merge"), "_form"
    ).where(F.col("candidate") != F.col(KEY)).select(KEY, "candidate")
    near = substituted.unionByName(swapped).distinct()
    by_number = orphans.join(near.hint("merge"), KEY).select(
        KEY, SSN, "records", "candidate", F.lit("near_number").alias("method")
    )

    scored = (
        by_bridge.unionByName(by_number)
        .groupBy(KEY, SSN, "records", "candidate")
        .agg(
            F.sort_array(F.collect_set("method")).alias("methods"),
            F.sum(F.when(F.col("method") == "bridge", 2).otherwise(1)).cast("int").alias("score"),
        )
    )
    rank = Window.partitionBy(KEY, SSN).orderBy(F.col("score").desc(), F.col("candidate").asc())
    described = scored.join(
        citizens.select(
            F.col(KEY).alias("candidate"),
            "First_Name",
            "Family_Name",
            "Birth_Date",
            "Birth_Governorate_Code",
            "Father_National_Number",
            "Mother_National_Number",
        ).hint("merge"),
        "candidate",
    )
    return described.select(
        KEY,
        F.col(SSN),
        F.col("records").cast("bigint").alias("records"),
        F.col("candidate").alias("candidate_national_number"),
        F.array_join("methods", "+").alias("evidence"),
        "score",
        F.row_number().over(rank).cast("int").alias("candidate_rank"),
        F.trim("First_Name").alias("first_name"),
        F.trim("Family_Name").alias("family_name"),
        "Birth_Date",
        "Birth_Governorate_Code",
        strict_long("Father_National_Number").alias("father_national_number"),
        strict_long("Mother_National_Number").alias("mother_national_number"),
    )
