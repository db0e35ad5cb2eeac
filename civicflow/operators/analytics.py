"""Payroll, pension, coverage and population reports over the staging tables.

Every report is a grouped aggregate or a per-person window, so Spark aggregates
partially on the map side before a shuffle and a hot key (one employer holds about a
tenth of all salary rows) never collects into a single task:

* distinct counts per group are planned by Spark as an aggregate over (group, value)
  first, whose shuffle is hashed on both columns and so spreads a hot group;
* "latest row" choices use ``max`` over a struct of the ordering columns, a
  combinable aggregate, instead of ranking whole groups;
* windows are partitioned by a person (insurance or national number), whose rows are
  few by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.casts import diplomat_flag, strict_int, strict_long
from civicflow.operators.components import stored
from civicflow.operators.ranking import with_positions
from civicflow.operators.registry import latest_per_key, registry_keys

KEY = "National_Number"
SSN = "Social_Security_Number"

GAP_COLUMNS = ("first_year", "last_year", "years")

# An open period (NULL End_Date) runs to the last representable day.
OPEN_END = dt.date(9999, 12, 31)


def registered_salaries(registry: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary rows (key as bigint) whose key is in the registry, each kept once."""
    keyed = salaries.withColumn(KEY, strict_long(KEY))
    # adaptive execution splits a hot key only in a join of stored tables
    return keyed.join(stored(registry_keys(registry))[0], KEY, "left_semi")


def salary_by_sector_month(registry: DataFrame, salaries: DataFrame) -> DataFrame:
    """Monthly payroll per sector for registered citizens."""
    rows = registered_salaries(registry, salaries).where(F.col("Last_Subscription_Date").isNotNull())
    return (
        rows.withColumn("month", F.trunc("Last_Subscription_Date", "month"))
        .groupBy("Sector", "month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(KEY).alias("people"),
            F.sum("Salary").cast("decimal(20,3)").alias("total_salary"),
        )
    )


def top_workplaces_by_payroll(salaries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` employers by total salary, with records, people and the usual name.

    One scan and one aggregate per employer: the usual name is the aggregate's mode of
    the trimmed, lower-cased names (the smallest among equally frequent ones), so the
    dominant employer is combined from per-task partial buffers like every other."""
    wnn = "Workplace_National_Number"
    totals = (
        salaries.where(F.col(wnn).isNotNull())
        .groupBy(wnn)
        .agg(
            F.sum("Salary").cast("decimal(20,3)").alias("total_salary"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(strict_long(KEY)).alias("people"),
            F.mode(F.lower(F.trim("Workplace_Name")), deterministic=True).alias("workplace_name"),
        )
    )
    leaders = totals.orderBy(F.col("total_salary").desc_nulls_last(), F.col(wnn).asc()).limit(top)
    ranking = Window.orderBy(F.col("total_salary").desc_nulls_last(), F.col(wnn).asc())
    return leaders.select(
        F.row_number().over(ranking).cast("int").alias("rank"),
        wnn,
        "workplace_name",
        "total_salary",
        "records",
        "people",
    )


def latest_yearly_salary(yearly: DataFrame) -> DataFrame:
    """One row per (insurance number, year): greatest Load_Date, then greatest amount."""
    best = yearly.groupBy(SSN, "Salary_Year").agg(
        F.max(F.struct("Load_Date", "Salary_Amount")).alias("_b")
    )
    return best.select(SSN, "Salary_Year", F.col("_b.Salary_Amount").alias("Salary_Amount"))


def insurance_bridge(insured_info: DataFrame) -> DataFrame:
    """Per insurance number, the national number (bigint) of its newest bridge row with one
    (greatest Load_Date, NULL oldest; tie: smallest national number)."""
    rows = insured_info.select(SSN, strict_long(KEY).alias(KEY), "Load_Date").where(F.col(KEY).isNotNull())
    return (
        rows.groupBy(SSN)
        .agg(F.max(F.struct(F.col("Load_Date"), (-F.col(KEY)).alias("neg"))).alias("_b"))
        .select(SSN, (-F.col("_b.neg")).alias(KEY))
    )


def yearly_salary_by_governorate(yearly: DataFrame, insured_info: DataFrame, registry: DataFrame) -> DataFrame:
    """Insured yearly salary per birth governorate of the current citizen and year."""
    citizens = latest_per_key(registry).select(
        KEY, strict_int("Birth_Governorate_Code").alias("Birth_Governorate_Code")
    )
    linked = (
        latest_yearly_salary(yearly)
        .join(insurance_bridge(insured_info), SSN, "left")
        .join(citizens, KEY, "left")
    )
    return linked.groupBy("Birth_Governorate_Code", "Salary_Year").agg(
        F.count_distinct(SSN).alias("people"),
        F.sum("Salary_Amount").cast("decimal(19,1)").alias("total_amount"),
    )


def salary_yoy_change(yearly: DataFrame) -> DataFrame:
    """Each person's yearly salary against their previous recorded year."""
    w = Window.partitionBy(SSN).orderBy("Salary_Year")
    cur = latest_yearly_salary(yearly)
    return cur.select(
        SSN,
        "Salary_Year",
        "Salary_Amount",
        F.lag("Salary_Year").over(w).alias("prev_year"),
        F.lag("Salary_Amount").over(w).alias("prev_amount"),
    ).select(
        SSN,
        "Salary_Year",
        "Salary_Amount",
        "prev_year",
        "prev_amount",
        (F.col("Salary_Amount") - F.col("prev_amount")).cast("decimal(10,1)").alias("change"),
        (F.col("Salary_Year") - F.col("prev_year")).cast("int").alias("gap_years"),
    )


def coverage_spells(transactions: DataFrame) -> DataFrame:
    """Merge each person's periods that overlap or touch into continuous spells.

    Gaps and islands: ordered by start, a period opens a new spell when it starts more
    than one day after the latest end seen so far for the person. Periods starting on the
    same day always share a spell, so they are first reduced (before the shuffle) to one
    row per person and start day; the ordered window then runs over a person's distinct
    start days, a number bounded by the calendar however many rows the person holds."""
    periods = transactions.select(
        SSN, "Start_Date", F.coalesce("End_Date", F.lit(OPEN_END)).alias("_end")
    ).where(F.col("_end") >= F.col("Start_Date"))
    days = periods.groupBy(SSN, "Start_Date").agg(
        F.max("_end").alias("_end"), F.count(F.lit(1)).alias("_periods")
    )
    order = Window.partitionBy(SSN).orderBy("Start_Date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = days.withColumn("_reach", F.max("_end").over(before)).withColumn(
        "_new",
        F.when(F.col("_reach").isNull() | (F.datediff("Start_Date", "_reach") > 1), 1).otherwise(0),
    )
    spells = marked.withColumn("_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        spells.groupBy(SSN, "_spell")
        .agg(
            F.min("Start_Date").alias("spell_start"),
            F.max("_end").alias("spell_end"),
            F.sum("_periods").alias("periods"),
        )
        .select(
            SSN,
            "spell_start",
            "spell_end",
            "periods",
            F.when(F.col("spell_end") == F.lit(OPEN_END), F.lit(None))
            .otherwise(F.datediff("spell_end", "spell_start") + 1)
            .cast("int")
            .alias("days"),
        )
    )


def overlapping_transactions(transactions: DataFrame) -> DataFrame:
    """Pairs of one person's periods (by message number) that share at least one day.

    Output-sensitive: no pair is formed unless it overlaps. Each person's periods are
    ranked by start; a period overlaps exactly the later-ranked periods that start on or
    before its end, which are the ranks just after its own up to the number of the
    person's periods starting on or before that end. Those counts come from a calendar
    of starts per person and day (a running sum over days, so its size is bounded by the
    calendar, not by the person's row count), and the pairs are generated from rank
    ranges and joined back on (person, rank), a key held by one row. A person holding a
    third of all periods therefore costs work in proportion to the pairs it really has.
    A period ending before it starts covers no day and pairs with nothing."""
    rows = (
        transactions.where(F.col("message_num").isNotNull())
        .select(SSN, "message_num", "Start_Date", F.coalesce("End_Date", F.lit(OPEN_END)).alias("_end"), "End_Date")
        .where(F.col("_end") >= F.col("Start_Date"))
        .distinct()
    )
    marks = rows.select(
        SSN,
        F.explode(
            F.array(
                F.struct(F.col("Start_Date").alias("_day"), F.lit(1).alias("_start")),
                F.struct(F.col("_end").alias("_day"), F.lit(0).alias("_start")),
            )
        ).alias("_m"),
    ).select(SSN, "_m._day", "_m._start")
    by_day = Window.partitionBy(SSN).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    calendar = (
        marks.groupBy(SSN, "_day")
        .agg(F.sum("_start").alias("_starts"))
        .withColumn("_through", F.sum("_starts").over(by_day))
    )
    same_start = Window.partitionBy(SSN, "Start_Date").orderBy(
        "message_num", "_end", F.col("End_Date").asc_nulls_first()
    )
    ranked = (
        rows.join(
            calendar.select(SSN, F.col("_day").alias("Start_Date"), (F.col("_through") - F.col("_starts")).alias("_before")),
            [SSN, "Start_Date"],
        )
        .join(calendar.select(SSN, F.col("_day").alias("_end"), F.col("_through").alias("_last")), [SSN, "_end"])
        .withColumn("_rank", F.col("_before") + F.row_number().over(same_start))
    )
    ranked = ranked.select(SSN, "_rank", "_last", "message_num", "Start_Date", "_end", "End_Date")
    later = ranked.where(F.col("_last") > F.col("_rank")).select(
        SSN,
        F.col("message_num").alias("_m1"),
        F.col("Start_Date").alias("_s1"),
        F.col("_end").alias("_e1"),
        F.col("End_Date").alias("_o1"),
        F.explode(F.sequence(F.col("_rank") + 1, F.col("_last"))).alias("_rank"),
    )
    other = ranked.select(
        SSN,
        "_rank",
        F.col("message_num").alias("_m2"),
        F.col("Start_Date").alias("_s2"),
        F.col("_end").alias("_e2"),
        F.col("End_Date").alias("_o2"),
    )
    pairs = later.join(other, [SSN, "_rank"]).where(F.col("_m1") != F.col("_m2"))
    both_open = F.col("_o1").isNull() & F.col("_o2").isNull()
    shared = F.datediff(F.least("_e1", "_e2"), F.greatest("_s1", "_s2")) + 1
    return pairs.groupBy(
        SSN,
        F.least("_m1", "_m2").alias("message_num_a"),
        F.greatest("_m1", "_m2").alias("message_num_b"),
    ).agg(F.max(F.when(both_open, F.lit(None)).otherwise(shared).cast("int")).alias("overlap_days"))


def citizen_income_profile(registry: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per registered citizen: salary records, total and latest salary, active pension.

    Salaries are aggregated per key before the join, so the join moves one row per
    person rather than every salary row."""
    per_key = (
        salaries.withColumn(KEY, strict_long(KEY))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("Salary").cast("decimal(20,3)").alias("total_salary"),
            F.max(F.struct("Last_Subscription_Date", "Salary")).alias("_latest"),
            F.max((F.upper(F.trim("Pension_Active")) == F.lit("Y")).cast("int")).alias("_active"),
        )
    )
    return registry_keys(registry).join(per_key, KEY, "left").select(
        KEY,
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "total_salary",
        F.col("_latest.Salary").alias("latest_salary"),
        F.coalesce(F.col("_active") == 1, F.lit(False)).alias("has_active_pension"),
    )


def pension_summary(salaries: DataFrame) -> DataFrame:
    """Pensions by normalised type and activity: records, pensioners, disbursement."""
    rows = salaries.where(F.col("Pension_Type").isNotNull()).select(
        F.lower(F.trim("Pension_Type")).alias("pension_type"),
        F.upper(F.trim("Pension_Active")).alias("pension_active"),
        strict_long(KEY).alias(KEY),
        "RATDISB",
    )
    return rows.groupBy("pension_type", "pension_active").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(KEY).alias("pensioners"),
        F.sum("RATDISB").cast("decimal(20,3)").alias("total_ratdisb"),
    )


def document_expiry_report(registry: DataFrame, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Living current citizens with an identity card or passport expiring by as_of + horizon."""
    current = latest_per_key(registry).where(F.col("IS_Alive") == F.lit("1"))
    docs = current.select(
        KEY,
        F.explode(
            F.array(
                F.struct(F.lit("identity").alias("document"), F.col("Identity_Expired_Date").alias("expiry_date")),
                F.struct(F.lit("passport").alias("document"), F.col("Passport_Expired_date").alias("expiry_date")),
            )
        ).alias("_d"),
    ).select(KEY, "_d.document", "_d.expiry_date")
    limit = as_of + dt.timedelta(days=horizon_days)
    return docs.where(F.col("expiry_date").isNotNull() & (F.col("expiry_date") <= F.lit(limit))).select(
        KEY, "document", "expiry_date", F.datediff("expiry_date", F.lit(as_of)).alias("days_left")
    )


def whole_years(born: str, as_of: dt.date):
    """Completed years from ``born`` to ``as_of``."""
    ref = F.lit(as_of)
    not_yet = (F.month(ref) < F.month(born)) | (
        (F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))
    )
    return F.year(ref) - F.year(born) - F.when(not_yet, 1).otherwise(0)


def age_band_by_country(registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Current citizens per birth country and ten-year age band, with diplomats."""
    current = latest_per_key(registry).select(
        strict_int("Birth_Country_Code").alias("Birth_Country_Code"),
        (F.floor(whole_years("Birth_Date", as_of) / 10) * 10).cast("int").alias("age_band"),
        diplomat_flag("Passport_Number").alias("_dip"),
    )
    return current.groupBy("Birth_Country_Code", "age_band").agg(
        F.count(F.lit(1)).alias("citizens"), F.sum("_dip").cast("bigint").alias("diplomats")
    )


def payroll_concentration(salaries: DataFrame, percent: int = 1) -> DataFrame:
    """Per month the share of all salary that the top ``percent`` of employers paid, rounded up to
    whole employers.

    Rows are summed up per month and employer before anything is ranked. Rows without an employer count
    in the month's totals only."""
    month = F.trunc("Last_Subscription_Date", "month").alias("month")
    payroll = salaries.where(F.col("Last_Subscription_Date").isNotNull()).groupBy(
        month, F.col("Workplace_National_Number").alias("employer")
    ).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("Salary"), F.lit(0)).cast("decimal(20,3)").alias("paid"))
    known = payroll.where(F.col("employer").isNotNull()).withColumn("_less", -F.col("paid"))
    placed = with_positions(known, ["month"], ["_less", "employer"])
    top = F.col("position") < F.ceil(F.col("size") * percent / 100)
    unknown = payroll.where(F.col("employer").isNull()).withColumns({"position": F.lit(None), "size": F.lit(None)})
    sums = placed.drop("_less").unionByName(unknown).groupBy("month").agg(
        F.count("employer").alias("employers"),
        F.count_if(top).alias("top_employers"),
        F.sum("rows").alias("records"),
        F.coalesce(F.sum(F.when(top, F.col("rows"))), F.lit(0)).alias("top_records"),
        F.sum("paid").cast("decimal(20,3)").alias("total_salary"),
        F.coalesce(F.sum(F.when(top, F.col("paid"))), F.lit(0)).cast("decimal(20,3)").alias("top_salary"),
    )
    share = F.when(F.col("total_salary") != 0, F.col("top_salary").cast("double") / F.col("total_salary").cast("double"))
    return sums.withColumn("top_share", share)


def insured_without_salary(insured_info: DataFrame, yearly: DataFrame, transactions: DataFrame) -> DataFrame:
    """Runs of years in which an insured person of the bridge has neither a yearly salary nor a day in a
    salary period, between the first and the last year of all yearly salaries.

    Covered years are kept as intervals, at most one for each year that one starts in. With an empty
    interval on either side of the whole range, every gap lies between two neighbours."""
    first, last = yearly.agg(F.min("Salary_Year").cast("int").alias("a"), F.max("Salary_Year").cast("int").alias("b")).first()
    if first is None:
        return insured_info.select(F.col(SSN).cast("bigint").alias(SSN), *[F.lit(0).alias(c) for c in GAP_COLUMNS]).limit(0)
    years = yearly.select(SSN, F.col("Salary_Year").cast("int").alias("start")).withColumn("end", F.col("start"))
    valid = F.col("End_Date").isNull() | (F.col("End_Date") >= F.col("Start_Date"))
    periods = transactions.where(valid).select(
        SSN, F.greatest(F.year("Start_Date"), F.lit(first)).alias("start"),
        F.least(F.coalesce(F.year("End_Date"), F.lit(last)), F.lit(last)).alias("end")).where("start <= end")
    covered = years.unionByName(periods).withColumn("_insured", F.lit(False))
    edges = F.explode(F.array(F.lit(first - 1), F.lit(last + 1)))
    people = insured_info.select(SSN).distinct().select(SSN, edges.alias("start")).withColumn("end", F.col("start"))
    spans = covered.unionByName(people.withColumn("_insured", F.lit(True))).groupBy(SSN, "start").agg(
        F.max("end").alias("end"), F.max("_insured").alias("_insured"))
    person = Window.partitionBy(SSN)
    reached = F.max("end").over(person.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    gaps = spans.select(SSN, F.max("_insured").over(person).alias("_insured"),
                        (reached + 1).alias("first_year"), (F.col("start") - 1).alias("last_year"))
    return gaps.where("_insured and first_year <= last_year").select(
        F.col(SSN).cast("bigint").alias(SSN), "first_year", "last_year",
        (F.col("last_year") - F.col("first_year") + 1).alias("years"))


def approx_distinct_insured_by_workplace(salaries: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per employer: exact records and a HyperLogLog estimate of distinct insured people.

    The sketch is a fixed-size combinable buffer, so the dominant employer is merged
    from per-task partial sketches without shuffling its rows' values."""
    wnn = "Workplace_National_Number"
    return (
        salaries.where(F.col(wnn).isNotNull())
        .groupBy(wnn)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(SSN).cast("bigint"), F.lit(sketch_bits))).alias("approx_people"),
        )
    )


def approx_salary_quantiles(salaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sector: exact records and approximate 25/50/75/90th salary percentiles."""
    q = F.percentile_approx("Salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = (
        salaries.where(F.col("Salary").isNotNull())
        .groupBy("Sector")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    )
    return agg.select(
        "Sector",
        "records",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_heavy_workplaces(salaries: DataFrame, share: float = 0.01) -> DataFrame:
    """Employers holding at least ``share`` of all salary rows with an employer.

    Counts per employer are combined map-side (one row per employer and task leaves a
    task), so the pass is one scan plus a shuffle of partial counts; the total is a
    scalar subquery over the same aggregate, which Spark evaluates once."""
    wnn = "Workplace_National_Number"
    counts = (
        salaries.where(F.col(wnn).isNotNull()).groupBy(wnn).agg(F.count(F.lit(1)).alias("approx_records"))
    )
    return counts.sparkSession.sql(
        "SELECT Workplace_National_Number, approx_records FROM {c} "
        "WHERE approx_records >= {share} * (SELECT sum(approx_records) FROM {c})",
        c=counts,
        share=float(share),
    )


# --- reference SQL (DuckDB) stating what each report returns, over the staging tables ---

SALARY_BY_SECTOR_MONTH_SQL = """
WITH reg AS (SELECT DISTINCT CAST(trim(National_Number) AS BIGINT) AS k FROM personal_info),
s AS (SELECT *, CAST(trim(National_Number) AS BIGINT) AS k FROM salaries)
SELECT Sector, CAST(date_trunc('month', Last_Subscription_Date) AS DATE) AS month,
       count(*) AS records, count(DISTINCT s.k) AS people,
       CAST(sum(Salary) AS DECIMAL(20,3)) AS total_salary
FROM s WHERE s.k IN (SELECT k FROM reg) AND Last_Subscription_Date IS NOT NULL
GROUP BY 1, 2
"""

TOP_WORKPLACES_BY_PAYROLL_SQL = """
WITH s AS (SELECT * FROM salaries WHERE Workplace_National_Number IS NOT NULL),
t AS (SELECT Workplace_National_Number, CAST(sum(Salary) AS DECIMAL(20,3)) AS total_salary,
             count(*) AS records, count(DISTINCT CAST(trim(National_Number) AS BIGINT)) AS people
      FROM s GROUP BY 1),
n AS (SELECT Workplace_National_Number, lower(trim(Workplace_Name)) AS name, count(*) AS c
      FROM s WHERE Workplace_Name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT Workplace_National_Number, name FROM (
           SELECT *, row_number() OVER (PARTITION BY Workplace_National_Number ORDER BY c DESC, name) AS r FROM n)
         WHERE r = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_salary DESC NULLS LAST, Workplace_National_Number) AS rank
           FROM t)
SELECT CAST(rank AS INTEGER) AS rank, r.Workplace_National_Number, b.name AS workplace_name,
       total_salary, records, people
FROM ranked r LEFT JOIN best b USING (Workplace_National_Number) WHERE rank <= 20
"""

YEARLY_SALARY_BY_GOVERNORATE_SQL = """
WITH y AS (SELECT Social_Security_Number, Salary_Year, Salary_Amount FROM (
             SELECT *, row_number() OVER (PARTITION BY Social_Security_Number, Salary_Year
                 ORDER BY Load_Date DESC NULLS LAST, Salary_Amount DESC NULLS LAST) AS r
             FROM insured_yearly_salary) WHERE r = 1),
b AS (SELECT Social_Security_Number, k FROM (
        SELECT Social_Security_Number, CAST(trim(National_Number) AS BIGINT) AS k,
               row_number() OVER (PARTITION BY Social_Security_Number
                   ORDER BY Load_Date DESC NULLS LAST, CAST(trim(National_Number) AS BIGINT)) AS r
        FROM insured_info WHERE National_Number IS NOT NULL) WHERE r = 1),
c AS (SELECT k, gov FROM (
        SELECT CAST(trim(National_Number) AS BIGINT) AS k,
               CAST(trim(Birth_Governorate_Code) AS INTEGER) AS gov,
               row_number() OVER (PARTITION BY CAST(trim(National_Number) AS BIGINT)
                   ORDER BY Load_Date DESC NULLS LAST, Social_Status_Code DESC NULLS LAST) AS r
        FROM personal_info) WHERE r = 1)
SELECT c.gov AS Birth_Governorate_Code, y.Salary_Year,
       count(DISTINCT y.Social_Security_Number) AS people,
       CAST(sum(y.Salary_Amount) AS DECIMAL(19,1)) AS total_amount
FROM y LEFT JOIN b USING (Social_Security_Number) LEFT JOIN c ON b.k = c.k
GROUP BY 1, 2
"""

SALARY_YOY_CHANGE_SQL = """
WITH y AS (SELECT Social_Security_Number, Salary_Year, Salary_Amount FROM (
             SELECT *, row_number() OVER (PARTITION BY Social_Security_Number, Salary_Year
                 ORDER BY Load_Date DESC NULLS LAST, Salary_Amount DESC NULLS LAST) AS r
             FROM insured_yearly_salary) WHERE r = 1),
l AS (SELECT *, lag(Salary_Year) OVER w AS prev_year, lag(Salary_Amount) OVER w AS prev_amount
      FROM y WINDOW w AS (PARTITION BY Social_Security_Number ORDER BY Salary_Year))
SELECT Social_Security_Number, Salary_Year, Salary_Amount, prev_year, prev_amount,
       CAST(Salary_Amount - prev_amount AS DECIMAL(10,1)) AS change,
       CAST(Salary_Year - prev_year AS INTEGER) AS gap_years
FROM l
"""

COVERAGE_SPELLS_SQL = """
WITH p AS (SELECT Social_Security_Number, Start_Date AS s, coalesce(End_Date, DATE '9999-12-31') AS e
           FROM insured_transaction WHERE coalesce(End_Date, DATE '9999-12-31') >= Start_Date),
m AS (SELECT *, max(e) OVER (PARTITION BY Social_Security_Number ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s - reach > 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY Social_Security_Number ORDER BY s, e
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM m)
SELECT Social_Security_Number, min(s) AS spell_start, max(e) AS spell_end, count(*) AS periods,
       CAST(CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) - min(s) + 1 END AS INTEGER) AS days
FROM g GROUP BY Social_Security_Number, spell
"""

OVERLAPPING_TRANSACTIONS_SQL = """
WITH r AS (SELECT DISTINCT Social_Security_Number, message_num, Start_Date AS s, End_Date,
                  coalesce(End_Date, DATE '9999-12-31') AS e
           FROM insured_transaction WHERE message_num IS NOT NULL)
SELECT a.Social_Security_Number, a.message_num AS message_num_a, b.message_num AS message_num_b,
       max(CAST(CASE WHEN a.End_Date IS NULL AND b.End_Date IS NULL THEN NULL
                ELSE least(a.e, b.e) - greatest(a.s, b.s) + 1 END AS INTEGER)) AS overlap_days
FROM r a JOIN r b ON a.Social_Security_Number = b.Social_Security_Number
  AND a.message_num < b.message_num AND greatest(a.s, b.s) <= least(a.e, b.e)
GROUP BY 1, 2, 3
"""

CITIZEN_INCOME_PROFILE_SQL = """
WITH reg AS (SELECT DISTINCT CAST(trim(National_Number) AS BIGINT) AS National_Number FROM personal_info),
s AS (SELECT CAST(trim(National_Number) AS BIGINT) AS National_Number, Salary, Last_Subscription_Date,
             Pension_Active FROM salaries),
a AS (SELECT National_Number, count(*) AS records, CAST(sum(Salary) AS DECIMAL(20,3)) AS total_salary,
             arg_max_null(Salary, (Last_Subscription_Date IS NOT NULL, Last_Subscription_Date, Salary IS NOT NULL, Salary))
                 AS latest_salary,
             bool_or(upper(trim(Pension_Active)) = 'Y') AS active
      FROM s GROUP BY 1)
SELECT National_Number, coalesce(records, 0) AS records, total_salary, latest_salary,
       coalesce(active, false) AS has_active_pension
FROM reg LEFT JOIN a USING (National_Number)
"""

PENSION_SUMMARY_SQL = """
SELECT lower(trim(Pension_Type)) AS pension_type, upper(trim(Pension_Active)) AS pension_active,
       count(*) AS records, count(DISTINCT CAST(trim(National_Number) AS BIGINT)) AS pensioners,
       CAST(sum(RATDISB) AS DECIMAL(20,3)) AS total_ratdisb
FROM salaries WHERE Pension_Type IS NOT NULL GROUP BY 1, 2
"""

CURRENT_REGISTRY_SQL = """
SELECT * FROM (
  SELECT *, CAST(trim(National_Number) AS BIGINT) AS _k,
         row_number() OVER (PARTITION BY CAST(trim(National_Number) AS BIGINT)
             ORDER BY Load_Date DESC NULLS LAST, Social_Status_Code DESC NULLS LAST,
                      First_Name DESC NULLS LAST, Second_Name DESC NULLS LAST, Third_Name DESC NULLS LAST,
                      Family_Name DESC NULLS LAST, Gender DESC NULLS LAST, Religion_Code DESC NULLS LAST,
                      Nationality_Code DESC NULLS LAST, Birth_Country_Code DESC NULLS LAST,
                      Birth_Governorate_Code DESC NULLS LAST, Birth_Liwa_Code DESC NULLS LAST,
                      Birth_Kada_Code DESC NULLS LAST, Birth_City_Code DESC NULLS LAST,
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
                      Birth_Country DESC NULLS LAST) AS _r
  FROM personal_info) WHERE _r = 1
"""

DOCUMENT_EXPIRY_REPORT_SQL = """
WITH c AS (""" + CURRENT_REGISTRY_SQL + """),
d AS (SELECT _k AS National_Number, IS_Alive, 'identity' AS document, Identity_Expired_Date AS expiry_date FROM c
      UNION ALL
      SELECT _k, IS_Alive, 'passport', Passport_Expired_date FROM c)
SELECT National_Number, document, expiry_date, CAST(expiry_date - DATE '2026-03-31' AS INTEGER) AS days_left
FROM d WHERE IS_Alive = '1' AND expiry_date IS NOT NULL AND expiry_date <= DATE '2026-03-31' + INTERVAL 90 DAY
"""

AGE_BAND_BY_COUNTRY_SQL = """
WITH c AS (""" + CURRENT_REGISTRY_SQL + """)
SELECT CAST(trim(Birth_Country_Code) AS INTEGER) AS Birth_Country_Code,
       CAST(floor((date_diff('year', Birth_Date, DATE '2026-01-01')
             - CASE WHEN strftime(Birth_Date, '%m%d') > '0101' THEN 1 ELSE 0 END) / 10.0) * 10 AS INTEGER) AS age_band,
       count(*) AS citizens, sum(CASE WHEN starts_with(Passport_Number, '0000') THEN 1 ELSE 0 END) AS diplomats
FROM c GROUP BY 1, 2
"""

PAYROLL_CONCENTRATION_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', Last_Subscription_Date) AS DATE) AS month, * FROM salaries
           WHERE Last_Subscription_Date IS NOT NULL),
e AS (SELECT month, Workplace_National_Number AS employer, count(*) AS n, coalesce(sum(Salary), 0) AS paid FROM r
      WHERE Workplace_National_Number IS NOT NULL GROUP BY 1, 2),
t AS (SELECT month, count(*) AS top_employers, sum(n) AS top_records, sum(paid) AS top_salary,
             any_value(employers) AS employers
      FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY paid DESC, employer) AS place,
                   count(*) OVER (PARTITION BY month) AS employers FROM e)
      WHERE place <= ceil(employers / 100.0) GROUP BY 1),
a AS (SELECT month, count(*) AS records, coalesce(sum(Salary), 0) AS total_salary FROM r GROUP BY 1)
SELECT month, coalesce(employers, 0) AS employers, coalesce(top_employers, 0) AS top_employers, records,
       CAST(coalesce(top_records, 0) AS BIGINT) AS top_records, CAST(total_salary AS DECIMAL(20,3)) AS total_salary,
       CAST(coalesce(top_salary, 0) AS DECIMAL(20,3)) AS top_salary,
       CASE WHEN total_salary <> 0 THEN coalesce(top_salary, 0) / total_salary END AS top_share
FROM a LEFT JOIN t USING (month)
"""

INSURED_WITHOUT_SALARY_SQL = """
WITH years AS (SELECT unnest(range(CAST(min(Salary_Year) AS INTEGER), CAST(max(Salary_Year) AS INTEGER) + 1)) AS y
               FROM insured_yearly_salary),
paid AS (SELECT Social_Security_Number AS s, CAST(Salary_Year AS INTEGER) AS y FROM insured_yearly_salary
         UNION SELECT Social_Security_Number, y FROM insured_transaction JOIN years
         ON year(Start_Date) <= y AND (End_Date IS NULL OR year(End_Date) >= y AND End_Date >= Start_Date)),
open AS (SELECT s, y, y - row_number() OVER (PARTITION BY s ORDER BY y) AS run
         FROM (SELECT DISTINCT Social_Security_Number AS s FROM insured_info) CROSS JOIN years ANTI JOIN paid USING (s, y))
SELECT CAST(s AS BIGINT) AS Social_Security_Number, CAST(min(y) AS INTEGER) AS first_year,
       CAST(max(y) AS INTEGER) AS last_year, CAST(count(*) AS INTEGER) AS years
FROM open GROUP BY s, run
"""
