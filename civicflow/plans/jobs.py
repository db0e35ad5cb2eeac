"""Runnable jobs: each takes a Spark session and the folder holding the staging tables
(one Parquet table per name) and returns its result as a DataFrame.

Jobs that write (Bronze runs, Gold versions, landings, quarantines) keep their output in
a fresh folder below the cluster's shared checkpoint folder and return what they stored,
read back from it. Parameters have the defaults a daily operation uses and can be set by
calling the operator functions directly.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.casts import diplomat_flag, lenient_int, strict_int, strict_long
from civicflow.operators import analytics, benefits, capture, constraints, history, layers, lineage, matching, quality, registry
from civicflow.plans import incremental_load, warehouse
from civicflow.session import fresh_folder, read_table
from civicflow.sources import landing, routing, staging
from civicflow.tables import PERSONAL_INFO, STAGING_TABLES

# Reference dates of the periodic registry reports.
DOCUMENT_EXPIRY_AS_OF = dt.date(2026, 3, 31)
AGE_BAND_AS_OF = dt.date(2026, 1, 1)
PAYMENTS_AS_OF = dt.date(2026, 3, 31)
# The last successful run a rerun starts after.
LAST_SUCCESS = dt.datetime(2026, 2, 1, 0, 0, 0)
# The monthly runs of the incremental load.
LOAD_RUNS = (dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return staging.read_staging(spark, folder, name) if name in STAGING_TABLES else read_table(spark, folder, name)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in STAGING_TABLES}


# --- reports ---------------------------------------------------------------------------


def salary_by_sector_month(spark, folder):
    return analytics.salary_by_sector_month(_t(spark, folder, "personal_info"), _t(spark, folder, "salaries"))


def top_workplaces_by_payroll(spark, folder):
    return analytics.top_workplaces_by_payroll(_t(spark, folder, "salaries"))


def yearly_salary_by_governorate(spark, folder):
    return analytics.yearly_salary_by_governorate(
        _t(spark, folder, "insured_yearly_salary"), _t(spark, folder, "insured_info"), _t(spark, folder, "personal_info")
    )


def salary_yoy_change(spark, folder):
    return analytics.salary_yoy_change(_t(spark, folder, "insured_yearly_salary"))


def coverage_spells(spark, folder):
    return analytics.coverage_spells(_t(spark, folder, "insured_transaction"))


def overlapping_transactions(spark, folder):
    return analytics.overlapping_transactions(_t(spark, folder, "insured_transaction"))


def citizen_income_profile(spark, folder):
    return analytics.citizen_income_profile(_t(spark, folder, "personal_info"), _t(spark, folder, "salaries"))


def pension_summary(spark, folder):
    return analytics.pension_summary(_t(spark, folder, "salaries"))


def document_expiry_report(spark, folder, as_of: dt.date = DOCUMENT_EXPIRY_AS_OF):
    return analytics.document_expiry_report(_t(spark, folder, "personal_info"), as_of)


def age_band_by_country(spark, folder, as_of: dt.date = AGE_BAND_AS_OF):
    return analytics.age_band_by_country(_t(spark, folder, "personal_info"), as_of)


def payroll_concentration(spark, folder):
    return analytics.payroll_concentration(_t(spark, folder, "salaries"))


def insured_without_salary(spark, folder):
    return analytics.insured_without_salary(
        _t(spark, folder, "insured_info"), _t(spark, folder, "insured_yearly_salary"), _t(spark, folder, "insured_transaction"))


def family_income(spark, folder, as_of: dt.date = AGE_BAND_AS_OF):
    return benefits.family_income(_t(spark, folder, "personal_info"), _t(spark, folder, "salaries"), as_of)


def payments_to_deceased(spark, folder, as_of: dt.date = PAYMENTS_AS_OF):
    return benefits.payments_to_deceased(
        _t(spark, folder, "personal_info"), _t(spark, folder, "salaries"), _t(spark, folder, "insured_info"),
        _t(spark, folder, "insured_transaction"), as_of)


def identity_link_conflicts(spark, folder):
    return benefits.identity_link_conflicts(_t(spark, folder, "insured_info"), _t(spark, folder, "salaries"))


def approx_distinct_insured_by_workplace(spark, folder):
    return analytics.approx_distinct_insured_by_workplace(_t(spark, folder, "salaries"))


def approx_salary_quantiles(spark, folder):
    return analytics.approx_salary_quantiles(_t(spark, folder, "salaries"))


def approx_heavy_workplaces(spark, folder):
    return analytics.approx_heavy_workplaces(_t(spark, folder, "salaries"))


# --- the load --------------------------------------------------------------------------


def daily_load(spark, folder, run_ts: dt.datetime | None = None):
    """Five Bronze runs and six Gold tables in a fresh warehouse root; rows per output."""
    return warehouse.daily_load(spark, folder, fresh_folder(spark, "warehouse"), run_ts or _now())


def incremental_gold_load(spark, folder, runs: tuple[dt.datetime, ...] = LOAD_RUNS):
    """Incremental runs one after another in a fresh warehouse; what each did to each Gold table."""
    return incremental_load.incremental_gold_load(spark, _staging(spark, folder), fresh_folder(spark, "warehouse"), list(runs))


def _bronze(spark, folder, table, run_ts=None):
    spec = STAGING_TABLES[table]
    df = warehouse.type_bronze(spec, _t(spark, folder, table))
    path, _ = layers.bronze_write(df, fresh_folder(spark, "warehouse"), spec.entity, table, run_ts or _now())
    return spark.read.parquet(path)


def bronze_personal_info(spark, folder, run_ts=None):
    return _bronze(spark, folder, "personal_info", run_ts)


def bronze_salaries(spark, folder, run_ts=None):
    return _bronze(spark, folder, "salaries", run_ts)


def _gold(spark, folder, table, run_ts=None):
    return warehouse.publish_gold_table(spark, folder, fresh_folder(spark, "warehouse"), run_ts or _now(), table)


def gold_personal_info(spark, folder, run_ts=None):
    return _gold(spark, folder, "personal_info", run_ts)


def gold_salaries(spark, folder, run_ts=None):
    return _gold(spark, folder, "salaries", run_ts)


def gold_insured_info(spark, folder, run_ts=None):
    return _gold(spark, folder, "insured_info", run_ts)


def gold_insured_yearly_salary(spark, folder, run_ts=None):
    return _gold(spark, folder, "insured_yearly_salary", run_ts)


def gold_insured_transaction(spark, folder, run_ts=None):
    return _gold(spark, folder, "insured_transaction", run_ts)


def gold_dim_country(spark, folder, run_ts=None):
    return _gold(spark, folder, "dim_country", run_ts)


def layer_write(spark, folder, destination: str = "staging", run_ts=None):
    """insured_info with its key typed, written to the named layer and read back."""
    df = _t(spark, folder, "insured_info").withColumn("National_Number", strict_long("National_Number"))
    return layers.layer_write(
        spark, destination, df, fresh_folder(spark, "warehouse"), "ssc", "insured_info", run_ts or _now()
    )


def registry_partitioned_export(spark, folder):
    """Gold registry written with one folder per birth country code; rows per folder."""
    gold = warehouse.gold_personal_info(warehouse.typed_staging(spark, folder, "personal_info"))
    return history.write_partitioned(gold, fresh_folder(spark, "export") + "/personal_info", "Birth_Country_Code")


# --- capture ---------------------------------------------------------------------------


def incremental_capture(spark, folder, last_seen: int | None = None):
    return capture.incremental_capture(_t(spark, folder, "insured_transaction"), last_seen)


def high_water_mark(spark, folder, old_mark: int | None = None):
    """Capture the rows above ``old_mark`` into a store; the mark it then holds, as one row."""
    store = capture.CaptureStore(spark, fresh_folder(spark, "capture"), start=old_mark)
    store.poll_live(_t(spark, folder, store.table))
    return spark.createDataFrame([(store.table, store.mark())], "table_name string, mark int")


def csv_snapshot_scan(spark, folder):
    """Typed rows of the newest backup; its rejected lines go to a quarantine folder."""
    rows, bad = landing.csv_snapshot_scan(_t(spark, folder, "snapshot_lines"))
    bad.write.mode("errorifexists").parquet(fresh_folder(spark, "quarantine") + "/snapshot_lines")
    return rows


def source_probe(spark: SparkSession, folder: str, table: str = "insured_transaction") -> bool:
    """True when the live source answers: its table can be opened and its schema read. Only a source
    that is not there counts as an outage; any other problem is an error."""
    try:
        _t(spark, folder, table).schema
        return True
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def source_failover(spark, folder, last_seen: int | None = None, probe_ok: bool | None = None):
    ok = source_probe(spark, folder) if probe_ok is None else probe_ok
    live = _t(spark, folder, "insured_transaction") if ok else None
    return capture.source_failover(ok, live, _t(spark, folder, "snapshot_lines"), last_seen)


def union_feeds(spark, folder):
    return capture.union_feeds(
        _t(spark, folder, "insured_transaction"), capture.snapshot_rows(_t(spark, folder, "snapshot_lines"))
    )


def cursor_gap_audit(spark, folder):
    return capture.cursor_gap_audit(_t(spark, folder, "insured_transaction"))


def since_last_success(spark, folder, last_success: dt.datetime = LAST_SUCCESS):
    return capture.since_last_success(_t(spark, folder, "salaries"), last_success)


def late_capture_latency(spark, folder):
    return capture.late_capture_latency(_t(spark, folder, "insured_transaction"))


def capture_reconciliation(spark, folder):
    """Numbers on which staging and the newest backup differ; periods that staging lost land as an inbound
    batch."""
    differences, lost = capture.reconcile_with_backup(
        _t(spark, folder, "insured_transaction"), _t(spark, folder, "snapshot_lines"))
    capture.land_batch(spark, lost, fresh_folder(spark, "landing"), "insured_transaction_lost")
    return differences


def stamp_load_date(spark, folder, clock: dt.datetime | None = None):
    return capture.stamp_load_date(_t(spark, folder, "insured_transaction"), clock)


def record_batch_landing(spark, folder):
    """Land the period table in four polls split at its quartile numbers, read back."""
    source = _t(spark, folder, "insured_transaction")
    marks = capture.quartile_marks(source)
    return capture.land_polls(spark, source, fresh_folder(spark, "landing"), "insured_transaction", marks)


# --- registry --------------------------------------------------------------------------


def registry_semi_join(spark, folder):
    salaries = _t(spark, folder, "salaries").withColumn("National_Number", strict_long("National_Number"))
    return warehouse.registry_semi_join(warehouse.typed_staging(spark, folder, "personal_info"), salaries)


def dimension_lookup(spark, folder):
    return registry.dimension_lookup(_t(spark, folder, "personal_info"))


def latest_per_key(spark, folder):
    return registry.latest_per_key(_t(spark, folder, "personal_info"))


def registry_status_history(spark, folder):
    return registry.registry_status_history(_t(spark, folder, "personal_info"))


def key_collision_report(spark, folder):
    return registry.key_collision_report(
        _t(spark, folder, "personal_info"), _t(spark, folder, "salaries"), _t(spark, folder, "insured_info")
    )


def registry_duplicate_report(spark, folder):
    return registry.registry_duplicate_report(_t(spark, folder, "personal_info"))


def insured_person_profile(spark, folder):
    return registry.insured_person_profile(_t(spark, folder, "insured_info"), _t(spark, folder, "personal_info"))


def collated_dimension(spark, folder):
    return registry.collated_dimension(_t(spark, folder, "personal_info"))


def family_generations(spark, folder):
    return lineage.family_generations(_t(spark, folder, "personal_info"))


def household_components(spark, folder):
    return lineage.household_components(_t(spark, folder, "personal_info"))


def fuzzy_citizen_match(spark, folder):
    return matching.fuzzy_citizen_match(
        _t(spark, folder, "personal_info"), _t(spark, folder, "salaries"), _t(spark, folder, "insured_info")
    )


# --- checks ----------------------------------------------------------------------------


def check_row_counts(spark, folder):
    return quality.check_row_counts(_staging(spark, folder))


def check_null_rates(spark, folder):
    return quality.check_null_rates(_staging(spark, folder))


def check_references(spark, folder):
    return quality.check_references(
        _t(spark, folder, "personal_info"), _t(spark, folder, "salaries"), _t(spark, folder, "insured_info")
    )


def quality_gate(spark, folder, run_ts=None, max_null_rate=1.0, max_orphan_share: float = 1.0, min_rows: int = 1):
    return quality.quality_gate(
        spark, folder, fresh_folder(spark, "warehouse"), run_ts or _now(), max_null_rate, max_orphan_share, min_rows
    )


def orphan_insurance_report(spark, folder):
    return quality.orphan_insurance_report(
        _t(spark, folder, "insured_info"), _t(spark, folder, "insured_yearly_salary"),
        _t(spark, folder, "insured_transaction"),
    )


def constraint_violation_summary(spark, folder):
    return landing.constraint_violation_summary(_t(spark, folder, "snapshot_lines"))


def enforce_constraints(spark, folder):
    """Verdict per backup line; rejected lines are also written to a quarantine folder."""
    lines = _t(spark, folder, "snapshot_lines")
    parsed = landing.parse_period_lines(lines)
    parsed.where(~F.col("accepted")).select("snapshot_name", "line_no", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(fresh_folder(spark, "quarantine") + "/snapshot_lines")
    return landing.enforce_constraints(lines)


def staging_constraint_audit(spark, folder):
    """Every rule of every staging table with its violations; violating rows go to a quarantine folder."""
    quarantine = fresh_folder(spark, "quarantine")
    return reduce(DataFrame.unionByName, [
        constraints.audit(_t(spark, folder, name), spec, f"{quarantine}/{name}") for name, spec in STAGING_TABLES.items()])


def scan_range_skew(spark, folder, ranges: int = 15):
    return reduce(DataFrame.unionByName, [
        staging.range_skew(_t(spark, folder, name), name, spec.split_column, ranges) for name, spec in STAGING_TABLES.items()])


def column_bounds(spark, folder):
    parts = []
    for name, spec in STAGING_TABLES.items():
        df = _t(spark, folder, name)
        b = staging.column_bounds(df, spec.split_column)
        parts.append(
            b.select(
                F.lit(name).alias("table_name"),
                F.lit(spec.split_column).alias("split_column"),
                staging.bound_text("low_bound", df.schema[spec.split_column].dataType).alias("low_bound"),
                staging.bound_text("up_bound", df.schema[spec.split_column].dataType).alias("up_bound"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_source_guard(spark, folder):
    rows = []
    for name, spec in STAGING_TABLES.items():
        staging.empty_source_guard(_t(spark, folder, name), name, spec.split_column)
        rows.append((name, spec.split_column, True))
    return spark.createDataFrame(rows, "table_name string, split_column string, passed boolean")


def parallel_range_scan(spark, folder, splits: int = 15):
    return staging.range_scan(spark, folder, PERSONAL_INFO, splits)


# --- casts and derived columns -----------------------------------------------------------


def cast_strict_int(spark, folder):
    reg = _t(spark, folder, "personal_info")
    return reg.select("National_Number", *[strict_int(c).alias(c) for c in PERSONAL_INFO.strict_int])


def cast_strict_long(spark, folder):
    cols = ["National_Number", "Father_National_Number", "Mother_National_Number", "Birth_Liwa_Code", "Birth_Kada_Code"]
    return _t(spark, folder, "personal_info").select(*[strict_long(c).alias(c) for c in cols])


def cast_lenient(spark, folder):
    return _t(spark, folder, "personal_info").select(
        "National_Number", F.col("Religion_Code").alias("Religion_Code_raw"), lenient_int("Religion_Code").alias("Religion_Code")
    )


def cast_decimal_key(spark, folder):
    parts = [
        _t(spark, folder, name).select(
            F.lit(name).alias("source"),
            "Social_Security_Number",
            F.col("Social_Security_Number").cast("bigint").alias("ssn_long"),
        )
        for name in ("insured_yearly_salary", "insured_transaction")
    ]
    return parts[0].unionByName(parts[1])


def derive_diplomat_flag(spark, folder):
    return _t(spark, folder, "personal_info").select(
        "National_Number", "Passport_Number", diplomat_flag("Passport_Number").alias("IS_Diplomat")
    )


# --- bus and landed text ---------------------------------------------------------------


def bus_consume(spark, folder):
    return landing.bus_consume(_t(spark, folder, "feed_messages"))


def bus_publish(spark, folder):
    """Yearly salary rows published as keyed JSON messages to the bus topic folder."""
    msgs = landing.publish_messages(_t(spark, folder, "insured_yearly_salary"), "ssc.insured_yearly_salary",
                                    "Social_Security_Number")
    topic = fresh_folder(spark, "bus") + "/ssc.insured_yearly_salary"
    msgs.write.mode("errorifexists").parquet(topic)
    return spark.read.parquet(topic)


def text_feed_scan(spark, folder):
    return landing.text_feed_scan(_t(spark, folder, "snapshot_lines"))


def route_by_table(spark, folder):
    """Route the shared feed into per-table staging inserts; messages per target table."""
    routed = landing.route_by_table(_t(spark, folder, "feed_messages"))
    out = fresh_folder(spark, "routed")
    return routing.insert_routed(routed, out)


def conform_schema(spark, folder):
    return landing.conform_schema(_t(spark, folder, "feed_messages"))


def staging_append(spark, folder, clock: dt.datetime | None = None):
    """Append stamped yearly salary messages to the yearly staging table; the table after."""
    table = landing.AppendOnlyTable(spark, f"{folder.rstrip('/')}/insured_yearly_salary.parquet",
                                    fresh_folder(spark, "staging") + "/insured_yearly_salary")
    new_rows = capture.stamp_load_date(
        landing.yearly_rows(_t(spark, folder, "feed_messages")).select(
            "Social_Security_Number", "Salary_Year", "Salary_Amount"
        ),
        clock,
    )
    table.append(new_rows)
    return table.read()
