"""Each report and Gold job against the DuckDB SQL that states its result.

The SQL lives beside each job in the library; here both run over the same Parquet tables
and must return the same bag of rows, at sf0.01 and on the odd tables.
"""

from __future__ import annotations

import pytest

from civicflow.operators import analytics, benefits, capture, quality, registry
from civicflow.plans import incremental_load, jobs, warehouse
from civicflow.sources import landing
from oracle import assert_same_rows

CASES = [
    (jobs.salary_by_sector_month, analytics.SALARY_BY_SECTOR_MONTH_SQL),
    (jobs.top_workplaces_by_payroll, analytics.TOP_WORKPLACES_BY_PAYROLL_SQL),
    (jobs.yearly_salary_by_governorate, analytics.YEARLY_SALARY_BY_GOVERNORATE_SQL),
    (jobs.salary_yoy_change, analytics.SALARY_YOY_CHANGE_SQL),
    (jobs.coverage_spells, analytics.COVERAGE_SPELLS_SQL),
    (jobs.overlapping_transactions, analytics.OVERLAPPING_TRANSACTIONS_SQL),
    (jobs.citizen_income_profile, analytics.CITIZEN_INCOME_PROFILE_SQL),
    (jobs.pension_summary, analytics.PENSION_SUMMARY_SQL),
    (jobs.document_expiry_report, analytics.DOCUMENT_EXPIRY_REPORT_SQL),
    (jobs.age_band_by_country, analytics.AGE_BAND_BY_COUNTRY_SQL),
    (jobs.gold_salaries, warehouse.GOLD_SALARIES_SQL),
    (jobs.gold_insured_info, warehouse.GOLD_INSURED_INFO_SQL),
    (jobs.gold_dim_country, warehouse.GOLD_DIM_COUNTRY_SQL),
    (jobs.gold_insured_yearly_salary, warehouse.GOLD_YEARLY_SALARY_SQL),
    (jobs.registry_semi_join, warehouse.REGISTERED_SALARIES_SQL),
    (jobs.key_collision_report, registry.REGISTRY_KEY_COLLISIONS_SQL),
    (jobs.registry_duplicate_report, registry.REGISTRY_DUPLICATES_SQL),
    (jobs.dimension_lookup, registry.COUNTRY_LOOKUP_SQL),
    (jobs.registry_status_history, registry.STATUS_HISTORY_SQL),
    (jobs.insured_person_profile, registry.INSURED_PROFILE_SQL),
    (jobs.check_references, quality.REFERENCE_CHECK_SQL),
    (jobs.check_row_counts, quality.ROW_COUNT_CHECK_SQL),
    (jobs.orphan_insurance_report, quality.ORPHAN_INSURANCE_SQL),
    (jobs.cursor_gap_audit, capture.CURSOR_GAPS_SQL),
    (jobs.incremental_capture, capture.FIRST_POLL_SQL),
    (jobs.high_water_mark, capture.CURSOR_MARK_SQL),
    (jobs.since_last_success, capture.RERUN_ROWS_SQL),
    (jobs.gold_insured_transaction, warehouse.GOLD_TRANSACTION_SQL),
    (jobs.gold_personal_info, warehouse.GOLD_REGISTRY_SQL),
    (jobs.bronze_personal_info, warehouse.BRONZE_REGISTRY_SQL),
    (jobs.bronze_salaries, warehouse.BRONZE_SALARIES_SQL),
    (jobs.cast_decimal_key, warehouse.TYPED_KEYS_SQL),
    (jobs.route_by_table, landing.ROUTED_MESSAGES_SQL),
    (jobs.incremental_gold_load, incremental_load.INCREMENTAL_LOAD_SQL),
    (jobs.payroll_concentration, analytics.PAYROLL_CONCENTRATION_SQL),
    (jobs.insured_without_salary, analytics.INSURED_WITHOUT_SALARY_SQL),
    (jobs.late_capture_latency, capture.CAPTURE_LATENCY_SQL),
    (jobs.family_income, benefits.FAMILY_INCOME_SQL),
    (jobs.payments_to_deceased, benefits.PAYMENTS_TO_DECEASED_SQL),
    (jobs.identity_link_conflicts, benefits.IDENTITY_LINK_CONFLICTS_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf0_01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
