"""Jobs over the sf0.01 tables compared with SQL that DuckDB evaluates.

The SQL reads the source tables and, for reports on detected pairs, what the earlier jobs return;
those jobs have tests of their own with expected rows.
"""

import pytest

from orderwatch.plans import analysis, detection, enrichment, intervals, loading, reports
from orderwatch.plans.study import StudyRun
from tests.helpers import assert_same_rows, duck

PAIRS = {
    "order_cancellations": (detection.order_cancellations, detection.ORDER_CANCELLATIONS_SQL),
    "eligibility_funnel": (detection.eligibility_funnel, reports.ELIGIBILITY_FUNNEL_SQL),
    "event_contract_check": (enrichment.event_contract_check, enrichment.EVENT_CONTRACT_CHECK_SQL),
    "department_type": (enrichment.department_type, enrichment.DEPARTMENT_TYPE_SQL),
    "event_user_facts": (enrichment.event_user_facts, enrichment.EVENT_USER_FACTS_SQL),
    "dropped_pairs": (enrichment.dropped_pairs, enrichment.DROPPED_PAIRS_SQL),
    "merge_log_intervals": (intervals.merge_log_intervals, intervals.MERGE_LOG_INTERVALS_SQL),
    "exact_log_intervals": (intervals.exact_log_intervals, intervals.EXACT_LOG_INTERVALS_SQL),
    "extract_access_log": (intervals.extract_access_log, intervals.EXTRACT_ACCESS_LOG_SQL),
    "interval_ledger": (intervals.interval_ledger, intervals.INTERVAL_LEDGER_SQL),
    "peek_access_log": (intervals.peek_access_log, intervals.PEEK_ACCESS_LOG_SQL),
    "access_log_key_duplicates": (intervals.access_log_key_duplicates, intervals.ACCESS_LOG_KEY_DUPLICATES_SQL),
    "log_rows_per_interval": (intervals.log_rows_per_interval, intervals.LOG_ROWS_PER_INTERVAL_SQL),
    "interval_coverage_by_user": (intervals.interval_coverage_by_user, intervals.INTERVAL_COVERAGE_BY_USER_SQL),
    "log_rows_per_event": (intervals.log_rows_per_event, intervals.LOG_ROWS_PER_EVENT_SQL),
    "event_patient_access_counts": (intervals.event_patient_access_counts, intervals.EVENT_PATIENT_ACCESS_COUNTS_SQL),
    "count_pairs": (reports.count_pairs, reports.COUNT_PAIRS_SQL),
    "count_by_year": (reports.count_by_year, reports.COUNT_BY_YEAR_SQL),
    "count_by_month": (reports.count_by_month, reports.COUNT_BY_MONTH_SQL),
    "rar_by_year_month": (reports.rar_by_year_month, reports.RAR_BY_YEAR_MONTH_SQL),
    "count_roles": (reports.count_roles, reports.COUNT_ROLES_SQL),
    "audit_pairs": (reports.audit_pairs, reports.AUDIT_PAIRS_SQL),
    "audit_details": (reports.audit_details, reports.AUDIT_DETAILS_SQL),
    "event_date_span": (reports.event_date_span, reports.EVENT_DATE_SPAN_SQL),
    "estimate_log_volume": (reports.estimate_log_volume, reports.ESTIMATE_LOG_VOLUME_SQL),
    "orders_per_flagged_user": (reports.orders_per_flagged_user, reports.ORDERS_PER_FLAGGED_USER_SQL),
    "rar_rate_by_user": (reports.rar_rate_by_user, reports.RAR_RATE_BY_USER_SQL),
    "rar_by_role": (reports.rar_by_role, reports.RAR_BY_ROLE_SQL),
    "rar_by_hospital_service": (reports.rar_by_hospital_service, reports.RAR_BY_HOSPITAL_SERVICE_SQL),
    "rar_weekly_by_department_type": (reports.rar_weekly_by_department_type, reports.RAR_WEEKLY_BY_DEPARTMENT_TYPE_SQL),
    "rar_by_weekday_hour": (reports.rar_by_weekday_hour, reports.RAR_BY_WEEKDAY_HOUR_SQL),
    "dept_match_summary": (reports.dept_match_summary, reports.DEPT_MATCH_SUMMARY_SQL),
    "rar_by_encounter_type": (reports.rar_by_encounter_type, reports.RAR_BY_ENCOUNTER_TYPE_SQL),
    "rar_reorder_encounter_changes": (reports.rar_reorder_encounter_changes, reports.RAR_REORDER_ENCOUNTER_CHANGES_SQL),
    "dept_pair_counts": (reports.dept_pair_counts, reports.DEPT_PAIR_COUNTS_SQL),
    "rar_by_template": (reports.rar_by_template, reports.RAR_BY_TEMPLATE_SQL),
    "event_fanout": (reports.event_fanout, reports.EVENT_FANOUT_SQL),
    "period_histogram": (reports.period_histogram, reports.PERIOD_HISTOGRAM_SQL),
    "top_rar_users": (reports.top_rar_users, reports.TOP_RAR_USERS_SQL),
    "top_rar_items": (reports.top_rar_items, reports.TOP_RAR_ITEMS_SQL),
    "rar_patient_pairs": (reports.rar_patient_pairs, reports.RAR_PATIENT_PAIRS_SQL),
    "quick_cancel_rates": (reports.quick_cancel_rates, reports.QUICK_CANCEL_RATES_SQL),
    "rar_by_session": (reports.rar_by_session, reports.RAR_BY_SESSION_SQL),
    "daily_order_volume": (reports.daily_order_volume, reports.DAILY_ORDER_VOLUME_SQL),
    "background_creator_orders": (reports.background_creator_orders, reports.BACKGROUND_CREATOR_ORDERS_SQL),
    "dangling_references": (reports.dangling_references, reports.DANGLING_REFERENCES_SQL),
    "load_order_sources": (loading.load_order_sources, loading.LOAD_ORDER_SOURCES_SQL),
    "order_workload_features": (analysis.order_workload_features, analysis.ORDER_WORKLOAD_FEATURES_SQL),
    "rar_repeat_offenders": (reports.rar_repeat_offenders, reports.RAR_REPEAT_OFFENDERS_SQL),
}
#: Nothing on the given tables breaks these rules, so their results are empty.
EMPTY = ("dangling_references", "event_contract_check", "event_fanout", "dropped_pairs")


@pytest.fixture(scope="module")
def con(spark, sf001):
    con, run = duck(sf001), StudyRun(spark, sf001)
    results = {"pairs": run.pairs, "details": run.details, "events": enrichment.rar_event_table(spark, sf001),
               "eligible": detection.eligible_orders(spark, sf001), "preview": enrichment.rar_preview(spark, sf001)}
    for name, rows in results.items():
        con.register(name, rows.toArrow())
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = PAIRS[name]
    rows = assert_same_rows(job(spark, sf001), con, sql)
    assert rows or name in EMPTY, "a comparison of two empty results proves nothing"


@pytest.mark.parametrize("name", ["order_cancellations", "load_order_sources", "dangling_references"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)
