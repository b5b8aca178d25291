"""Report jobs over the default study range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderwatch.operators import cohort, enrich
from orderwatch.operators import reports as R
from orderwatch.plans.study import Study, StudyRun
from orderwatch.sources.tables import Sources


def count_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Number of detected pairs."""
    return R.count_pairs(Study(spark, root).pairs)


def count_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per calendar year of the original order."""
    return R.count_by_year(Study(spark, root).pairs)


def count_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per month number, all years pooled."""
    return R.count_by_month(Study(spark, root).pairs)


def rar_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and users per calendar month, years kept apart."""
    return R.rar_by_year_month(Study(spark, root).pairs)


def count_roles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with a user role, and distinct roles."""
    return R.count_roles(Study(spark, root).pairs)


def audit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct order and reorder ids of the pairs."""
    return R.audit_pairs(Study(spark, root).pairs)


def audit_details(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct ids after details are attached, exposing drops and duplication."""
    return R.audit_details(StudyRun(spark, root).details)


def event_date_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last order date in the event table."""
    return R.event_date_span(StudyRun(spark, root).events)


def estimate_log_volume(spark: SparkSession, root: str) -> DataFrame:
    """Events per year and the implied audit-log volume at the planning estimate per event."""
    run = StudyRun(spark, root)
    return R.estimate_log_volume(run.events, run.cfg.log_rows_per_event)


def orders_per_flagged_user(spark: SparkSession, root: str) -> DataFrame:
    """Eligible orders of each user with at least one pair."""
    s = Study(spark, root)
    return R.orders_per_flagged_user(s.eligible, s.pairs)


def rar_rate_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's pairs relative to their eligible orders."""
    s = Study(spark, root)
    return R.rar_rate_by_user(s.eligible, s.pairs)


def rar_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and eligible orders per ordering provider type."""
    s = Study(spark, root)
    return R.rar_by_role(s.eligible, s.pairs)


def rar_by_hospital_service(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and users per hospital service."""
    return R.rar_by_hospital_service(Study(spark, root).pairs)


def rar_weekly_by_department_type(spark: SparkSession, root: str) -> DataFrame:
    """Weekly detail rows and orders per department type."""
    run = StudyRun(spark, root)
    return R.rar_weekly_by_department_type(enrich.department_type(run.details), run.details)


def rar_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pairs by weekday and hour of the original order."""
    return R.rar_by_weekday_hour(Study(spark, root).pairs)


def dept_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per order kind and same-department flag."""
    return R.dept_match_summary(StudyRun(spark, root).events)


def rar_by_encounter_type(spark: SparkSession, root: str) -> DataFrame:
    """Event rows and orders per (original, reorder) encounter type."""
    return R.rar_by_encounter_type(StudyRun(spark, root).events)


def rar_reorder_encounter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Events whose reorder was placed in another type of encounter, per pair of types."""
    return R.encounter_changes(StudyRun(spark, root).events)


def dept_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event rows and orders per (original, reorder) department name."""
    return R.dept_pair_counts(StudyRun(spark, root).events)


def rar_by_template(spark: SparkSession, root: str) -> DataFrame:
    """Event rows, orders and users per default template of the creator."""
    return R.rar_by_template(StudyRun(spark, root).events)


def event_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Event keys multiplied by creators holding several provider records."""
    return R.event_fanout(StudyRun(spark, root).events)


def period_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per retract and reorder period in minutes."""
    return R.period_histogram(Study(spark, root).pairs)


def top_rar_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users with the most pairs."""
    return R.top_rar_users(Study(spark, root).pairs)


def top_rar_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty order names most often retracted and reordered."""
    s = Study(spark, root)
    return R.top_rar_items(enrich.rar_preview(s.pairs, s.src))


def rar_patient_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and users per (wrong patient, right patient)."""
    s = Study(spark, root)
    return R.rar_patient_pairs(s.pairs, s.src.order_metrics)


def quick_cancel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the share of eligible orders cancelled within the retract limit."""
    s = Study(spark, root)
    return R.quick_cancel_rates(s.eligible, s.cfg.retract_limit)


def rar_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and first order time per login session."""
    return R.rar_by_session(Study(spark, root).pairs)


def daily_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Eligible orders, patients and cancellations per user and day."""
    return R.daily_order_volume(Study(spark, root).eligible)


def background_creator_orders(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders created by background accounts, which the detector excludes."""
    src = Sources.load(spark, root)
    return R.background_creator_orders(src.order_metrics, cohort.order_creators(src),
                                       cohort.background_users(src.staff))


# (table, column, target table, target column) of every reference between source tables.
LINKS = (
    ("order_edits", "order_id", "order_metrics", "order_id"),
    ("med_orders", "order_id", "order_metrics", "order_id"),
    ("proc_orders", "order_id", "order_metrics", "order_id"),
    ("order_metrics", "encounter_id", "encounters", "encounter_id"),
    ("med_orders", "encounter_id", "encounters", "encounter_id"),
    ("proc_orders", "encounter_id", "encounters", "encounter_id"),
    ("med_orders", "location_id", "departments", "location_id"),
    ("proc_orders", "location_id", "departments", "location_id"),
    ("med_orders", "medication_id", "medications", "medication_id"),
    ("proc_orders", "proc_id", "procedures", "proc_id"),
    ("order_metrics", "ordering_user_id", "staff", "user_id"),
    ("med_orders", "creator_user_id", "staff", "user_id"),
    ("proc_orders", "creator_user_id", "staff", "user_id"),
    ("staff", "template_user_id", "staff", "user_id"),
    ("access_log", "user_id", "staff", "user_id"),
    ("order_metrics", "ordering_provider_id", "providers", "provider_id"),
)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References between source tables that point at nothing, per link."""
    src = Sources.load(spark, root)
    parts = [R.dangling_count(t, getattr(src, t), c, getattr(src, tt), tc)
             for t, c, tt, tc in LINKS]
    return reduce(DataFrame.unionByName, parts)


def approx_period_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of retract and reorder periods."""
    return R.period_quantiles(Study(spark, root).pairs)


def approx_heavy_access_users(spark: SparkSession, root: str) -> DataFrame:
    """Users holding at least 1% of audit-log rows, with their share."""
    return R.heavy_access_users(Sources.load(spark, root).access_log)


def rar_repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Users whose events span at least three distinct months."""
    return R.repeat_offenders(Study(spark, root).pairs)


def review_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A reproducible sample of pairs for chart review, exact size per year."""
    return R.stratified_sample(Study(spark, root).pairs, fraction, seed)


# Reference SQL (DuckDB) over the source tables and the earlier jobs' results: pairs, events,
# details, eligible and preview. Tests compare the jobs with it.

COUNT_PAIRS_SQL = "SELECT count(*) AS n_pairs FROM pairs"
COUNT_BY_YEAR_SQL = "SELECT CAST(year(order_ts) AS INTEGER) AS year, count(*) AS n_pairs FROM pairs GROUP BY 1 ORDER BY 1"
COUNT_BY_MONTH_SQL = "SELECT CAST(month(order_ts) AS INTEGER) AS month, count(*) AS n_pairs FROM pairs GROUP BY 1 ORDER BY 1"
RAR_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
       count(*) AS n_pairs, count(DISTINCT ordering_user_id) AS n_users
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2"""
COUNT_ROLES_SQL = "SELECT count(user_role) AS n_roles, count(DISTINCT user_role) AS n_distinct_roles FROM pairs"
AUDIT_PAIRS_SQL = """SELECT count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
  count(DISTINCT reorder_id) AS n_reorders FROM pairs"""
AUDIT_DETAILS_SQL = """SELECT count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
  count(DISTINCT reorder_id) AS n_reorders, count(DISTINCT encounter_id) AS n_encounters,
  count(DISTINCT reorder_encounter_id) AS n_reorder_encounters FROM details"""
EVENT_DATE_SPAN_SQL = "SELECT min(CAST(order_ts AS DATE)) AS first_date, max(CAST(order_ts AS DATE)) AS last_date FROM events"
ESTIMATE_LOG_VOLUME_SQL = """SELECT CAST(year(order_ts) AS INTEGER) AS year, count(*) AS n_events,
  count(*) * 15000 AS est_log_rows FROM events GROUP BY 1 ORDER BY 1"""
ORDERS_PER_FLAGGED_USER_SQL = """SELECT ordering_user_id, count(*) AS n_orders FROM eligible
  WHERE ordering_user_id IN (SELECT ordering_user_id FROM pairs) GROUP BY 1"""
RAR_RATE_BY_USER_SQL = """
WITH o AS (SELECT ordering_user_id, count(*) AS n_orders FROM eligible GROUP BY 1),
     p AS (SELECT ordering_user_id, count(*) AS n_pairs FROM pairs GROUP BY 1)
SELECT o.ordering_user_id, o.n_orders, coalesce(p.n_pairs, 0) AS n_pairs,
       coalesce(p.n_pairs, 0) / o.n_orders AS rate
FROM o LEFT JOIN p ON o.ordering_user_id = p.ordering_user_id"""
RAR_BY_ROLE_SQL = """
WITH o AS (SELECT user_role, count(*) AS n_orders FROM eligible GROUP BY 1),
     p AS (SELECT user_role, count(*) AS n_pairs FROM pairs GROUP BY 1)
SELECT o.user_role, o.n_orders, coalesce(p.n_pairs, 0) AS n_pairs, coalesce(p.n_pairs, 0) / o.n_orders AS rate
FROM o LEFT JOIN p ON o.user_role IS NOT DISTINCT FROM p.user_role"""
RAR_BY_HOSPITAL_SERVICE_SQL = """SELECT hospital_service, count(*) AS n_pairs,
  count(DISTINCT ordering_user_id) AS n_users FROM pairs GROUP BY 1"""
RAR_WEEKLY_BY_DEPARTMENT_TYPE_SQL = """
SELECT CAST(order_ts AS DATE) - CAST(dayofweek(order_ts) AS INTEGER) AS week_begin,
  CASE WHEN lower(rtrim(specialty, ' ')) = 'emergency medicine' THEN 'ED'
       WHEN icu_yn = 'Y' THEN 'ICU' ELSE '???' END AS department_type,
  count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM details GROUP BY 1, 2"""
RAR_BY_WEEKDAY_HOUR_SQL = """SELECT dayname(order_ts) AS day_of_week, CAST(hour(order_ts) AS INTEGER) AS hour,
  count(*) AS n_pairs FROM pairs GROUP BY 1, 2"""
DEPT_MATCH_SUMMARY_SQL = "SELECT order_kind, dept_match_yn, count(*) AS n_events FROM events GROUP BY 1, 2"
RAR_REORDER_ENCOUNTER_CHANGES_SQL = """
SELECT order_encounter_type, reorder_encounter_type, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT ordering_user_id) AS n_users
FROM events WHERE lower(rtrim(order_encounter_type, ' ')) <> lower(rtrim(reorder_encounter_type, ' ')) GROUP BY 1, 2
"""

RAR_BY_ENCOUNTER_TYPE_SQL = """SELECT order_encounter_type, reorder_encounter_type, count(*) AS n_events,
  count(DISTINCT order_id) AS n_orders FROM events GROUP BY 1, 2"""
DEPT_PAIR_COUNTS_SQL = """SELECT order_dept_name, reorder_dept_name, count(*) AS n_events,
  count(DISTINCT order_id) AS n_orders FROM events GROUP BY 1, 2"""
RAR_BY_TEMPLATE_SQL = """SELECT default_template, count(*) AS n_events, count(DISTINCT order_id) AS n_orders,
  count(DISTINCT ordering_user_id) AS n_users FROM events GROUP BY 1"""
EVENT_FANOUT_SQL = """SELECT order_id, order_kind, count(*) AS n_rows, count(DISTINCT provider_type) AS n_provider_types
  FROM events GROUP BY 1, 2 HAVING count(*) > 1"""
PERIOD_HISTOGRAM_SQL = """
SELECT measure, minutes, count(*) AS n_pairs FROM (
  SELECT 'retract' AS measure, retract_period AS minutes FROM pairs
  UNION ALL SELECT 'reorder', reorder_period FROM pairs) WHERE minutes IS NOT NULL GROUP BY 1, 2"""
TOP_RAR_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, ordering_user_id) AS INTEGER) AS rank, ordering_user_id, n_pairs
FROM (SELECT ordering_user_id, count(*) AS n_pairs FROM pairs GROUP BY 1)
ORDER BY rank LIMIT 20"""
TOP_RAR_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, order_type NULLS LAST, order_name NULLS LAST) AS INTEGER) AS rank,
       order_type, order_name, n_pairs
FROM (SELECT order_type, order_name, count(*) AS n_pairs FROM preview GROUP BY 1, 2)
ORDER BY rank LIMIT 20"""
RAR_PATIENT_PAIRS_SQL = """
SELECT o1.patient_id AS wrong_patient_id, o2.patient_id AS right_patient_id, count(*) AS n_pairs,
       count(DISTINCT p.ordering_user_id) AS n_users
FROM pairs p LEFT JOIN order_metrics o1 ON o1.order_id = p.order_id
LEFT JOIN order_metrics o2 ON o2.order_id = p.reorder_id GROUP BY 1, 2"""
QUICK_CANCEL_RATES_SQL = """
SELECT ordering_user_id, count(*) AS n_orders,
  CAST(sum(CASE WHEN retract_ts IS NOT NULL AND date_diff('minute', order_ts, retract_ts) <= 10 THEN 1 ELSE 0 END) AS BIGINT) AS n_quick,
  sum(CASE WHEN retract_ts IS NOT NULL AND date_diff('minute', order_ts, retract_ts) <= 10 THEN 1 ELSE 0 END) / count(*) AS rate
FROM eligible GROUP BY 1"""
RAR_BY_SESSION_SQL = "SELECT session_key, count(*) AS n_pairs, min(order_ts) AS first_order_ts FROM pairs GROUP BY 1"
DAILY_ORDER_VOLUME_SQL = """SELECT ordering_user_id, CAST(order_ts AS DATE) AS order_date, count(*) AS n_orders,
  count(DISTINCT patient_id) AS n_patients, count(retract_ts) AS n_cancelled FROM eligible GROUP BY 1, 2"""
BACKGROUND_CREATOR_ORDERS_SQL = """
SELECT c.creator_user_id, CAST(date_trunc('month', o.order_ts) AS DATE) AS month_start, count(*) AS n_orders
FROM order_metrics o
JOIN (SELECT coalesce(m.order_id, p.order_id) AS order_id,
             coalesce(m.creator_user_id, p.creator_user_id) AS creator_user_id
      FROM med_orders m FULL JOIN proc_orders p ON m.order_id = p.order_id) c ON c.order_id = o.order_id
WHERE c.creator_user_id IN (SELECT user_id FROM staff WHERE record_type = 6)
GROUP BY 1, 2"""
DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows FROM {t} x "
    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {tt} y WHERE y.{tc} = x.{c})"
    for t, c, tt, tc in LINKS)
ELIGIBILITY_FUNNEL_SQL = """
WITH f AS (
  SELECT o.*, v.patient_id IS NOT NULL AS valid,
         coalesce(m.creator_user_id, p.creator_user_id) AS creator
  FROM order_metrics o LEFT JOIN valid_patients v ON o.patient_id = v.patient_id
  LEFT JOIN med_orders m ON m.order_id = o.order_id LEFT JOIN proc_orders p ON p.order_id = o.order_id),
s1 AS (SELECT * FROM f WHERE order_ts >= TIMESTAMP '2021-01-01' AND order_ts < TIMESTAMP '2023-01-01'),
s2 AS (SELECT * FROM s1 WHERE valid), s3 AS (SELECT * FROM s2 WHERE ordering_user_id IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE lower(rtrim(order_mode, ' ')) = 'standard'),
s5 AS (SELECT * FROM s4 WHERE lower(rtrim(order_desc, ' ')) <> 'nursing communication'),
s6 AS (SELECT * FROM s5 WHERE creator NOT IN (SELECT user_id FROM staff WHERE record_type = 6))
SELECT 1 AS step, 'in_range' AS rule, (SELECT count(*) FROM s1) AS n_remaining
UNION ALL SELECT 2, 'valid_patient', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'ordering_user', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'standard_mode', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'not_nursing_communication', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'not_background_creator', (SELECT count(*) FROM s6)"""
RAR_REPEAT_OFFENDERS_SQL = """
SELECT ordering_user_id, count(DISTINCT date_trunc('month', order_ts)) AS n_months, count(*) AS n_pairs,
       min(order_ts) AS first_event_ts, max(order_ts) AS last_event_ts
FROM pairs GROUP BY 1 HAVING count(DISTINCT date_trunc('month', order_ts)) >= 3"""
