"""Interval and audit-log jobs: merging windows, ledger, extraction and log summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.clock import add_hours, hours_between
from orderwatch.operators import activity
from orderwatch.operators import intervals as iv
from orderwatch.operators import reports as R
from orderwatch.operators.extraction import Interrupted
from orderwatch.plans.study import Study, StudyRun
from orderwatch.sources.tables import read_table


def merge_log_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Numbered review intervals merged from each user's event log windows."""
    return StudyRun(spark, root).intervals


def neighbour_interval_chain(spark: SparkSession, root: str) -> DataFrame:
    """Review intervals by the neighbour-comparison method, for reconciliation with the merge."""
    return iv.neighbour_interval_chain(StudyRun(spark, root).events)


def interval_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Extraction status of every review interval (a fresh ledger: pending or failed)."""
    return iv.interval_ledger(StudyRun(spark, root).intervals)


def interval_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Intervals and covered hours per ledger status."""
    ledger = iv.interval_ledger(StudyRun(spark, root).intervals)
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.coalesce(F.sum(hours_between("log_start", "log_stop")), F.lit(0.0)).alias("total_hours"))


def extract_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The written log extract of the default range's intervals, every interval done."""
    return StudyRun(spark, root).extract()


def resume_log_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Stop an extraction after its first batch, then restart it from the ledger."""
    run = StudyRun(spark, root)
    try:
        run.extract(batches=4, stop_after=1)
    except Interrupted:
        pass
    return run.extract(batches=4)


def rar_study_run(spark: SparkSession, root: str) -> DataFrame:
    """Detect, store events, merge intervals and extract the log, from an empty event table."""
    return StudyRun(spark, root).extract()


def peek_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The first access-log row by (access_ts, process_id, access_instant)."""
    return read_table(spark, root, "access_log").orderBy(*iv.LOG_KEY).limit(1)


def access_log_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Audit-log keys held by more than one row, with how many distinct rows share them."""
    log = read_table(spark, root, "access_log")
    full = F.struct(*[F.col(c) for c in log.columns])
    return (log.groupBy(*iv.LOG_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(full).alias("n_distinct"))
            .where(F.col("n_rows") > 1))


def log_rows_per_interval(spark: SparkSession, root: str) -> DataFrame:
    """Extracted log rows, patients and hours of each review interval."""
    run = StudyRun(spark, root)
    rows = iv.log_rows_in_intervals(run.src.access_log.select(*iv.EXTRACT_COLUMNS), run.intervals,
                                    keep=("interval_id",))
    per = (rows.dropDuplicates(["interval_id", *iv.LOG_KEY]).groupBy("interval_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")))
    return run.intervals.join(per, "interval_id", "left").select(
        "interval_id", "ordering_user_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_patients", F.lit(0)).alias("n_patients"),
        hours_between("log_start", "log_stop").alias("hours"))


def approx_patients_per_interval(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct patients per interval, exact to the unit for small ones."""
    run = StudyRun(spark, root)
    rows = iv.log_rows_in_intervals(run.src.access_log.select("user_id", "access_ts", "patient_id"),
                                    run.intervals, keep=("interval_id",))
    est = rows.groupBy("interval_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", 14)).alias("n"))
    return run.intervals.join(est, "interval_id", "left").select(
        "interval_id", F.coalesce("n", F.lit(0)).cast("double").alias("approx_patients"))


def interval_coverage_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per flagged user: intervals, covered hours, first start and last stop."""
    return StudyRun(spark, root).intervals.groupBy("ordering_user_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(hours_between("log_start", "log_stop")).alias("total_hours"),
        F.min("log_start").alias("first_start"), F.max("log_stop").alias("last_stop"))


def _event_instants(study: Study) -> tuple[DataFrame, dt.timedelta]:
    """(order_id, reorder_id, user_id, at) where each event's log window ends, and its length."""
    ends = study.pairs.select("order_id", "reorder_id", F.col("ordering_user_id").alias("user_id"),
                              add_hours("reorder_ts", study.cfg.log_hours_after).alias("at"))
    return ends, dt.timedelta(days=study.cfg.log_days_before, hours=study.cfg.log_hours_after)


def log_rows_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-key log rows and patients in each event's own window."""
    study = Study(spark, root)
    ends, window = _event_instants(study)
    log = activity.users_log(study.src.access_log, ends, window)
    return activity.counts_in_window(log, ends, window, closed=True).select(
        "order_id", F.col("user_id").alias("ordering_user_id"), F.col("n_accesses").alias("n_rows"), "n_patients")


def event_patient_access_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often the user opened the original and the reorder patient's chart in the event window."""
    study = Study(spark, root)
    ends, window = _event_instants(study)
    patients = R.pair_patients(study.pairs.select("order_id", "reorder_id"), study.src.order_metrics)
    charts = ends.join(patients.select("order_id", F.expr(
        "stack(2, 'original', wrong_patient_id, 'reorder', right_patient_id) as (chart, patient_id)")), "order_id")
    counts = activity.patient_counts_in_window(activity.users_log(study.src.access_log, ends, window), charts, window, closed=True)
    return counts.groupBy("order_id").agg(*[
        F.coalesce(F.max(F.when(F.col("chart") == c, F.col("n_same_patient"))), F.lit(0)).alias(f"n_{c}") for c in ("original", "reorder")])


def exact_log_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Review intervals that never overlap or touch, so that no log time is read twice."""
    return iv.merge_log_intervals(StudyRun(spark, root).events, exact=True)


def study_extension(spark: SparkSession, root: str) -> DataFrame:
    """Finish the study of 2021, then extend it by 2022; returns the log rows that this adds."""
    first = StudyRun(spark, root, StudyConfig().with_range(dt.date(2021, 1, 1), dt.date(2022, 1, 1)))
    first.extract()
    return first.extend(StudyConfig().with_range(dt.date(2021, 1, 1), dt.date(2023, 1, 1)))


# Reference SQL (DuckDB) over the source tables and the earlier jobs' results (pairs, details,
# events); tests compare the jobs with it.

MERGE_LOG_INTERVALS_SQL = """
WITH w AS (SELECT DISTINCT ordering_user_id, log_window_start AS s, log_window_stop AS e, order_id
           FROM events),
m AS (SELECT *, max(e) OVER (PARTITION BY ordering_user_id ORDER BY s, e, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM w),
o AS (SELECT *, sum(CASE WHEN mx IS NULL OR date_diff('hour', mx, s) >= 0 THEN 1 ELSE 0 END)
                OVER (PARTITION BY ordering_user_id ORDER BY s, e, order_id ROWS UNBOUNDED PRECEDING)
                AS log_ord FROM m),
g AS (SELECT ordering_user_id, log_ord, min(s) AS log_start, max(e) AS log_stop FROM o GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY ordering_user_id, log_ord) AS interval_id, ordering_user_id,
       CAST(log_ord AS BIGINT) AS log_ord, log_start, log_stop FROM g
"""

EXTRACT_ACCESS_LOG_SQL = f"""
WITH iv AS ({MERGE_LOG_INTERVALS_SQL})
SELECT DISTINCT a.access_instant, a.process_id, a.access_ts, a.metric_id, a.user_id, a.patient_id,
       a.encounter_id, a.action_code
FROM access_log a
WHERE EXISTS (SELECT 1 FROM iv WHERE iv.ordering_user_id = a.user_id
              AND a.access_ts BETWEEN iv.log_start AND iv.log_stop)
"""

INTERVAL_LEDGER_SQL = f"""
SELECT *, CASE WHEN log_start IS NULL OR log_stop IS NULL OR log_start > log_stop THEN 2 ELSE 0 END AS status,
       CASE WHEN log_start IS NULL OR log_stop IS NULL THEN 1 WHEN log_start > log_stop THEN 2 END AS error_number,
       CASE WHEN log_start IS NULL OR log_stop IS NULL THEN 'interval bound is null'
            WHEN log_start > log_stop THEN 'interval starts after it stops' END AS error_message
FROM ({MERGE_LOG_INTERVALS_SQL})
"""

LOG_ROWS_PER_INTERVAL_SQL = f"""
WITH iv AS ({MERGE_LOG_INTERVALS_SQL}),
x AS (SELECT DISTINCT iv.interval_id, a.access_ts, a.process_id, a.access_instant, a.patient_id
      FROM iv JOIN access_log a ON a.user_id = iv.ordering_user_id
       AND a.access_ts BETWEEN iv.log_start AND iv.log_stop)
SELECT iv.interval_id, iv.ordering_user_id, count(x.interval_id) AS n_rows,
       count(DISTINCT x.patient_id) AS n_patients,
       date_diff('second', iv.log_start, iv.log_stop) / 3600.0 AS hours
FROM iv LEFT JOIN x ON x.interval_id = iv.interval_id
GROUP BY iv.interval_id, iv.ordering_user_id, iv.log_start, iv.log_stop
"""

INTERVAL_COVERAGE_BY_USER_SQL = f"""
SELECT ordering_user_id, count(*) AS n_intervals,
       sum(date_diff('second', log_start, log_stop) / 3600.0) AS total_hours,
       min(log_start) AS first_start, max(log_stop) AS last_stop
FROM ({MERGE_LOG_INTERVALS_SQL}) GROUP BY 1
"""

_EVENT_WINDOWS = """
SELECT order_id, ordering_user_id, reorder_id, reorder_ts - INTERVAL 30 DAY AS ws,
       reorder_ts + INTERVAL 12 HOUR AS we FROM pairs
"""

LOG_ROWS_PER_EVENT_SQL = f"""
WITH p AS ({_EVENT_WINDOWS}),
x AS (SELECT DISTINCT p.order_id, a.access_ts, a.process_id, a.access_instant, a.patient_id
      FROM p JOIN access_log a ON a.user_id = p.ordering_user_id AND a.access_ts BETWEEN p.ws AND p.we)
SELECT p.order_id, p.ordering_user_id, count(x.order_id) AS n_rows, count(DISTINCT x.patient_id) AS n_patients
FROM p LEFT JOIN x ON x.order_id = p.order_id GROUP BY 1, 2
"""

EVENT_PATIENT_ACCESS_COUNTS_SQL = f"""
WITH p AS ({_EVENT_WINDOWS}),
q AS (SELECT p.*, o1.patient_id AS orig, o2.patient_id AS re FROM p
      LEFT JOIN order_metrics o1 ON o1.order_id = p.order_id
      LEFT JOIN order_metrics o2 ON o2.order_id = p.reorder_id),
x AS (SELECT DISTINCT q.order_id, a.access_ts, a.process_id, a.access_instant, a.patient_id, q.orig, q.re
      FROM q JOIN access_log a ON a.user_id = q.ordering_user_id AND a.access_ts BETWEEN q.ws AND q.we)
SELECT p.order_id, CAST(coalesce(sum(CASE WHEN x.patient_id = x.orig THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_original,
       CAST(coalesce(sum(CASE WHEN x.patient_id = x.re THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_reorder
FROM p LEFT JOIN x ON x.order_id = p.order_id GROUP BY 1
"""

EXACT_LOG_INTERVALS_SQL = """
WITH w AS (SELECT DISTINCT ordering_user_id, log_window_start AS s, log_window_stop AS e FROM events),
first AS (SELECT ordering_user_id, s FROM w a WHERE NOT EXISTS (
            SELECT 1 FROM w b WHERE b.ordering_user_id = a.ordering_user_id AND b.s < a.s AND b.e >= a.s)),
spans AS (SELECT DISTINCT ordering_user_id, s AS log_start,
                 lead(s) OVER (PARTITION BY ordering_user_id ORDER BY s) AS until FROM (SELECT DISTINCT * FROM first))
SELECT row_number() OVER (ORDER BY p.ordering_user_id, p.log_start) AS interval_id, p.ordering_user_id,
       row_number() OVER (PARTITION BY p.ordering_user_id ORDER BY p.log_start) AS log_ord, p.log_start,
       max(w.e) AS log_stop
FROM spans p JOIN w ON w.ordering_user_id = p.ordering_user_id AND w.s >= p.log_start AND (p.until IS NULL OR w.s < p.until)
GROUP BY p.ordering_user_id, p.log_start
"""

PEEK_ACCESS_LOG_SQL = """
SELECT * FROM access_log ORDER BY access_ts, process_id, access_instant LIMIT 1
"""

ACCESS_LOG_KEY_DUPLICATES_SQL = """
SELECT access_ts, process_id, access_instant, count(*) AS n_rows,
       count(DISTINCT (metric_id, user_id, patient_id, encounter_id, action_code, workstation_id,
                       deployment_id, audit_session_id)) AS n_distinct
FROM access_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
