"""Detection jobs: cohort, cancellations, pairs and scheduled or backfilled runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.clock import default_report_range
from orderwatch.operators import cohort, detect
from orderwatch.plans.study import Study
from orderwatch.sources.tables import Sources, read_table


def rar_detect(spark: SparkSession, root: str, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Retract-and-reorder pairs over the study range, staged for reuse."""
    return Study(spark, root, cfg).pairs


def eligible_orders(spark: SparkSession, root: str) -> DataFrame:
    """The detector's cohort over the default range."""
    return cohort.eligible_orders(Sources.load(spark, root), StudyConfig())


def order_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Latest cancellation of every order, chosen by edit line."""
    return cohort.latest_cancellations(read_table(spark, root, "order_edits"))


def eligibility_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders surviving each eligibility rule in turn."""
    return cohort.eligibility_funnel(Sources.load(spark, root), StudyConfig())


def previous_order(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible order's predecessor in global order-id sequence."""
    return detect.previous_order(Study(spark, root).eligible)


def previous_month_detection(spark: SparkSession, root: str,
                             run_date: dt.date = dt.date(2021, 3, 15)) -> DataFrame:
    """The scheduled run with no dates: the month before ``run_date``, legacy exclusive end."""
    start, end = default_report_range(run_date, legacy_month_end=True)
    return Study(spark, root, StudyConfig().with_range(start, end)).pairs


def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months, d = [], first.replace(day=1)
    while d <= last:
        months.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def monthly_backfill(spark: SparkSession, root: str,
                     first: dt.date = dt.date(2021, 1, 1),
                     last: dt.date = dt.date(2022, 12, 1)) -> DataFrame:
    """Union of one detector run per month, each seeing only its own month.

    All months run in one job: the cohort is computed once over the whole span, tagged with
    its month, and the month becomes part of every sequence key, so no order's look-ahead
    crosses into the next month, exactly as separate monthly runs would behave.
    """
    months = _month_starts(first, last)
    end = (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    cfg = StudyConfig().with_range(months[0], end)
    src = Sources.load(spark, root)
    study = Study(spark, cfg=cfg, sources=src)
    tagged = study.eligible.withColumn("month_start", F.trunc("order_ts", "month"))
    pairs = detect.detect_pairs_by(tagged, ["month_start"], cfg)
    return pairs.select("month_start", *detect.PAIR_COLUMNS)


def limit_sensitivity(spark: SparkSession, root: str, max_limit: int = 15) -> DataFrame:
    """Events and users for every pair of retract and reorder limits from 1 to max_limit."""
    study = Study(spark, root)
    return detect.limit_grid(study.scored, max_limit)


# Reference SQL (DuckDB dialect) over the source tables registered as views under their
# names; tests compare each job above with it. date_diff counts unit boundaries crossed.
ORDER_CANCELLATIONS_SQL = """
SELECT order_id, line, edit_ts AS cancel_ts FROM (
  SELECT order_id, line, edit_ts,
         row_number() OVER (PARTITION BY order_id ORDER BY line DESC) AS rn
  FROM (SELECT DISTINCT * FROM order_edits) WHERE action_code = 4)
WHERE rn = 1
"""
