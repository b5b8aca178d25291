"""Enrichment jobs: reviewer preview, detail rows, event table and masked exports."""

from __future__ import annotations

import secrets

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.operators import enrich
from orderwatch.operators.detect import PAIR_COLUMNS
from orderwatch.plans.study import Study, StudyRun
from orderwatch.sources.sinks import VersionedTable
from orderwatch.sources.staging import run_folder

MASK_SECRET_CONF = "spark.orderwatch.mask.secret"


def rar_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each pair labelled with encounter type, order type, order name and department for a reviewer."""
    study = Study(spark, root)
    return enrich.rar_preview(study.pairs, study.src)


def rar_detect_with_context(spark: SparkSession, root: str) -> DataFrame:
    """Each pair with its order's patient, encounter and description, its user's name and class, and the time of detection."""
    study = Study(spark, root)
    return enrich.with_context(study.pairs, study.src, ("patient_id", "encounter_id", "order_desc"), ("user_name", "class_name"))


def rar_details(spark: SparkSession, root: str) -> DataFrame:
    """Procedure and medication details of each pair; pairs missing a subtype, department or reorder row drop out."""
    return StudyRun(spark, root).details


def rar_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table after one checked append of the default range's event rows."""
    return StudyRun(spark, root).events


def event_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Every event-table contract violation of the event rows, before anything is written."""
    return enrich.event_contract_violations(StudyRun(spark, root).event_rows())


def department_type(spark: SparkSession, root: str) -> DataFrame:
    """Each detail row classified as ED, ICU or other by its ordering department."""
    return enrich.department_type(StudyRun(spark, root).details)


def event_user_facts(spark: SparkSession, root: str) -> DataFrame:
    """Staff attributes of each detail row's ordering user."""
    run = StudyRun(spark, root)
    return enrich.event_user_facts(run.details, run.src.staff)


def dropped_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that the detail step loses entirely (no row of either order kind)."""
    run = StudyRun(spark, root)
    return run.pairs.join(run.details.select("order_id"), "order_id", "left_anti").select(*PAIR_COLUMNS)


def mask_secret(spark: SparkSession) -> str:
    """The configured secret; a session without one draws its own, so masks can't be tried out."""
    if not spark.conf.get(MASK_SECRET_CONF, None):
        spark.conf.set(MASK_SECRET_CONF, secrets.token_hex(32))
    return spark.conf.get(MASK_SECRET_CONF)


def mask_users(df: DataFrame, column: str, secret: str) -> DataFrame:
    """Crosswalk from each distinct non-null id to a salted SHA-256 mask (one per id)."""
    ids = df.where(F.col(column).isNotNull()).select(F.col(column).alias("user_id")).distinct()
    return ids.select("user_id", F.sha2(F.concat(F.lit(secret + "\u0001"), "user_id"), 256)
                      .alias("masked_id"))


def mask_ordering_users(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk from each ordering user in the detail rows to a salted one-way mask."""
    return mask_users(StudyRun(spark, root).details, "ordering_user_id", mask_secret(spark))


def mask_creator_users(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk from each order creator in the detail rows to a salted one-way mask."""
    return mask_users(StudyRun(spark, root).details, "creator_user_id", mask_secret(spark))


def masked_event_export(spark: SparkSession, root: str) -> DataFrame:
    """Event rows with the ordering user replaced by its mask, written as a standalone export."""
    run = StudyRun(spark, root)
    crosswalk = mask_users(run.details, "ordering_user_id", mask_secret(spark))
    events = run.events
    masked = events.join(crosswalk.withColumnRenamed("user_id", "ordering_user_id"),
                         "ordering_user_id", "left")
    cols = [c for c in enrich.EVENT_COLUMNS if c != "ordering_user_id"]
    export = masked.select(F.col("masked_id").alias("masked_user_id"), *cols)
    path = f"{run.folder}/masked_event_export"
    export.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_events_once(table: VersionedTable, rows: DataFrame) -> DataFrame:
    """Add rows whose (order_id, order_kind) is new to the table, replacing it atomically."""
    current = table.read()
    if current is None:
        merged = rows
    else:
        new = rows.join(current.select("order_id", "order_kind").distinct(),
                        ["order_id", "order_kind"], "left_anti")
        merged = current.unionByName(new.select(*current.columns))
    table.write(merged.select(*enrich.EVENT_COLUMNS))
    return table.read()


def rerun_safe_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Load 2021 and then the whole range twice; the table holds every event key once."""
    src = StudyRun(spark, root).src
    table = VersionedTable(spark, run_folder(spark, "event-table"))
    first = StudyRun(spark, cfg=StudyConfig().with_range(dt.date(2021, 1, 1), dt.date(2022, 1, 1)),
                     sources=src)
    load_events_once(table, first.event_rows())
    full = StudyRun(spark, cfg=StudyConfig(), sources=src).event_rows()
    load_events_once(table, full)
    return load_events_once(table, full)


# Reference SQL (DuckDB) over the source tables and the earlier jobs' results (pairs, details,
# events); tests compare the jobs with it.

DEPARTMENT_TYPE_SQL = """
SELECT order_id, order_kind, specialty, icu_yn,
  CASE WHEN lower(rtrim(specialty, ' ')) = 'emergency medicine' THEN 'ED'
       WHEN icu_yn = 'Y' THEN 'ICU' ELSE '???' END AS department_type
FROM details
"""

EVENT_USER_FACTS_SQL = """
SELECT d.order_id, d.order_kind, d.ordering_user_id, s.user_name, s.record_type, s.class_id,
       s.class_name, s.template_user_id
FROM details d LEFT JOIN staff s ON s.user_id = d.ordering_user_id
"""

DROPPED_PAIRS_SQL = """
SELECT * FROM pairs p
WHERE p.order_id NOT IN (SELECT order_id FROM details)
"""

_MAX_LEN = {"ordering_user_id": 18, "patient_id": 18, "user_role": 66, "provider_type": 66,
            "user_class": 80, "default_template": 160, "order_kind": 16, "week_begin_str": 10,
            "day_of_week": 18, "dept_match_yn": 1}
_STRING_EVENT_COLUMNS = (
    "order_encounter_type", "ordering_user_id", "patient_id", "reorder_encounter_type",
    "user_role", "user_class", "default_template", "provider_type", "hospital_service",
    "session_key", "order_kind", "week_begin_str", "day_of_week", "order_dept_name",
    "order_dept_specialty", "order_pos_type", "reorder_dept_name", "reorder_dept_specialty",
    "reorder_pos_type", "dept_match_yn")

EVENT_CONTRACT_CHECK_SQL = "WITH ev AS (SELECT * FROM events)\n" + "\nUNION\n".join(
    [f"SELECT order_id, order_kind, '{c}' AS column_name, 'not_null' AS rule FROM ev WHERE {c} IS NULL"
     for c in ("order_id", "order_kind", "dept_match_yn")]
    + [f"SELECT order_id, order_kind, '{c}', 'max_length' FROM ev WHERE length({c}) > {_MAX_LEN.get(c, 254)}"
       for c in _STRING_EVENT_COLUMNS])
