"""The cohort of orders the detector looks at, and its building blocks.

An order is eligible when it was placed in the study range for a listed patient by a known
ordering user, in standard mode, is not a nursing communication, and was not created by a
background (interface or batch) account. Each eligible order carries its latest cancellation,
its item ids and the context that later reports group by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.text import same_text
from orderwatch.sources.tables import Sources

ELIGIBLE_COLUMNS = (
    "order_id", "order_ts", "retract_ts", "cancel_action", "patient_id", "ordering_user_id",
    "dispensable_med_id", "proc_id", "hospital_service", "user_role", "session_key",
)


def latest_cancellations(order_edits: DataFrame, cancel_action: int = 4) -> DataFrame:
    """Per order, the cancellation edit with the highest line: (order_id, line, cancel_ts).

    The line decides, not the time, so a later line with an earlier time wins. Exact repeated
    edit rows share (order_id, line) and so cannot change the result. A hash aggregate with
    map-side combine replaces the top-1 sort per order.
    """
    latest = (order_edits.where(F.col("action_code") == cancel_action)
              .groupBy("order_id")
              .agg(F.max(F.struct("line", "edit_ts")).alias("c")))
    return latest.select("order_id", F.col("c.line").alias("line"),
                         F.col("c.edit_ts").alias("cancel_ts"))


def in_range(orders: DataFrame, cfg: StudyConfig, ts: str = "order_ts") -> DataFrame:
    """Orders with ts in [start, end); a bare-column range so Parquet row groups are skipped."""
    start = F.lit(cfg.start).cast("timestamp_ntz")
    end = F.lit(cfg.end).cast("timestamp_ntz")
    return orders.where((F.col(ts) >= start) & (F.col(ts) < end))


def order_creators(src: Sources) -> DataFrame:
    """order_id with its item ids and creator: the medication row's creator, else the procedure's."""
    med = src.med_orders.select("order_id", "dispensable_med_id",
                                F.col("creator_user_id").alias("_med_creator"))
    proc = src.proc_orders.select("order_id", "proc_id",
                                  F.col("creator_user_id").alias("_proc_creator"))
    return med.join(proc, "order_id", "full").select(
        "order_id", "dispensable_med_id", "proc_id",
        F.coalesce("_med_creator", "_proc_creator").alias("creator_user_id"))


def with_items(orders: DataFrame, src: Sources) -> DataFrame:
    """``orders`` with item ids and creator, as in ``order_creators``, read for these orders only."""
    med = src.med_orders.select("order_id", "dispensable_med_id", F.col("creator_user_id").alias("_med_creator"))
    proc = src.proc_orders.select("order_id", "proc_id", F.col("creator_user_id").alias("_proc_creator"))
    return (orders.join(med, "order_id", "left").join(proc, "order_id", "left")
            .withColumn("creator_user_id", F.coalesce("_med_creator", "_proc_creator"))
            .drop("_med_creator", "_proc_creator"))


def background_users(staff: DataFrame, record_type: int = 6) -> DataFrame:
    return staff.where(F.col("record_type") == record_type).select("user_id").distinct()


def exclude_background_creators(df: DataFrame, staff: DataFrame, record_type: int = 6,
                                creator: str = "creator_user_id") -> DataFrame:
    """Drop rows created by a background account, with SQL ``NOT IN`` semantics.

    A null creator is dropped unless there are no background accounts at all, and a null id
    among background accounts would drop every row. The two facts are read first with a tiny
    aggregate, then a plain anti join removes the matches; unlike a null-aware anti join it
    never falls back to a nested-loop join when the account list is large.
    """
    bg = background_users(staff, record_type)
    stats = bg.agg(F.count(F.lit(1)).alias("n"), F.count("user_id").alias("n_ids")).first()
    if stats["n"] == 0:
        return df
    if stats["n_ids"] < stats["n"]:
        return df.limit(0)
    kept = df.where(F.col(creator).isNotNull())
    return kept.join(bg.withColumnRenamed("user_id", creator), creator, "left_anti")


def rule_columns(cfg: StudyConfig) -> dict[str, Column]:
    """The row-level eligibility rules, each true only when the row passes."""
    return {
        "ordering_user": F.col("ordering_user_id").isNotNull(),
        "standard_mode": F.coalesce(same_text("order_mode", cfg.order_mode), F.lit(False)),
        "not_nursing_communication": F.coalesce(
            ~same_text("order_desc", cfg.excluded_desc), F.lit(False)),
    }


def eligible_orders(src: Sources, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """One row per eligible order with the columns in ``ELIGIBLE_COLUMNS``."""
    orders = in_range(src.order_metrics, cfg)
    for rule in rule_columns(cfg).values():
        orders = orders.where(rule)
    orders = orders.join(src.valid_patients.select("patient_id"), "patient_id", "left_semi")
    orders = with_items(orders, src)
    orders = exclude_background_creators(orders, src.staff, cfg.background_record_type)
    cancels = latest_cancellations(src.order_edits, cfg.cancel_action).select(
        "order_id", F.col("cancel_ts").alias("retract_ts"),
        F.lit(cfg.cancel_action).alias("cancel_action"))
    orders = orders.join(cancels, "order_id", "left")
    # Only hospital stays carry a service title; other encounters would join to a null anyway.
    services = src.encounters.where(F.col("hosp_service_title").isNotNull()).select(
        "encounter_id", F.col("hosp_service_title").alias("hospital_service"))
    roles = src.providers.select(
        F.col("provider_id").alias("ordering_provider_id"), F.col("provider_type").alias("user_role"))
    orders = (orders.join(services, "encounter_id", "left")
              .join(roles, "ordering_provider_id", "left"))
    return orders.select(*ELIGIBLE_COLUMNS)


def eligibility_funnel(src: Sources, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Orders left after each eligibility rule in turn: (step, rule, n_remaining).

    Rule 1 is the range filter, applied at the scan since every later step is a subset of it;
    the other rules become flags, and the counts are conditional sums of the running
    conjunction, so the funnel is a single aggregate over the in-range orders.
    """
    om = in_range(src.order_metrics, cfg)
    valid = src.valid_patients.select("patient_id", F.lit(True).alias("_valid")).distinct()
    bg = background_users(src.staff, cfg.background_record_type)
    stats = bg.agg(F.count(F.lit(1)).alias("n"), F.count("user_id").alias("n_ids")).first()
    df = (with_items(om, src).join(valid, "patient_id", "left")
          .join(bg.select(F.col("user_id").alias("creator_user_id"), F.lit(True).alias("_bg")),
                "creator_user_id", "left"))
    if stats["n"] == 0:
        not_bg = F.lit(True)
    elif stats["n_ids"] < stats["n"]:
        not_bg = F.lit(False)
    else:
        not_bg = F.col("creator_user_id").isNotNull() & F.col("_bg").isNull()
    rules = [("in_range", F.lit(True)), ("valid_patient", F.col("_valid").isNotNull())]
    rules += list(rule_columns(cfg).items())
    rules.append(("not_background_creator", not_bg))
    running = F.lit(True)
    aggs = []
    for i, (_, cond) in enumerate(rules):
        running = running & F.coalesce(cond, F.lit(False))
        aggs.append(F.sum(F.when(running, 1).otherwise(0)).cast("long").alias(f"s{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{name}', s{i}" for i, (name, _) in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) as (step, rule, n_remaining)")) \
        .select(F.col("step").cast("int"), "rule", F.coalesce("n_remaining", F.lit(0)).cast("long").alias("n_remaining"))
