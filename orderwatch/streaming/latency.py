"""How long after a reorder the live detector raises its alert, load by load.

Order data reaches the detector in loads. After each load some alerts stand: the pairs that the
detector finds in everything delivered so far. An alert is raised by the load after which it stands
when it didn't stand after the load before, also if it had been withdrawn in between.

A user's alerts depend on that user's orders alone, so a load only changes those of users whose
orders it touches. For each of these users and loads the detector runs on what was there by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.clock import at_instant, hours_between
from orderwatch.operators import cohort, detect
from orderwatch.sources.sinks import VersionedTable
from orderwatch.sources.staging import discard, stage
from orderwatch.sources.tables import FEED_SCHEMA, Sources
from orderwatch.streaming.state import append_seen, read_or_empty, replace_keys, run_available

#: Stands for "before the first load of this batch" among the loads.
BEFORE = dt.datetime(1, 1, 1)
ALERT = ["order_id", "reorder_id"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """(order_id, line, loaded_ts) of each row's first load; later repeats change nothing."""
    return feed.groupBy("order_id", "line").agg(F.min("loaded_ts").alias("loaded_ts"))


def orders_by_load(eligible: DataFrame, edits: DataFrame, delivered: DataFrame, since: dt.datetime,
                   cfg: StudyConfig) -> DataFrame:
    """``eligible`` as each load from ``since`` on found it, for the users whose orders the load touched.

    Adds ``load``. An order is there from the load of its line 0; its cancellation is the one with
    the highest line among the edits delivered by then.
    """
    there = delivered.where("line = 0").select("order_id", F.col("loaded_ts").alias("_there"))
    cancels = (edits.where(F.col("action_code") == cfg.cancel_action).join(delivered, ["order_id", "line"])
               .groupBy("order_id").agg(F.collect_set(F.struct("line", "edit_ts", "loaded_ts")).alias("_cancels")))
    orders = eligible.drop("retract_ts", "cancel_action").join(there, "order_id")
    touched = (delivered.where(F.col("loaded_ts") >= at_instant(since)).join(orders.select("order_id", "ordering_user_id"), "order_id")
               .select("ordering_user_id", F.col("loaded_ts").alias("load")).distinct())
    latest = F.array_max(F.filter("_cancels", lambda c: c.loaded_ts <= F.col("load")))
    return (orders.join(cancels, "order_id", "left").join(touched, "ordering_user_id").where("_there <= load")
            .withColumn("_latest", latest)
            .withColumns({"retract_ts": F.col("_latest.edit_ts"),
                          "cancel_action": F.when(F.col("_latest").isNotNull(), F.lit(cfg.cancel_action))})
            .drop("_there", "_cancels", "_latest"))


def raised_alerts(standing: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows of ``standing`` (load, user, alert) that didn't stand after the user's load before.

    ``loads`` (ordering_user_id, load) lists the loads that touched each user; ``BEFORE`` comes first.
    """
    earlier = F.coalesce(F.lag("load").over(Window.partitionBy("ordering_user_id").orderBy("load")), at_instant(BEFORE))
    before = loads.withColumn("_earlier", earlier)
    old = standing.select("ordering_user_id", F.col("load").alias("_earlier"), *ALERT)
    return (standing.where(F.col("load") > at_instant(BEFORE)).join(before, ["ordering_user_id", "load"])
            .join(old, ["ordering_user_id", "_earlier", *ALERT], "left_anti"))


def alert_latency(spark: SparkSession, feed_folder: str, src: Sources, out: str,
                  cfg: StudyConfig = StudyConfig(), files_per_batch: int = 1) -> DataFrame:
    """(loaded_ts, n_alerts, mean_hours, max_hours) of every load that raises alerts.

    ``feed_folder`` is read as a stream and must receive loads in order of time, none split between
    batches; a batch may hold several. Hours count from the reorder to the load. Calling it again with
    the same ``out`` goes on with loads that it hasn't seen.
    """
    seen, standing = f"{out}/seen/order_feed", VersionedTable(spark, f"{out}/standing")
    # The orders and their context are complete from the start; only what is delivered changes.
    eligible = stage(cohort.eligible_orders(src, cfg), "latency_cohort", view=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        since = batch.agg(F.min("loaded_ts")).first()[0]
        if since is None:
            return
        append_seen(batch, seen)
        delivered = stage(first_deliveries(read_or_empty(spark, seen, FEED_SCHEMA)), "first_deliveries", view=False)
        orders = stage(orders_by_load(eligible, src.order_edits, delivered, since, cfg),
                       "orders_by_load", view=False)
        found = stage(detect.detect_pairs_by(orders, ["load"], cfg).select("load", *detect.PAIR_COLUMNS), "alerts_by_load", view=False)
        loads = orders.select("ordering_user_id", "load").distinct()
        before = standing.read(before_batch=batch_id)
        known = found if before is None else found.unionByName(before.withColumn("load", at_instant(BEFORE)))
        hours = hours_between("reorder_ts", "load")
        (raised_alerts(known.select("load", "ordering_user_id", *ALERT, "reorder_ts"), loads)
         .groupBy(F.col("load").alias("loaded_ts"))
         .agg(F.count("*").alias("n_alerts"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours"))
         .write.mode("overwrite").parquet(f"{out}/latency/batch_id={batch_id}"))
        last = loads.groupBy("ordering_user_id").agg(F.max("load").alias("load"))
        replace_keys(standing, ["ordering_user_id"], last,
                     found.join(last, ["ordering_user_id", "load"], "left_semi").drop("load"), batch_id)
        discard(delivered, orders, found)

    feed = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(feed_folder))
    run_available(feed, handle, f"{out}/checkpoint", "alert_latency")
    discard(eligible)
    return read_or_empty(spark, f"{out}/latency", "loaded_ts timestamp_ntz, n_alerts long, mean_hours double, max_hours double")
