"""Graph and model jobs: event chains, patient confusion groups and the risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators import activity, detect, model
from orderwatch.operators import reports as R
from orderwatch.operators.graph import connected_components
from orderwatch.plans.study import Study
from orderwatch.sources.staging import stage


def rar_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of events linked through order and reorder ids (direction ignored)."""
    pairs = Study(spark, root).pairs
    comp = connected_components(pairs, "order_id", "reorder_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    events = pairs.select(F.col("order_id").alias("vertex"), F.lit(True).alias("_ev")).distinct()
    return (comp.join(sizes, "component").join(events, "vertex", "left")
            .select(F.col("vertex").alias("order_id"), F.col("component").alias("chain_id"),
                    "chain_size", F.coalesce("_ev", F.lit(False)).alias("is_event")))


def patient_confusion_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of patients linked by wrong-patient events, with group size and event count."""
    s = Study(spark, root)
    rows = R.pair_patients(s.pairs.select("order_id", "reorder_id"), s.src.order_metrics)
    comp = connected_components(rows, "wrong_patient_id", "right_patient_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    member = comp.select(F.col("vertex").alias("pid"), "component")
    touched = (rows.select("order_id", F.explode(F.array("wrong_patient_id", "right_patient_id")).alias("pid"))
               .join(member, "pid").select("order_id", "component").distinct())
    n_events = touched.groupBy("component").agg(F.count(F.lit(1)).alias("n_events"))
    return (comp.join(sizes, "component").join(n_events, "component", "left")
            .select(F.col("vertex").alias("patient_id"), F.col("component").alias("group_id"),
                    "group_size", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")))


def rar_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible order with its learned event likelihood and its train/test split."""
    s = Study(spark, root)
    features = model.order_features(s.eligible, s.pairs, model.order_places(s.src), s.cfg.retract_limit)
    # Training reads the features many times.
    scored, _ = model.fit_and_score(stage(features, "risk_features", view=False))
    return scored


def correction_vs_wrong_patient(spark: SparkSession, root: str) -> DataFrame:
    """Per user: same-patient corrections and wrong-patient events under the same rules."""
    s = Study(spark, root)
    resolved = detect.resolve_same_instant(detect.prune_candidates(detect.look_ahead(s.eligible, s.cfg)))
    corrections = detect.same_patient_reorders(resolved, s.cfg.retract_limit, s.cfg.reorder_limit) \
        .groupBy("ordering_user_id").agg(F.count(F.lit(1)).alias("n_corrections"))
    events = s.pairs.groupBy("ordering_user_id").agg(F.count(F.lit(1)).alias("n_wrong_patient"))
    both = corrections.join(events, "ordering_user_id", "full")
    return both.select(
        "ordering_user_id",
        F.coalesce("n_corrections", F.lit(0)).alias("n_corrections"),
        F.coalesce("n_wrong_patient", F.lit(0)).alias("n_wrong_patient"),
    ).withColumn("wrong_patient_share",
                 F.col("n_wrong_patient") / (F.col("n_wrong_patient") + F.col("n_corrections")))


def order_workload_features(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible order with its user's chart activity in the hour before, and whether it became an event."""
    study = Study(spark, root)
    return activity.order_workload(study.eligible, study.pairs, study.src.access_log)


# Reference SQL (DuckDB) over the source tables and the results of earlier jobs; tests compare the jobs with it.

ORDER_WORKLOAD_FEATURES_SQL = """
WITH log AS (SELECT DISTINCT access_ts, process_id, access_instant, user_id, patient_id FROM access_log),
near AS (SELECT e.order_id, e.patient_id AS own, e.order_ts, l.* FROM eligible e JOIN log l
         ON l.user_id = e.ordering_user_id AND l.access_ts >= e.order_ts - INTERVAL 60 MINUTE AND l.access_ts < e.order_ts),
steps AS (SELECT order_id, patient_id <> lag(patient_id) OVER (
            PARTITION BY order_id ORDER BY access_ts, access_instant, process_id) AS switched
          FROM near WHERE patient_id IS NOT NULL),
switches AS (SELECT order_id, count(*) FILTER (WHERE switched) AS n FROM steps GROUP BY 1),
sums AS (SELECT order_id, count(*) AS n, count(DISTINCT patient_id) AS p, count(*) FILTER (WHERE patient_id = own) AS same,
                max(access_ts) FILTER (WHERE patient_id = own) AS last_ts FROM near GROUP BY 1)
SELECT e.order_id, e.ordering_user_id, e.order_ts, coalesce(s.n, 0) AS n_accesses, coalesce(s.p, 0) AS n_patients,
       coalesce(w.n, 0) AS n_switches, coalesce(s.same, 0) AS n_same_patient,
       date_diff('second', s.last_ts, e.order_ts) AS seconds_since_patient,
       e.order_id IN (SELECT order_id FROM pairs) AS is_event
FROM eligible e LEFT JOIN sums s ON s.order_id = e.order_id LEFT JOIN switches w ON w.order_id = e.order_id
"""
