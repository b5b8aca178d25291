"""Properties that must hold whatever the layout or session settings."""

from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect
from orderwatch.operators.intervals import LOG_KEY
from orderwatch.plans.study import StudyRun
from orderwatch.sources.tables import Sources


def test_pairs_ignore_partitioning_and_time_zone(spark, data_root):
    root = f"{data_root}/sf0.01"
    results = []
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, zone, rows in (("3", "UTC", 10), ("11", "America/Chicago", 700), ("8", "Asia/Kolkata", 1)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            src = Sources.load(spark, root)
            src = src.replace(order_metrics=src.order_metrics.repartition(int(parts)))
            cfg = StudyConfig(slice_rows=rows)
            results.append(sorted(detect.detect_pairs(cohort.eligible_orders(src, cfg), cfg).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert results[0] and results[0] == results[1] == results[2]


def test_study_run_invariants(spark, sf001):
    run = StudyRun(spark, sf001)
    intervals = run.intervals
    ids = sorted(r.interval_id for r in intervals.collect())
    assert ids == list(range(1, len(ids) + 1))
    windows = run.events.select("ordering_user_id", "log_window_start", "log_window_stop").distinct()
    outside = windows.join(intervals, "ordering_user_id", "left").withColumn(
        "inside", (F.col("log_start") <= F.col("log_window_start")) & (F.col("log_window_stop") <= F.col("log_stop"))
    ).groupBy("ordering_user_id", "log_window_start", "log_window_stop").agg(
        F.max(F.coalesce("inside", F.lit(False))).alias("covered")).where(~F.col("covered"))
    assert outside.count() == 0
    extract = run.extract()
    assert extract.count() > 0
    assert extract.groupBy(*LOG_KEY).count().where("count > 1").count() == 0
