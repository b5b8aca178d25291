"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect
from orderwatch.sources.tables import Sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plan_is_jvm_only(spark, sf001):
    src = Sources.load(spark, sf001)
    eligible = cohort.eligible_orders(src, StudyConfig())
    text = plan_text(detect.detect_pairs(eligible))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    scan = plan_text(eligible)
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in scan


def test_log_extract_plan_prunes_and_broadcasts(spark, sf001):
    from orderwatch.operators import intervals as iv
    from orderwatch.plans.study import StudyRun
    run = StudyRun(spark, sf001)
    df = iv.extract_access_log(run.src.access_log, run.intervals)
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "BroadcastHashJoin" in text
    assert "GreaterThanOrEqual(access_ts" in text and "LessThanOrEqual(access_ts" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
