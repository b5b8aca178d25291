import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwatch.functions.clock import default_report_range, hour_boundaries, minute_boundaries
from orderwatch.operators.detect import look_ahead
from orderwatch.operators.sequence import even_slices, next_in_sequence


def test_bucketed_next_equals_plain_lead(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50), rng.randint(0, 999)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    plain = df.withColumn("want", F.lead(F.struct("v")).over(Window.partitionBy("k").orderBy("t", "id")))
    for buckets in (1, 7, 1000):
        got = next_in_sequence(df, ["k"], ["t", "id"], F.floor(F.col("t") / F.lit(max(1, 51 // buckets))),
                               ["v"], "got")
        joined = got.join(plain.select("id", "want"), "id")
        assert joined.where(~F.col("got").eqNullSafe(F.col("want"))).count() == 0
    by_id = next_in_sequence(df, [], ["id"], even_slices(df, "id", 31), ["k"], "nxt")
    out = {r.id: (r.nxt.k if r.nxt else "END") for r in by_id.collect()}
    assert out[399] == "END" and all(out[i] == rows[i + 1][1] for i in range(399))


def test_one_far_id_leaves_slices_even(spark):
    ids = [*range(-500, 9_500), 10 ** 15]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for slice_rows in (20, 400, 100_000):
        rows = df.select("id", even_slices(df, "id", slice_rows).alias("s")).orderBy("id").collect()
        numbers = [r.s for r in rows]
        assert numbers == sorted(numbers)
        # Only the far id's own range, one of up to 64, can be uneven.
        assert max(Counter(numbers).values()) <= max(2 * slice_rows, 2 * len(ids) // 64)
    empty = df.limit(0)
    assert empty.select(even_slices(empty, "id", 10)).count() == 0


def test_look_ahead_shuffles_rows_once_and_joins_nothing(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 7 as k", "id % 5 as v").write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    ahead = next_in_sequence(df, ["k"], ["id"], F.floor(F.col("id") / 100), ["v"], "next")
    plan = ahead._jdf.queryExecution().executedPlan().toString()
    # One exchange for the rows; the two others carry one row per slice.
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3


def test_boundaries_ignore_session_zone(spark):
    # 2021-03-14 02:00 does not exist in America/Chicago; wall-clock minutes must still be 5.
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 58), dt.datetime(2021, 3, 14, 2, 3)),
                                (dt.datetime(2021, 1, 1, 10, 0, 59), dt.datetime(2021, 1, 1, 10, 11, 0)),
                                (dt.datetime(2021, 1, 1, 10, 0, 0), dt.datetime(2021, 1, 1, 10, 10, 59)),
                                (dt.datetime(2021, 1, 1, 23, 59), dt.datetime(2020, 12, 31, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [(r.m, r.h) for r in df.select(minute_boundaries("a", "b").alias("m"),
                                           hour_boundaries("a", "b").alias("h")).collect()]
    assert got == [(5, 1), (11, 0), (10, 0), (-2878, -47)]


def test_default_report_range():
    assert default_report_range(dt.date(2021, 3, 15)) == (dt.date(2021, 2, 1), dt.date(2021, 2, 28))
    assert default_report_range(dt.date(2021, 3, 15), legacy_month_end=False) == (dt.date(2021, 2, 1), dt.date(2021, 3, 1))
    assert default_report_range(dt.date(2021, 1, 5)) == (dt.date(2020, 12, 1), dt.date(2020, 12, 31))


def test_usual_users_orders_are_shuffled_once_for_all_three_successors(spark, tmp_path):
    row = "order_id long, order_ts timestamp_ntz, patient_id string, ordering_user_id string, dispensable_med_id long, proc_id long, cancel_action int"
    (spark.range(500).selectExpr("id order_id", "timestamp_ntz'2021-03-01' + make_dt_interval(0, 0, id) order_ts", "string(id % 7) patient_id",
                                 "string(id % 9) ordering_user_id", "id % 3 dispensable_med_id", "id % 4 proc_id", "int(id % 5) cancel_action")
     .write.parquet(f"{tmp_path}/cohort"))
    ahead = look_ahead(spark.read.schema(row).parquet(f"{tmp_path}/cohort"))
    plan = ahead._jdf.queryExecution().sparkPlan().toString(), ahead._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[0] and plan[1].count("Exchange") == 1
