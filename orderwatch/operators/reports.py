"""Summary reports over pairs, detail rows, event rows and the cohort.

Every report is a grouped aggregate: Spark combines partial counts on the map side, so even a
group holding a large share of the rows (one clinician, one department) never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.clock import day_name, minute_boundaries, week_begin
from orderwatch.functions.text import norm_text
from orderwatch.operators.lookups import restrict_to_keys


def _n() -> Column:
    """Row count."""
    return F.count(F.lit(1))


def count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.agg(_n().alias("n_pairs"))


def count_by_year(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy(F.year("order_ts").alias("year")).agg(_n().alias("n_pairs"))
            .orderBy("year"))


def count_by_month(pairs: DataFrame) -> DataFrame:
    """Pairs per month number, all years pooled."""
    return (pairs.groupBy(F.month("order_ts").alias("month")).agg(_n().alias("n_pairs"))
            .orderBy("month"))


def rar_by_year_month(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
            .agg(_n().alias("n_pairs"), F.count_distinct("ordering_user_id").alias("n_users"))
            .orderBy("year", "month"))


def count_roles(pairs: DataFrame) -> DataFrame:
    """Rows with a role, and the number of distinct roles: two different numbers."""
    return pairs.agg(F.count("user_role").alias("n_roles"),
                     F.count_distinct("user_role").alias("n_distinct_roles"))


def audit_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.agg(_n().alias("n_rows"), F.count_distinct("order_id").alias("n_orders"),
                     F.count_distinct("reorder_id").alias("n_reorders"))


def audit_details(details: DataFrame) -> DataFrame:
    return details.agg(_n().alias("n_rows"), F.count_distinct("order_id").alias("n_orders"),
                       F.count_distinct("reorder_id").alias("n_reorders"),
                       F.count_distinct("encounter_id").alias("n_encounters"),
                       F.count_distinct("reorder_encounter_id").alias("n_reorder_encounters"))


def event_date_span(events: DataFrame) -> DataFrame:
    d = F.to_date("order_ts")
    return events.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def estimate_log_volume(events: DataFrame, per_event: int = 15000) -> DataFrame:
    return (events.groupBy(F.year("order_ts").alias("year")).agg(_n().alias("n_events"))
            .withColumn("est_log_rows", F.col("n_events") * F.lit(per_event).cast("long"))
            .orderBy("year"))


def orders_per_flagged_user(eligible: DataFrame, pairs: DataFrame) -> DataFrame:
    flagged = pairs.select("ordering_user_id").distinct()
    return (eligible.join(flagged, "ordering_user_id", "left_semi")
            .groupBy("ordering_user_id").agg(_n().alias("n_orders")))


def _rate(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double")).alias("rate")


def rar_rate_by_user(eligible: DataFrame, pairs: DataFrame) -> DataFrame:
    orders = eligible.groupBy("ordering_user_id").agg(_n().alias("n_orders"))
    hits = pairs.groupBy("ordering_user_id").agg(_n().alias("n_pairs"))
    return (orders.join(hits, "ordering_user_id", "left")
            .select("ordering_user_id", "n_orders", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"))
            .withColumn("rate", _rate("n_pairs", "n_orders")))


def rar_by_role(eligible: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per provider type, null being its own group (joined null-safely)."""
    orders = eligible.groupBy("user_role").agg(_n().alias("n_orders"))
    hits = pairs.groupBy(F.col("user_role").alias("_role")).agg(_n().alias("n_pairs"))
    return (orders.join(hits, orders["user_role"].eqNullSafe(hits["_role"]), "left")
            .select("user_role", "n_orders", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"))
            .withColumn("rate", _rate("n_pairs", "n_orders")))


def rar_by_hospital_service(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hospital_service").agg(
        _n().alias("n_pairs"), F.count_distinct("ordering_user_id").alias("n_users"))


def rar_weekly_by_department_type(dept_types: DataFrame, details: DataFrame) -> DataFrame:
    ts = details.select("order_id", "order_kind", "order_ts").distinct()
    df = dept_types.join(ts, ["order_id", "order_kind"], "inner")
    return df.groupBy(week_begin("order_ts").alias("week_begin"), "department_type").agg(
        _n().alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))


def rar_by_weekday_hour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(day_name("order_ts").alias("day_of_week"),
                         F.hour("order_ts").alias("hour")).agg(_n().alias("n_pairs"))


def dept_match_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("order_kind", "dept_match_yn").agg(_n().alias("n_events"))


def rar_by_encounter_type(events: DataFrame) -> DataFrame:
    return events.groupBy("order_encounter_type", "reorder_encounter_type").agg(
        _n().alias("n_events"), F.count_distinct("order_id").alias("n_orders"))


def encounter_changes(events: DataFrame) -> DataFrame:
    """Orders and users per pair of different encounter types, for reorders placed in another type.

    Types that differ only in case or trailing spaces are the same.
    """
    other = norm_text("order_encounter_type") != norm_text("reorder_encounter_type")
    return events.where(other).groupBy("order_encounter_type", "reorder_encounter_type").agg(
        F.count_distinct("order_id").alias("n_orders"), F.count_distinct("ordering_user_id").alias("n_users"))


def dept_pair_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("order_dept_name", "reorder_dept_name").agg(
        _n().alias("n_events"), F.count_distinct("order_id").alias("n_orders"))


def rar_by_template(events: DataFrame) -> DataFrame:
    return events.groupBy("default_template").agg(
        _n().alias("n_events"), F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("ordering_user_id").alias("n_users"))


def event_fanout(events: DataFrame) -> DataFrame:
    return (events.groupBy("order_id", "order_kind")
            .agg(_n().alias("n_rows"), F.count_distinct("provider_type").alias("n_provider_types"))
            .where(F.col("n_rows") > 1))


def period_histogram(pairs: DataFrame) -> DataFrame:
    long = pairs.select(F.explode(F.array(
        F.struct(F.lit("retract").alias("measure"), F.col("retract_period").alias("minutes")),
        F.struct(F.lit("reorder").alias("measure"), F.col("reorder_period").alias("minutes")),
    )).alias("m")).select("m.*")
    return long.where(F.col("minutes").isNotNull()).groupBy("measure", "minutes").agg(_n().alias("n_pairs"))


def top_n(counts: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first n rows by ``order`` with rank 1..n; a global top-k keeps n rows per task."""
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rar_users(pairs: DataFrame, n: int = 20) -> DataFrame:
    counts = pairs.groupBy("ordering_user_id").agg(_n().alias("n_pairs"))
    return top_n(counts, [F.desc("n_pairs"), F.asc("ordering_user_id")], n).select(
        "rank", "ordering_user_id", "n_pairs")


def top_rar_items(preview: DataFrame, n: int = 20) -> DataFrame:
    counts = preview.groupBy("order_type", "order_name").agg(_n().alias("n_pairs"))
    order = [F.desc("n_pairs"), F.asc_nulls_last("order_type"), F.asc_nulls_last("order_name")]
    return top_n(counts, order, n).select("rank", "order_type", "order_name", "n_pairs")


def pair_patients(pairs: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """Pairs with wrong_patient_id (the order's) and right_patient_id (the reorder's patient).

    The order table is first reduced, with a size-checked broadcast semi join, to the ids the
    pairs mention.
    """
    ids = pairs.select("order_id").unionByName(pairs.select(F.col("reorder_id").alias("order_id")))
    pats = restrict_to_keys(order_metrics, "order_id", ids, "order_id").select("order_id", "patient_id")
    return (pairs.join(pats.withColumnRenamed("patient_id", "wrong_patient_id"), "order_id", "left")
            .join(pats.withColumnsRenamed({"order_id": "reorder_id", "patient_id": "right_patient_id"}),
                  "reorder_id", "left"))


def rar_patient_pairs(pairs: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """(wrong patient, right patient) pairs: the order's patient and the reorder's patient."""
    both = pair_patients(pairs, order_metrics)
    return both.groupBy("wrong_patient_id", "right_patient_id").agg(
        _n().alias("n_pairs"), F.count_distinct("ordering_user_id").alias("n_users"))


def quick_cancel_rates(eligible: DataFrame, limit: int = 10) -> DataFrame:
    quick = F.col("retract_ts").isNotNull() & (minute_boundaries("order_ts", "retract_ts") <= limit)
    return (eligible.groupBy("ordering_user_id")
            .agg(_n().alias("n_orders"), F.sum(F.when(quick, 1).otherwise(0)).cast("long").alias("n_quick"))
            .withColumn("rate", _rate("n_quick", "n_orders")))


def rar_by_session(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("session_key").agg(_n().alias("n_pairs"),
                                            F.min("order_ts").alias("first_order_ts"))


def daily_order_volume(eligible: DataFrame) -> DataFrame:
    return eligible.groupBy("ordering_user_id", F.to_date("order_ts").alias("order_date")).agg(
        _n().alias("n_orders"), F.count_distinct("patient_id").alias("n_patients"),
        F.count("retract_ts").alias("n_cancelled"))


def background_creator_orders(order_metrics: DataFrame, creators: DataFrame,
                              background: DataFrame) -> DataFrame:
    bg = background.select(F.col("user_id").alias("creator_user_id"))
    df = (order_metrics.select("order_id", "order_ts")
          .join(creators.select("order_id", "creator_user_id"), "order_id", "inner")
          .join(bg, "creator_user_id", "left_semi"))
    return df.groupBy("creator_user_id", F.trunc("order_ts", "month").alias("month_start")).agg(
        _n().alias("n_orders"))


def dangling_count(table: str, df: DataFrame, column: str, target: DataFrame,
                   target_column: str) -> DataFrame:
    """Rows of df whose non-null column has no match in target, as one report row."""
    keys = target.select(F.col(target_column).alias(column)).distinct()
    # Counted per key first: an account with many rows is one row in the join.
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(_n().alias("n"))
    return counts.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows")


def period_quantiles(pairs: DataFrame, qs=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of retract and reorder periods (rank error <= 1/accuracy)."""
    long = pairs.select(F.explode(F.array(
        F.struct(F.lit("retract").alias("measure"), F.col("retract_period").alias("v")),
        F.struct(F.lit("reorder").alias("measure"), F.col("reorder_period").alias("v")),
    )).alias("m")).select("m.*")
    agg = long.groupBy("measure").agg(
        F.percentile_approx("v", list(qs), accuracy).alias("vals"))
    return agg.select("measure", F.posexplode("vals").alias("i", "value")).select(
        "measure", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int"))


def heavy_access_users(access_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least min_share of all log rows with a user.

    Counts are combined map-side, so the shuffle carries one partial count per user and
    partition, never the rows of a heavy user.
    """
    counts = access_log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(_n().alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("user_id", (F.col("n") / total).alias("share")).where(
        F.col("share") >= min_share)


def stratified_sample(pairs: DataFrame, fraction: float = 0.1, seed: int = 7,
                      slice_rows: int = 10_000) -> DataFrame:
    """Exactly ceil(fraction * n) pairs of each order year, chosen by a seeded hash order.

    Ranking by a hash of (seed, order_id) makes every subset of that size equally likely
    under a random hash and gives the same rows for the same seed and input. A year's hashes are
    cut into slices of about ``slice_rows`` pairs; each slice is ranked on its own, after the
    number of pairs in the slices before it.
    """
    df = pairs.select(F.year("order_ts").alias("year"), "order_id", "ordering_user_id", "order_ts",
                      F.xxhash64(F.lit(seed), "order_id").alias("_h"))
    sizes = df.groupBy("year").agg(F.ceil(_n() * F.lit(fraction)).alias("_k"), F.ceil(_n() / slice_rows).alias("_slices"))
    place = (F.col("_h").cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    sliced = df.join(sizes, "year").withColumn("_slice", F.floor(place * F.col("_slices")))
    earlier = Window.partitionBy("year").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("year", "_slice").agg(_n().alias("_n")).select(
        "year", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("year", "_slice").orderBy("_h", "order_id"))
    return (sliced.join(before, ["year", "_slice"]).where("_before < _k").withColumn("_rank", F.col("_before") + rank)
            .where("_rank <= _k").select("year", "order_id", "ordering_user_id", "order_ts"))


def repeat_offenders(pairs: DataFrame, min_months: int = 3) -> DataFrame:
    """Users with events in at least min_months distinct calendar months."""
    month = F.trunc("order_ts", "month")
    return (pairs.groupBy("ordering_user_id")
            .agg(F.count_distinct(month).alias("n_months"), _n().alias("n_pairs"),
                 F.min("order_ts").alias("first_event_ts"), F.max("order_ts").alias("last_event_ts"))
            .where(F.col("n_months") >= min_months))
