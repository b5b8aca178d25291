"""Review intervals: merging each user's event log windows and pulling the audit log.

Every event opens a log window around its reorder. A user's windows are merged into review
intervals, and the access-log rows of that user inside any interval form the extract. Merging
first keeps the log pull small, because overlapping windows are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.clock import at_instant, hour_boundaries, hours_between
from orderwatch.sources.staging import stage

INTERVAL_COLUMNS = ("interval_id", "ordering_user_id", "log_ord", "log_start", "log_stop")
LOG_KEY = ("access_ts", "process_id", "access_instant")
EXTRACT_COLUMNS = ("access_instant", "process_id", "access_ts", "metric_id", "user_id",
                   "patient_id", "encounter_id", "action_code")
LEDGER_COLUMNS = (*INTERVAL_COLUMNS, "status", "error_number", "error_message")

PENDING, DONE, FAILED = 0, 1, 2


def _windows(events: DataFrame) -> DataFrame:
    """Distinct (user, start, stop, order id) windows; repeated event rows collapse."""
    return events.select("ordering_user_id", F.col("log_window_start").alias("s"),
                         F.col("log_window_stop").alias("e"), "order_id").distinct()


def number_intervals(intervals: DataFrame) -> DataFrame:
    """interval_id 1..N without gaps, by (ordering_user_id, log_ord).

    Users are cut into ranges of ids. Each range numbers its own users' intervals, after the total of
    the ranges before it, so no task holds all users and no global sort runs.
    """
    # Written once, since ranges are cut by sampling and must stay the same for every reader.
    counts = stage(intervals.groupBy("ordering_user_id").agg(F.count(F.lit(1)).alias("_n"))
                   .repartitionByRange("ordering_user_id").withColumn("_range", F.spark_partition_id()), "user_ranges", view=False)
    before = counts.groupBy("_range").agg(F.sum("_n").alias("_all")).select("_range", (F.sum("_all").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_all")).alias("_before"))
    within = Window.partitionBy("_range").orderBy("ordering_user_id").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.withColumn("_sum", F.sum("_n").over(within) - F.col("_n")).join(before, "_range").select(
        "ordering_user_id", (F.col("_before") + F.col("_sum")).alias("_off"))
    return intervals.join(offsets, "ordering_user_id").select(
        (F.col("_off") + F.col("log_ord")).cast("long").alias("interval_id"),
        "ordering_user_id", F.col("log_ord").cast("long"), "log_start", "log_stop")


def merge_log_intervals(events: DataFrame, exact: bool = False) -> DataFrame:
    """Merge each user's windows into numbered intervals with a running maximum of stops.

    Sorted by (start, stop, order id), a window starts a new interval when it is the first or
    its start's clock hour is not earlier than the clock hour of the largest earlier stop;
    windows that touch, or overlap only within one clock hour, stay apart. With ``exact``, all
    windows that touch or overlap are merged.

    A user's windows are sorted day by day. The largest stop and the number of intervals so far
    are carried over from one row per earlier day, so a busy user is spread over many tasks.
    """
    day = ["ordering_user_id", "_day"]
    earlier = Window.partitionBy("ordering_user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*day).orderBy("s", "e", "order_id")
    w = _windows(events).withColumn("_day", F.coalesce(F.to_date("s"), F.lit("0001-01-01").cast("date")))

    reach = w.groupBy(*day).agg(F.max("e").alias("_e")).select(*day, F.max("_e").over(earlier).alias("_reach"))
    flagged = w.join(reach, day).withColumn("_m", F.greatest(
        "_reach", F.max("e").over(within.rowsBetween(Window.unboundedPreceding, -1))))
    apart = F.col("s") > F.col("_m") if exact else hour_boundaries("_m", "s") >= 0
    flagged = flagged.withColumn("_new", F.when(F.col("_m").isNull() | apart, 1).otherwise(0))
    opened = flagged.groupBy(*day).agg(F.sum("_new").alias("_n")).select(
        *day, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ordinal = flagged.join(opened, day).withColumn(
        "log_ord", F.col("_before") + F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    merged = ordinal.groupBy("ordering_user_id", "log_ord").agg(
        F.min("s").alias("log_start"), F.max("e").alias("log_stop"))
    return number_intervals(merged)


def window_gaps(windows: DataFrame) -> DataFrame:
    """Clock-hour gaps to the previous window's stop and to the next window's start (0 at ends)."""
    order = Window.partitionBy("ordering_user_id").orderBy("s", "e", "order_id")
    return windows.withColumns({
        "prev_gap": F.coalesce(hour_boundaries(F.lag("e").over(order), F.col("s")), F.lit(0)),
        "next_gap": F.coalesce(hour_boundaries(F.col("e"), F.lead("s").over(order)), F.lit(0)),
    })


def classify_boundaries(gaps: DataFrame) -> DataFrame:
    """Code 0 interior, 1 opens an interval, 2 closes one, 3 both; a negative gap is an overlap."""
    code = (F.when(F.col("prev_gap") >= 0, 1).otherwise(0)
            + F.when(F.col("next_gap") >= 0, 2).otherwise(0))
    return gaps.withColumn("code", code)


def unpivot_boundaries(coded: DataFrame) -> DataFrame:
    """One row per kept boundary: kind 1 is a start (codes 1, 3), kind 2 a stop (codes 2, 3)."""
    long = coded.select("ordering_user_id", "code", F.col("s").alias("1"), F.col("e").alias("2")) \
        .unpivot(["ordering_user_id", "code"], ["1", "2"], "kind", "ts")
    kind = F.col("kind").cast("int")
    keep = ((kind == 1) & F.col("code").isin(1, 3)) | ((kind == 2) & F.col("code").isin(2, 3))
    return long.where(keep).select("ordering_user_id", kind.alias("kind"), "ts")


def rank_boundaries(bounds: DataFrame) -> DataFrame:
    """Number each user's distinct starts, and separately their stops, by time."""
    return bounds.withColumn("log_ord", F.dense_rank().over(
        Window.partitionBy("ordering_user_id", "kind").orderBy("ts")))


def pivot_intervals(ranked: DataFrame) -> DataFrame:
    """Pair each user's k-th start with their k-th stop."""
    return (ranked.groupBy("ordering_user_id", "log_ord").pivot("kind", [1, 2]).agg(F.min("ts"))
            .withColumnsRenamed({"1": "log_start", "2": "log_stop"}))


def neighbour_interval_chain(events: DataFrame) -> DataFrame:
    """Merge windows by comparing each only with its neighbours (the neighbour-comparison method).

    A window opening an interval contributes its start, one closing it its stop; the k-th
    distinct start pairs with the k-th distinct stop. Equal-length windows give the same result
    as the running-maximum merge; nested windows can split.
    """
    coded = classify_boundaries(window_gaps(_windows(events)))
    return number_intervals(pivot_intervals(rank_boundaries(unpivot_boundaries(coded))))


def interval_ledger(intervals: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Extraction status per interval: done if the previous ledger says so, else failed on bad bounds.

    Intervals are matched to the previous ledger on (user, start, stop), never on interval_id,
    which can shift between runs.
    """
    df = intervals
    if previous is not None:
        done = (previous.where(F.col("status") == DONE)
                .select(F.col("ordering_user_id").alias("_user"), F.col("log_start").alias("_start"),
                        F.col("log_stop").alias("_stop"), F.lit(True).alias("_done")).distinct())
        df = df.join(done, F.col("ordering_user_id").eqNullSafe(F.col("_user")) & F.col("log_start").eqNullSafe(F.col("_start"))
                     & F.col("log_stop").eqNullSafe(F.col("_stop")), "left").select(*INTERVAL_COLUMNS, "_done")
    else:
        df = df.withColumn("_done", F.lit(None).cast("boolean"))
    bad_null = F.col("log_start").isNull() | F.col("log_stop").isNull()
    bad_order = F.col("log_start") > F.col("log_stop")
    status = (F.when(F.col("_done"), DONE).when(bad_null | bad_order, FAILED).otherwise(PENDING))
    return df.select(
        *INTERVAL_COLUMNS, status.cast("int").alias("status"),
        F.when(bad_null, 1).when(bad_order, 2).cast("int").alias("error_number"),
        F.when(bad_null, "interval bound is null")
        .when(bad_order, "interval starts after it stops").alias("error_message"))


def uncovered(intervals: DataFrame, held: DataFrame) -> DataFrame:
    """Intervals (interval_id, ordering_user_id, log_start, log_stop) of the time that ``intervals``
    cover and ``held`` doesn't.

    All bounds are closed and a tick of the clock is a microsecond, so the result starts one tick after
    held time ends. At every bound, running counts tell how many intervals of each kind are open;
    ``interval_id`` only tells a user's pieces apart.
    """
    tick = F.lit(dt.timedelta(microseconds=1))

    def bounds(df: DataFrame, wanted: int, known: int) -> DataFrame:
        df = df.where(F.col("ordering_user_id").isNotNull() & (F.col("log_start") <= F.col("log_stop")))
        return df.select("ordering_user_id", F.explode(F.array(
            F.struct(F.col("log_start").alias("at"), F.lit(wanted).alias("wanted"), F.lit(known).alias("known")),
            F.struct((F.col("log_stop") + tick).alias("at"), F.lit(-wanted).alias("wanted"), F.lit(-known).alias("known")))).alias("b"),
        ).select("ordering_user_id", "b.*")

    steps = (bounds(intervals, 1, 0).unionByName(bounds(held, 0, 1)).groupBy("ordering_user_id", "at")
             .agg(F.sum("wanted").alias("wanted"), F.sum("known").alias("known")))
    by_time = Window.partitionBy("ordering_user_id").orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.select("ordering_user_id", F.col("at").alias("log_start"), (F.lead("at").over(by_time) - tick).alias("log_stop"),
                         F.row_number().over(by_time).cast("long").alias("interval_id"),
                         F.sum("wanted").over(so_far).alias("wanted"), F.sum("known").over(so_far).alias("known"))
            .where("wanted > 0 and known = 0").drop("wanted", "known"))


def interval_days(intervals: DataFrame) -> DataFrame:
    """One row per (user, calendar day) an interval touches, with that interval's bounds.

    Keying the log join by (user, day) spreads a heavy user's log rows over many tasks.
    """
    return intervals.where(F.col("log_start").isNotNull() & F.col("log_stop").isNotNull()
                           & (F.col("log_start") <= F.col("log_stop"))).select(
        F.col("ordering_user_id").alias("user_id"), "interval_id", "log_start", "log_stop",
        F.explode(F.sequence(F.to_date("log_start"), F.to_date("log_stop"))).alias("_day"))


def log_rows_in_intervals(access_log: DataFrame, intervals: DataFrame,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Log rows (all columns plus ``keep`` interval columns) inside intervals of their own user.

    Closed bounds: log_start <= access_ts <= log_stop. The scan is bounded by the earliest
    start and latest stop. The interval days are written first, so that Spark broadcasts them or
    shuffles both sides on (user, day) by their size.
    """
    days = stage(interval_days(intervals), "interval_days", view=False)
    span = days.agg(F.min("log_start").alias("lo"), F.max("log_stop").alias("hi")).first()
    log = access_log.where(F.col("user_id").isNotNull())
    if span["lo"] is not None:
        # A bare-column range on access_ts reaches the Parquet scan and skips row groups.
        log = log.where((F.col("access_ts") >= at_instant(span["lo"]))
                        & (F.col("access_ts") <= at_instant(span["hi"])))
    log = log.withColumn("_day", F.to_date("access_ts"))
    joined = log.join(days, ["user_id", "_day"], "inner").where(
        (F.col("access_ts") >= F.col("log_start")) & (F.col("access_ts") <= F.col("log_stop")))
    return joined.select(*access_log.columns, *keep)


def extract_access_log(access_log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Distinct-key log rows of flagged users inside their intervals, extract columns only."""
    rows = log_rows_in_intervals(access_log.select(*EXTRACT_COLUMNS), intervals)
    return rows.dropDuplicates(list(LOG_KEY)).select(*EXTRACT_COLUMNS)


def interval_hours(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("hours", hours_between("log_start", "log_stop"))
