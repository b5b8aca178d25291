"""What users did in the charts within a fixed time before given instants.

A log row counts for every instant from its own time until the window has passed it. So it is a
change of +1 and, one window later, a change of -1, and the answer for an instant is the total of
the changes before it. No log row is ever paired with the instants whose windows hold it.
Distinct patients and switches between patients follow in the same way from each row's successor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.clock import at_instant, seconds_between
from orderwatch.operators.intervals import LOG_KEY
from orderwatch.operators.sequence import next_in_sequence, totals_before
from orderwatch.sources.staging import stage

TICK = dt.timedelta(microseconds=1)


def users_log(access_log: DataFrame, instants: DataFrame, window: dt.timedelta) -> DataFrame:
    """Log rows, each key once, of the users in ``instants`` (user_id, at) that a window can hold."""
    first, last = instants.agg(F.min("at"), F.max("at")).first()
    rows = access_log.select(*LOG_KEY, "user_id", "patient_id").where(F.col("user_id").isNotNull())
    if first is not None:
        # Bare-column bounds reach the Parquet scan.
        rows = rows.where((F.col("access_ts") >= at_instant(first - window)) & (F.col("access_ts") <= at_instant(last)))
    users = stage(instants.select("user_id").distinct(), "window_users", view=False)
    return stage(rows.join(users, "user_id", "left_semi").dropDuplicates(list(LOG_KEY)), "window_log", view=False)


def _changes(*changes: tuple[Column, dict[str, Column]]) -> Column:
    """Rows to explode: a time and what it adds to each count."""
    names = sorted({n for _, adds in changes for n in adds})
    return F.explode(F.array(*[F.struct(at.alias("at"), *[F.coalesce(adds.get(n, F.lit(0)), F.lit(0)).cast("long").alias(n)
                                                         for n in names]) for at, adds in changes]))


def counts_in_window(log: DataFrame, instants: DataFrame, window: dt.timedelta, closed: bool) -> DataFrame:
    """``instants`` (user_id, at, ...) with n_accesses, n_patients and n_switches of their user.

    The window goes from ``at`` minus ``window``, included, up to ``at``, included if ``closed``.
    n_patients: distinct patients. n_switches: how often the patient differs from that of the row
    before, in order of access_ts, access_instant, process_id. Both pass over rows without a patient.
    """
    # A change counts for later instants only; one tick earlier, it also counts for its own.
    from_ = (lambda ts: F.col(ts) - F.lit(TICK)) if closed else F.col
    order, day = ["access_ts", "access_instant", "process_id"], F.to_date("access_ts")
    passed = F.col("access_ts") + F.lit(window)
    all_rows = log.select("user_id", _changes((from_("access_ts"), {"n_accesses": F.lit(1)}),
                                              (passed, {"n_accesses": F.lit(-1)})).alias("c"))

    # An access speaks for its patient until the next one of that patient takes over.
    seen = log.where(F.col("patient_id").isNotNull())
    again = next_in_sequence(seen, ["user_id", "patient_id"], order, day, ["access_ts"], "_next")
    again = again.withColumn("_next_ts", F.col("_next.access_ts"))
    patients = again.select("user_id", _changes(
        (from_("access_ts"), {"n_patients": F.lit(1)}),
        (F.least(passed, from_("_next_ts")), {"n_patients": F.lit(-1)})).alias("c"))

    # A switch is in the window as long as the row before it is.
    follow = next_in_sequence(seen, ["user_id"], order, day, ["access_ts", "patient_id"], "_next")
    follow = follow.withColumn("_next_ts", F.col("_next.access_ts")).where(
        (F.col("_next.patient_id") != F.col("patient_id")) & (from_("_next_ts") < passed))
    switches = follow.select("user_id", _changes((from_("_next_ts"), {"n_switches": F.lit(1)}),
                                                 (passed, {"n_switches": F.lit(-1)})).alias("c"))
    counts = ["n_accesses", "n_patients", "n_switches"]
    changes = (all_rows.select("user_id", "c.*").unionByName(patients.select("user_id", "c.*"), allowMissingColumns=True)
               .unionByName(switches.select("user_id", "c.*"), allowMissingColumns=True)
               .groupBy("user_id", "at").agg(*[F.sum(c).alias(c) for c in counts]))
    return totals_before(changes, instants, ["user_id"], "at", counts)


def patient_counts_in_window(log: DataFrame, instants: DataFrame, window: dt.timedelta, closed: bool) -> DataFrame:
    """``instants`` (user_id, patient_id, at, ...) with n_same_patient and last_access_ts.

    These are the user's accesses of that patient's chart in the window (see ``counts_in_window``)
    and the time of the latest one, null if there is none.
    """
    shift = F.lit(TICK if closed else dt.timedelta(0))
    seen = log.where(F.col("patient_id").isNotNull())
    opened = seen.select("user_id", "patient_id", (F.col("access_ts") - shift).alias("at"),
                         F.lit(1).cast("long").alias("n_same_patient"), F.col("access_ts").alias("last_access_ts"))
    passed = seen.select("user_id", "patient_id", (F.col("access_ts") + F.lit(window)).alias("at"),
                         F.lit(-1).cast("long").alias("n_same_patient"), F.lit(None).cast("timestamp_ntz").alias("last_access_ts"))
    known = instants.where(F.col("patient_id").isNotNull())
    counted = totals_before(opened.unionByName(passed), known, ["user_id", "patient_id"], "at",
                            ["n_same_patient"], ["last_access_ts"])
    unknown = instants.where(F.col("patient_id").isNull()).withColumns({
        "n_same_patient": F.lit(0).cast("long"), "last_access_ts": F.lit(None).cast("timestamp_ntz")})
    return counted.unionByName(unknown).withColumn(
        "last_access_ts", F.when(F.col("n_same_patient") > 0, F.col("last_access_ts")))


def order_workload(eligible: DataFrame, pairs: DataFrame, access_log: DataFrame,
                   window: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    """Each eligible order with its user's chart activity in the ``window`` before it.

    The window includes its first instant but not the order's own. is_event tells whether the order
    is the wrong-patient order of one of ``pairs``.
    """
    orders = eligible.select("order_id", F.col("ordering_user_id").alias("user_id"), "patient_id", F.col("order_ts").alias("at"))
    log = users_log(access_log, orders, window)
    busy = counts_in_window(log, orders.drop("patient_id"), window, closed=False)
    same = patient_counts_in_window(log, orders, window, closed=False).select("order_id", "n_same_patient", "last_access_ts")
    events = pairs.select("order_id", F.lit(True).alias("_event")).distinct()
    return busy.join(same, "order_id").join(events, "order_id", "left").select(
        "order_id", F.col("user_id").alias("ordering_user_id"), F.col("at").alias("order_ts"), "n_accesses", "n_patients",
        "n_switches", "n_same_patient", seconds_between("last_access_ts", "at").alias("seconds_since_patient"),
        F.coalesce("_event", F.lit(False)).alias("is_event"))
