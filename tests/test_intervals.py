"""Interval cases: reorder times of one user in 2021; windows run from -30 days to +12 hours."""

import datetime as dt
from decimal import Decimal

from orderwatch.functions.clock import add_days, add_hours
from orderwatch.operators import intervals as iv
from orderwatch.operators.extraction import Interrupted, run_extraction
from orderwatch.sources.staging import run_folder
from orderwatch.sources.tables import SCHEMAS


def events(spark, reorders):
    df = spark.createDataFrame([(i + 1, "U1", t) for i, t in enumerate(reorders)],
                               "order_id long, ordering_user_id string, reorder_ts timestamp_ntz")
    return df.select("order_id", "ordering_user_id", add_days("reorder_ts", -30).alias("log_window_start"),
                     add_hours("reorder_ts", 12).alias("log_window_stop"))


def spans(df):
    return sorted((r.log_start, r.log_stop) for r in df.collect())


T = dt.datetime
I1 = T(2021, 3, 1, 10, 5)


def test_single_overlap_apart(spark):
    assert spans(iv.merge_log_intervals(events(spark, [I1]))) == [(T(2021, 1, 30, 10, 5), T(2021, 3, 1, 22, 5))]
    assert spans(iv.merge_log_intervals(events(spark, [I1, T(2021, 3, 11, 10, 5)]))) == [
        (T(2021, 1, 30, 10, 5), T(2021, 3, 11, 22, 5))]
    assert len(spans(iv.merge_log_intervals(events(spark, [I1, T(2021, 5, 1, 10, 5)])))) == 2


def test_touching_and_clock_hour_rules(spark):
    touching = spans(iv.merge_log_intervals(events(spark, [I1, T(2021, 3, 31, 22, 5)])))
    assert touching[1] == (T(2021, 3, 1, 22, 5), T(2021, 4, 1, 10, 5))
    within_hour = spans(iv.merge_log_intervals(events(spark, [I1, T(2021, 3, 31, 22, 1)])))
    assert len(within_hour) == 2
    across = spans(iv.merge_log_intervals(events(spark, [I1, T(2021, 3, 31, 21, 59)])))
    assert across == [(T(2021, 1, 30, 10, 5), T(2021, 4, 1, 9, 59))]


def test_duplicate_events_and_numbering(spark):
    df = events(spark, [I1]).unionByName(events(spark, [I1]))
    out = iv.merge_log_intervals(df).collect()
    assert len(out) == 1 and out[0].interval_id == 1 and out[0].log_ord == 1


def test_equal_lengths_match_neighbour_chain(spark):
    times = [I1, T(2021, 3, 11, 10, 5), T(2021, 5, 1, 10, 5), T(2021, 5, 31, 22, 1), T(2021, 7, 1)]
    ev = events(spark, times)
    assert sorted(iv.merge_log_intervals(ev).collect()) == sorted(iv.neighbour_interval_chain(ev).collect())


def test_nested_windows(spark):
    base = T(2021, 1, 1)
    rows = [(1, "U1", base, base + dt.timedelta(hours=100)),
            (2, "U1", base + dt.timedelta(hours=10), base + dt.timedelta(hours=20)),
            (3, "U1", base + dt.timedelta(hours=30), base + dt.timedelta(hours=40))]
    ev = spark.createDataFrame(rows, "order_id long, ordering_user_id string, "
                                     "log_window_start timestamp_ntz, log_window_stop timestamp_ntz")
    assert spans(iv.merge_log_intervals(ev)) == [(base, base + dt.timedelta(hours=100))]
    assert spans(iv.neighbour_interval_chain(ev)) == [(base, base + dt.timedelta(hours=20)),
                                                      (base + dt.timedelta(hours=30), base + dt.timedelta(hours=40))]


def log_rows(spark, times, user="U1"):
    """Made-up audit rows of one user at the given times, each with its own process id."""
    rows = [(Decimal(1), f"P{i}", t, None, user, "A", None, None, None, None, None)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, SCHEMAS["access_log"])


def test_log_pull_closed_bounds_once(spark):
    ev = events(spark, [I1, T(2021, 3, 31, 22, 1)])
    intervals = iv.merge_log_intervals(ev)
    log = log_rows(spark, [T(2021, 1, 30, 10, 4), T(2021, 1, 30, 10, 5), T(2021, 3, 1, 22, 3)])
    log = log.unionByName(log)
    got = sorted(r.access_ts for r in iv.extract_access_log(log, intervals).collect())
    assert got == [T(2021, 1, 30, 10, 5), T(2021, 3, 1, 22, 3)]


def test_ledger_resume_and_restart(spark):
    ev = events(spark, [I1, T(2021, 5, 1, 10, 5), T(2021, 8, 1, 10, 5)])
    intervals = iv.merge_log_intervals(ev)
    log = log_rows(spark, [T(2021, 2, 1), T(2021, 4, 20), T(2021, 7, 15), T(2021, 12, 1)])
    folder = run_folder(spark, "test-resume")
    try:
        run_extraction(log, intervals, f"{folder}/x", f"{folder}/ledger", batches=3, stop_after=1)
    except Interrupted:
        pass
    resumed = run_extraction(log, intervals, f"{folder}/x", f"{folder}/ledger", batches=3)
    whole = iv.extract_access_log(log, intervals)
    assert sorted(resumed.collect()) == sorted(whole.collect())
    from orderwatch.sources.sinks import VersionedTable
    ledger = VersionedTable(spark, f"{folder}/ledger").read()
    assert {r.status for r in ledger.collect()} == {iv.DONE}
    previous = ledger.where("log_ord = 1")
    fresh = iv.interval_ledger(intervals, previous).collect()
    assert sorted(r.status for r in fresh) == [0, 0, 1]


def test_exact_merge_joins_windows_within_one_clock_hour(spark):
    # The second window starts in the hour, but before the minute, in which the first one stops.
    ev = events(spark, [T(2021, 3, 1, 10, 50), T(2021, 3, 31, 22, 10)])
    assert len(spans(iv.merge_log_intervals(ev))) == 2
    assert spans(iv.merge_log_intervals(ev, exact=True)) == [(T(2021, 1, 30, 10, 50), T(2021, 4, 1, 10, 10))]
