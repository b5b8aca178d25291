"""Alerts per load of a made-up feed: raised, withdrawn, raised again, repeated deliveries."""

import datetime as dt

from orderwatch.sources.staging import run_folder
from orderwatch.sources.tables import FEED_SCHEMA
from orderwatch.streaming import latency
from tests.builders import cancel, order, sources, ts

LOADS = [dt.datetime(2021, 4, d, 6) for d in (1, 2, 3, 4, 5)]


def test_alert_withdrawn_and_found_again_counts_as_raised_again(spark):
    src = sources(spark, [order(1, "A", 1, ts("10:00")), order(2, "B", 1, ts("10:05")),
                          order(3, "A", 1, ts("12:00"), user="U2"), order(4, "B", 1, ts("12:05"), user="U2")],
                  [cancel(1, ts("10:03")), cancel(1, ts("10:40"), line=2), cancel(1, ts("10:04"), line=3), cancel(3, ts("12:01"))])
    feed = [[(1, 0), (2, 0), (1, 1)],   # raised
            [(1, 2), (1, 1)],           # a later cancellation withdraws it; line 1 comes again
            [(3, 1), (4, 0)],           # an edit before its order
            [(1, 3)],                   # raised again
            [(3, 0), (1, 0)]]           # the late order completes the other user's alert
    base = run_folder(spark, "test-latency")

    def deliver(numbers):
        for k in numbers:
            rows = [(o, line, LOADS[k]) for o, line in feed[k]]
            spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/feed/{k}")
        found = latency.alert_latency(spark, f"{base}/feed", src, f"{base}/out", files_per_batch=2)
        return {r.loaded_ts: (r.n_alerts, r.mean_hours, r.max_hours) for r in found.collect()}

    def hours(load, at):
        return (1, (load - at).total_seconds() / 3600, (load - at).total_seconds() / 3600)

    first = {LOADS[0]: hours(LOADS[0], ts("10:05"))}
    assert deliver([0, 1, 2]) == first
    assert deliver([3, 4]) == first | {LOADS[3]: hours(LOADS[3], ts("10:05")), LOADS[4]: hours(LOADS[4], ts("12:05"))}
