"""Interval merge against a direct Python version of its rule, on made-up windows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderwatch.functions.text import norm_text, same_text
from orderwatch.operators.intervals import merge_log_intervals


def hours(a, b):
    """Clock-hour boundaries from a to b."""
    ha = dt.datetime(a.year, a.month, a.day, a.hour)
    hb = dt.datetime(b.year, b.month, b.day, b.hour)
    return int((hb - ha).total_seconds() // 3600)


def brute(rows):
    out = []
    for user in sorted({r[1] for r in rows}):
        ws = sorted({(s, e, oid) for oid, u, s, e in rows if u == user})
        groups, m = [], None
        for s, e, _ in ws:
            if m is None or hours(m, s) >= 0:
                groups.append([s, e])
            else:
                groups[-1][1] = max(groups[-1][1], e)
            m = e if m is None else max(m, e)
        out += [(user, k + 1, g[0], g[1]) for k, g in enumerate(groups)]
    return sorted(out)


def test_running_max_merge_matches_rule(spark):
    rng = random.Random(11)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(300):
        s = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 90))
        e = s + dt.timedelta(minutes=rng.choice([30, 59, 61, 600, 732 * 60, 5 * 24 * 60]))
        rows.append((i, rng.choice(["U1", "U2", "U3"]), s, e))
    rows += rows[:10]  # repeated events
    df = spark.createDataFrame(rows, "order_id long, ordering_user_id string, "
                                     "log_window_start timestamp_ntz, log_window_stop timestamp_ntz")
    got = sorted((r.ordering_user_id, r.log_ord, r.log_start, r.log_stop)
                 for r in merge_log_intervals(df).collect())
    assert got == brute(rows)


def test_text_comparison_edges(spark):
    df = spark.createDataFrame([("Standard",), ("standard   ",), (" Standard",), ("Standard\u00a0",),
                                ("Standard\t",), (None,)], "m string")
    got = [r[0] for r in df.select(same_text("m", "STANDARD")).collect()]
    assert got == [True, True, False, False, False, None]
    assert df.select(norm_text("m")).first()[0] == "standard"
