"""Extending a finished study reads only log time that it doesn't hold yet."""

import datetime as dt
from collections import Counter

from orderwatch.config import StudyConfig
from orderwatch.operators.intervals import DONE, uncovered
from orderwatch.plans import intervals
from orderwatch.plans.study import StudyRun
from orderwatch.sources.sinks import VersionedTable
from tests.helpers import rows_of_df

T = dt.datetime
TICK = dt.timedelta(microseconds=1)
SCHEMA = "ordering_user_id string, log_start timestamp_ntz, log_stop timestamp_ntz"


def pieces(spark, wanted, held):
    rows = uncovered(spark.createDataFrame(wanted, SCHEMA), spark.createDataFrame(held, SCHEMA)).collect()
    return sorted((r.ordering_user_id, r.log_start, r.log_stop) for r in rows)


def test_uncovered_time_starts_and_ends_one_tick_from_held_time(spark):
    day = [T(2021, 1, d) for d in range(1, 10)]
    assert pieces(spark, [("A", day[0], day[8])], [("A", day[2], day[3]), ("A", day[3], day[5])]) == [
        ("A", day[0], day[2] - TICK), ("A", day[5] + TICK, day[8])]


def test_uncovered_keeps_users_apart_and_takes_overlaps_once(spark):
    day = [T(2021, 1, d) for d in range(1, 10)]
    got = pieces(spark, [("A", day[0], day[4]), ("A", day[3], day[6]), (None, day[0], day[1]), ("C", day[1], day[1])],
                 [("B", day[0], day[8]), ("A", None, day[8])])
    covered = sorted((s, e) for u, s, e in got if u == "A")
    assert covered[0][0] == day[0] and covered[-1][1] == day[6]
    assert all(b[0] - a[1] == TICK for a, b in zip(covered, covered[1:]))
    assert ("C", day[1], day[1]) in got and {u for u, _, _ in got} == {"A", "C"}


def test_uncovered_is_empty_when_all_time_is_held(spark):
    one = [("A", T(2021, 1, 1), T(2021, 1, 2))]
    assert pieces(spark, one, one) == [] and pieces(spark, [], one) == []


def test_extended_study_equals_one_over_the_whole_range(spark, sf001):
    run = StudyRun(spark, sf001, StudyConfig().with_range(dt.date(2021, 1, 1), dt.date(2022, 1, 1)))
    before = rows_of_df(run.extract())
    added = rows_of_df(run.extend(StudyConfig()))
    assert before and added
    assert Counter(before) + Counter(added) == Counter(rows_of_df(intervals.extract_access_log(spark, sf001)))
    assert rows_of_df(run.extend(StudyConfig())) == []
    ledger = VersionedTable(spark, run.ledger_root).read()
    assert {r.status for r in ledger.collect()} == {DONE} and ledger.count() == run.intervals.count()
