"""Hand-traced detection cases; each result is (order, reorder, retract, reorder minutes)."""

import datetime as dt

import pytest

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect
from tests.builders import cancel, order, sources, ts

X, Y = 1, 2


def run(spark, orders, edits, cfg=StudyConfig(), **kw):
    src = sources(spark, orders, edits, **kw)
    pairs = detect.detect_pairs(cohort.eligible_orders(src, cfg), cfg)
    return sorted((r.order_id, r.reorder_id, r.retract_period, r.reorder_period) for r in pairs.collect())


CASES = {
    "basic": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))],
              [cancel(1, ts("10:03"))], [(1, 2, 3, 2)]),
    "procedure": ([order(1, "A", X, ts("10:00"), kind="proc"), order(2, "B", X, ts("10:05"), kind="proc")],
                  [cancel(1, ts("10:03"))], [(1, 2, 3, 2)]),
    "same_patient": ([order(1, "A", X, ts("10:00")), order(2, "A", X, ts("10:05"))],
                     [cancel(1, ts("10:03"))], []),
    "retract_just_inside": ([order(1, "A", X, ts("10:00:00")), order(2, "B", X, ts("10:12"))],
                            [cancel(1, ts("10:10:59"))], [(1, 2, 10, 2)]),
    "retract_just_outside": ([order(1, "A", X, ts("10:00:59")), order(2, "B", X, ts("10:12"))],
                             [cancel(1, ts("10:11:00"))], []),
    "reorder_just_inside": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:13:59"))],
                            [cancel(1, ts("10:03:00"))], [(1, 2, 3, 10)]),
    "reorder_just_outside": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:14:00"))],
                             [cancel(1, ts("10:03:59"))], []),
    "reorder_at_cancel": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))],
                          [cancel(1, ts("10:05"))], []),
    "third_patient_next": ([order(1, "A", X, ts("10:00")), order(2, "C", Y, ts("10:04")),
                            order(3, "B", X, ts("10:05"))], [cancel(1, ts("10:03"))], []),
    "third_patient_later": ([order(1, "A", X, ts("10:00")), order(2, "B", Y, ts("10:04")),
                             order(3, "C", Y, ts("10:05")), order(4, "B", X, ts("10:06"))],
                            [cancel(1, ts("10:03"))], [(1, 4, 3, 3)]),
    "two_items_moved": ([order(1, "A", X, ts("10:00")), order(2, "A", Y, ts("10:00")),
                         order(3, "B", X, ts("10:05")), order(4, "B", Y, ts("10:05"))],
                        [cancel(1, ts("10:03")), cancel(2, ts("10:03"))], [(2, 4, 3, 2)]),
    "same_instant_both_cancelled": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:00")),
                                     order(3, "B", X, ts("10:05"))],
                                    [cancel(1, ts("10:02")), cancel(2, ts("10:02"))], [(1, 3, 2, 3)]),
    "same_instant_one_cancelled": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:00")),
                                    order(3, "B", X, ts("10:05"))], [cancel(1, ts("10:02"))], []),
    "latest_line_wins": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))],
                         [cancel(1, ts("10:20"), line=2), cancel(1, ts("10:03"), line=3)], [(1, 2, 3, 2)]),
    "cancel_before_order": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))],
                            [cancel(1, ts("09:58"))], [(1, 2, -2, 7)]),
    "ids_against_time": ([order(2, "A", X, ts("10:00")), order(1, "B", X, ts("10:05"))],
                         [cancel(2, ts("10:03"))], []),
    "another_user": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"), user="U2")],
                     [cancel(1, ts("10:03"))], []),
    "both_item_ids": ([order(1, "A", X, ts("10:00"), kind="both", proc_item=7),
                       order(2, "B", 7, ts("10:05"), kind="proc"), order(3, "C", X, ts("11:00"))],
                      [cancel(1, ts("10:03"))], [(1, 3, 3, 57)]),
    "text_variants": ([order(1, "A", X, ts("10:00"), mode="standard "), order(2, "B", X, ts("10:05"), mode="STANDARD")],
                      [cancel(1, ts("10:03"))], [(1, 2, 3, 2)]),
    "null_description": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"), desc=None)],
                         [cancel(1, ts("10:03"))], []),
    "no_break_space_mode": ([order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"), mode="Standard ")],
                            [cancel(1, ts("10:03"))], []),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_golden(spark, name):
    orders, edits, expected = CASES[name]
    assert run(spark, orders, edits) == expected


def test_excluded_order_is_invisible(spark):
    orders = [order(1, "A", X, ts("10:00")), order(2, "C", Y, ts("10:04"), creator="BG1"),
              order(3, "B", X, ts("10:05"))]
    assert run(spark, orders, [cancel(1, ts("10:03"))]) == [(1, 3, 3, 2)]


def test_null_creator_with_and_without_background_accounts(spark):
    orders = [order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))]
    edits = [cancel(1, ts("10:03"))]
    assert run(spark, orders, edits, null_creators=(2,)) == []
    people = [dict(user_id="U1", user_name="ONE, User", record_type=1, class_id=1,
                   class_name="MD", template_user_id=None)]
    orders = [order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))]
    assert run(spark, orders, edits, staff=people, null_creators=(2,)) == [(1, 2, 3, 2)]


def test_reorder_past_range_end(spark):
    d = dt.date(2021, 3, 1)
    orders = [order(1, "A", X, ts("23:58", d)), order(2, "B", X, ts("00:01", dt.date(2021, 3, 2)))]
    cfg = StudyConfig().with_range(dt.date(2021, 3, 1), dt.date(2021, 3, 2))
    assert run(spark, orders, [cancel(1, ts("23:59", d))], cfg) == []
    assert run(spark, orders, [cancel(1, ts("23:59", d))]) == [(1, 2, 1, 2)]


def test_invalid_patient_is_invisible(spark):
    orders = [order(1, "A", X, ts("10:00")), order(2, "B", X, ts("10:05"))]
    assert run(spark, orders, [cancel(1, ts("10:03"))], patients=["A"]) == []


def test_same_patient_reorder_is_a_correction(spark):
    src = sources(spark, [order(1, "A", X, ts("10:00")), order(2, "A", X, ts("10:05")),
                          order(3, "C", Y, ts("11:00")), order(4, "D", Y, ts("11:05"))],
                  [cancel(1, ts("10:03")), cancel(3, ts("11:03"))])
    resolved = detect.resolve_same_instant(detect.prune_candidates(
        detect.look_ahead(cohort.eligible_orders(src, StudyConfig()))))
    assert [r.order_id for r in detect.same_patient_reorders(resolved).collect()] == [1]
    assert [r.order_id for r in detect.detect_pairs(cohort.eligible_orders(src, StudyConfig())).collect()] == [3]
