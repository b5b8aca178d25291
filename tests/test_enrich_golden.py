"""Enrichment cases built on the basic event: order 1 for A cancelled, reordered for B."""

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect, enrich
from orderwatch.plans.enrichment import mask_users
from orderwatch.sources.staging import stage
from tests.builders import cancel, order, sources, ts


def build(spark, o1=None, o2=None, providers=None, **kw):
    o1 = o1 or order(1, "A", 1, ts("10:00"))
    o2 = o2 or order(2, "B", 1, ts("10:05"))
    src = sources(spark, [o1, o2], [cancel(1, ts("10:03"))], **kw)
    if providers is not None:
        from orderwatch.sources.tables import SCHEMAS
        src = src.replace(providers=spark.createDataFrame(providers, SCHEMAS["providers"]))
    # Staged like a study run, so each later size check reads files, not the detector.
    pairs = stage(detect.detect_pairs(cohort.eligible_orders(src, StudyConfig())), "pairs")
    details = stage(enrich.rar_details(pairs, src), "details")
    return src, pairs, details, enrich.event_rows(details, src)


def test_same_department_name_under_two_ids(spark):
    _, _, _, events = build(spark, o2=order(2, "B", 1, ts("10:05"), location=11))
    assert [r.dept_match_yn for r in events.collect()] == ["Y"]


def test_unknown_order_location_is_dropped_from_details_only(spark):
    src, pairs, details, events = build(spark, o1=order(1, "A", 1, ts("10:00"), location=99))
    assert pairs.count() == 1 and enrich.rar_preview(pairs, src).count() == 1
    assert details.count() == 0 and events.count() == 0


def test_null_reorder_location_keeps_the_event(spark):
    _, _, _, events = build(spark, o2=order(2, "B", 1, ts("10:05"), location=None))
    rows = events.collect()
    assert len(rows) == 1 and rows[0].reorder_dept_name is None and rows[0].dept_match_yn == "N"


def test_creator_with_two_provider_records(spark):
    providers = [("P1", "U1", "ONE", "Physician"), ("P7", "U2", "TWO", "Resident"),
                 ("P8", "U2", "TWO", "Fellow")]
    _, _, _, events = build(spark, o1=order(1, "A", 1, ts("10:00"), creator="U2"), providers=providers)
    rows = events.collect()
    assert sorted(r.provider_type for r in rows) == ["Fellow", "Resident"]
    assert {r.user_role for r in rows} == {"Physician"} and {r.user_class for r in rows} == {"MD"}
    assert {r.default_template for r in rows} == {"TEMPLATE, One"}


def test_one_mask_per_user(spark):
    orders = [order(1, "A", 1, ts("10:00")), order(2, "B", 1, ts("10:05")),
              order(3, "C", 2, ts("11:00")), order(4, "D", 2, ts("11:05"))]
    src = sources(spark, orders, [cancel(1, ts("10:03")), cancel(3, ts("11:03"))])
    pairs = stage(detect.detect_pairs(cohort.eligible_orders(src, StudyConfig())), "pairs")
    details = enrich.rar_details(pairs, src)
    assert details.count() == 2
    assert mask_users(details, "ordering_user_id", "secret").count() == 1


def test_calendar_and_window_columns(spark):
    _, _, _, events = build(spark)
    r = events.collect()[0]
    assert (r.week_begin_str, r.day_of_week) == ("2021-02-28", "Monday")
    assert r.log_window_start == ts("10:05").replace(month=1, day=30)
    assert r.log_window_stop == ts("22:05")
