"""Preview labels, added columns and interval numbers on small made-up rows."""

import datetime as dt

from orderwatch.operators import cohort, detect, enrich
from orderwatch.operators.intervals import number_intervals
from orderwatch.operators.reports import encounter_changes
from orderwatch.sources.tables import SCHEMAS
from tests.builders import cancel, order, sources, ts


def pair_in_both_tables(spark):
    """One event whose order is in both subtype tables, with an encounter and a place in each."""
    first = order(1, "A", 1, ts("10:00"), kind="both", proc_item=7)
    first[2].update(encounter_id=900, location_id=99)
    src = sources(spark, [first, order(2, "B", 1, ts("10:05"))], [cancel(1, ts("10:02"))])
    encounters = [(900, "A", ts("09:00"), None, "Surgery ", None, None), (101, "A", ts("09:00"), 5, "Office", None, None)]
    src = src.replace(encounters=spark.createDataFrame(encounters, SCHEMAS["encounters"]))
    return detect.detect_pairs(cohort.eligible_orders(src)), src


def test_preview_takes_each_column_on_its_own(spark):
    pairs, src = pair_in_both_tables(spark)
    [row] = enrich.rar_preview(pairs, src).collect()
    assert (row.encounter_type_code, row.encounter_type) == (5, "Surgery ")
    assert (row.order_type, row.order_name, row.patient_contact_dept) == ("Procedure", "DRUG 1 µG", "5 North")


def test_preview_of_a_procedure_order(spark):
    src = sources(spark, [order(1, "A", 1, ts("10:00"), kind="proc"), order(2, "B", 1, ts("10:05"), kind="proc")], [cancel(1, ts("10:02"))])
    pairs = detect.detect_pairs(cohort.eligible_orders(src))
    [row] = enrich.rar_preview(pairs, src).collect()
    assert (row.order_type, row.order_name, row.encounter_type) == ("Procedure", "XRAY", "Office Visit")
    [detail] = enrich.rar_details(pairs, src).collect()
    assert (detail.order_kind, detail.department_name, detail.reorder_encounter_id) == ("Procedure Order", "5 North", 102)


def test_added_columns_keep_every_event_and_share_one_time(spark):
    pairs, src = pair_in_both_tables(spark)
    at = dt.datetime(2021, 3, 14, 2, 30)
    [row] = enrich.with_context(pairs, src, ("order_mode", "patient_id"), ("record_type",), as_of=at).collect()
    assert (row.order_mode, row.patient_id, row.record_type, row.detected_at) == ("Standard", "A", 1, at)
    nobody = src.replace(staff=src.staff.limit(0), order_metrics=src.order_metrics.limit(0))
    [row] = enrich.with_context(pairs, nobody, ("patient_id",), ("user_name",)).collect()
    assert (row.order_id, row.patient_id, row.user_name) == (1, None, None) and row.detected_at is not None


def test_interval_numbers_follow_users_then_ordinals(spark):
    rows = [(f"U{u:03d}", k, ts("10:00"), ts("11:00")) for u in range(60) for k in range(1, u % 4 + 2)]
    table = spark.createDataFrame(rows[::-1], "ordering_user_id string, log_ord long, log_start timestamp_ntz, log_stop timestamp_ntz")
    got = sorted((r.interval_id, r.ordering_user_id, r.log_ord) for r in number_intervals(table.repartition(7)).collect())
    assert got == [(n + 1, u, k) for n, (u, k, _, _) in enumerate(rows)]


def test_encounter_changes_ignore_case_nulls_and_repeated_events(spark):
    rows = [(1, "U1", "Office", "Surgery"), (1, "U1", "Office", "Surgery"), (2, "U1", "Office", "Surgery"),
            (3, "U2", "Surgery", "Office"), (4, "U2", "office ", "Office"), (5, "U2", None, "Office")]
    table = spark.createDataFrame(rows, "order_id long, ordering_user_id string, order_encounter_type string, reorder_encounter_type string")
    assert sorted(map(tuple, encounter_changes(table).collect())) == [("Office", "Surgery", 2, 1), ("Surgery", "Office", 1, 1)]
