"""The risk score finds a known cause, and uses nothing from after an order was placed."""

import datetime as dt
import random

from orderwatch.operators import model

START = dt.datetime(2021, 3, 1)
ELIGIBLE = ("order_id long, order_ts timestamp_ntz, retract_ts timestamp_ntz, patient_id string, ordering_user_id string, "
            "dispensable_med_id long, proc_id long, hospital_service string, user_role string, session_key string")
PAIRS = "order_id long, ordering_user_id string, reorder_ts timestamp_ntz"
PLACES = "order_id long, specialty string, pos_type string, icu_yn string"


def test_score_finds_the_department_where_orders_go_wrong(spark):
    # Made-up orders: those of one department are retracted and reordered far more often.
    rng = random.Random(5)
    orders, pairs, places = [], [], []
    for i in range(1500):
        at, user, busy = START + dt.timedelta(minutes=7 * i), f"U{i % 9}", rng.random() < 0.3
        wrong = rng.random() < (0.3 if busy else 0.01)
        orders.append((i, at, at + dt.timedelta(minutes=2) if wrong else None, f"P{rng.randint(0, 50)}", user, 1, None,
                       None, "Physician", f"S{i // 20}"))
        places.append((i, "Emergency Medicine" if busy else "Oncology", "Hospital", "N"))
        if wrong:
            pairs.append((i, user, at + dt.timedelta(minutes=4)))
    features = model.order_features(spark.createDataFrame(orders, ELIGIBLE), spark.createDataFrame(pairs, PAIRS),
                                    spark.createDataFrame(places, PLACES))
    scored, auc = model.fit_and_score(features.cache())
    assert scored.count() == len(orders) and auc > 0.75


def test_features_know_only_the_past(spark):
    def minute(m):
        return START + dt.timedelta(minutes=m)

    orders = [(1, minute(0), minute(5), "A", "U1", 1, None, None, None, "S"),
              (2, minute(5), None, "B", "U1", 1, None, None, None, "S"),
              (3, minute(9), None, "B", "U1", 1, None, None, None, None),
              (4, minute(20), minute(90), "B", "U1", None, 7, None, None, "S")]
    pairs = spark.createDataFrame([(1, "U1", minute(9))], PAIRS)
    places = spark.createDataFrame([(2, None, "Hospital", "Y")], PLACES)
    names = ["user_orders_log", "session_orders_log", "session_patients_log", "user_quick_share", "user_event_share"]

    def features(rows):
        found = model.order_features(spark.createDataFrame(rows, ELIGIBLE), pairs, places).orderBy("order_id").collect()
        return [(r.order_id, *(round(2.718281828459045 ** r[n] - 1) if n.endswith("log") else round(r[n], 4) for n in names),
                 r.specialty, r.icu_yn, r.label) for r in found]

    got = features(orders)
    # The cancellation at minute 5 and the reorder at minute 9 count only for what is placed later.
    assert got == [(1, 0, 0, 0, 0.0, 0.0, "(none)", "(none)", 1.0),
                   (2, 1, 1, 1, 0.0, 0.0, "(none)", "Y", 0.0),
                   (3, 2, 0, 0, round(1 / 12, 4), 0.0, "(none)", "(none)", 0.0),
                   (4, 3, 2, 2, round(1 / 13, 4), round(1 / 13, 4), "(none)", "(none)", 0.0)]
    assert features(orders[:3]) == got[:3]
