"""Randomised sources (made up for the test) with one user holding a third of all orders."""

import datetime as dt
import random

import pytest

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect
from tests.builders import cancel, order, sources


def random_orders(seed: int, n: int = 600):
    rng = random.Random(seed)
    start = dt.datetime(2021, 6, 1, 8)
    orders, edits, t = [], [], start
    for i in range(n):
        t += dt.timedelta(seconds=rng.choice([0, 0, 30, 61, 119, 300, 3600, 86400]))
        user = "U1" if rng.random() < 0.34 else rng.choice(["U2", "U3", "U4"])
        patient = rng.choice("ABCDE")
        item = rng.randint(1, 4)
        kind = rng.choice(["med", "med", "proc", "both"])
        oid = 1000 + i * rng.choice([1, 1, 1, 7])  # ids mostly rise with entry, some jump
        orders.append(order(oid, patient, item, t, user=user, kind=kind, proc_item=item + 10))
        if rng.random() < 0.45:
            edits.append(cancel(oid, t + dt.timedelta(seconds=rng.randint(-60, 900)), line=rng.randint(1, 3)))
    # Order ids must be unique.
    seen, unique_orders = set(), []
    for o in orders:
        if o[0]["order_id"] not in seen:
            seen.add(o[0]["order_id"])
            unique_orders.append(o)
    keep = {o[0]["order_id"] for o in unique_orders}
    edits = [e for e in edits if e["order_id"] in keep]
    edits = list({(e["order_id"], e["line"]): e for e in edits}.values())
    return unique_orders, edits


@pytest.mark.parametrize("seed,buckets", [(1, 3), (2, 50), (3, 512)])
def test_sliced_detector_equals_plain_windows(spark, seed, buckets):
    orders, edits = random_orders(seed)
    src = sources(spark, orders, edits)

    def detected(slices):
        cfg = StudyConfig(slice_rows=max(1, len(orders) // slices))
        return sorted(tuple(r) for r in detect.detect_pairs(cohort.eligible_orders(src, cfg), cfg).collect())

    # With one slice every user's orders are one plain window.
    assert detected(buckets) == detected(1) != []
