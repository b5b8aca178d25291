"""Hard negatives against a direct version, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderwatch.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, v string"


def direct(rows, positives=5, negatives=10):
    rows = [(i, l, [math.floor(256 * x) for x in e]) for i, l, e, _ in rows
            if None not in (i, l, e) and all(x is not None and math.isfinite(x) for x in e)]
    rows = sorted({r[0]: r for r in sorted(rows, reverse=True)}.values())
    out = []
    for i, label, a in (r for r in rows if r[0] % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(a, b)), j, l) for j, l, b in rows if j != i)
        for p, pid, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(i, pid, k + 1, n[1], -p, -n[0]) for k, n in enumerate(fits)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect())


def test_equals_direct_version_with_ties_repeats_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "GROUP", 4)
    monkeypatch.setattr(hard_negatives, "ZONES", 3)
    r = random.Random(5)
    rows = [(k, k % 3, [r.gauss(0.3, 0.4) for _ in range(5)], "x") for k in range(150)]
    rows += [(200 + k, k % 3, rows[0][2], None) for k in range(30)]
    rows += [(300, None, [1.0] * 5, "x"), (310, 1, None, "x"), (320, 1, [math.nan] * 5, "x"), (330, 1, [None] * 5, "x"),
             (340, 1, [math.inf] * 5, "x"), (None, 1, [1.0] * 5, "x"), (350, 2, [0.0] * 5, "x"), rows[3], (3, 2, [9.0] * 5, "x"),
             (360, 1, [0.5, 0.5], "x"), (370, 1, [], "x")]
    want = direct(rows)
    assert want and mined(spark, rows) == want


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, []) == [] and mined(spark, [(1, 1, [1.0], "x"), (2, 2, [1.0], "x")]) == []


def test_large_components_stay_exact():
    a = np.array([[2.0**31, 1.0]])
    assert hard_negatives._exact(a, np.array([[2.0**30, 1.0]])).tolist() == [[2**61 + 1]]


def test_curve_visits_every_cell_next_to_the_last():
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    path = cells[np.argsort(np.array(hard_negatives.hilbert_keys(cells, 2), dtype=object))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
