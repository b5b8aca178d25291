"""Queries without reference SQL, checked by brute force, properties or held-out accuracy."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.operators import detect, model
from orderwatch.operators import reports as R
from orderwatch.plans import analysis, detection, enrichment
from orderwatch.plans.study import Study, StudyRun


@pytest.fixture(scope="module")
def study(spark, sf001):
    return Study(spark, sf001)


def test_limit_sensitivity_matches_direct_runs(study):
    grid = {(r.retract_limit, r.reorder_limit): (r.n_events, r.n_users)
            for r in detect.limit_grid(study.scored, 15).collect()}
    assert len(grid) == 225
    for a, b in [(10, 10), (1, 1), (3, 12), (15, 2)]:
        pairs = detect.match_pairs(study.scored, a, b)
        assert grid[(a, b)] == (pairs.count(), pairs.select("ordering_user_id").distinct().count())
    assert grid[(10, 10)][0] == study.pairs.count()
    for (a, b), (n, _) in grid.items():
        if a < 15:
            assert grid[(a + 1, b)][0] >= n
        if b < 15:
            assert grid[(a, b + 1)][0] >= n


def test_review_sample_is_exact_per_year_and_reproducible(study):
    s1 = R.stratified_sample(study.pairs, 0.1, seed=5).collect()
    s2 = R.stratified_sample(study.pairs, 0.1, seed=5).collect()
    assert sorted(s1) == sorted(s2)
    per_year = Counter(r.year for r in study.pairs.select(F.year("order_ts").alias("year")).collect())
    got = Counter(r.year for r in s1)
    assert got == {y: math.ceil(0.1 * n) for y, n in per_year.items()}


def test_period_quantiles_rank_bound(study):
    got = {(r.measure, r.q): r.value for r in R.period_quantiles(study.pairs).collect()}
    for measure, col in (("retract", "retract_period"), ("reorder", "reorder_period")):
        values = sorted(r[0] for r in study.pairs.select(col).collect() if r[0] is not None)
        n = len(values)
        for q in (0.5, 0.9):
            v = got[(measure, q)]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_heavy_users_exact_shares(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    got = {r.user_id: r.share for r in R.heavy_access_users(log).collect()}
    counts = Counter(r.user_id for r in log.select("user_id").collect() if r.user_id is not None)
    total = sum(counts.values())
    want = {u: c / total for u, c in counts.items() if c / total >= 0.01}
    assert set(got) == set(want) and all(abs(got[u] - want[u]) < 1e-12 for u in want)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_chains_equal_union_find(spark, sf001, study):
    got = {r.order_id: (r.chain_id, r.chain_size, r.is_event) for r in analysis.rar_chains(spark, sf001).collect()}
    pairs = [(r.order_id, r.reorder_id) for r in study.pairs.collect()]
    comp = _components(pairs)
    sizes = Counter(comp.values())
    events = {a for a, _ in pairs}
    assert got == {v: (c, sizes[c], v in events) for v, c in comp.items()}


def test_connected_components_on_a_long_path(spark):
    # A made-up path graph 0-1-...-40 plus a separate edge 100-101.
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100)], "src long, dst long")
    from orderwatch.operators.graph import connected_components
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_previous_order_equals_global_lag(study):
    got = detect.previous_order(study.eligible)
    w = Window.orderBy("order_id")
    want = study.eligible.select("order_id", F.lag("ordering_user_id").over(w).alias("u"),
                                 F.lag("patient_id").over(w).alias("p"), F.lag("order_ts").over(w).alias("t"))
    diff = got.join(want, "order_id").where(
        ~(F.col("prev_ordering_user_id").eqNullSafe(F.col("u")) & F.col("prev_patient_id").eqNullSafe(F.col("p"))
          & F.col("prev_order_ts").eqNullSafe(F.col("t"))))
    assert got.count() == study.eligible.count() and diff.count() == 0


def test_monthly_backfill_equals_separate_runs(spark, sf001):
    got = detection.monthly_backfill(spark, sf001, dt.date(2021, 6, 1), dt.date(2021, 8, 1))
    want = []
    for start, end in [((2021, 6, 1), (2021, 7, 1)), ((2021, 7, 1), (2021, 8, 1)), ((2021, 8, 1), (2021, 9, 1))]:
        cfg = StudyConfig().with_range(dt.date(*start), dt.date(*end))
        want += [(dt.date(*start), r.order_id, r.reorder_id) for r in Study(spark, sf001, cfg).pairs.collect()]
    assert sorted((r.month_start, r.order_id, r.reorder_id) for r in got.collect()) == sorted(want)


def test_masks_are_stable_and_distinct(spark, sf001):
    run = StudyRun(spark, sf001)
    a = {r.user_id: r.masked_id for r in enrichment.mask_users(run.details, "ordering_user_id", "k1").collect()}
    b = {r.user_id: r.masked_id for r in enrichment.mask_users(run.details, "ordering_user_id", "k1").collect()}
    c = {r.user_id: r.masked_id for r in enrichment.mask_users(run.details, "ordering_user_id", "k2").collect()}
    assert a == b and len(set(a.values())) == len(a) and a != c
    assert all(u not in m for u, m in a.items())


def test_rerun_safe_load_is_idempotent(spark, sf001):
    out = enrichment.rerun_safe_event_load(spark, sf001).collect()
    once = StudyRun(spark, sf001).events.collect()
    assert Counter(out) == Counter(once)


def test_every_eligible_order_gets_a_risk_score(study):
    feats = model.order_features(study.eligible, study.pairs, model.order_places(study.src))
    scored, _ = model.fit_and_score(feats)
    assert scored.count() == study.eligible.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_previous_month_detection_equals_explicit_range(spark, sf001):
    got = detection.previous_month_detection(spark, sf001, dt.date(2022, 4, 10))
    cfg = StudyConfig().with_range(dt.date(2022, 3, 1), dt.date(2022, 3, 31))
    want = Study(spark, sf001, cfg).pairs
    assert sorted(got.collect()) == sorted(want.collect())


def test_masked_export_round_trips_through_crosswalk(spark, sf001):
    export = enrichment.masked_event_export(spark, sf001)
    run = StudyRun(spark, sf001)
    crosswalk = enrichment.mask_users(run.details, "ordering_user_id", enrichment.mask_secret(spark))
    back = export.join(crosswalk.withColumnRenamed("masked_id", "masked_user_id"), "masked_user_id") \
        .withColumnRenamed("user_id", "ordering_user_id").drop("masked_user_id")
    events = run.events
    assert Counter(back.select(*events.columns).collect()) == Counter(events.collect())


def test_interval_status_summary_and_hll_estimates(spark, sf001):
    from orderwatch.plans import intervals
    summary = intervals.interval_status_summary(spark, sf001).collect()
    exact = {r.interval_id: r.n_patients for r in intervals.log_rows_per_interval(spark, sf001).collect()}
    assert [(r.status, r.n_intervals) for r in summary] == [(0, len(exact))]
    approx = {r.interval_id: r.approx_patients for r in intervals.approx_patients_per_interval(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_patient_groups_equal_union_find(spark, sf001, study):
    got = {r.patient_id: (r.group_id, r.group_size, r.n_events)
           for r in analysis.patient_confusion_groups(spark, sf001).collect()}
    rows = R.pair_patients(study.pairs, study.src.order_metrics).collect()
    edges = [(r.wrong_patient_id, r.right_patient_id) for r in rows
             if r.wrong_patient_id is not None and r.right_patient_id is not None]
    comp = _components(edges)
    sizes = Counter(comp.values())
    events = Counter()
    for r in rows:
        for g in {comp.get(r.wrong_patient_id), comp.get(r.right_patient_id)} - {None}:
            events[g] += 1
    assert got == {p: (g, sizes[g], events[g]) for p, g in comp.items()}


def test_empty_range_flows_through_every_stage(spark, sf001):
    cfg = StudyConfig().with_range(dt.date(1990, 1, 1), dt.date(1990, 2, 1))
    run = StudyRun(spark, sf001, cfg)
    assert run.pairs.count() == 0 and run.details.count() == 0
    assert run.events.count() == 0 and run.intervals.count() == 0
    assert run.extract().count() == 0
    assert R.stratified_sample(run.pairs).count() == 0
    grid = detect.limit_grid(run.scored, 15).collect()
    assert len(grid) == 225 and all(r.n_events == 0 for r in grid)
