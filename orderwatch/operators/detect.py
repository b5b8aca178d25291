"""Retract-and-reorder detection over the eligible-order cohort.

For an eligible order o cancelled at time c, let n be the same user's next order of any item
(by order time, then id) and r the user's next order of the same item (same dispensable
medication, or same procedure, by order id). o is an event when

1. minute_boundaries(o.order_ts, c) <= retract limit,
2. n.patient = r.patient and n.patient <> o.patient,
3. r.order_ts is not null and differs from o.order_ts,
4. c < r.order_ts, at full precision,
5. minute_boundaries(c, r.order_ts) <= reorder limit.

Only cancelled orders that have an n and some r are candidates, and candidates that share
user, item and order time all use the r of the candidate with the highest order id. These
orderings and the point where candidates are pruned are part of the definition: moving the
prune before the look-ahead, or resolving ties before pruning, changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.clock import minute_boundaries
from orderwatch.operators.sequence import even_slices, next_in_sequence
from orderwatch.sources.staging import stage

PAIR_COLUMNS = (
    "order_id", "ordering_user_id", "order_ts", "retract_ts", "retract_period", "reorder_id",
    "reorder_ts", "reorder_period", "user_role", "hospital_service", "session_key",
)

_SUCC = ["order_ts", "order_id", "patient_id"]


def look_ahead(eligible: DataFrame, cfg: StudyConfig = StudyConfig(),
               groups: tuple[str, ...] = ()) -> DataFrame:
    """The next order of any item and the next same-item orders of each cancelled order.

    Successors are searched among all eligible orders; rows are returned for cancelled orders
    only, the only ones that can become candidates.
    ``next_patient_id``: patient of the user's next order by (order_ts, order_id).
    ``med_next`` / ``proc_next``: (order_ts, order_id, patient_id) of the user's next order of
    the same dispensable medication / procedure by order_id.

    A user's orders are sorted in one task, all three ways after one shuffle. Users with more than
    ``cfg.slice_rows`` orders are too many for that; theirs are searched in slices.
    """
    user = [*groups, "ordering_user_id"]
    busy = stage(eligible.groupBy(*user).agg(F.count("*").alias("n")).where(F.col("n") > cfg.slice_rows)
                 .select(*user), "busy_users", view=False)
    if busy.isEmpty():
        return _ahead_by_user(eligible, cfg, user)
    return _ahead_by_user(eligible.join(busy, user, "left_anti"), cfg, user).unionByName(
        _ahead_in_slices(eligible.join(busy, user, "left_semi"), cfg, groups))


def _ahead_by_user(eligible: DataFrame, cfg: StudyConfig, user: list[str]) -> DataFrame:
    cancelled = F.col("cancel_action") == cfg.cancel_action
    searched = {*user, *_SUCC, "dispensable_med_id", "proc_id", "cancel_action"}
    # Other columns are only needed of cancelled orders, so the rest travel without them.
    rows = eligible.select(*[F.col(c) if c in searched else F.when(cancelled, F.col(c)).alias(c) for c in eligible.columns])

    def same_item(item: str) -> Column:
        following = F.lead(F.struct(*_SUCC)).over(Window.partitionBy(*user, item).orderBy("order_id"))
        return F.when(F.col(item).isNotNull(), following)

    # The window by user comes first: its shuffle also serves those by user and item.
    return (rows.withColumn("next_patient_id", F.lead("patient_id").over(Window.partitionBy(*user).orderBy("order_ts", "order_id")))
            .withColumn("med_next", same_item("dispensable_med_id"))
            .withColumn("proc_next", same_item("proc_id"))
            .where(cancelled))


def _ahead_in_slices(eligible: DataFrame, cfg: StudyConfig, groups: tuple[str, ...]) -> DataFrame:
    by_id = even_slices(eligible, "order_id", cfg.slice_rows)
    # Each look-ahead reads the (staged) cohort on its own and keeps only order_id and its
    # result, so no sequence is recomputed by a later one; the three join back on order_id.
    g = list(groups)
    base = eligible.select("order_id", "order_ts", "patient_id", "ordering_user_id",
                           "dispensable_med_id", "proc_id", "cancel_action", *g)
    cancelled = F.col("cancel_action") == cfg.cancel_action
    any_next = next_in_sequence(base, [*g, "ordering_user_id"], ["order_ts", "order_id"],
                                F.to_date("order_ts"), ["patient_id"], "_any_next")
    med_next = next_in_sequence(base.where(F.col("dispensable_med_id").isNotNull()),
                                [*g, "ordering_user_id", "dispensable_med_id"], ["order_id"],
                                by_id, _SUCC, "_med_lead")
    proc_next = next_in_sequence(base.where(F.col("proc_id").isNotNull()),
                                 [*g, "ordering_user_id", "proc_id"], ["order_id"],
                                 by_id, _SUCC, "_proc_lead")
    # Successors are found among all orders, but only cancelled orders can become
    # candidates, so only their rows travel on to the joins.
    row = [*g, "order_id"]
    df = (eligible.where(cancelled)
          .join(any_next.where(cancelled).select(*row, "_any_next"), row, "left")
          .join(med_next.where(cancelled).select(*row, "_med_lead"), row, "left")
          .join(proc_next.where(cancelled).select(*row, "_proc_lead"), row, "left"))
    return df.select(
        *eligible.columns,
        F.col("_any_next.patient_id").alias("next_patient_id"),
        F.col("_med_lead").alias("med_next"),
        F.col("_proc_lead").alias("proc_next"),
    )


def prune_candidates(ahead: DataFrame) -> DataFrame:
    """Keep rows that have a next order and a next same-item order (a non-null patient)."""
    return ahead.where(
        F.col("next_patient_id").isNotNull()
        & (F.col("med_next.patient_id").isNotNull() | F.col("proc_next.patient_id").isNotNull()))


def resolve_same_instant(candidates: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Candidates sharing user, item and order time take the successor of their highest id."""
    med_w = Window.partitionBy(*groups, "ordering_user_id", "dispensable_med_id", "order_ts")
    proc_w = Window.partitionBy(*groups, "ordering_user_id", "proc_id", "order_ts")
    return candidates.withColumns({
        "med_r": F.max_by("med_next", "order_id").over(med_w),
        "proc_r": F.max_by("proc_next", "order_id").over(proc_w),
    }).drop("med_next", "proc_next")


def score_candidates(resolved: DataFrame) -> DataFrame:
    """Minute counts and limit-free match conditions of each resolved candidate.

    ``med_ok`` / ``proc_ok`` hold every rule except the two minute limits, so a match for any
    limits (a, b) is ``retract_minutes <= a and (med_ok and med_minutes <= b or proc_ok and
    proc_minutes <= b)``.
    """
    c = F.col("retract_ts")
    retract_minutes = minute_boundaries("order_ts", c)

    def ok(r: str):
        rt = F.col(f"{r}.order_ts")
        return F.coalesce(
            (F.col("next_patient_id") == F.col(f"{r}.patient_id"))
            & (F.col("next_patient_id") != F.col("patient_id"))
            & c.isNotNull() & rt.isNotNull() & (rt != F.col("order_ts")) & (c < rt),
            F.lit(False))

    return resolved.withColumns({
        "retract_minutes": retract_minutes,
        "med_minutes": minute_boundaries(c, F.col("med_r.order_ts")),
        "proc_minutes": minute_boundaries(c, F.col("proc_r.order_ts")),
        "med_ok": ok("med_r"),
        "proc_ok": ok("proc_r"),
    })


def match_pairs(scored: DataFrame, retract_limit: int, reorder_limit: int,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Events among scored candidates for the given limits, with the pair columns.

    The reorder is the medication successor whenever there is one, even when only the
    procedure rule matched; this only matters for an order with both item ids.
    """
    retract_ok = F.coalesce(F.col("retract_minutes") <= retract_limit, F.lit(False))
    med = F.col("med_ok") & F.coalesce(F.col("med_minutes") <= reorder_limit, F.lit(False))
    proc = F.col("proc_ok") & F.coalesce(F.col("proc_minutes") <= reorder_limit, F.lit(False))
    return scored.where(retract_ok & (med | proc)).select(
        "order_id", "ordering_user_id", "order_ts", "retract_ts",
        F.col("retract_minutes").cast("int").alias("retract_period"),
        F.coalesce("med_r.order_id", "proc_r.order_id").alias("reorder_id"),
        F.coalesce("med_r.order_ts", "proc_r.order_ts").alias("reorder_ts"),
        F.coalesce("med_minutes", "proc_minutes").cast("int").alias("reorder_period"),
        "user_role", "hospital_service", "session_key", *keep,
    )


def scored_candidates(eligible: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return score_candidates(resolve_same_instant(prune_candidates(look_ahead(eligible, cfg))))


def detect_pairs(eligible: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Retract-and-reorder pairs, one row per event, columns ``PAIR_COLUMNS``."""
    return match_pairs(scored_candidates(eligible, cfg), cfg.retract_limit, cfg.reorder_limit)


def detect_pairs_by(eligible: DataFrame, groups: list[str],
                    cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Pairs of independent runs, one per value of ``groups`` (e.g. a month tag).

    Every sequence is keyed by the group too, so no run sees another run's orders; an order may be
    in several. Groups must not be null; their columns are kept in the output.
    """
    g = tuple(groups)
    scored = score_candidates(resolve_same_instant(
        prune_candidates(look_ahead(eligible, cfg, g)), g))
    pairs = match_pairs(scored.withColumn("_g", F.struct(*g)), cfg.retract_limit,
                        cfg.reorder_limit, keep=("_g",))
    return pairs.select("_g.*", *PAIR_COLUMNS)


def limit_grid(scored: DataFrame, max_limit: int = 15) -> DataFrame:
    """Events and distinct users for every (retract, reorder) limit pair in 1..max_limit.

    A candidate is an event for limits (a, b) exactly when ``ra <= a`` and ``rb <= b``, with
    ra its retract minutes and rb the smallest reorder minutes over its matching item rules.
    So each event expands to at most max_limit values of a; counts per (a, rb) then
    accumulate over b. A user counts at (a, b) when the smallest rb among their events with
    ra <= a is at most b.
    """
    rb = F.least(F.when(F.col("med_ok"), F.col("med_minutes")),
                 F.when(F.col("proc_ok"), F.col("proc_minutes")))
    events = (scored.select("ordering_user_id", F.col("retract_minutes").alias("ra"), rb.alias("rb"))
              .where(F.col("rb").isNotNull() & (F.col("ra") <= max_limit) & (F.col("rb") <= max_limit))
              .select("ordering_user_id",
                      F.explode(F.sequence(F.greatest(F.col("ra"), F.lit(1)), F.lit(max_limit))).alias("a"),
                      F.greatest(F.col("rb"), F.lit(1)).alias("b")))
    n_events = events.groupBy("a", "b").agg(F.count(F.lit(1)).alias("e"))
    n_users = (events.groupBy("ordering_user_id", "a").agg(F.min("b").alias("b"))
               .groupBy("a", "b").agg(F.count(F.lit(1)).alias("u")))
    spark = scored.sparkSession
    grid = (spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(max_limit))).alias("a"))
            .select("a", F.explode(F.sequence(F.lit(1), F.lit(max_limit))).alias("b")))
    w = Window.partitionBy("a").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(n_events, ["a", "b"], "left").join(n_users, ["a", "b"], "left")
           .select(F.col("a").cast("int").alias("retract_limit"),
                   F.col("b").cast("int").alias("reorder_limit"),
                   F.sum(F.coalesce("e", F.lit(0))).over(w).cast("long").alias("n_events"),
                   F.sum(F.coalesce("u", F.lit(0))).over(w).cast("long").alias("n_users")))
    return out


def previous_order(eligible: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """For each eligible order, user, patient and time of the eligible order just before it by id.

    Global order is taken over all users; id-range slices keep each sort bounded.
    """
    # Reverse the id so "next" in descending order is the previous order.
    rev = eligible.select("order_id", "ordering_user_id", "patient_id", "order_ts",
                          (-F.col("order_id")).alias("_neg_id"))
    df = next_in_sequence(rev, [], ["_neg_id"], -even_slices(eligible, "order_id", cfg.slice_rows),
                          ["ordering_user_id", "patient_id", "order_ts"], "_prev")
    return df.select(
        "order_id",
        F.col("_prev.ordering_user_id").alias("prev_ordering_user_id"),
        F.col("_prev.patient_id").alias("prev_patient_id"),
        F.col("_prev.order_ts").alias("prev_order_ts"),
    )


def same_patient_reorders(resolved: DataFrame, retract_limit: int = 10,
                          reorder_limit: int = 10) -> DataFrame:
    """Candidates re-placed for the same patient within the limits: ordinary corrections.

    The same look-ahead and limits as the detector, but the next order and the same-item
    reorder are for the order's own patient. They serve as the control group when reading
    wrong-patient rates.
    """
    c = F.col("retract_ts")

    def same(r: str):
        rt = F.col(f"{r}.order_ts")
        return F.coalesce(
            (F.col("next_patient_id") == F.col(f"{r}.patient_id"))
            & (F.col(f"{r}.patient_id") == F.col("patient_id"))
            & rt.isNotNull() & (rt != F.col("order_ts")) & (c < rt)
            & (minute_boundaries(c, rt) <= reorder_limit), F.lit(False))

    quick = F.coalesce(minute_boundaries("order_ts", c) <= retract_limit, F.lit(False))
    return resolved.where(quick & (same("med_r") | same("proc_r"))).select(
        "order_id", "ordering_user_id", "order_ts", "retract_ts")
