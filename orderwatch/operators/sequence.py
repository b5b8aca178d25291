"""Next row of a sequence, computed in bounded slices so one busy key cannot stall a task.

``lead(x) over (partition by k order by o)`` sorts every row of a key in one task. A single
clinician can hold a large share of all orders, so instead each key's sequence is cut into
slices by a bucket column that never decreases along the order (the calendar day for a
time order, an id range for an id order). The next row is found inside each (key, bucket)
slice. For its last row, the first row of the key's next non-empty slice is added to the slice's
end; these heads are found before the rows are shuffled. So every row is shuffled once, and the
result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_sequence(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    out: str,
) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the next row of the same partition.

    ``order_by`` must identify rows uniquely within a partition, and ``bucket`` must be
    non-decreasing along ``order_by`` within each partition. ``out`` is null for the last row.
    Null partition keys form their own partition, as in a window.
    """
    slice_keys = [*partition_by, "_seq_bucket"]
    keyed = df.withColumns({"_seq_bucket": bucket, "_seq_value": F.struct(*values)})
    heads = keyed.groupBy(*slice_keys).agg(F.min(F.struct(*order_by, "_seq_value")).alias("_head"))
    head_order = Window.partitionBy(*partition_by).orderBy("_seq_bucket")
    ends = heads.select(*slice_keys, F.lead("_head._seq_value").over(head_order).alias("_seq_value"),
                        F.lit(True).alias("_seq_end")).where(F.col("_seq_value").isNotNull())
    within = Window.partitionBy(*slice_keys).orderBy("_seq_end", *order_by)
    return (keyed.withColumn("_seq_end", F.lit(False)).unionByName(ends, allowMissingColumns=True)
            .withColumn(out, F.lead("_seq_value").over(within)).where(~F.col("_seq_end"))
            .select(*df.columns, out))


def totals_before(
    changes: DataFrame,
    questions: DataFrame,
    keys: Sequence[str],
    at: str,
    sums: Sequence[str],
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Add to each question the ``sums`` and ``greatest`` of its key's changes before its time.

    Both tables have ``keys`` and the timestamp ``at``; a change at the same instant comes too late.
    They are merged by time and summed up in slices of a day, after the totals of the days before,
    which come from a table with one row per key and day. So no task holds all rows of a busy key.
    A question without earlier changes gets sums of 0 and nulls. Keys must not be null.
    """
    asked = F.struct(*[F.col(c) for c in questions.columns])
    both = changes.select(*keys, at, *sums, *greatest).unionByName(
        questions.select(*keys, at, asked.alias("_asked")), allowMissingColumns=True).withColumn("_day", F.to_date(at))
    slices = [*keys, "_day"]
    totals = {**{c: F.sum for c in sums}, **{c: F.max for c in greatest}}
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*slices).agg(*[f(c).alias(c) for c, f in totals.items()])
               .select(*slices, *[f(c).over(earlier).alias(f"_before_{c}") for c, f in totals.items()]))
    # Questions sort first among the rows of an instant, so they miss its changes.
    so_far = (Window.partitionBy(*slices).orderBy(F.col(at), F.col("_asked").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (both.withColumns({c: f(c).over(so_far) for c, f in totals.items()})
                .where(F.col("_asked").isNotNull()).join(carried, slices))
    return answered.select(
        "_asked.*",
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in sums],
        *[F.greatest(c, f"_before_{c}").alias(c) for c in greatest])


def even_slices(df: DataFrame, col: str, slice_rows: int, ranges: int = 64) -> Column:
    """Number of the slice that an integer id is in; slices hold about ``slice_rows`` rows of ``df``.

    Approximate quantiles cut the ids into up to ``ranges`` ranges of as many rows, and each of
    these is cut into slices of equal width. So ids far from the rest widen one range only.
    Numbers never decrease along the ids. A null id has none.
    """
    lowest, highest, rows, cuts = df.agg(
        F.min(col), F.max(col), F.count(col),
        F.percentile_approx(col, [i / ranges for i in range(1, ranges)], 10_000)).first()
    if not rows:
        return F.lit(0).cast("long")
    used = min(ranges, -(-rows // slice_rows))
    bounds = sorted({lowest, *(cuts[i * ranges // used - 1] for i in range(1, used)), highest + 1})
    each = -(-rows // (slice_rows * used))

    def number(first: int, end: int) -> str:
        if end - first == 1:
            width = (bounds[end] - bounds[first] - 1) // each + 1
            return f"{first * each} + (`{col}` - ({bounds[first]})) div {width}"
        middle = (first + end) // 2
        return f"if(`{col}` < {bounds[middle]}, {number(first, middle)}, {number(middle, end)})"

    return F.expr(number(0, len(bounds) - 1)).cast("long")
