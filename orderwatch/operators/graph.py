"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts with the smallest id among
itself and its neighbours, then repeatedly takes the smallest label among its neighbours'
labels and the label of its own label. Each round is two joins and a grouped minimum (map-side
combined, so a hub vertex never gathers its edges in one task); labels are staged each round
to keep the plan short. Rounds stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the smallest vertex id connected to it."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .distinct(), "cc_edges", view=False)
    labels = stage(both.groupBy(F.col("a").alias("v")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")), "cc_labels", view=False)
    while True:
        via_neighbours = (both.join(labels.withColumnRenamed("v", "b"), "b")
                          .groupBy(F.col("a").alias("v")).agg(F.min("label").alias("n_label")))
        jumped = labels.join(labels.select(F.col("v").alias("label"), F.col("label").alias("j_label")),
                             "label", "left")
        new = (jumped.join(via_neighbours, "v", "left")
               .select("v", F.least("label", "n_label", "j_label").alias("label"), F.col("label").alias("_old")))
        new = stage(new, "cc_labels", view=False)
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.select("v", "label")
        if changed == 0:
            return labels.withColumnRenamed("v", "vertex").withColumnRenamed("label", "component")
