"""Linking near-duplicate embeddings with a forest of random-projection trees.

Every tree splits the vectors again and again by their place along a random direction. Vectors
close to a split go to both sides (spill), so near neighbours seldom part, and a pair that one
tree parts anyway meets in another. Vectors are compared within leaves only.

Directions and split points are fitted on a bounded sample of distinct vectors, so that leaves
hold about ``leaf`` of them for any number of vectors; every vector is put into every tree. Equal
vectors are one from the start. Candidates are verified by cosine in double precision.

More vectors need deeper trees, which part more pairs. So trees are added until the forest finds
nearly all links of some query vectors, half of them from the largest groups, that a comparison
with every vector finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.graph import connected_components
from orderwatch.sources.staging import stage


@dataclass(frozen=True)
class Tree:
    """Per inner node, in the order of a heap: direction, split point and width of the spill."""

    directions: np.ndarray
    splits: np.ndarray
    spill: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they are in; rows near splits are in several."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(int(np.log2(len(self.splits) + 1))):
            off = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.splits[nodes]
            left, right = off <= self.spill[nodes], off >= -self.spill[nodes]
            rows, nodes = (np.concatenate([rows[left], rows[right]]),
                           np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2]))
        return rows, nodes


def grow(sample: np.ndarray, depth: int, spread: float, rng: np.random.Generator) -> Tree:
    """Split unit vectors at the median along random directions, ``depth`` times."""
    size = 2 ** depth - 1
    directions = rng.normal(size=(size, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    splits, held = np.zeros(size), {0: np.arange(len(sample))}
    for node in range(size):
        mine = held.pop(node)
        along = sample[mine] @ directions[node]
        splits[node] = np.median(along) if len(mine) else 0.0
        held[2 * node + 1], held[2 * node + 2] = mine[along <= splits[node]], mine[along > splits[node]]
    return Tree(directions, splits, np.full(size, spread / np.sqrt(sample.shape[1])))


def query_rows(sample: np.ndarray, cosine: float, queries: int, looked_at: int = 2000) -> np.ndarray:
    """Rows of ``sample`` to measure recall with: half as they come, half from the largest groups."""
    near = np.concatenate([(sample[at:at + 200] @ sample.T >= cosine).sum(axis=1)
                           for at in range(0, min(len(sample), looked_at), 200)])
    large = np.flatnonzero(near >= max(2, near.max() / 2))
    return np.union1d(np.arange(min(len(sample), queries // 2)), large[-(queries // 2):])


def recall_by_trees(vectors: DataFrame, forest: list[Tree], ids: np.ndarray, asked: np.ndarray, cosine: float) -> np.ndarray:
    """Share of the queries' links to any of ``vectors`` that the first 1, 2, ... trees find.

    The lower of the share of all links and the mean share of a query. ``asked`` are the unit
    vectors of the queries ``ids``; without any link the recall is 1.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((forest, ids, asked))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, ids, asked = shared.value
        homes = [pd.DataFrame(dict(zip(("query", "leaf"), tree.leaves(asked)))) for tree in trees]
        for batch in batches:
            units = np.stack(batch["unit"].to_list()) if len(batch) else np.zeros((0, asked.shape[1]))
            near = (units @ asked.T >= cosine) & (batch["vec_id"].to_numpy()[:, None] != ids)
            some = np.flatnonzero(near.any(axis=1))
            first = np.full((len(some), len(ids)), len(trees))
            for number in reversed(range(len(trees))):
                rows, leaves = trees[number].leaves(units[some])
                met = pd.DataFrame({"row": rows, "leaf": leaves}).merge(homes[number], on="leaf")
                first[met["row"], met["query"]] = number
            row, query = np.nonzero(near[some])
            yield pd.DataFrame({"query": query, "tree": first[row, query]}).groupby(["query", "tree"]).size().reset_index(name="n")

    # At most one row per query and tree.
    counts = (vectors.mapInPandas(meet, "query long, tree long, n long").groupBy("query", "tree")
              .agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return np.ones(len(forest))
    links = np.zeros((len(ids), len(forest) + 1))
    links[counts["query"], counts["tree"]] = counts["n"]
    links = links[links.any(axis=1)]
    found, present = links.cumsum(axis=1)[:, :-1], links.sum(axis=1)
    return np.minimum(found.sum(axis=0) / present.sum(), (found / present[:, None]).mean(axis=0))


def fit_forest(vectors: DataFrame, cosine: float, trees: int = 10, leaf: int = 250, sample_rows: int = 20_000,
               spread: float = 0.1, seed: int = 5, recall: float = 0.999, queries: int = 200) -> list[Tree]:
    """Trees for ``vectors`` (unit), fitted on ``sample_rows`` of them at most, chosen by hash.

    There are at least ``trees``, and as many as it takes to find the share ``recall`` of the links
    of about ``queries`` vectors.
    """
    rows = vectors.count()
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vec_id", "unit").toPandas()
    if not rows:
        return []
    sample, rng = np.stack(drawn["unit"].to_list()), np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(rows / leaf))))
    forest = [grow(sample, depth, spread, rng) for _ in range(trees)]
    asked = query_rows(sample, cosine, queries)
    ids = drawn["vec_id"].to_numpy()[asked]
    while (found := recall_by_trees(vectors, forest, ids, sample[asked], cosine))[-1] < recall:
        forest += [grow(sample, depth, spread, rng) for _ in forest]
    return forest[:max(trees, int(np.argmax(found >= recall)) + 1)]


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, unit, same): vectors of length 1 in double precision and a digest of each.

    Vectors without a direction are left out: null, empty, zero or with a null or non-finite number.
    """
    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
                v = np.array([] if vector is None else vector, np.float64)
                if len(v) and np.isfinite(v).all() and v.any():
                    v = v / np.abs(v).max()
                    v = v / np.linalg.norm(v) + 0.0
                    rows.append((vec_id, v, sha256(v.tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=["vec_id", "unit", "same"])

    return embeddings.select("vec_id", "embedding").mapInPandas(scale, "vec_id long, unit array<double>, same string")


def linked_pairs(vectors: DataFrame, forest: list[Tree], cosine: float, block: int = 1000) -> DataFrame:
    """Distinct pairs (a < b) of ``vectors`` (vec_id, unit) in a common leaf with at least ``cosine``.

    Leaves larger than ``block`` are compared block by block, each pair of blocks in its own group.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = np.stack(batch["unit"].to_list()) if len(batch) else np.zeros((0, 1))
            for number, tree in enumerate(shared.value if len(batch) else []):
                rows, leaves = tree.leaves(units)
                yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[rows], "tree": number, "leaf": leaves})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, units = group["vec_id"].to_numpy(), np.stack(group["unit"].to_list())
        part, same = group["part"].to_numpy(), group["one"].iloc[0] == group["other"].iloc[0]
        left = np.flatnonzero(part == group["one"].iloc[0])
        right = left if same else np.flatnonzero(part != group["one"].iloc[0])
        i, j = np.nonzero(units[left] @ units[right].T >= cosine)
        a, b = ids[left[i]], ids[right[j]]
        kept = a < b if same else a != b
        return pd.DataFrame({"a": np.minimum(a, b)[kept], "b": np.maximum(a, b)[kept]})

    leaves = stage(vectors.mapInPandas(place, "vec_id long, tree int, leaf long"), "leaves", view=False)
    sizes = leaves.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    parted = (leaves.join(sizes, ["tree", "leaf"]).withColumn("part", F.expr("cast(pmod(xxhash64(vec_id), parts) as int)"))
              .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("vec_id", "tree", "leaf", "part", F.least("part", "with").alias("one"),
                      F.greatest("part", "with").alias("other")))
    return (parted.join(vectors, "vec_id").groupBy("tree", "leaf", "one", "other")
            .applyInPandas(compare, "a long, b long").distinct())


def link_vectors(embeddings: DataFrame, cosine: float = 0.95, **options) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with at least ``cosine``; ``component_id`` is the
    smallest vec_id reachable over links, and only that vector is ``kept``. Vectors that are
    null, empty, zero or hold null or non-finite numbers link with nothing. ``vec_id`` must be
    unique and not null; all vectors have one length; other columns are ignored.
    """
    units = stage(unit_vectors(embeddings), "unit_vectors", view=False)
    equal = stage(units.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
                  "equal_vectors", view=False)
    copies = stage(units.select("vec_id", "same").join(equal, "same").select("vec_id", "first", "copies"), "copies", view=False)
    distinct = units.join(equal.select(F.col("first").alias("vec_id")), "vec_id", "left_semi").select("vec_id", "unit")
    links = stage(linked_pairs(distinct, fit_forest(distinct, cosine, **options), cosine), "vector_links", view=False)

    weights = copies.where("vec_id = first").select("first", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(weights, F.col("b") == F.col("first")).groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(links, "a", "b")
    found = (copies.join(others, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("vertex"), "left")
             .select("vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
