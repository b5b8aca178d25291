"""Toxicity scores from a linear classifier over character n-grams.

A text is its counts of hashed character n-grams, lower-cased, over the square root of its
length. Each n-gram is scaled by its naive Bayes log-count ratio (how much more toxic texts use
it), and a logistic regression over the scaled features gives the score. Scaling lets the few
telling n-grams outweigh the thousands that any long text contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.staging import discard, stage

ORDERS = (4, 6)
HASH_BITS = 20


def ngrams(text: str) -> np.ndarray:
    """Hashes of every n-gram of the lower-cased text between two spaces, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    found = [np.zeros(0, np.int32)]
    for order in ORDERS:
        if len(codes) >= order:
            mixed = np.full(len(codes) - order + 1, order, np.uint32)
            for i in range(order):
                mixed *= np.uint32(0x01000193)
                mixed ^= codes[i:len(codes) - order + 1 + i]
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(32 - HASH_BITS)).astype(np.int32))
    return np.concatenate(found)


def dampening(characters: int) -> float:
    """What a text's n-gram counts are divided by."""
    return (characters / 1000 + 0.2) ** 0.5


@dataclass
class NgramClassifier:
    """Weight of every hashed n-gram (ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        z = float(self.weights[ngrams(text)].sum(dtype=np.float64)) / dampening(len(text)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def log_count_ratios(features: DataFrame, smoothing: float = 1.0, least_texts: int = 4) -> np.ndarray:
    """Naive Bayes log-count ratio of every hashed n-gram in ``features`` (toxic, hashes, counts).

    N-grams in fewer than ``least_texts`` texts, or about as common in both classes (a ratio
    under 2), carry no signal and get 0. Spark sums up the counts; at most one row per possible
    hash comes back, however long the texts are.
    """
    size = {r["toxic"]: r["count"] for r in features.groupBy("toxic").count().collect()}

    def share(label: int) -> Column:
        used = F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("counts").cast("double"))), F.lit(0.0))
        return F.log((used + smoothing) / (size.get(label, 0) + 2 * smoothing))

    found = (features.select("toxic", F.expr("inline(arrays_zip(hashes, counts))")).groupBy("hashes")
             .agg((share(1) - share(0)).alias("ratio"), F.count("*").alias("texts"))
             .where((F.col("texts") >= least_texts) & (F.abs("ratio") > float(np.log(2)))).select("hashes", "ratio").toArrow())
    ratios = np.zeros(1 << HASH_BITS)
    ratios[found["hashes"].to_numpy()] = found["ratio"].to_numpy()
    return ratios


def fit(hashes: list[np.ndarray], counts: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray,
        penalty: float = 2e-4, steps: int = 150) -> NgramClassifier:
    """Train on each text's distinct telling n-grams, their dampened counts and its 0/1 label.

    Only n-grams with a ratio other than 0 may be given. Classes weigh the same whatever their
    sizes. With a single class every score is that class's.
    """
    toxic = np.asarray(toxic, np.float64)
    if toxic.min() == toxic.max():
        return NgramClassifier(np.zeros(len(ratios), np.float32), 10.0 if toxic[0] else -10.0)
    rows = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(h) for h in hashes])
    flat, useful = np.concatenate(hashes), ratios != 0
    columns, width = (np.cumsum(useful, dtype=np.int32) - 1)[flat], int(useful.sum())
    values = np.concatenate(counts) * ratios[flat]
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[columns] * values, minlength=len(toxic)) + w[-1]
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * balance
        g = np.append(np.bincount(columns, off[rows] * values, minlength=width) + penalty * w[:-1], off.sum())
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(len(ratios), np.float32)
    weights[useful] = w[:-1] * ratios[useful]
    return NgramClassifier(weights, float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> NgramClassifier | None:
    """Fit on ``documents`` with ``labels`` (doc_id, toxic): ``sample_rows`` per class at most.

    Rows are chosen by hash of doc_id and read whole. Null labels don't count; null texts are
    empty. None without any labelled row.
    """
    @F.pandas_udf("hashes array<int>, counts array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*np.unique(ngrams(t or ""), return_counts=True), dampening(len(t or ""))) for t in batch]
            yield pd.DataFrame({"hashes": [h for h, _, _ in found],
                                "counts": [(c / d).astype(np.float32) for _, c, d in found]})

    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    a_class = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
               for label in (0, 1)]
    # Written first, so that Spark knows how small the side is that texts are joined with.
    chosen = stage(a_class[0].unionByName(a_class[1]), "toxicity_sample", view=False)
    sample = stage(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
                   .select("doc_id", "toxic", features("text").alias("f")).select("doc_id", "toxic", "f.*"),
                   "toxicity_features", view=False)
    ratios = log_count_ratios(sample)
    telling = np.packbits(ratios != 0)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        useful = np.unpackbits(telling).astype(bool)
        for batch in batches:
            kept = [(h[useful[h]], c[useful[h]]) for h, c in
                    ((h.values.to_numpy(), c.values.to_numpy()) for h, c in zip(batch["hashes"], batch["counts"]))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array([h for h, _ in kept], pa.list_(pa.int32())),
                 pa.array([c for _, c in kept], pa.list_(pa.float32()))], ["doc_id", "toxic", "hashes", "counts"])

    found = (sample.mapInArrow(reduced, "doc_id long, toxic int, hashes array<int>, counts array<float>")
             .orderBy("doc_id").toArrow())
    discard(chosen, sample)
    if not found.num_rows:
        return None
    parts: dict[str, list[np.ndarray]] = {"hashes": [], "counts": []}
    for name, arrays in parts.items():
        for chunk in found[name].chunks:
            values, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
            arrays += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return fit(parts["hashes"], parts["counts"], found["toxic"].to_numpy(), ratios)


def score_toxicity(documents: DataFrame, model: NgramClassifier | None, score: str = "score") -> DataFrame:
    """``documents`` with a toxicity score from 0 to 1 for every whole text.

    Null texts are scored as empty; without a model every score is 0. Other columns and repeated
    rows are kept; a column that already has the new name is replaced.
    """
    if model is None:
        return documents.withColumn(score, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t or "") for t in batch], dtype="float64")

    return documents.withColumn(score, scores("text"))
