"""Hard negatives: rows of other labels that score just below an anchor's own positives.

Candidates lie in Parquet blocks along a Hilbert curve, so a block holds vectors near each other.
Each block has a zone map, the least and greatest value of every dimension. With them, interval
arithmetic bounds the scores that an anchor can reach in a block, and a block is only read for
anchors whose score windows its bounds meet.

The number of anchors is stated by the caller. They are compared in groups, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage

#: Rows of a block, anchors compared together, zone maps looked through at once.
BLOCK, GROUP, ZONES = 1024, 1024, 4096
OPEN = 1 << 62
TARGETS = "array<struct<positive_id: long, positive_score: long, low: long, high: long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of each row of ``cells`` (whole numbers below 2**bits), as sortable bytes."""
    x = cells.T.astype(np.uint8).copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = np.uint8(bit - 1)
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis is not x[0]:
                axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint8)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0).astype(np.uint8)
    x ^= turn
    planes = np.concatenate([(x >> b) & 1 for b in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def _matrix(rows: pa.Array, dims: int) -> np.ndarray:
    """One row per list; short lists end in zeros."""
    out = np.zeros((len(rows), dims))
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(dims) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: by doubles while these are exact, else by Python's integers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        whole = [[int(x) for x in row] for row in a], [[int(x) for x in row] for row in b]
        return np.array([[sum(x * y for x, y in zip(r, s)) for s in whole[1]] for r in whole[0]], np.int64)
    return (a @ b.T).astype(np.int64)


def _with_keys(rows: DataFrame, dims: int, bits: int = 2) -> DataFrame:
    """Add each vector's ``key`` on the curve; cells are cut by the mean and deviation of each dimension."""
    spread = {r.pos: (r.mean, r.deviation or 1.0) for r in rows.select(F.posexplode("v")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("deviation")).collect()}
    mean, deviation = (np.array([spread[d][k] for d in range(dims)]) for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor((_matrix(batch["v"], dims) - mean) / deviation + 2 ** (bits - 1))
            keys = hilbert_keys(np.clip(cells, 0, 2**bits - 1), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    return rows.mapInArrow(run, "vec_id long, label long, is_anchor boolean, v array<double>, key binary")


def _packed(rows: DataFrame, size: int, dims: int, targets: bool = False) -> DataFrame:
    """Up to ``size`` consecutive rows of a partition as one: lists of ids and labels, vectors, zone map."""
    kinds = f"part long, ids array<long>, labels array<long>, v binary, low array<double>, high array<double>, targets array<{TARGETS}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            v = _matrix(rows["v"].combine_chunks(), dims)
            wants = rows["targets"].to_pylist() if targets else None
            return pa.RecordBatch.from_pylist([{
                "part": number, "ids": rows["vec_id"].to_pylist(), "labels": rows["label"].to_pylist(), "v": v.tobytes(),
                "low": v.min(axis=0), "high": v.max(axis=0), "targets": wants}], schema=batch_schema)

        target = pa.list_(pa.struct([(n, pa.int64()) for n in ("positive_id", "positive_score", "low", "high")]))
        batch_schema = pa.schema([("part", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                                  ("v", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                                  ("targets", pa.list_(target))])
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                rows = pa.Table.from_batches(held)
                yield block(rows[:size])
                number, held = number + 1, rows[size:].to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return rows.mapInArrow(run, kinds)


def _along_curve(rows: DataFrame, size: int) -> DataFrame:
    """Rows in the order of the curve, over partitions that hold some blocks of ``size`` each."""
    partitions = max(1, rows.count() // (16 * size))
    return rows.repartitionByRange(partitions, "key", "vec_id").sortWithinPartitions("key", "vec_id")


def _needed(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """(group, part): blocks whose bounds meet a score window of an anchor in the group."""
    chunks = -(-blocks.count() // ZONES)
    zones = (blocks.groupBy(F.pmod(F.xxhash64("part"), F.lit(chunks)).alias("chunk"))
             .agg(F.collect_list(F.struct("part", "low", "high")).alias("zones")))
    wanted = groups.select(F.col("part").alias("group"), F.col("v").alias("anchors"), "targets").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).join(zones, "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["group", "anchors", "targets", "zones"]).to_pylist():
                least, most = (np.array([z[c] for z in row["zones"]]) for c in ("low", "high"))
                a = np.frombuffer(row["anchors"]).reshape(len(row["targets"]), -1)
                up, down = np.maximum(a, 0), np.minimum(a, 0)
                # One more on either side covers the rounding of large doubles.
                top, bottom = up @ most.T + down @ least.T, up @ least.T + down @ most.T
                slack = 1 + 1e-12 * (np.abs(top) + np.abs(bottom))
                need = np.zeros(len(least), bool)
                for k, targets in enumerate(row["targets"]):
                    for t in targets or ():
                        need |= (top[k] + slack[k] >= t["low"]) & (bottom[k] - slack[k] <= t["high"])
                parts = np.array([z["part"] for z in row["zones"]])[need]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), row["group"])), pa.array(parts)], ["group", "part"])

    return wanted.mapInArrow(run, "group long, part long")


FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _first(found: pd.DataFrame, count: int) -> pd.DataFrame:
    found = found.sort_values(["anchor_id", "positive_id", "score", "vec_id"], ascending=[True, True, False, True])
    return found.groupby(["anchor_id", "positive_id"], sort=False).head(count)


def _best(groups: DataFrame, blocks: DataFrame, count: int, same: bool) -> DataFrame:
    """The first ``count`` rows of the same label, or of others, in each of the anchors' score windows."""
    anchors = groups.select(F.col("part").alias("group"), F.col("ids").alias("anchor_ids"),
                            F.col("labels").alias("anchor_labels"), F.col("v").alias("anchors"), "targets")
    work = (_needed(groups, blocks).join(blocks.select("part", "ids", "labels", "v"), "part").join(anchors, "group"))

    def compare(row: dict) -> Iterator[tuple]:
        ids, labels = np.array(row["ids"]), np.array(row["labels"])
        a = np.frombuffer(row["anchors"]).reshape(len(row["anchor_ids"]), -1)
        scores = _exact(a, np.frombuffer(row["v"]).reshape(len(ids), -1))
        for anchor, label, targets, score in zip(row["anchor_ids"], row["anchor_labels"], row["targets"], scores):
            fits = ((labels == label) == same) & (ids != anchor)
            for t in targets or ():
                at = np.flatnonzero(fits & (score >= t["low"]) & (score <= t["high"]))
                if len(at) > count:
                    at = at[score[at] >= np.partition(score[at], len(at) - count)[len(at) - count]]
                    at = at[np.lexsort((ids[at], -score[at]))[:count]]
                yield np.full(len(at), anchor), np.full(len(at), t["positive_id"]), np.full(
                    len(at), t["positive_score"]), ids[at], score[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.DataFrame({c: np.zeros(0, np.int64) for c in FOUND})
        for batch in batches:
            for k in range(batch.num_rows):
                parts = list(compare(batch.slice(k, 1).to_pylist()[0]))
                if parts:
                    new = pd.DataFrame(dict(zip(FOUND, map(np.concatenate, zip(*parts)))))
                    held = _first(pd.concat([held, new]), count)
                if len(held) > 200_000:
                    yield pa.RecordBatch.from_pandas(held, preserve_index=False)
                    held = held[:0]
        yield pa.RecordBatch.from_pandas(held, preserve_index=False)

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return (work.mapInArrow(run, ", ".join(f"{c} long" for c in FOUND))
            .withColumn("rank", rank).where(F.col("rank") <= count))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    ``vectors`` has vec_id, label and embedding. A score is the exact inner product of two vectors
    whose components x have become floor(scale * x); higher ones come first, then smaller ids. The
    positives of an anchor are its first ``positives`` other rows with its label. For each, the
    first ``negatives`` rows of other labels are returned that score from ``least`` to ``most`` per
    cent of the positive, ranked from 1. Negative positives have none.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Of rows that repeat an id the smallest (label, vector) counts. Short vectors go on with zeros.
    Scores must fit a long. Without rows or anchors the result is empty; other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "is_anchor", "v")).alias("r")).select("vec_id", "r.*"))
    rows = stage(rows, "vectors", view=False)
    dims = rows.agg(F.max(F.size("v"))).first()[0]
    if not dims:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    rows = stage(_with_keys(rows, dims), "vector_keys", view=False)
    blocks = stage(_packed(_along_curve(rows, BLOCK).withColumn("targets", F.lit(None)), BLOCK, dims), "vector_blocks", view=False)

    def grouped(anchors: DataFrame) -> DataFrame:
        return stage(_packed(_along_curve(anchors, GROUP), GROUP, dims, targets=True), "anchor_groups", view=False)

    anchors = rows.where("is_anchor")
    every = F.struct(F.col("vec_id").alias("positive_id"), *(
        F.lit(n).cast("long").alias(c) for n, c in ((0, "positive_score"), (-OPEN, "low"), (OPEN, "high"))))
    best = _best(grouped(anchors.withColumn("targets", F.array(every))), blocks, positives, same=True)
    windows = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({least} * score + 99) div 100").alias("low"), F.expr(f"{most} * score div 100").alias("high"))).alias("targets"))
    found = _best(grouped(anchors.join(windows, "vec_id")), blocks, negatives, same=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
