"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two sets that are at least 85 % alike share all but a few members, so if both are sorted in one
order, they share ``k`` members within a short prefix. Members are sorted with the frequent ones
last, which keeps passages that many documents quote out of most prefixes. How frequent a
shingle is comes from a table of counts of fixed size over all documents.

1. Documents with equal sets are represented by the smallest id.
2. Within each prefix member's documents, all are compared with the first. Groups of near copies
   collapse here with one comparison per document.
3. What is left are members shared by documents of different groups. Rare ones pair up directly.
   Frequent ones only count in combinations of ``COMBINED`` members, which unrelated documents
   rarely share; prefixes are long enough for similar ones to share such a combination.

Pairs whose sets can't be alike are ruled out first, by a row of bits per set that tells for each
part of the hash range whether the set's members there are even or odd in number: every bit that
two sets don't share stands for a member that they don't share. Only the pairs left have their texts
sent and compared on the whole sets, so the links found are exactly those asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.filters import bit_filter, passes
from orderwatch.llm.words import mixed, run_hashes, word_hashes
from orderwatch.operators.graph import connected_components
from orderwatch.sources.staging import discard, stage

COMBINED = 2
#: Counters of shingle frequency; more suit corpora of many billions of words.
COUNTERS = 1 << 18
#: A prefix member of at most this many documents pairs them directly.
RARE = 40
#: Documents compared with one other in the same task.
CHUNK = 200


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, one without words none."""
    if 0 < len(words) < length:
        return mixed(run_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(run_hashes(words, length))


def _batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            yield part["doc_id"].to_pylist(), [shingles(w, length) for w in word_hashes(part["text"].to_pylist(), lower=True)]


def parities(members: np.ndarray) -> bytes:
    """Whether each part of the hash range holds an odd number of ``members``; two to four bits for each."""
    size = max(64, 2 << len(members).bit_length())
    odd = np.bincount((members & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """At least so many members are in only one of the two sets with these parities."""
    short, long = sorted((one, other), key=len)
    bits, size = int.from_bytes(long, "little"), 8 * len(long)
    while size > 8 * len(short):
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return (bits ^ int.from_bytes(short, "little")).bit_count()


def frequent_counters(documents: DataFrame, length: int) -> np.ndarray:
    """Which counters hold frequent shingles: boolean array of COUNTERS."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, sets in _batches(batches, length):
            total += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["counter", "n"])

    counts = stage(documents.mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")),
                   "shingle_counts", view=False)
    usual = (counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    frequent = np.zeros(COUNTERS, bool)
    # At most one row per counter.
    frequent[[r["counter"] for r in counts.where(F.col("n") > 2 * usual + RARE).select("counter").collect()]] = True
    return frequent


def prefixes(documents: DataFrame, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, same, prefix, parity): set size, a digest of the set, its prefix and its ``parities``."""
    packed = np.packbits(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(packed).astype(bool)
        for ids, sets in _batches(batches, length):
            same, cut = [], []
            for s in sets:
                same.append(f"{len(s)}-{int(np.bitwise_xor.reduce(mixed(s))) if len(s) else 0:x}-{int((s * s + s).sum()):x}")
                keep = len(s) - -(-percent * len(s) // 100) + COMBINED
                late = often[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]
                cut.append(np.concatenate([s[~late][:keep], s[late][:max(0, keep - int((~late).sum()))]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(same),
                 pa.array(cut, pa.list_(pa.int64())), pa.array([parities(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "same", "prefix", "parity"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, same string, prefix array<long>, parity binary")


def possible(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose ``sets`` surely are less than ``percent`` % alike."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_difference(x, y) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            both = batch["n"].to_numpy()
            # What two sets share is at most half of what their sizes leave after the difference.
            able = (both - np.array(apart, np.int64)) * (100 + percent) >= 2 * percent * both
            yield batch.select(["a", "b"]).filter(pa.array(able))

    one = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("parity").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("parity").alias("y"))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", F.expr("n_a + n_b").alias("n"), "x", "y")
            .mapInArrow(judge, "a long, b long"))


def only_likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids`` and of few others, so that the rest needn't be shuffled."""
    bits = documents.sparkSession.sparkContext.broadcast(bit_filter(ids, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits.value, batch["doc_id"].to_numpy().view(np.uint64))))

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "doc_id long, text string")


def verified(documents: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are at least ``percent`` % alike.

    Documents to compare with the same ``b`` meet it in chunks, so that no task gets all of them.
    """
    chunks = pairs.groupBy("b").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    wanted = stage(
        pairs.join(chunks, "b").select(F.col("a").alias("doc_id"), "b", F.expr("cast(pmod(xxhash64(a), chunks) as int)").alias("chunk"))
        .unionByName(chunks.select(F.col("b").alias("doc_id"), "b", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))),
        "to_compare", view=False)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, base = None, None
        for batch in batches:
            linked = []
            sets = (shingles(w, length) for w in word_hashes(batch["text"].tolist(), lower=True))
            for a, b, chunk, s in zip(batch["doc_id"], batch["b"], batch["chunk"], sets):
                if (b, chunk) != group:
                    group, base = (b, chunk), s  # b itself sorts first
                    continue
                both = len(np.intersect1d(base, s, assume_unique=True))
                if both and 100 * both >= percent * (len(base) + len(s) - both):
                    linked.append((a, b))
            yield pd.DataFrame(linked, columns=["a", "b"], dtype="int64")

    return (only_likely(documents, wanted).join(wanted, "doc_id").withColumn("other", F.col("doc_id") != F.col("b"))
            .repartition("b", "chunk").sortWithinPartitions("b", "chunk", "other")
            .mapInPandas(compare, "a long, b long"))


def link_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when their sets of ``length``-word shingles are at least ``percent`` %
    alike; a component's id is its smallest doc_id. A text of fewer words is one shingle; texts
    without words and null texts have none and are linked with nothing. ``doc_id`` must be
    unique and not null; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stage(prefixes(texts, length, percent, frequent_counters(texts, length)), "shingle_sets", view=False)
    alike = stage(sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first")), "equal_sets", view=False)
    copies = (sets.join(alike, "same").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    entries = stage(sets.join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                    .select("doc_id", F.col("n_shingles").alias("n"), F.explode("prefix").alias("member")),
                    "prefix_members", view=False)
    shared = stage(entries.groupBy("member").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("documents"))
                   .where("documents > 1"), "shared_members", view=False)

    def near(n: str, m: str) -> str:
        return f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})"

    stars = stage(entries.join(shared, "member").where(f"doc_id != first.doc_id and {near('n', 'first.n')}")
                  .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")).distinct(), "first_pairs", view=False)
    likely = stage(possible(sets, stars, percent), "likely_first_pairs", view=False)
    links = stage(verified(texts, likely, length, percent).unionByName(copies), "first_links", view=False)
    groups = connected_components(links, "a", "b")

    grouped = (entries.join(shared.select("member", "documents"), "member")
               .join(groups, F.col("doc_id") == F.col("vertex"), "left")
               .select("member", "documents", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    open_members = (grouped.groupBy("member").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("member"))
    rest = stage(grouped.join(open_members, "member"), "open_members", view=False)
    often = (rest.where(F.col("documents") > RARE).groupBy("doc_id", "n", "component")
             .agg(F.sort_array(F.collect_list("member")).alias("m")))
    combined = often.select("doc_id", "n", "component", F.explode(F.expr(
        "flatten(transform(m, (x, i) -> transform(slice(m, i + 2, size(m)), y -> xxhash64(x, y))))")).alias("member"))
    keyed = stage(rest.where(F.col("documents") <= RARE).select("doc_id", "n", "component", "member")
                  .unionByName(combined), "combined_members", view=False)
    one, other = keyed.alias("x"), keyed.alias("y")
    met = (one.join(other, F.expr(f"x.member = y.member and x.component < y.component and {near('x.n', 'y.n')}"))
           .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
           .join(stars.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
           .join(stars, ["a", "b"], "left_anti"))
    pairs = stage(possible(sets, met, percent), "last_pairs", view=False)
    discard(entries, shared, stars, likely, rest, keyed)
    if not pairs.isEmpty():
        more = stage(verified(texts, pairs, length, percent), "last_links", view=False)
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more), "a", "b")
    return (sets.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("vertex"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
