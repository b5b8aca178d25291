"""Removing long passages that an earlier document already holds.

Passages are compared through a compacted graph of word k-mers. The k-mers that every window of
``window`` words would pick as its smallest (about one in twenty) are the edges kept. All windows
that pick the same k-mer at one place form a path, which has a digest of all its words.

1. Equal paths are one path, wherever they occur: all of a document's windows on a path that an
   earlier document holds are repeated. This join settles whole passages at once.
2. Where a k-mer continues in several ways, the graph branches. There the first occurrence of each
   path is read again at its source coordinates, and its windows are compared one by one.

So only the ends of repeated passages and frequent phrases are ever looked at window by window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.words import ODD, mixed, run_hashes, word_hashes
from orderwatch.sources.staging import stage

KMER = 12
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


class Spans:
    """Digests of any span of a document's words."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, ODD)]), dtype=np.uint64)
        self.shift = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, INVERSE)]), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words) * powers[:-1], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def paths(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """k-mer, path digest, first and last window of every path in a document."""
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    kmers = run_hashes(words, KMER)
    choices = np.lib.stride_tricks.sliding_window_view(kmers, window - KMER + 1)
    picked = choices.argmin(axis=1) + np.arange(len(choices))
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    last = np.append(first[1:], len(picked)) - 1
    at = picked[first]
    digest = mixed(Spans(words)(first, last + window) + (at - first).astype(np.uint64) * ODD)
    return kmers[at].view(np.int64), digest.view(np.int64), first, last


def _packed(documents: DataFrame) -> DataFrame:
    """Texts compressed for their way through a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress((t or "").encode("utf-8", "replace"), 1) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return documents.mapInArrow(run, "doc_id long, packed binary")


def _find_paths(documents: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [paths(w, window) for w in word_hashes(part["text"].to_pylist())]
                ids = np.repeat(np.array(part["doc_id"].to_pylist(), np.int64), [len(f[0]) for f in found])
                columns = [ids, *(np.concatenate(c).astype(np.int64) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "kmer", "path", "low", "high"])

    return documents.mapInArrow(run, "doc_id long, kmer long, path long, low long, high long")


def _windows(sources: DataFrame, window: int) -> DataFrame:
    """Every window of ``sources`` (packed, doc_id, pieces): its digest, path and place on the path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = next(word_hashes([zlib.decompress(row["packed"]).decode("utf-8", "replace")]))
                low = np.array([p["low"] for p in row["pieces"]])
                sizes = np.array([p["high"] for p in row["pieces"]]) - low + 1
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start = np.repeat(low, sizes) + place
                path = np.repeat(np.array([p["path"] for p in row["pieces"]], np.int64), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(Spans(words)(start, start + window).view(np.int64)), pa.array(path), pa.array(place),
                     pa.array(np.full(len(path), row["doc_id"], np.int64))], ["digest", "path", "place", "doc_id"])

    return sources.mapInArrow(run, "digest long, path long, place long, doc_id long")


def _without(texts: DataFrame, window: int) -> DataFrame:
    """Apply the repeated windows ``spans`` (low, high) to each packed text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = zlib.decompress(row["packed"]).split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in row["spans"] or ():
                    edges[span["low"]] += 1
                    edges[span["high"] + window] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                text = b" ".join([w for w, k in zip(words, keep) if k])
                rows.append((row["doc_id"], len(words), int(len(words) - keep.sum()), text.decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without the words of repeated windows.

    A window is ``window`` consecutive words; it is repeated if a document with a smaller doc_id
    holds it too. Windows are judged on the input. The kept words are joined by single spaces.
    Null texts have no words; ``doc_id`` must be unique and not null; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stage(_find_paths(texts, window), "paths", view=False)
    firsts = stage(found.groupBy("kmer", "path").agg(
        F.min(F.struct("doc_id", "low", "high")).alias("first"), F.count("*").alias("times")), "first_paths", view=False)

    branching = firsts.groupBy("kmer").agg(F.count("*").alias("ways")).where("ways > 1").select("kmer")
    sources = (firsts.join(branching, "kmer").groupBy(F.col("first.doc_id").alias("doc_id"))
               .agg(F.collect_list(F.struct("path", "first.low", "first.high")).alias("pieces")))
    windows = stage(_windows(_packed(texts).join(sources, "doc_id"), window), "branch_windows", view=False)
    earliest = stage(windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("times"))
                     .where("times > 1").select("digest", "first_doc"), "earliest_windows", view=False)
    partly = (windows.join(earliest, "digest").where("first_doc < doc_id").groupBy("path")
              .agg(F.collect_set("place").alias("places")))

    # A path's later documents repeat all of it, its first document what branches hold earlier.
    known = stage(firsts.join(partly, "path", "left").where("times > 1 or places is not null")
                  .select("kmer", "path", F.col("first.doc_id").alias("first_doc"), "places"), "known_paths", view=False)
    repeated = found.join(known, ["kmer", "path"]).where("doc_id > first_doc or places is not null")
    spans = repeated.select("doc_id", F.explode(F.expr(
        "if(doc_id > first_doc, array(named_struct('low', low, 'high', high)), "
        "transform(places, p -> named_struct('low', low + p, 'high', low + p)))")).alias("span"))
    return _without(_packed(texts).join(
        spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "doc_id", "left"), window)
