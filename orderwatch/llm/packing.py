"""Packing tokenized documents into fixed-length training sequences by harmonic classes.

Pieces of ``n`` tokens form a class, and exactly ``capacity // n`` of them share a sequence, so a
piece's sequence follows from its number within the class alone. Workers number their pieces
independently; a small table of counts per worker and class then shifts those numbers, and only
the last sequence of each class can stay short.

Documents are cut where that removes padding: whole sequences first, then halves, quarters and
so on down to ``smallest_cut`` tokens, all of which fill their class's sequences exactly. What is
left of a document (under ``smallest_cut`` tokens) is one more piece. The few pieces of each
class's last sequence are put together at the end: those with a power of two of tokens into
sequences of a power of two, which need no padding, the others side by side.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage

REMEMBERED_WORDS = 800_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "worker long, number long")


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, one word at a time.

    For tokenizers that never join characters across white space: a text's ids are then those of
    its words, and frequent words are looked up instead of tokenized again. At most
    ``REMEMBERED_WORDS`` words are kept.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        # Tasks already use every core; for a few words at a time, more threads cost more than they do.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def tokenized(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each of some distinct words, which go through the tokenizer together."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(found.word_ids, np.arange(len(words) + 1))).tolist()
        return {word: ids[start:end] for word, start, end in zip(words, ends, ends[1:])}

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        known = self.known
        new = list({w for w in words if w not in known})
        if new:
            found = self.tokenized(new)
            if len(known) + len(found) <= REMEMBERED_WORDS:
                known.update(found)
            else:
                return b"".join([known[w] if w in known else found[w] for w in words])
        return b"".join([known[w] for w in words])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps its words from one task to the next."""
    return WordTokenizer(path)


def cuts(tokens: int, capacity: int, smallest_cut: int) -> list[int]:
    """Lengths into which a document of ``tokens`` tokens is cut, in order."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while size >= smallest_cut:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


def tokenize_and_cut(documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
                     smallest_cut: int) -> DataFrame:
    """One row per piece, numbered within (worker, length) in the worker's reading order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        worker = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        numbers: dict[int, int] = {}
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in cuts(total, capacity, smallest_cut):
                    number = numbers.get(length, 0)
                    numbers[length] = number + 1
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 total, worker, number))
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
         smallest_cut: int = 64) -> DataFrame:
    """Where every token of every document goes.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (checksum of its ids as little-endian 32-bit integers), doc_tokens (with
    ``end_id``, which follows each document), sequence_id and offset (its place there; sequences
    are gapless from 0). ``capacity`` is a power of two. Null texts are empty and take one token;
    repeated rows are packed each; other columns are ignored; no documents, no rows.
    """
    if capacity & (capacity - 1) or not 1 < smallest_cut <= capacity:
        raise ValueError("capacity must be a power of two, and smallest_cut from 2 to capacity")
    pieces = stage(tokenize_and_cut(documents, tokenizer, end_id, capacity, smallest_cut), "pieces", view=False)

    # One row per worker and length; there are at most as many lengths as tokens in a sequence.
    counts = stage(pieces.groupBy("length", "worker").agg(F.count("*").alias("n")), "piece_counts", view=False)
    lengths = (counts.groupBy("length").agg(F.sum("n").alias("pieces"))
               .withColumn("share", F.floor(F.lit(capacity) / F.col("length")))
               .withColumn("unfinished", F.col("pieces") % F.col("share"))
               .withColumn("even", F.expr("length & (length - 1)") == 0)
               .withColumn("tokens", F.when(F.col("even"), 0).otherwise(F.col("unfinished") * F.col("length")))
               .selectExpr("length", "share", "unfinished", "even", "pieces - unfinished as finished",
                           "sum(tokens) over (order by length) - tokens as side"))
    earlier = Window.partitionBy("length").orderBy("worker")
    shifts = stage(counts.withColumn("before", F.sum("n").over(earlier) - F.col("n")).drop("n")
                   .join(lengths, "length"), "piece_shifts", view=False)
    placed = (pieces.join(shifts, ["length", "worker"]).withColumn("nth", F.col("number") + F.col("before"))
              .withColumn("late", F.col("nth") - F.col("finished")))

    # Sequence ids: a counter times 4 * capacity, plus a mark that tells the three kinds apart.
    step, columns = 4 * capacity, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    finished = placed.where("late < 0").selectExpr(
        "*", f"(nth div share) * {step} + length as sequence_id", "(nth % share) * length as offset")
    # The highest bit in which a piece's number differs from their count names its power of two.
    bit = "cast(floor(log2(late ^ unfinished)) as int)"
    even = placed.where("late >= 0 and even").selectExpr(
        "*", f"{bit} * {step}L + {capacity} + length as sequence_id",
        f"(late & (shiftleft(1L, {bit}) - 1)) * length as offset")
    # Under capacity pieces a sequence, of at most capacity short lengths.
    width = capacity - smallest_cut + 1
    beside = placed.where("late >= 0 and not even").withColumn("at", F.expr("side + late * length"))
    beside = (beside.withColumn("sequence_id", F.expr(f"(at div {width}) * {step}"))
              .withColumn("offset", F.col("at") - F.min("at").over(Window.partitionBy("sequence_id"))))
    return finished.select(columns).unionByName(even.select(columns)).unionByName(beside.select(columns))
