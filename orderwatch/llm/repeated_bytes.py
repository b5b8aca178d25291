"""Removing byte strings that an earlier document already holds, whole texts compared.

Two documents share a passage exactly where their suffixes share a long enough prefix, so the
suffixes of all documents must be put in order. That is done in parts that need no knowledge of
each other:

1. Every window of ``window`` bytes picks the smallest of its k-mers. Neighbouring windows mostly
   pick the same one; together they are a *piece*, a string of at most 84 bytes for windows of 50.
   Equal windows pick equal k-mers, so only pieces of one k-mer need comparing.
2. k-mers of a single document are left out, and equal pieces are one piece, whatever the number
   of documents that hold it: all later documents repeat it. A field of bits tells most of them
   which of their pieces they are not the first to hold, so these needn't be looked up.
3. What is left are k-mers whose pieces differ. Two of them can only share a window if they agree on
   half of what it has besides the k-mer; another field of bits leaves out those that agree with
   none. The others are short strings in great number, for which
   ``suffix_arrays`` builds the Burrows-Wheeler transform and shared prefixes one symbol per piece
   and round. Suffixes that share ``window`` bytes with their neighbours are the same window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.filters import BITS, PACKED, bit_filter, field, gathered, packed, passes
from orderwatch.llm.repeated_spans import Spans
from orderwatch.llm.suffix_arrays import suffix_order
from orderwatch.llm.words import ODD, mixed
from orderwatch.sources.staging import discard, stage

KMER = 16
#: Bytes of text handled at once, and bytes of pieces whose suffixes are put in order at once.
SLICE, GROUP = 1 << 16, 1 << 22
#: Pieces of one k-mer that are compared in one task; beyond it, they are dealt out by window.
CROWD = 50_000
#: Bits of the largest field of keys; each Python worker holds up to three.
MOST_BITS = 1 << 30
LAST = (1 << 63) - 1
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(bytes, row start, row end, first byte's place in its text, doc, text_key) of bounded slices.

    A text longer than a slice goes on in the next one; the two overlap, but share no window.
    """
    texts, rows, size = [], [], 0
    for batch in batches:
        for doc, key, text in zip(batch["rank"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            whole = (text.as_py() or "").encode("utf-8", "replace")
            for start in range(0, max(len(whole) - window + 1, 0), SLICE):
                part = whole[start:start + SLICE + window - 1]
                texts.append(part)
                rows.append((len(part), start, doc, key))
                size += len(part)
                if size >= SLICE:
                    yield np.frombuffer(b"".join(texts), np.uint8), *np.array(rows, np.int64).T
                    texts, rows, size = [], [], 0
    if texts:
        yield np.frombuffer(b"".join(texts), np.uint8), *np.array(rows, np.int64).T


def pieces(text: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(k-mer's hash, k-mer's place, first window, windows) of every piece of texts laid end to end."""
    if len(text) < window:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    hashes, size = BYTE_HASHES[text], 1
    while size < KMER:
        hashes = hashes[:-size] * np.uint64(pow(int(ODD), size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = mixed(hashes)
    # The place in the low bits makes the leftmost of equal k-mers the smallest.
    low = np.uint64(24)
    least, size = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64), 1
    while size < window - KMER + 1:
        step = min(size, window - KMER + 1 - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    inside = row[:len(least)] == row[window - 1:]
    opens = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
    count = np.diff(opens, append=len(least))
    opens, count = opens[inside[opens]], count[inside[opens]]
    at = (least[opens] & np.uint64((1 << 24) - 1)).astype(np.int64)
    return hashes[at], at, opens, count


def sides(text: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Digests of the k-mers at ``at`` with half of a window's other bytes to their right, and to their left.

    Also returns which pieces, from ``first`` to ``end``, reach that far. Every window around a k-mer
    holds at least one of the two.
    """
    half = -(-(window - KMER) // 2)
    right, left = at + KMER + half <= end, at - half >= first
    digest = Spans(text)
    return (digest(at, np.where(right, at + KMER + half, at)), ~digest(np.where(left, at - half, at), at + KMER), right, left)


def _shared_kmers(documents: DataFrame, window: int, size: int) -> np.ndarray:
    """Field of the k-mers that several documents, or distant parts of a long one, pick."""
    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for text, sizes, _, _, _ in _slices(batches, window):
            kmer, _, first, _ = pieces(text, sizes, window)
            of = np.searchsorted(np.cumsum(sizes), first, side="right")
            order = np.lexsort((of, kmer))
            kmer, of = kmer[order], of[order]
            yield kmer[np.append(True, (kmer[1:] != kmer[:-1]) | (of[1:] != of[:-1]))[:len(kmer)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kmers in gathered(picked(batches)):
            yield packed(kmers, size)

    return field(documents.mapInArrow(run, PACKED), size, repeated=True)


class Pieces:
    """The pieces of ``documents`` whose k-mer may be in several documents."""

    def __init__(self, documents: DataFrame, window: int) -> None:
        self.documents, self.window = documents, window
        # About one piece in ten bytes; a field that follows the text keeps chance hits rare.
        n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.size = min(max(BITS, 1 << (n_bytes // 8).bit_length()), MOST_BITS)
        self.shared = documents.sparkSession.sparkContext.broadcast(_shared_kmers(documents, window, self.size))

    def _found(self):
        shared, window = self.shared, self.window

        def found(batches):
            for text, sizes, start, doc, key in _slices(batches, window):
                kmer, at, first, count = pieces(text, sizes, window)
                keep = passes(shared.value, kmer)
                kmer, at, first, count = kmer[keep], at[keep], first[keep], count[keep]
                ends = np.cumsum(sizes)
                of = np.searchsorted(ends, first, side="right")
                digest = Spans(text)(first, first + count + window - 1)
                place = start[of] + first - (ends - sizes)[of]
                # Half of the k-mer's hash is enough beside the digest.
                yield text, kmer.astype(np.uint32).view(np.int32), digest.view(np.int64), at, first, count, doc[of], key[of], place

        return found

    def digests(self) -> DataFrame:
        found = self._found()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, kmer, digest, _, _, _, doc, _, _ in found(batches):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kmer, digest, doc)], ["kmer", "piece", "doc"])

        return self.documents.mapInArrow(run, "kmer int, piece long, doc long")

    def know_first(self, held: DataFrame) -> None:
        """Take in ``held``: (kmer, piece, doc) of every piece and the first document that holds it."""
        context = held.sparkSession.sparkContext
        self.first = context.broadcast(bit_filter(held.select(F.col("piece").bitwiseXOR(F.col("doc")).alias("both")), "both", self.size))
        self.several = context.broadcast(bit_filter(held, "kmer", self.size, repeated=True))

    def _shared_sides(self) -> np.ndarray:
        """Field of the ``sides`` that several pieces of one k-mer have."""
        found, window, size, first_of, several = self._found(), self.window, self.size, self.first, self.several

        def both(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for text, kmer, digest, at, first, count, doc, _, _ in found(batches):
                keep = (passes(first_of.value, (digest ^ doc).view(np.uint64))
                        & passes(several.value, kmer.astype(np.int64).view(np.uint64)))
                right, left, has_right, has_left = sides(text, at[keep], first[keep], (first + count + window - 1)[keep], window)
                yield np.concatenate([right[has_right], left[has_left]])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys in gathered(both(batches)):
                yield packed(keys, size)

        return field(self.documents.mapInArrow(run, PACKED), size, repeated=True)

    def strings(self) -> DataFrame:
        """The bytes of pieces that may share a window with a different one, from the first document.

        Some come from later documents too.
        """
        found, window, first_of = self._found(), self.window, self.first
        shared = self.documents.sparkSession.sparkContext.broadcast(self._shared_sides())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for text, kmer, digest, at, first, count, doc, _, _ in found(batches):
                right, left, has_right, has_left = sides(text, at, first, first + count + window - 1, window)
                keep = (passes(first_of.value, (digest ^ doc).view(np.uint64))
                        & (has_right & passes(shared.value, right) | has_left & passes(shared.value, left)))
                data, first, end = text.tobytes(), first[keep], (first + count + window - 1)[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array(kmer[keep]), pa.array(digest[keep]), pa.array(doc[keep]),
                    pa.array((at[keep] - first).astype(np.int32)),
                    pa.array([data[a:b] for a, b in zip(first.tolist(), end.tolist())], pa.binary())],
                    ["kmer", "piece", "doc", "at", "bytes"])

        return self.documents.mapInArrow(run, "kmer int, piece long, doc long, at int, bytes binary")

    def places(self, known: DataFrame | None = None) -> DataFrame:
        """Where pieces lie in the documents. Neighbours surely held by an earlier document are one row without a piece.

        Of the other pieces, most that aren't in ``known`` are left out.
        """
        found, first_of = self._found(), self.first
        wanted = None if known is None else self.documents.sparkSession.sparkContext.broadcast(
            bit_filter(known, "piece", self.size))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, kmer, digest, _, _, count, doc, key, place in found(batches):
                later = ~passes(first_of.value, (digest ^ doc).view(np.uint64))
                if wanted is not None:
                    keep = later | passes(wanted.value, digest.view(np.uint64))
                    kmer, digest, count, doc, key, place, later = (c[keep] for c in (kmer, digest, count, doc, key, place, later))
                joins = later[1:] & later[:-1] & (place[1:] == (place + count)[:-1]) & (doc[1:] == doc[:-1]) & (key[1:] == key[:-1])
                opens = np.flatnonzero(np.append(True, ~joins)[:len(later)])
                windows = np.add.reduceat(count, opens) if len(opens) else count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kmer[opens]), pa.array(digest[opens], mask=later[opens]),
                     *(pa.array(c) for c in (doc[opens], key[opens], place[opens], windows))],
                    ["kmer", "piece", "rank", "text_key", "low", "windows"])

        return self.documents.mapInArrow(
            run, "kmer int, piece long, rank long, text_key long, low long, windows long")


def earlier_windows(strings: list[bytes], docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, start) of every window that a string of a smaller document holds too."""
    who, start, place, common = suffix_order(strings)
    sizes = np.array([len(s) for s in strings], np.int64)
    full = sizes[who] - start >= window
    who, start = who[full], start[full]
    group = np.cumsum(common < window)[place[full]]
    first = np.full(group.max() + 1 if len(group) else 0, LAST)
    np.minimum.at(first, group, docs[who])
    early = first[group] < docs[who]
    return who[early], start[early]


def _related(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Rows that can share a window with another: half of what it has besides the k-mer is enough."""
    half = -(-(window - KMER) // 2)
    right = [(k, b[a:a + KMER + half] if a + KMER + half <= len(b) else i)
             for i, (k, a, b) in enumerate(zip(rows.key, rows["at"], rows.bytes))]
    left = [(k, b[a - half:a + KMER] if a >= half else i)
            for i, (k, a, b) in enumerate(zip(rows.key, rows["at"], rows.bytes))]
    return rows[pd.Series(right).duplicated(keep=False).to_numpy() | pd.Series(left).duplicated(keep=False).to_numpy()]


def _compare(strings: DataFrame, window: int) -> DataFrame:
    """Spans of windows (low to high) in each piece's first document that an earlier one holds.

    ``strings`` are dealt out and sorted by ``key``; a task takes whole keys until it has enough.
    Of equal pieces the one from the first document counts.
    """
    names = ["kmer", "piece", "low", "high"]

    def spans(rows: pd.DataFrame) -> pa.RecordBatch:
        rows = rows.sort_values("doc").drop_duplicates(["kmer", "piece", "place"])
        rows = _related(rows, window)
        who, start = earlier_windows(rows.bytes.tolist(), rows.doc.to_numpy(np.int64), window)
        order = np.lexsort((start, who))
        who, start = who[order], start[order]
        opens = np.flatnonzero(np.append(True, (np.diff(who) != 0) | (np.diff(start) != 1))[:len(who)])
        ends = np.append(opens[1:], len(who)) - 1
        shift = rows.place.to_numpy(np.int64)[who[opens]]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[c].to_numpy()[who[opens]]) for c in ("kmer", "piece")]
            + [pa.array(start[opens] + shift), pa.array(start[ends] + shift)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows = batch.to_pandas()
            if held and size >= GROUP and rows.key.iloc[-1] != held[-1].key.iloc[-1]:
                cut = int((rows.key == held[-1].key.iloc[-1]).sum())
                yield spans(pd.concat([*held, rows[:cut]], ignore_index=True))
                held, size, rows = [], 0, rows[cut:]
            held.append(rows)
            size += int(rows.bytes.str.len().sum())
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    return strings.mapInArrow(run, "kmer int, piece long, low long, high long")


def _without(texts: DataFrame, window: int) -> DataFrame:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, spans in zip(*(batch[c] for c in ("doc_id", "packed", "spans"))):
                text = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
                edges = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    found = spans.values.flatten()
                    np.add.at(edges, found[0].to_numpy(), 1)
                    np.add.at(edges, found[1].to_numpy() + window, -1)
                gone = np.cumsum(edges[:-1]) > 0
                runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((doc_id.as_py(), len(text), int(gone.sum()), int(runs), text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names)

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _packed(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress((t.as_py() or "").encode("utf-8", "replace"), 1) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["rank"], batch["text_key"], pa.array(packed, pa.binary())],
                ["doc_id", "rank", "text_key", "packed"])

    return documents.mapInArrow(run, "doc_id long, rank long, text_key long, packed binary")


def remove_repeated_bytes(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without repeated ones.

    A byte goes if a string of ``window`` bytes that covers it also starts in a document with a
    smaller doc_id. Strings are judged on the input and never reach into another document.
    ``n_spans`` counts the runs removed; ``kept`` joins what is left and may cut a character.

    Null texts are empty, and texts shorter than a window stay whole. Documents without an id come
    after all others. Rows with the same doc_id are separate texts, none before the other. An empty
    table gives an empty result; other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
        F.xxhash64("text").alias("text_key"), "text")
    found = Pieces(texts, window)
    held = stage(found.digests().groupBy("kmer", "piece").agg(F.min("doc").alias("doc"), F.max("doc").alias("last")),
                 "shared_pieces", view=False)
    found.know_first(held)
    # Which k-mers are crowded only decides how the work is dealt out, so a part of the pieces tells it.
    part = max(1, CROWD // 1000)
    crowded = (held.where(F.pmod("piece", F.lit(part)) == 0).groupBy("kmer").agg(F.count("*").alias("ways"))
               .where(F.col("ways") * part > CROWD).select("kmer", F.lit(True).alias("crowd")))
    crowd = F.col("crowd").isNotNull()
    strings = (found.strings().join(F.broadcast(crowded), "kmer", "left")
               .withColumn("place", F.explode(F.when(crowd, F.expr(f"sequence(0, length(bytes) - {window})")).otherwise(F.array(F.lit(0)))))
               .withColumns({"at": F.col("at") - F.col("place"), "bytes": F.when(
                   crowd, F.expr(f"substring(bytes, place + 1, {window})")).otherwise(F.col("bytes"))})
               .withColumn("key", F.when(crowd, F.xxhash64("bytes")).otherwise(F.col("kmer"))).drop("crowd"))
    earlier = stage(_compare(strings.repartition("key").sortWithinPartitions("key"), window), "earlier_windows", view=False)

    # Later documents repeat all of a piece, its first document what earlier pieces hold.
    partly = earlier.groupBy("kmer", "piece").agg(F.collect_list(F.struct("low", "high")).alias("parts"))
    known = stage(held.join(partly, ["kmer", "piece"], "left")
                  .where("last > doc or parts is not null").drop("last"), "known_pieces", view=False)
    discard(held, earlier)
    places = stage(found.places(known), "places", view=False)
    span = "named_struct('low', low, 'high', low + windows - 1)"
    spans = places.where("piece is null").select("rank", "text_key", F.expr(span).alias("span")).unionByName(
        places.where("piece is not null").join(known, ["kmer", "piece"]).where("rank > doc or parts is not null").select(
            "rank", "text_key", F.explode(F.expr(
                f"if(rank > doc, array({span}), "
                "transform(parts, p -> named_struct('low', low + p.low, 'high', low + p.high)))")).alias("span")))
    return _without(_packed(texts).join(
        spans.groupBy("rank", "text_key").agg(F.collect_list("span").alias("spans")), ["rank", "text_key"], "left"), window)
