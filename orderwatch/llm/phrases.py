"""Collocations: phrases of a few words that occur more often together than their parts suggest.

The counts of all phrases are the sizes of the nodes of a suffix tree over words, cut off at the
longest phrase. It is built in parts that fit in memory, as its prefixes divide it:

1. Count words, then pairs of frequent words. A phrase can only be frequent if all of these are.
2. Group the frequent pairs, as prefixes, so that each group's suffixes fit the memory budget. The
   suffixes of a pair that is too frequent for that are spread over groups.
3. Deal every suffix, cut at its first rare pair, to the group of its prefix. Each group sorts its
   suffixes, which puts every subtree's leaves side by side, and sums them up for each node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.filters import bit_filter, passes
from orderwatch.llm.repeated_spans import Spans
from orderwatch.llm.words import ODD, mixed
from orderwatch.sources.staging import stage

#: Bytes hashed at once, bytes of texts whose words are counted together, suffixes of one group.
SLICE, BATCH, BUDGET = 1 << 16, 1 << 22, 2_000_000

#: 0: part of a word, 1: ends a word, 2: ends a piece, which no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 2
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def words(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, hash, piece) of every word; a piece's words have the same number."""
    found, at, pieces = [], 0, 0
    while at < len(text):
        end = min(at + SLICE, len(text))
        if end < len(text):
            gaps = np.flatnonzero(KIND[text[at:end]])
            while not len(gaps) and end < len(text):  # a word longer than a slice
                gaps = end - at + np.flatnonzero(KIND[text[end:end + SLICE]])
                end = min(end + SLICE, len(text))
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        part = text[at:end]
        kind = KIND[part]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        start, stop = edges[::2], edges[1::2]
        piece = np.cumsum(kind == 2, dtype=np.int64) + pieces
        found.append((start + at, stop + at, Spans(part)(start, stop), piece[start]))
        at, pieces = end, int(piece[-1])
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, end, key, piece, language) of the words of some whole texts.

    ``key`` stands for a word in its language, ``language`` counts those of ``names``.
    """
    def joined(texts: list[bytes], langs: list[str | None]) -> tuple:
        text = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
        start, end, key, piece = words(text)
        code, names = pd.factorize(np.array(langs, object))
        ends = np.cumsum([len(t) + 1 for t in texts])
        lang = code[np.searchsorted(ends, start, side="right")]
        seeds = pd.util.hash_array(np.asarray(names, object), categorize=False)
        return text, start, end, mixed(key.astype(np.uint64) + seeds[lang]), piece, lang, names

    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            langs.append(lang)
            size += len(texts[-1])
            if size >= BATCH:
                yield joined(texts, langs)
                texts, langs, size = [], [], 0
    if texts:
        yield joined(texts, langs)


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, start, end, key, _, lang, names in _batches(batches):
            code, keys = pd.factorize(key)
            first = np.zeros(len(keys), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            data = text.tobytes()
            spelt = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.asarray(names, object)[lang[first]], pa.string()), pa.array(spelt, pa.string()),
                pa.array(keys.view(np.int64)), pa.array(np.bincount(code, minlength=len(keys)))], ["lang", "word", "key", "n"])

    return (texts.mapInArrow(run, "lang string, word string, key long, n long")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))


def _pairs(key: np.ndarray, piece: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of the pair that each word begins, and whether both words are frequent and of one piece."""
    known = passes(frequent, key)
    pair = np.zeros(len(key), np.uint64)
    pair[:-1] = mixed(key[:-1] * ODD + key[1:])
    whole = np.zeros(len(key), bool)
    whole[:-1] = known[:-1] & known[1:] & (piece[:-1] == piece[1:])
    return pair, whole


def _count_pairs(texts: DataFrame, frequent) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, key, piece, _, _ in _batches(batches):
            pair, whole = _pairs(key, piece, frequent.value)
            code, pairs = pd.factorize(pair[whole])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs.view(np.int64)), pa.array(np.bincount(code, minlength=len(pairs)))], ["pair", "n"])

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _suffixes(texts: DataFrame, frequent, pairs, longest: int) -> DataFrame:
    """Suffixes of two or more words whose pairs are frequent: (prefix, w0, w1, ..., n)."""
    names = ["prefix", *(f"w{k}" for k in range(longest)), "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, key, piece, _, _ in _batches(batches):
            pair, goes_on = _pairs(key, piece, frequent.value)
            goes_on[goes_on] = passes(pairs.value, pair[goes_on])
            start = np.flatnonzero(goes_on)
            columns, alive = [pair[start], key[start]], np.ones(len(start), bool)
            for k in range(1, longest):
                at = np.minimum(start + k, len(key) - 1)
                alive &= goes_on[np.minimum(start + k - 1, len(key) - 1)]
                columns.append(np.where(alive, key[at], 0).astype(np.uint64))
            leaf = mixed(sum((c * ODD ** np.uint64(k) for k, c in enumerate(columns)), np.zeros(len(start), np.uint64)))
            code, leaves = pd.factorize(leaf)
            first = np.zeros(len(leaves), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[first].view(np.int64)) for c in columns),
                                              pa.array(np.bincount(code, minlength=len(leaves)))], names)

    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def subtree(leaves: pd.DataFrame, longest: int) -> pd.DataFrame:
    """(words, n) of every node of two or more words, from suffixes w0, w1, ... with their counts n.

    0 stands for no word. A node's count is the total of its leaves, which sorting puts together.
    """
    columns = [f"w{k}" for k in range(longest)]
    leaves = leaves.sort_values(columns, ignore_index=True)
    total = np.append(0, np.cumsum(leaves.n.to_numpy()))
    keys = leaves[columns].to_numpy()
    new, out = np.zeros(len(keys), bool), []
    for depth in range(longest):
        new |= np.append(True, keys[1:, depth] != keys[:-1, depth])[:len(keys)]
        if depth:
            start = np.flatnonzero(new)
            count = total[np.append(start[1:], len(keys))] - total[start]
            held = keys[start, depth] != 0
            out.append(pd.DataFrame({"words": list(keys[start[held], :depth + 1]), "n": count[held]}))
    return pd.concat(out, ignore_index=True)


def count_phrases(texts: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times: (lang, phrase, words, n).

    Also returns the number of words in each language (lang, total). ``texts`` has text and lang.
    """
    spark = texts.sparkSession
    counted = stage(_count_words(texts), "words", view=False)
    single = counted.where(F.col("n") >= least)
    frequent = spark.sparkContext.broadcast(bit_filter(single, "key"))
    pairs = stage(_count_pairs(texts, frequent).where(F.col("n") >= least), "word_pairs", view=False)
    suffixes = _suffixes(texts, frequent, spark.sparkContext.broadcast(bit_filter(pairs, "pair")), longest)

    groups = (pairs.agg(F.sum("n")).first()[0] or 0) // BUDGET + 1
    heavy = pairs.where(F.col("n") > BUDGET).select(F.col("pair").alias("prefix"), F.lit(True).alias("spread"))
    columns = [f"w{k}" for k in range(longest)]
    dealt = (suffixes.groupBy("prefix", *columns).agg(F.sum("n").alias("n")).join(heavy, "prefix", "left")
             .withColumn("group", F.pmod(F.when(F.col("spread"), F.xxhash64(*columns)).otherwise(F.col("prefix")), F.lit(groups))))

    def build(leaves: pd.DataFrame) -> pd.DataFrame:
        whole = leaves.spread.isna()
        nodes = subtree(leaves[whole], longest)
        return pd.concat([nodes[nodes.n >= least], subtree(leaves[~whole], longest)], ignore_index=True)

    # Nodes of spread prefixes come from several groups.
    nodes = (dealt.groupBy("group").applyInPandas(build, "words array<long>, n long")
             .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    spelt = (nodes.select("words", "n", F.posexplode("words").alias("at", "key")).join(single.select("key", "lang", "word"), "key")
             .groupBy("words", "n").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
             .select("lang", F.col("w.word").alias("words"), "n"))
    phrases = single.select("lang", F.array("word").alias("words"), "n").unionByName(spelt)
    return (stage(phrases.select("lang", F.array_join("words", " ").alias("phrase"), "words", "n"), "phrases", view=False),
            counted.groupBy("lang").agg(F.sum("n").alias("total")))


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that stick together most.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and these into words at
    spaces and tabs. A phrase is 2 to ``longest`` words in a row that occur a >= ``least`` times. Cut
    in two parts that occur l and r times among the language's n words, it scores
    floor(1000 * a * n / (l * r)); the cut with the lowest score counts, then the shortest first part.
    Phrases inside a longer one that occurs at least ``covered`` per cent as often are left out.
    Ranks follow score and a, both falling, then the phrase.

    Null texts are empty and documents without a language count as ``und``; repeated rows count each
    time. An empty table gives an empty result; other columns are ignored.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    phrases, totals = count_phrases(texts, longest, least)
    long = phrases.where(F.size("words") > 1)
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))

    cuts = long.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("array_join(slice(words, 1, k), ' ')"),
                             "rest": F.expr("array_join(slice(words, k + 1, size(words)), ' ')")})
    scored = (cuts.join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
              .join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
              .join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(18,0)) * total * 1000) div (cast(l as decimal(19,0)) * r)"))
              .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = long.where(F.size("words") > 2).select("lang", F.col("n").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), "
        "i -> array_join(slice(words, i, s), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
