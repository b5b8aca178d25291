"""Suffix ordering and removal of repeated bytes against direct versions, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.llm import repeated_bytes, suffix_arrays
from orderwatch.llm.filters import bit_filter, passes


@pytest.mark.parametrize("block", [7, 1 << 18])
def test_suffix_order_sorts_all_suffixes(monkeypatch, block):
    monkeypatch.setattr(suffix_arrays, "BLOCK", block)
    for seed in range(40):
        r = random.Random(seed)
        strings = [bytes(r.choice(b"ab\x00") for _ in range(r.randint(0, 9))) for _ in range(r.randint(1, 12))]
        who, start, place, common = suffix_arrays.suffix_order(strings)
        got = [strings[i][s:] for _, i, s in sorted(zip(place.tolist(), who.tolist(), start.tolist()))]
        assert got == sorted(s[k:] for s in strings for k in range(len(s)))
        for k in range(1, len(got)):
            shared = next((n for n, (a, b) in enumerate(zip(got[k - 1], got[k])) if a != b), min(len(got[k - 1]), len(got[k])))
            assert common[len(strings) + k] == shared


def direct(rows, window=50):
    first = {}
    for doc, text in rows:
        data = (text or "").encode("utf-8", "replace")
        doc = repeated_bytes.LAST if doc is None else doc
        for k in range(len(data) - window + 1):
            first[data[k:k + window]] = min(doc, first.get(data[k:k + window], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode("utf-8", "replace")
        rank = repeated_bytes.LAST if doc is None else doc
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1):
            if first[data[k:k + window]] < rank:
                gone[k:k + window] = b"\1" * window
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((doc, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def prose(r, words):
    return " ".join("".join(r.choice("abcdé") for _ in range(r.randint(1, 7))) for _ in range(words))


@pytest.mark.parametrize("crowd", [2, 50_000])
def test_repeated_bytes_equal_direct_version(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    monkeypatch.setattr(repeated_bytes, "SLICE", 700)
    r = random.Random(3)
    shared = [prose(r, 30) for _ in range(4)]
    rows = [(9, None), (8, ""), (7, "short"), (None, shared[0]), (6, " " * 400), (5, " " * 300 + "x"), (4, "ab" * 200), (3, "ab" * 90)]
    rows += [(20 + k, " ".join([prose(r, 12), r.choice(shared), prose(r, 5), r.choice(shared)[k:]])) for k in range(25)]
    rows += [(50, rows[-1][1]), (50, rows[-1][1]), (50, shared[1]), (51, " ".join(shared * 20))]
    table = spark.createDataFrame([(*x, 1, "x") for x in rows], "doc_id long, text string, rank int, kmer string")
    got = [tuple(x) for x in repeated_bytes.remove_repeated_bytes(table).collect()]
    assert sorted(((a, b, c, d, bytes(e)) for a, b, c, d, e in got), key=repr) == direct(rows)
    assert any(x[2] for x in got)


def test_no_documents(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_copy_is_one_span_without_any_piece_to_look_up(spark):
    text = prose(random.Random(5), 400)
    texts = spark.createDataFrame([(k, k, text) for k in range(1, 4)], "rank long, text_key long, text string")
    found = repeated_bytes.Pieces(texts, 50)
    found.know_first(found.digests().groupBy("kmer", "piece").agg(F.min("doc").alias("doc")))
    rows = found.places().where("rank > 1").select("rank", "piece", "low", "windows").collect()
    assert sorted(map(tuple, rows)) == [(k, None, 0, len(text.encode()) - 49) for k in (2, 3)]


def test_pieces_that_share_little_but_their_kmer_are_not_sent(spark):
    r = random.Random(8)
    common = "the very same words here"
    rows = [(k, k, f"{prose(r, 40)} {common} {prose(r, 40)}") for k in range(1, 30)]
    found = repeated_bytes.Pieces(spark.createDataFrame(rows, "rank long, text_key long, text string"), 50)
    held = found.digests().groupBy("kmer", "piece").agg(F.min("doc").alias("doc")).cache()
    found.know_first(held)
    assert held.count() > 10 and found.strings().count() == 0
    assert found.places(held.where("doc = 3")).select("rank").distinct().collect() == [(3,)]


def test_filter_of_repeated_keys(spark):
    keys = spark.createDataFrame([(k,) for k in (5, -7, 5, 1 << 40, 9, 5, -7, None, None)], "key long")
    wanted = np.array([5, -7, 1 << 40, 9, 11], np.int64).view(np.uint64)
    assert passes(bit_filter(keys, "key"), wanted).tolist() == [True, True, True, True, False]
    assert passes(bit_filter(keys, "key", repeated=True), wanted).tolist() == [True, True, False, False, False]
