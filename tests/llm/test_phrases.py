"""Collocations against a direct version, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderwatch.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, least, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i:i + k]] <= a}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, left, right, totals[lang], -score)
                for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("budget", [5, 2_000_000])
def test_equals_direct_version(spark, monkeypatch, budget):
    monkeypatch.setattr(phrases, "BUDGET", budget)
    monkeypatch.setattr(phrases, "SLICE", 40)
    monkeypatch.setattr(phrases, "BATCH", 2000)
    r = random.Random(1)
    words = ["Aa", "b", "Éc", "éc", "d-d", "\x00e", "ff", "g" * 60]
    rows = [("".join(r.choice(words) + r.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(r.randint(0, 60))),
             r.choice(["en", "fr", None])) for _ in range(80)]
    rows += [(None, "en"), ("", "de"), ("only", None), ("in the end " * 200, "en"), rows[0], rows[0]]
    table = spark.createDataFrame([(*x, 1) for x in rows], "text string, lang string, n int")
    got = sorted(tuple(x) for x in phrases.collocations(table, least=8, top=40).collect())
    assert got == direct(rows, 8, 40) and len(got) > 40


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
