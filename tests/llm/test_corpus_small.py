"""Corpus operators on small made-up rows, against direct versions and expected values."""

import hashlib
import random
import re

import numpy as np
import pytest

from orderwatch.llm import (fingerprints, host_reputation, language_id, mixing, packing, repeated_spans, shingle_join,
                            surrogates, toxicity, vector_links)

TEXTS = "doc_id long, text string, source string"


def made_up_documents(seed=3, documents=60, words=70):
    """Random texts with copies, near copies, shared passages, nulls and empty texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(55))
    rows, before = [], []
    for i in range(documents):
        text = " ".join(rng.choice(vocabulary).title() for _ in range(rng.randint(1, 2 * words)))
        if i % 5 == 1 and before:
            changed = rng.choice(before).split(" ")
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(len(changed))] = "other"
            text = " ".join(changed)
        if i % 7 == 3:
            text = f"{text}\n{passage}  end"
        before.append(text)
        rows.append((i * 3, text, "hot"))
    return rows + [(1000, None, None), (1001, "", "hot"), (1002, " \t\n", "hot"), (1003, "One two", "x"), (1004, "one TWO", "x")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents_equal_brute_force(spark):
    rows = made_up_documents()
    sets = {}
    for i, text, _ in rows:
        words = words_of((text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = shingle_join.link_documents(spark.createDataFrame(rows, TEXTS), length=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert component[1004] == 1003 and len(found) == len(rows)


def test_texts_that_are_not_compared_stay_where_they_are(spark):
    documents = spark.createDataFrame([(i, f"text {i}", "x") for i in range(-3, 50)] + [(None, "no id", "x")], TEXTS)
    wanted = spark.createDataFrame([(-2,), (7,), (7,), (99,)], "doc_id long")
    assert sorted(map(tuple, shingle_join.only_likely(documents, wanted).collect())) == [(-2, "text -2"), (7, "text 7")]


def test_repeated_passages_equal_brute_force(spark):
    rows = made_up_documents(seed=8)
    seen, expected = {}, {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        repeated = set()
        for j in range(len(words) - 49):
            if seen.setdefault(tuple(words[j:j + 50]), i) < i:
                repeated.update(range(j, j + 50))
        expected[i] = (len(words), len(repeated), " ".join(w for j, w in enumerate(words) if j not in repeated))
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, TEXTS)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 400


def test_sketches_recover_the_difference():
    rng = random.Random(1)
    shared, one, other = ({rng.getrandbits(64) for _ in range(n)} for n in (300, 9, 7))
    assert fingerprints.peel(fingerprints.sketch(shared | one, 60), fingerprints.sketch(shared | other, 60)) == one | other
    assert fingerprints.peel(fingerprints.sketch(shared, 24), fingerprints.sketch(other, 24)) is None
    assert fingerprints.likeness(list(shared), list(other)) == 0
    assert fingerprints.likeness(list(shared | one), list(shared)) == pytest.approx(300 / 309)


def test_edits_take_the_next_documents_start(spark):
    rows = [(5, "abcdefgh", "x"), (9, "12", "x"), (20, None, "x"), (21, "ÄÖÜß" * 3, "x")]
    found = {r.doc_id: r for r in fingerprints.compare_edits(spark.createDataFrame(rows, TEXTS)).collect()}
    edited = {5: "abcdef12", 9: "12", 20: "", 21: "ÄÖÜß" * 2 + "Äabc"}
    edited[21] = ("ÄÖÜß" * 3)[:9] + "abc"
    assert {i: r.edited_sha256 for i, r in found.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert found[20].n_chars == 0 and found[9].near_edited == 1


def test_fingerprints_in_spark_equal_single_sketches(spark):
    rng = random.Random(3)

    def signed(n):
        return [rng.getrandbits(64) - (1 << 63) for _ in range(n)]

    shared = [signed(n) for n in (0, 0, 1, 7, 8, 40, 300)]
    rows = [(s + signed(k), s + signed(m)) for s in shared for k, m in ((0, 0), (1, 0), (5, 9), (60, 45))]
    one, other = fingerprints.F.col("one"), fingerprints.F.col("other")
    found = spark.createDataFrame(rows, "one array<long>, other array<long>").select(
        "*", fingerprints.fingerprint(one).alias("written"), fingerprints.digest_likeness(one, other).alias("apart"),
        fingerprints.digest_likeness(one, other, fingerprints.ALIKE).alias("alike"),
        fingerprints.digest_likeness(one, other, (1,)).alias("overfull")).collect()
    for r in found:
        a, b = ([d & fingerprints.MASK for d in x] for x in (r.one, r.other))
        counts, sums, _ = fingerprints.sketch(a)
        assert r.written == " ".join(f"{n:x}-{d:x}" for n, d in zip(counts, sums))
        assert r.apart == r.alike == r.overfull == fingerprints.likeness(a, b)


def test_fingerprints_need_no_python_in_tasks(spark):
    compared = fingerprints.compare_edits(spark.createDataFrame([(1, "one two", None)], TEXTS))
    assert "python" not in compared._jdf.queryExecution().executedPlan().toString().lower()


def test_private_data_keeps_form_and_identity(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(1, "Mr. Jon Smithe wrote to a.b-9@mail.example.com; Mrs Smithe called (743) 555-3824.", "x"),
            (2, "A.B-9@MAIL.EXAMPLE.COM, +1 743-555-3824, card 4111 1111 1111 1111, host 10.20.30.40", "x"),
            (3, "Госпожа Иванова, nothing else", "x"), (4, None, None), (4, None, None), (5, "plain 12 text", "x")]
    found = surrogates.replace_private(spark.createDataFrame(rows, TEXTS), "key").orderBy("doc_id").collect()
    first, second, third = found[0].text, found[1].text, found[2].text
    assert not re.search("Smithe|a.b-9|555-3824|1111|10.20|Иванова", first + second + third)
    surname = re.search(r"Mr\. \w+ (\w+) wrote", first)[1]
    assert f"Mrs {surname} called" in first
    assert re.search(r"\S+@\S+\.com", first)[0] == re.search(r"\S+@\S+\.com", second)[0]
    assert re.search(r"\((\d{3})\) (\d{3}-\d{4})", first).groups() == re.search(r"\+1 (\d{3})-(\d{3}-\d{4})", second).groups()
    card = [int(d) for d in re.search(r"card ([\d ]+),", second)[1].replace(" ", "")][::-1]
    assert (sum(card[::2]) + sum(d * 2 // 10 + d * 2 % 10 for d in card[1::2])) % 10 == 0
    assert re.fullmatch(r"Госпожа [А-Яа-я]+, nothing else", third)
    assert [r.n_replaced for r in found[3:]] == [0, 0, 0] and found[5].text == "plain 12 text"


def test_surrogates_stay_distinct_where_few_exist(spark):
    entities = spark.range(300).selectExpr("'phone' as kind", "lpad(cast(id as string), 4, '0') as norm")
    attempts = {r.norm: r.attempt for r in surrogates.settle_attempts(entities, "k").collect()}
    drawn = entities.join(spark.createDataFrame(list(attempts.items()) or [("", 0)], "norm string, attempt int"), "norm", "left")
    values = [r[0] for r in drawn.selectExpr("*").fillna(0, ["attempt"]).select(
        surrogates.surrogate(drawn["kind"], drawn["norm"], surrogates.F.coalesce("attempt", surrogates.F.lit(0)), "k")).collect()]
    assert attempts and len(set(values)) == 300 and not {f"{i:04}" for i in range(300)} & set(values)


def test_phone_forms_and_titles_are_found_and_lists_stay(spark):
    # Numbers and names are made up for the test.
    phones = ["06 12 34 56 78", "+33 6 12 34 56 78", "+33.6.12.34.56.78", "912 34 56 78", "030 1234567", "+49 (0)30 1234567",
              "+14155550123", "8 (912) 345-67-89", "210 1234567", "030/1234567"]
    people = ["Dr Smithe", "Dr. Ann Smithe", "Miss Smithe", "Mme Smithe", "Herr Dr. Smithe"]
    plain = ["10 20 30 40 50", "06 12 34 56 78 90", "1, 2, 3, 4, 5, 6, 7, 8", "+3.14159265358", "2023-05-12 10:30", "12 34 56 78"]
    rows = [(i, f"see {t} there", "x") for i, t in enumerate(phones + people + plain)]
    found = [r.text for r in surrogates.replace_private(spark.createDataFrame(rows, TEXTS), "key").orderBy("doc_id").collect()]
    for (_, text, _), new in zip(rows[:len(phones)], found):
        assert new != text and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text)
    named = found[len(phones):-len(plain)]
    assert not re.search("Smithe|Ann", " ".join(named)) and len({t.split()[-2] for t in named}) == 1
    assert named[4].startswith("see Herr Dr. ")
    assert found[-len(plain):] == [t for _, t, _ in rows[-len(plain):]]
    digits = [re.sub(r"\D", "", t) for t in found]
    assert digits[0][1:] == digits[1][2:] == digits[2][2:] and digits[4][1:] == digits[5][3:] == digits[9][1:]


def test_entities_of_any_signs_get_surrogates(spark):
    # Secrets and the address are made up for the test.
    secrets = ["********", "--------", "парольмой", "κωδικόςμου", "p@ssword", "密码密码密码密码", "1-------"]
    rows = [(i, f'password = "{s}"', "x") for i, s in enumerate(secrets)] + [(50, "to _@_.com now", "x")]
    found = {r.doc_id: r.text for r in surrogates.replace_private(spark.createDataFrame(rows, TEXTS), "key").collect()}
    assert all(re.fullmatch(r'password = "[^"\s]{8,}"', found[i]) and s not in found[i] for i, s in enumerate(secrets))
    assert re.fullmatch(r"to \d+_@_\.com now", found[50])


def test_surrogates_grow_where_too_few_exist(spark):
    entities = spark.range(10).selectExpr("'phone' as kind", "cast(id as string) as norm")
    attempts = surrogates.settle_attempts(entities, "k")
    values = [r[0] for r in attempts.select(surrogates.surrogate(attempts["kind"], attempts["norm"], attempts["attempt"], "k")).collect()]
    assert len(set(values)) == 10 and min(map(len, values)) > 1


def test_each_surrogate_is_drawn_once_in_the_plan(spark):
    replaced = surrogates.replace_private(spark.createDataFrame([(1, "Mr Adam Hill", None)], TEXTS), "key")
    # One draw for the entity; repeating it for every sign made plans that filled the driver's memory.
    assert replaced._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1


def test_packing_covers_every_token_once(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers
    tokenizer = Tokenizer(models.WordLevel({"a": 5, "?": 6}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    rows = [(i, "a " * (i * 7 % 300), "x") for i in range(90)] + [(90, None, None), (91, "b", "x"), (91, "b", "x")]
    pieces = packing.pack(spark.createDataFrame(rows, TEXTS), str(tmp_path / "words.json"), capacity=64, smallest_cut=8).toPandas()
    assert pieces["length"].sum() == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        used = int(sequence["length"].sum())
        assert used <= 64 and list(sequence["offset"]) == list(sequence["length"].cumsum() - sequence["length"])
        padding += 0 if used & (used - 1) == 0 else 64 - used
    assert padding < 0.05 * pieces["length"].sum()
    assert packing.pack(spark.createDataFrame([], TEXTS), str(tmp_path / "words.json")).count() == 0


def test_vector_forest_finds_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:15] + 0.02 * rng.normal(size=(15, 16)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16)]
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf=10, trees=6).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(len(near))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(near))] == linked.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 104))


def test_vector_forest_grows_until_links_are_found(spark):
    rng = np.random.default_rng(3)
    group = rng.normal(size=32) + 0.2 * rng.normal(size=(300, 32))
    vectors = np.concatenate([group, rng.normal(size=(600, 32))])
    found = vector_links.link_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), leaf=10, trees=1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    assert links > 10_000 and found.agg({"n_links": "sum"}).first()[0] >= 0.995 * links


def test_language_network_gradients_and_accuracy(spark):
    model = language_id.ByteTagger.fresh(["a", "b"], 4)
    windows = np.random.default_rng(0).integers(1, 255, (6, 3)).astype(np.uint8)
    targets, weight = np.array([0, 1, 1]), np.ones(3)
    _, gradients = model.gradients(windows, targets, weight)
    for values, gradient in zip(model.weights, gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = kept + step
            losses.append(model.gradients(windows, targets, weight)[0])
        values[at] = kept
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice(["the", "and", "of"] if i % 2 else ["der", "und", "ist"]) for _ in range(30)),
              "en" if i % 2 else "de") for i in range(200)]
    schema = "doc_id long, text string, lang string"
    trained = language_id.train(spark.createDataFrame(texts[:150], schema), passes=10)
    tested = language_id.identify_languages(spark.createDataFrame(texts[150:] + [(900, None, "en"), (901, "12 !", "en")], schema), trained)
    for row in tested.collect():
        assert row.lang_pred == (row.lang if row.doc_id < 900 else "und")
    assert language_id.train(spark.createDataFrame([], schema)) is None


def test_a_filter_on_the_language_runs_the_network_once(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = language_id.identify_languages(documents, language_id.ByteTagger.fresh(["a", "b"]))
    kept = found.where("lang_pred != 'und' and score >= 0.1")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_toxicity_learns_telling_words(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(160):
        words = [rng.choice(["table", "window", "garden", "river", "cloud"]) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = "scoundrel"
        texts.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame(texts + [(500, None, None)], TEXTS)
    model = toxicity.train(documents, spark.createDataFrame(labels[:120], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(120, 160)) and scores[500] < 0.5


def test_rates_reach_domain_targets(spark):
    texts = [(i, f"{'spam offer' if i % 3 == 0 else 'calm prose'} number {i} with five words", "x") for i in range(120)]
    documents = spark.createDataFrame(texts + [(500, None, None)], TEXTS)
    labelled = spark.createDataFrame([(i, "junk" if i % 3 == 0 else "good") for i in range(60)], "doc_id long, domain string")
    rates, domains = mixing.document_rates(documents, labelled, {"good": 0.9, "junk": 0.1})
    rows = rates.collect()
    totals = {d: sum(r.rate * r.tokens * r.posteriors[i] for r in rows) for i, d in enumerate(domains)}
    assert totals["good"] / sum(totals.values()) == pytest.approx(0.9, abs=0.002)
    assert min(r.rate for r in rows) >= 0 and len(rows) == 121


def test_scarce_bad_text_costs_no_good_text(spark):
    # Made-up texts, one in 200 of them toxic.
    texts = [(i, f"{'awful insult' if i % 200 == 0 else 'calm prose'} number {i} with five words", "x") for i in range(1000)]
    labelled = spark.createDataFrame([(i, "toxic" if i % 200 == 0 else "good") for i in range(1000)], "doc_id long, domain string")
    documents, targets = spark.createDataFrame(texts, TEXTS), {"good": 0.93, "low quality": 0.05, "toxic": 0.02}
    rates, _ = mixing.document_rates(documents, labelled, targets, most=1.0, full="good")
    assert mixing.drawn(documents, rates).count() == 1000


def test_bad_text_fills_its_share_at_most(spark):
    domains, targets = ["good", "low", "toxic"], {"good": 0.93, "low": 0.05, "toxic": 0.02}
    assert mixing.bounded_goals(domains, [930.0, 500.0, 400.0], targets, "good") == pytest.approx([930, 50, 20])
    assert mixing.bounded_goals(domains, [945.0, 500.0, 5.0], targets, "good") == pytest.approx([945, 50, 5])
    assert mixing.bounded_goals(["all"], [7.0], targets, "good") == [7.0]
    members = spark.createDataFrame([(10, [0.98, 0.01, 0.01])] * 900 + [(10, [0.05, 0.9, 0.05])] * 300 + [(10, [0.02, 0.03, 0.95])] * 2,
                                    "tokens long, posteriors array<double>")
    rates = mixing.fit_rates(members, domains, targets, most=1.0, full="good")
    used = {r["p"]: r["rate"] for r in rates.selectExpr("posteriors[0] as p", "rate").distinct().collect()}
    assert used[0.98] == 1 and used[0.05] < 0.3


def test_pages_follow_rules_then_reputation(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.NET/en/1?q"), (2, "https://a.example.net/fr/1"), (3, "http://bad.com/x"), (4, "http://good.com/x#y"),
        (5, None), (6, "no scheme"), (7, "http://net?x"), (8, "http://new.org/fr/1")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.com", True)] * 40 + [("good.com", False)] * 40 + [(None, True)], "host string, bad boolean")
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/fr/1", "net/", "block"),
                     3: ("bad.com", "/x", None, "block"), 4: ("good.com", "/x", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("", "", None, "allow"), 7: ("net", "", None, "allow"), 8: ("new.org", "/fr/1", "org/fr/", "allow")}


def test_a_hot_host_does_not_decide_for_the_others(spark):
    small = spark.range(60_000).selectExpr("concat('h', id % 2000, '.example.com') as host", "id % 2000 < 100 as bad")
    hot = spark.range(30_000).selectExpr("'hot.example.com' as host", "id % 20 = 0 as bad")
    pages = spark.range(2000).selectExpr("id as page_id", "concat('http://h', id, '.example.com/') as url")
    found = host_reputation.judge_urls(pages, small.unionByName(hot)).where("verdict = 'block'").collect()
    assert {r.page_id for r in found} == set(range(100))
