"""Mixing documents so that soft domains reach target shares of the tokens.

A classifier learned from labelled documents gives every document a probability for each domain
(naive Bayes over the few words whose presence tells most about the domain). A document counts
towards a domain with its probability times its tokens. Rates, the expected number of times each
document is used, then come from nonnegative least squares: projected gradient steps bring the
domains' expected token totals to their targets while staying close to using everything once.

A step needs only one total per domain, so each is a single aggregation over a narrow table, and
a document's rate is an expression of its own probabilities: nothing is joined or collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage

#: Changes of at most this share of a domain's target end the fit.
CLOSE = 1e-4


@dataclass(frozen=True)
class DomainModel:
    """Log prior of each domain, and per word its log odds factors when present and absent."""

    domains: list[str]
    priors: list[float]
    words: list[str]
    present: list[list[float]]
    absent: list[list[float]]

    def scored(self, documents: DataFrame, text: str, out: str) -> DataFrame:
        """Add ``out``: array of the domains' probabilities, in the order of ``domains``."""
        whole = F.coalesce(F.col(text), F.lit(""))
        # One string of 0 and 1 per document, so that each word is looked for once.
        seen = documents.withColumn(out, F.array(*[whole.contains(w) for w in self.words]))

        def score(d: int) -> Column:
            gains = [F.when(F.col(out)[i], p[d]).otherwise(a[d]) for i, (p, a) in
                     enumerate(zip(self.present, self.absent))]
            return reduce(add, gains, F.lit(self.priors[d]))

        scores = seen.withColumn(out, F.array(*[score(d) for d in range(len(self.domains))]))
        shifted = scores.withColumn(out, F.transform(out, lambda s: F.exp(s - F.array_max(out))))
        return shifted.withColumn(out, F.transform(out, lambda s: s / F.aggregate(
            out, F.lit(0.0), lambda a, b: a + b)))


def train(documents: DataFrame, labelled: DataFrame, sample_rows: int = 4000, words: int = 40) -> DomainModel:
    """Learn domains from ``labelled`` (doc_id, domain), at most ``sample_rows`` of them by hash.

    The ``words`` words (runs of letters, or of other signs) with the most information about the
    domain are kept. Null domains don't count; without any labelled document there is one domain,
    ``all``.
    """
    chosen = stage(labelled.where(F.col("domain").isNotNull()).select("doc_id", "domain")
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "domain_sample", view=False)
    sample = stage(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id"),
                   "domain_texts", view=False)
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    total = sum(sizes.values())
    if not sizes:
        return DomainModel(["all"], [0.0], [], [], [])

    runs = F.array_union(F.split("text", r"[^\p{L}]+"), F.split("text", r"[\p{L}\s]+"))
    counts = (sample.select("domain", F.explode(F.array_distinct(runs)).alias("word"))
              .where(F.length("word").between(2, 30)).groupBy("word")
              .agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(sizes)]))

    def information(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    seen = reduce(add, [F.col(f"n{i}") for i in range(len(sizes))])
    gain = reduce(add, [information(F.col(f"n{i}"), seen * (n / total))
                        + information(n - F.col(f"n{i}"), (total - seen) * (n / total))
                        for i, n in enumerate(sizes.values())])
    best = [r["word"] for r in counts.where(seen >= 5).orderBy(F.desc(gain), "word").limit(words).collect()]
    found = {r["domain"]: r for r in sample.groupBy("domain").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("text").contains(w)).alias(f"w{i}") for i, w in enumerate(best)]
    ).collect()}
    share = [[(found[d][f"w{i}"] + 0.5) / (n + 1) for d, n in sizes.items()] for i in range(len(best))]
    return DomainModel(list(sizes), [log(n / total) for n in sizes.values()], best,
                       [[log(p) for p in row] for row in share], [[log(1 - p) for p in row] for row in share])


def bounded_goals(domains: list[str], present: list[float], targets: Mapping[str, float], full: str) -> list[float]:
    """Tokens of each domain when ``full`` is used whole and the others fill their shares at most.

    A domain that holds less than its share is used whole too and makes the mix smaller, never
    the other domains. Without any token of ``full`` no share can be told: all is used.
    """
    tokens, parts = dict(zip(domains, present)), sum(targets.values())
    if not tokens.get(full):
        return present
    shares = {d: targets.get(d, 0) / parts for d in domains if d != full}
    named = sorted((d for d in shares if shares[d] > 0), key=lambda d: tokens[d] / shares[d])
    # The scarcest domains are used whole; the right number of them gives the smallest mix.
    total = min((tokens[full] + sum(tokens[d] for d in named[:n])) / (1 - sum(shares[d] for d in named[n:]))
                for n in range(len(named) + 1))
    return [t if d == full else min(t, shares[d] * total) for d, t in zip(domains, present)]


def fit_rates(members: DataFrame, domains: list[str], targets: Mapping[str, float], total: float | None = None,
              most: float | None = None, steps: int = 60, full: str | None = None) -> DataFrame:
    """Add ``rate`` to ``members``, which has ``tokens`` and ``posteriors``.

    ``targets`` are shares of ``total`` tokens by domain; domains that it doesn't name aim at
    none. Without ``total`` the mix is as large as it can be without repeating any domain. With
    ``full``, that domain is used whole instead, and the other targets are upper bounds. ``most``
    bounds each rate from above. A domain that no document belongs to can't reach its target and
    is left out. The fit ends when totals settle, or after ``steps``.
    """
    p = [F.col("posteriors")[i] for i in range(len(domains))]

    def totals(rate: Column) -> list[float]:
        row = members.agg(*[F.sum(rate * F.col("tokens") * q) for q in p]).first()
        return [float(t or 0) for t in row]

    present = totals(F.lit(1.0))
    aims = [float(targets.get(d, 0)) for d in domains]
    whole = sum(a for a, t in zip(aims, present) if t > 0) or 1.0
    if total is None:
        total = min([t * whole / a for a, t in zip(aims, present) if a > 0 and t > 0], default=0.0)
    goals = [total * a / whole for a in aims] if full is None else bounded_goals(domains, present, targets, full)
    rate, now = F.lit(1.0), present
    for _ in range(steps):
        # Dividing by a domain's present tokens gives the steepest safe step the length 1.
        off = [(n - g) / t if t > 0 else 0.0 for n, g, t in zip(now, goals, present)]
        rate = F.greatest(F.lit(0.0), rate - reduce(add, [q * o for q, o in zip(p, off)]))
        rate = rate if most is None else F.least(F.lit(float(most)), rate)
        before, now = now, totals(rate)
        if all(abs(a - b) <= CLOSE * max(t, 1) for a, b, t in zip(before, now, present)):
            break
    return members.withColumn("rate", rate)


def document_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                   total: float | None = None, most: float | None = None,
                   full: str | None = None) -> tuple[DataFrame, list[str]]:
    """(doc_id, tokens, posteriors, rate) per row of ``documents``, and the domains' order.

    Tokens are words between white space; null and empty texts have none and get the rate of
    their probabilities. Repeated rows are rated each; other columns are ignored.
    """
    model = train(documents, labelled)
    words = F.size(F.filter(F.split(F.col("text"), r"\s+"), lambda w: w != ""))
    members = model.scored(documents.select("doc_id", "text"), "text", "posteriors").select(
        "doc_id", F.coalesce(F.when(F.col("text").isNotNull(), words), F.lit(0)).cast("long").alias("tokens"), "posteriors")
    members = stage(members, "domain_members", view=False)
    return fit_rates(members, model.domains, targets, total, most, full=full), model.domains


def drawn(documents: DataFrame, rates: DataFrame, seed: int = 11) -> DataFrame:
    """``documents`` each kept with the probability of its rate (1 at most), the same ones every time."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = rates.where(chance < F.col("rate")).select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi")
