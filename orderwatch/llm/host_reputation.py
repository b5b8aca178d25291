"""Filtering pages by the reputation of their host.

Labelled pages give each host a count of bad pages out of all labelled ones. Hosts with few
labelled pages borrow strength from their registered domain, and domains from their public
suffix: each level's rate has a beta prior centred on the level above, whose strength is fitted
to the spread seen between the groups of that level (method of moments). A host is blocked when
even the lower credible bound of its bad-page rate exceeds the tolerated rate.

Explicit rules (host and path prefix) come before reputation; the longest fitting rule wins.

Everything is built-in expressions: one scan of the addresses, map-side combined counts, and
joins on tables with one row per host, domain or suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Fits of a prior's strength, each weighting groups by the strength found before.
FITS = 3
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' for null or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    ``rules`` are (verdict, "host/path") pairs; a rule fits its host and every subdomain when
    the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        same_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(same_host & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def registered_domain(host: Column) -> Column:
    """The last two labels of a host name (the host itself when it has fewer)."""
    return F.substring_index(host, ".", -2)


def _shrunk(groups: DataFrame, parents: DataFrame, parent: str, strength: float) -> DataFrame:
    """Add ``rate`` and ``weight``: the beta posterior of each group given its parent's rate.

    The prior's strength is the one at which the spread of group rates around their parents
    equals what was seen; groups that scatter no more than chance get ``strength``. A group counts
    by how well its own rate is known given the prior, which levels off for large ones, so none
    decides for all. That depends on the strength itself, hence a few fits in turn.
    """
    joined = groups.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    noise = F.col("prior") * (1 - F.col("prior"))
    prior_n = strength
    for _ in range(FITS):
        known = F.pow(F.col("n") + prior_n, 2)
        extra, pairs = joined.agg(
            F.sum((F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * noise) / known),
            F.sum(F.col("n") * (F.col("n") - 1) * noise / known)).first()
        alike = min(max(extra / pairs, 1 / (1 + strength)), 0.5) if pairs else 1 / (1 + strength)
        prior_n = 1 / alike - 1
    return (joined.withColumn("weight", F.col("n") + prior_n)
            .withColumn("rate", (F.col("bad") + F.col("prior") * prior_n) / F.col("weight")).drop("prior"))


def host_reputations(outcomes: DataFrame, strength: float = 200.0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posterior bad-page rates per host, registered domain and suffix.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null rows don't count), one row per labelled
    page. Each result has its key, ``n``, ``bad``, ``rate`` and ``weight`` (labelled pages plus
    prior strength). ``strength`` caps how many labelled pages a prior may be worth. Without any
    outcome all three are empty.
    """
    known = outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
    counts = stage(known.groupBy("host").agg(F.count("*").cast("double").alias("n"),
                                             F.sum(F.col("bad").cast("double")).alias("bad")),
                   "host_outcomes", view=False)
    hosts = (counts.withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", F.substring_index("host", ".", -1))
             .withColumn("everything", F.lit(1)))

    def level(key: str, *above: str) -> DataFrame:
        return hosts.groupBy(key, *above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    overall = level("everything").withColumn("rate", (F.col("bad") + 0.5) / (F.col("n") + 1))
    suffixes = _shrunk(level("suffix", "everything"), overall, "everything", strength)
    domains = _shrunk(level("domain", "suffix"), suffixes, "suffix", strength)
    return _shrunk(hosts, domains, "domain", strength), domains, suffixes


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
               tolerated: float = 0.3, z: float = 1.64, key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on every page: (key, host, path, rule, verdict, bad_rate, bad_rate_low).

    ``verdict`` is that of the longest fitting rule, else ``block`` when the lower bound of the
    host's bad-page rate (``z`` posterior deviations below its mean) is above ``tolerated``. A
    host without labelled pages takes the rate of its domain, then its suffix; pages of which
    nothing is known, without a host or with a null address, are allowed. Repeated rows are
    judged each; other columns of ``pages`` are ignored.
    """
    by_host, by_domain, by_suffix = host_reputations(outcomes, strength=200.0)
    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = (judged.withColumn("domain", registered_domain(F.col("host")))
              .withColumn("suffix", F.substring_index("host", ".", -1)))
    for name, level in (("host", by_host), ("domain", by_domain), ("suffix", by_suffix)):
        judged = judged.join(level.select(name, F.struct("rate", "weight").alias(f"_{name}")), name, "left")
    known = reduce(lambda a, b: F.coalesce(a, b), [F.col("_host"), F.col("_domain"), F.col("_suffix")])
    rate, weight = known["rate"], known["weight"]
    low = F.greatest(rate - z * F.sqrt(rate * (1 - rate) / (weight + 1)), F.lit(0.0))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select(
        key, "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(low > tolerated, "block").otherwise("allow")).alias("verdict"),
        rate.alias("bad_rate"), low.alias("bad_rate_low"))
