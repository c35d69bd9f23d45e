"""Filtering web pages by address: rules for known hosts, and the reputation of all others.

A host's reputation is the share of its pages that turned out bad. Most hosts have few pages, so
their share alone says little. Each host is therefore given a beta prior from the other hosts of
its registered domain, each domain one from the other domains of its suffix, and each suffix one
from all pages. How strongly a level pulls its members together is estimated from how much they
differ. A host is blocked only if even a lower bound of its bad share lies above the limit, so a
few bad pages on a small host of a good domain do not condemn it.

Outcomes are added up per host first, so one host may hold most pages. Verdicts reach the pages by
broadcast after a check of the number of blocked hosts, or else by a join that splits hot hosts.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.operators.joins import broadcast_if_small
from termrank.session import materialize

#: Suffixes of two labels under which anyone can register a domain; all others have one label.
WIDE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.au", "org.uk")
#: Words of host names that promise no readable text.
BAD_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
LEAST_WORDS, MOST_SYMBOLS = 50, 0.1
#: Bounds of the weight of a prior, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1000.0


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; '' without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) that fits a host or one above it and
    the start of the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def page_is_bad(host: Column, html: Column) -> Column:
    """Whether a page has next to no text, or mostly symbols, or a host named like spam; null
    without html."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1|\z)|<!--.*?(-->|\z)|<[^<>]*>", " ")
    words, symbols = F.regexp_count(text, F.lit(r"\S+")), F.regexp_count(text, F.lit("[#*$%&|<>]"))
    named = F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, BAD_WORDS)))
    return F.when(html.isNotNull(), named | (words < LEAST_WORDS) | (symbols > MOST_SYMBOLS * words))


def _with_prior(members: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """``members`` with the mean and weight of their beta prior, from the others under ``key``."""
    above = above.select(key, F.col("bad").alias("_bad"), F.col("seen").alias("_seen"), F.col("mean").alias("_mean"), F.col("weight").alias("_weight"))
    mean = (F.col("_bad") - F.col("bad") + F.col("_weight") * F.col("_mean")) / (F.col("_seen") - F.col("seen") + F.col("_weight"))
    drawn = members.join(broadcast_if_small(above), key).withColumn("mean", mean).drop("_bad", "_seen", "_mean", "_weight")
    drawn = materialize(drawn, "reputation")
    # Two pages of one member are both bad with probability mean^2 + mean (1 - mean) / (weight + 1).
    both = F.col("bad") * (F.col("bad") - 1) / (F.col("seen") * (F.col("seen") - 1))
    several = drawn.where("seen > 1")
    alike = several.agg(F.try_divide(F.sum(both - F.col("mean") ** 2), F.sum(F.col("mean") * (1 - F.col("mean"))))).first()[0]
    weight = MOST_WEIGHT if alike is not None and alike <= 0 else 1 / (alike or 1.0) - 1
    return drawn.withColumn("weight", F.lit(min(max(weight, LEAST_WEIGHT), MOST_WEIGHT)))


def host_reputation(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """``host, bad, seen, expected, at_least`` from page outcomes ``host, bad``.

    ``expected`` is the posterior mean of the host's share of bad pages. ``at_least`` lies below
    the true share with at least the given confidence: a beta distribution with parameters a and b
    spreads no wider about its mean than a normal one with variance 1 / (4 (a + b + 1)).

    Outcomes that are null are not counted, but their host gets a row, judged by its prior alone.
    Null and empty hosts have no reputation; repeated rows count each.
    """
    bare = F.regexp_replace("host", "^.*@|:[0-9]*$", "")
    last = lambda labels: F.substring_index(bare, ".", -labels)
    wide = last(2).isin(*WIDE_SUFFIXES)
    suffix, domain = F.when(wide, last(2)).otherwise(last(1)), F.when(wide, last(3)).otherwise(last(2))
    totals = F.sum("bad").alias("bad"), F.sum("seen").alias("seen")
    counted = F.count_if("bad").alias("bad"), F.count("bad").alias("seen")
    hosts = outcomes.where("host != ''").groupBy("host").agg(*counted)
    hosts = materialize(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "seen"), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals).withColumn("everywhere", F.lit(True))
    overall = hosts.agg(*totals).select(
        F.lit(True).alias("everywhere"), "bad", "seen", F.coalesce(F.try_divide("bad", "seen"), F.lit(0.5)).alias("mean"), F.lit(LEAST_WEIGHT).alias("weight")
    )
    judged = _with_prior(hosts, _with_prior(domains, _with_prior(suffixes, overall, "everywhere"), "suffix"), "domain")
    size = F.col("seen") + F.col("weight")
    expected = (F.col("bad") + F.col("weight") * F.col("mean")) / size
    slack = F.sqrt(F.lit(-math.log(1 - confidence) / 2) / (size + 1))
    return judged.select("host", "bad", "seen", expected.alias("expected"), (expected - slack).alias("at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, allow: list[str], block: list[str], limit: float = 0.5) -> DataFrame:
    """``pages`` with columns ``host, path, rule, verdict``.

    The longest fitting rule decides; ``rule`` is null where none fits. Other pages are blocked if
    at least ``limit`` of their host's pages are surely bad. Pages without a host are allowed.
    Rules are short lists; every page is compared with each of them. Columns of ``pages`` with the
    same names are replaced; repeated rows stay.
    """
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    placed = placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    poor = host_reputation(outcomes).where(F.col("at_least") > limit).select("host", F.lit("block").alias("_poor"))
    reputed = F.coalesce("_poor", F.lit("allow"))
    ruled = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    judged = placed.drop("verdict").join(broadcast_if_small(poor), "host", "left")
    return judged.withColumn("verdict", F.coalesce(ruled, reputed)).drop("_poor")
