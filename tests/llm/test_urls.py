"""Rules against a plain Python version, and reputations of invented hosts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from termrank.llm.urls import host_reputation, judge_urls, page_is_bad

ALLOW, BLOCK = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]


def expected(url):
    host, path, best = "", "", None
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    for rule in ALLOW + BLOCK:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and len(rule) > len(best or ""):
            best = rule
    return host, path, best, "block" if best in BLOCK else "allow"


def test_rules_equal_plain_version(spark):
    rng = random.Random(4)
    urls = [None, "", "no address", "http://", "://x", "http://NET/", "https://a.net?x=/", "http://a.example.net/en/1#://b.org/fr/", "x://É.Example.COM/de/"]
    parts = ["http", "://", "a.", "example", ".net", ".com", ".org", "/", "en/", "de/", "fr/", "?", "#", "net", "É"]
    urls += ["http://" + "".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(2000)]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string")
    none = spark.createDataFrame([], "host string, bad boolean")
    got = judge_urls(pages, none, ALLOW, BLOCK).collect()
    assert len(got) == 2 * len(urls)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == expected(r["url"]) for r in got)
    assert judge_urls(pages.limit(0), none, ALLOW, BLOCK).collect() == []


def test_small_hosts_follow_their_domain(spark):
    pages = lambda host, bad, good: [(host, True)] * bad + [(host, False)] * good
    rows = pages("junk.bad.com", 400, 0) + pages("one.fine.com", 1, 0) + pages(None, 9, 0) + pages("", 9, 0) + [("unseen.farm.co.uk", None), ("unseen.fine.com", None)]
    for i in range(40):
        rows += pages(f"h{i}.farm.co.uk", 20, 0) + pages(f"h{i}.fine.com", 1, 19)
    got = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert len(got) == 84 and (got["junk.bad.com"]["bad"], got["junk.bad.com"]["seen"]) == (400, 400)
    blocked = {host for host, r in got.items() if r["at_least"] > 0.5}
    assert blocked == {"junk.bad.com", *(f"h{i}.farm.co.uk" for i in range(40))}
    assert got["one.fine.com"]["expected"] < 0.5 < 0.8 < got["unseen.farm.co.uk"]["expected"]


def test_bound_holds_for_drawn_shares(spark):
    """Hosts whose true share is drawn from a beta distribution lie above their bound."""
    rng = np.random.default_rng(8)
    share = rng.beta(2, 3, 400)
    seen = rng.integers(1, 40, 400)
    bad = rng.binomial(seen, share)
    counts = spark.createDataFrame([(f"h{i}.site.org", int(b), int(n - b)) for i, (b, n) in enumerate(zip(bad, seen))], "host string, b int, g int")
    rows = counts.select("host", F.explode(F.concat(F.array_repeat(F.lit(True), F.col("b")), F.array_repeat(F.lit(False), F.col("g")))).alias("bad"))
    got = {r["host"]: r for r in host_reputation(rows).collect()}
    true = {f"h{i}.site.org": s for i, s in enumerate(share)}
    assert np.mean([true[h] < r["at_least"] for h, r in got.items()]) <= 0.05
    error = lambda guess: np.mean([(true[h] - guess(r)) ** 2 for h, r in got.items()])
    assert error(lambda r: r["expected"]) < 0.8 * error(lambda r: r["bad"] / r["seen"])


def test_page_outcomes(spark):
    text = "some words of text " * 20
    cases = [
        (None, "a.com", None), ("", "a.com", True), (f"<p>{text}</p>", "a.com", False), (f"<p>{text}</p>", "free-bets.com", True), (f"<p>{text}</p>", "alphabets.com", False),
        (f"<script>{text}</script><style>{text}", "a.com", True), (text + "$ " * 40, "a.com", True), ("<" * 200_000 + "<script " * 50_000, "a.com", True),
    ]
    df = spark.createDataFrame(cases, "html string, host string, bad boolean")
    assert df.where(~page_is_bad(F.col("host"), F.col("html")).eqNullSafe(F.col("bad"))).count() == 0
