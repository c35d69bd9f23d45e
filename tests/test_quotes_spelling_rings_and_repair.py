"""Quotes, misspellings, reviewer rings, repaired labels, left-out parts and shared terms on made-up reviews."""

import random
import re

from pyspark.sql import functions as F

from termrank.operators import scoring
from termrank.operators.corpus import project_corpus
from termrank.operators.counts import contingency_table
from termrank.operators.quotes import quote, term_quotes
from termrank.operators.reviewers import reviewer_rings
from termrank.operators.scoring import chi_square_scores, top_terms
from termrank.operators.spelling import LONG, edit_keys, misspelt_terms, one_edit_apart
from termrank.operators.stability import selection_stability


def stop_of(spark, *words):
    return spark.createDataFrame([(w,) for w in words], "term string")


def brute_quote(text, term, around):
    words = list(re.finditer("[A-Za-z]+", text))
    at = next(i for i, w in enumerate(words) if w.group().lower() == term)
    return text[words[max(at - around, 0)].start() : words[min(at + around, len(words) - 1)].end()]


def test_quotes_equal_brute_force(spark):
    rng = random.Random(5)
    cases = []
    for _ in range(400):
        text = "".join(rng.choice(["tea", "Tea", "TEAS", "a", "steam", "b"]) + rng.choice([" ", "\n", "-7 ", "é", "🍵, "]) for _ in range(rng.randint(1, 25)))
        text = rng.choice(["", "  «"]) + text
        if "tea" in re.findall("[a-z]+", re.sub("[^a-z]", " ", re.sub("[A-Z]", lambda m: m.group().lower(), text))):
            cases.append((text, "tea"))
    df = spark.createDataFrame(cases, "text string, term string").select("text", quote(F.col("text"), F.col("term"), 2).alias("got"))
    assert len(cases) > 100 and all(r.got == brute_quote(r.text, "tea", 2) for r in df.collect())


def test_quotes_come_from_the_most_helpful_reviews(spark):
    records = spark.createDataFrame(
        [(4, "A", "good tea", 2), (3, "A", "Tea!", 2), (2, "A", "no tea", 0), (1, "A", "more tea", 0), (5, "B", "tea", 9), (6, "A", "", 9)],
        "review_id long, category string, text string, votes long")
    top = spark.createDataFrame([("A", "tea"), ("B", "cup")], "category string, term string")
    assert sorted((r.pos, r.review_id, r.quote) for r in term_quotes(records, top).collect()) == [(1, 3, "Tea"), (2, 4, "good tea"), (3, 1, "more tea")]


def one_edit(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_words_one_edit_apart_are_found_at_every_length(spark):
    rng, words = random.Random(2), {"abab", "baba", "aabb", "abba"}
    for n in (4, 5, 6, LONG - 1, LONG, LONG + 1, LONG + 2, LONG + 3):
        for _ in range(3):
            w = "".join(rng.choice("abc") for _ in range(n))
            i = rng.randrange(n - 1)
            words |= {w, w[:i] + w[i + 1 :], w[:i] + "d" + w[i:], w[:i] + "e" + w[i + 1 :], w[:i] + w[i + 1] + w[i] + w[i + 2 :]}
    df = spark.createDataFrame([(w,) for w in words], "a string")
    keyed = df.withColumn("key", F.explode(edit_keys(F.col("a"))))
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), "key").where(one_edit_apart(F.col("a"), F.col("b")))
    assert {tuple(r) for r in pairs.select("a", "b").distinct().collect()} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_misspellings_of_stop_words_count(spark):
    texts = ["their kettle"] * 40 + ["thier kettel", "kettle kettles", "theirs", None, ""]
    corpus = project_corpus(spark.createDataFrame([(i, "A", t) for i, t in enumerate(texts)], "review_id long, category string, review_text string"))
    got = sorted(tuple(r) for r in misspelt_terms(corpus, stop_of(spark, "their", "theirs")).collect())
    assert got == [("kettel", 1, "kettle", 41), ("kettles", 1, "kettle", 41), ("thier", 1, "their", 40)]
    assert misspelt_terms(corpus.limit(0), stop_of(spark)).collect() == []


def test_rings_join_through_other_reviewers(spark):
    text = lambda i: f"{'word ' * 10}{'abcdefgh'[i]}"
    rows = [("r3", text(0)), ("r2", text(0).upper()), ("r2", text(1)), ("r1", text(1) + " 7!"), ("r1", text(1)), ("r1", text(2)),
            ("r8", text(3)), ("r8", text(3)), ("r9", "short text"), ("r7", "short text"), ("r6", None)]
    rows += [(f"s{i:03d}", text(4)) for i in range(300)]
    got = {r.reviewer_id: (r.ring, r.reviewers, r.copied) for r in reviewer_rings(spark.createDataFrame(rows, "reviewer_id string, text string")).collect()}
    assert {k: v for k, v in got.items() if k[0] == "r"} == {"r1": ("r1", 3, 2), "r2": ("r1", 3, 2), "r3": ("r1", 3, 1)}
    assert len(got) == 303 and got["s299"] == ("s000", 300, 1)


def test_leaving_out_nothing_changes_nothing(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("AB"), " ".join(rng.choices(["tea", "cup", "pot", "lid", "jug"], k=3)), i % 3) for i in range(60)]
    rows += [(99, "C", "rare", 1)]
    corpus = spark.createDataFrame(rows, "review_id long, category string, text string, part int")
    stop, top = stop_of(spark, "lid"), lambda c: {(r.category, r.term): r.rank for r in top_terms(chi_square_scores(contingency_table(c.drop("part"), stop)), 2).collect()}
    got = {(r.category, r.term): r for r in selection_stability(corpus, stop, k=2, parts=4).collect()}
    runs = [top(corpus.where(F.col("part") != i)) for i in range(4)]
    assert runs[3] == top(corpus) == {key: r["rank"] for key, r in got.items() if r["rank"]}  # part 3 is empty
    for key in set().union(*runs):
        ranks = [run[key] for run in runs if key in run]
        assert (got[key].runs, got[key].best_rank, got[key].worst_rank) == (len(ranks), min(ranks), max(ranks))
    assert got["C", "rare"].runs == 3


def test_a_term_that_every_label_selects_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LABEL_BLOCK", 7)
    picks = {f"c{i:02d}": {"all", f"t{i % 5}"} for i in range(40)}
    top = spark.createDataFrame([(c, t) for c, terms in picks.items() for t in terms], "category string, term string")
    got = {(r.cat_a, r.cat_b): (r.shared, r.jaccard) for r in scoring.selected_term_overlap(top).collect()}
    assert got == {(a, b): (len(picks[a] & picks[b]), len(picks[a] & picks[b]) / len(picks[a] | picks[b])) for a in picks for b in picks if a < b}
