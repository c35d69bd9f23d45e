"""Sketch error bounds against exact counts, and classifiers against brute-force arithmetic."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termrank.operators import classify
from termrank.operators.classify import (
    classification_quality,
    logistic_category_classifier,
    naive_bayes_model,
    naive_bayes_predict,
)
from termrank.operators.corpus import project_corpus
from termrank.operators.counts import contingency_table, document_frequency
from termrank.operators.profile import corpus_stats_by_category
from termrank.operators.scoring import chi_square_scores, top_terms
from termrank.operators.sketches import (
    approx_distinct_terms,
    approx_length_quantiles,
    approx_term_document_counts,
)
from termrank.session import materialize
from termrank.sources.stop_lists import stop_terms


@pytest.fixture(scope="module")
def corpus_and_stop(spark, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    stop = stop_terms(spark.read.parquet(os.path.join(sf001, "stop_lines.parquet")))
    return project_corpus(reviews), stop


def test_approx_distinct_terms_within_five_percent(corpus_and_stop):
    corpus, stop = corpus_and_stop
    exact = {r.category: r.distinct_terms for r in corpus_stats_by_category(corpus, stop).collect()}
    for r in approx_distinct_terms(corpus, stop).collect():
        assert abs(r.distinct_terms - exact[r.category]) <= 0.05 * exact[r.category]


def test_length_quantiles_rank_bound(spark, corpus_and_stop):
    corpus, _ = corpus_and_stop
    lengths = {}
    for r in corpus.select("category", F.size(F.expr("regexp_extract_all(text, '[A-Za-z]+', 0)")).alias("n")).collect():
        lengths.setdefault(r.category, []).append(r.n)
    for r in approx_length_quantiles(corpus).collect():
        values = sorted(lengths[r.category])
        m = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * m <= q * m <= hi + 0.01 * m


def test_count_min_estimates_bound(corpus_and_stop):
    corpus, stop = corpus_and_stop
    exact = {(r.category, r.term): r.a for r in document_frequency(corpus, stop).collect()}
    docs = {r.category: r["count"] for r in corpus.groupBy("category").count().collect()}
    over = Counter()
    per_label = Counter()
    for r in approx_term_document_counts(corpus, stop).collect():
        a = exact[(r.category, r.term)]
        assert r.a_est >= a
        per_label[r.category] += 1
        if r.a_est > a + 0.001 * docs[r.category]:
            over[r.category] += 1
    assert sum(per_label.values()) == len(exact)
    for label, n in per_label.items():
        assert over[label] <= 0.01 * n


# Made-up labelled reviews for the naive Bayes check.
NB_ROWS = [
    (1, "tea", "green tea leaves green"),
    (2, "tea", "black tea"),
    (3, "tea", "mint leaves"),
    (4, "tools", "drill bits drill"),
    (5, "tools", "hammer drill"),
    (6, "toys", "puzzle game"),
    (7, "toys", "the the"),
    (8, "toys", "game night tea"),
]


def _tokens(text):
    return [t.lower() for t in re.findall("[A-Za-z]+", text)]


def test_naive_bayes_matches_brute_force(spark):
    reviews = spark.createDataFrame(NB_ROWS, "review_id long, category string, review_text string")
    corpus = project_corpus(reviews)
    stop = spark.createDataFrame([("the",)], "term string")
    top = top_terms(chi_square_scores(contingency_table(corpus, stop)), k=2)
    vocab = sorted({r.term for r in top.collect()})
    labels = sorted({r.category for r in top.collect()})
    model = {(r.category, r.term): (r.log_prob, r.prior) for r in naive_bayes_model(corpus, stop, top).collect()}
    assert set(model) == {(c, t) for c in labels for t in vocab}
    n = len(NB_ROWS)
    counts = {c: Counter() for c in labels}
    for _, c, text in NB_ROWS:
        counts[c].update(t for t in _tokens(text) if t != "the" and t in vocab)
    expected_model = {}
    for c in labels:
        s = sum(counts[c].values())
        prior = math.log(sum(1 for r in NB_ROWS if r[1] == c) / n)
        for t in vocab:
            expected_model[(c, t)] = (math.log((counts[c][t] + 1) / (s + len(vocab))), prior)
            assert model[(c, t)] == pytest.approx(expected_model[(c, t)], rel=1e-12)
    predictions = {r.review_id: r.predicted for r in naive_bayes_predict(naive_bayes_model(corpus, stop, top), corpus, stop).collect()}
    for rid, _, text in NB_ROWS:
        toks = [t for t in _tokens(text) if t in vocab]
        scores = {c: expected_model[(c, vocab[0])][1] + sum(expected_model[(c, t)][0] for t in toks) for c in labels}
        best = sorted(labels, key=lambda c: (-scores[c], c))[0]
        assert predictions[rid] == best


def test_predictions_need_no_shuffle_and_equal_those_by_join(spark, monkeypatch):
    rows = [*NB_ROWS, (9, "toys", None), (10, "tea", "unknown words"), (11, "tools", "drill tea " * 50)]
    corpus = project_corpus(spark.createDataFrame(rows, "review_id long, category string, review_text string"))
    stop = spark.createDataFrame([("the",), ("hammer",)], "term string")
    top = top_terms(chi_square_scores(contingency_table(corpus, stop)), k=2)
    model = materialize(naive_bayes_model(corpus, stop, top), "model")
    predictions = naive_bayes_predict(model, corpus, stop)
    assert "Exchange" not in predictions._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(classify, "MODEL_CELLS", 1)
    joined = naive_bayes_predict(model, corpus, stop)
    assert sorted(predictions.collect()) == sorted(joined.collect()) and joined.count() == len(rows)


def test_quality_counts(spark):
    preds = spark.createDataFrame([(1, "a", "a"), (2, "a", "b"), (3, "b", "b"), (4, "c", "b")], "review_id long, label string, predicted string")
    got = {r.category: tuple(r)[1:] for r in classification_quality(preds).collect()}
    assert got["a"] == (2, 1, 1, 0.5, 1.0)
    assert got["b"] == (1, 3, 1, 1.0, pytest.approx(1 / 3))
    assert got["c"] == (1, 0, 0, 0.0, None)


def test_quality_reads_predictions_once(spark):
    path = materialize(spark.createDataFrame([(1, "a", "b")], "review_id long, label string, predicted string"), "predictions")
    plan = classification_quality(path)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_logistic_classifier_beats_majority(corpus_and_stop):
    corpus, stop = corpus_and_stop
    top = top_terms(chi_square_scores(contingency_table(corpus, stop)))
    quality = logistic_category_classifier(corpus, stop, top, max_iter=30).collect()
    accuracy = quality[0]["accuracy"]
    majority = max(r.support for r in quality) / sum(r.support for r in quality)
    assert accuracy > majority
    assert accuracy == pytest.approx(sum(r.correct for r in quality) / sum(r.support for r in quality))
