"""The masked-word network: its gradient, and held-out accuracy against shuffled words."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from termrank.llm import likelihood
from termrank.llm.likelihood import SIZE, Network, log_likelihood, masked_in, score_documents, split_words, surroundings, train, word_classes


def test_slope_is_the_gradient():
    rng, net = np.random.default_rng(0), Network.fresh()
    around, word = rng.integers(0, 200, (50, 4)), rng.integers(1, 200, 50)
    loss = lambda flat: -Network(flat).forward(around)[2][np.arange(50), word].mean(dtype=np.float64)
    slope = net.slope(around, word)
    for i in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 20):
        step = np.zeros(SIZE)
        step[i] = 1e-2
        assert abs((loss(net.flat + step) - loss(net.flat - step)) / 2e-2 - slope[i]) < 1e-3


def test_large_scores_keep_their_chances():
    rng, net = np.random.default_rng(0), Network.fresh()
    around, word = rng.integers(0, 200, (50, 4)), rng.integers(1, 200, 50)
    before = net.chances(around, word)
    net.base += 500  # the same for every class, so no chance changes
    assert np.allclose(net.chances(around, word), before, atol=1e-3)
    assert np.allclose(np.exp(net.forward(around)[2]).sum(axis=1), 1, atol=1e-3)


def test_distinct_words_stay_in_arrow():
    distinct, places, edges = split_words(pa.array(["B a b", None, " \u00c9 "]))
    assert isinstance(distinct, pa.Array) and distinct.take(pa.array(places)).to_pylist() == ["b", "a", "b", "\u00e9"]
    assert edges.tolist() == [0, 3, 3, 4]


def test_neighbours_end_with_their_text():
    classes, edges = word_classes(pa.array([" a b\nc ", None, "", "d"]))
    assert edges.tolist() == [0, 3, 3, 3, 4]
    a, b, c, _ = classes
    assert surroundings(classes, edges).tolist() == [[0, 0, b, c], [0, a, c, 0], [a, b, 0, 0], [0, 0, 0, 0]]


def test_held_out_order_beats_shuffled_words(spark):
    rng = random.Random(3)
    parts = [["the", "a"], ["old", "red", "big"], ["fox", "dog", "cat"], ["sees", "finds"]]
    text = lambda n: " ".join(rng.choice(parts[i % 4]) for i in range(n))
    network = train(spark.createDataFrame([(text(400),) for _ in range(1500)], "text string"))
    held = [text(60) for _ in range(100)]
    mixed = [" ".join(rng.sample(t.split(), 60)) for t in held]
    df = spark.createDataFrame(list(zip(held, mixed)), "good string, bad string")
    got = df.select(log_likelihood(F.col("good"), network)["log_likelihood"], log_likelihood(F.col("bad"), network)["log_likelihood"]).collect()
    assert sum(a > b for a, b in got) >= 97


def test_odd_texts_have_defined_scores(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, " ", "x"), (2, "one", "x"), (2, "one", "x"), (3, "w " * 90_000, "x")], "doc_id long, text string, n_words string")
    got = score_documents(df).collect()
    assert sorted(r["n_words"] for r in got) == [0, 0, 1, 1, 90_000]
    assert all((r["per_word"] is None) == (r["n_words"] == 0) and r["log_likelihood"] <= 0 for r in got)
    assert score_documents(df.limit(0)).collect() == []


def test_words_of_one_class_differ_by_their_counts(spark, monkeypatch):
    # "w..." is made up to share the class of "house", as a misspelt word may.
    house = word_classes(pa.array(["house"]))[0][0]
    odd = next(w for w in (f"w{i}" for i in range(10**5)) if word_classes(pa.array([w]))[0][0] == house)
    df = spark.createDataFrame([(i, "the old house stands") for i in range(99)] + [(99, f"the old {odd} stands")], "doc_id long, text string")
    for most in (2**17, 1):  # the words go to every task, or are joined
        monkeypatch.setattr(likelihood, "COMMON", most)
        got = {r["doc_id"]: r["log_likelihood"] for r in score_documents(df).collect()}
        assert len(got) == 100 and abs(got[0] - got[99] - math.log(99)) < 1e-3


def test_every_word_is_masked_in_one_round():
    edges = np.array([0, 1, 1, 5000, 5003])
    turns = [masked_in(turn, 2, edges) for turn in range(2)]
    assert sorted(np.concatenate(turns)) == list(range(5003)) and min(map(len, turns)) > 2000
