"""Neighbouring terms, vectors, selection sizes, rating shift and report drift on made-up reviews."""

import math
import random

from pyspark.sql import functions as F

from termrank.operators.classify import accuracy_by_selection_size, naive_bayes_model, naive_bayes_predict
from termrank.operators.collocations import collocations, neighbour_counts
from termrank.operators.corpus import project_corpus
from termrank.operators.counts import contingency_table
from termrank.operators.scoring import chi_square_scores, top_terms
from termrank.operators.sentiment import rating_class, term_shift
from termrank.operators.vectors import numbered, numbered_vocabulary, review_vectors


def corpus_of(spark, rows):
    return project_corpus(spark.createDataFrame(rows, "review_id long, category string, review_text string"))


def stop_of(spark, *words):
    return spark.createDataFrame([(w,) for w in words], "term string")


def test_pairs_bridge_neither_stop_words_nor_reviews(spark):
    corpus = corpus_of(spark, [(1, "A", "Green tea, the green-tea 7 TEA"), (2, "A", "mint"), (3, "B", None), (4, "B", "the the")])
    pairs = {tuple(r) for r in neighbour_counts(corpus, stop_of(spark, "the")).collect()}
    assert pairs == {("green", "tea", 2), ("tea", "tea", 1)}


def test_chance_pairs_are_left_out(spark):
    rows = [(i, "A", "hot drink") for i in range(20)] + [(i, "A", "hot cup") for i in range(5)] + [(i, "B", "red cup") for i in range(30)]
    got = {(r.first_term, r.second_term): r.occurrences for r in collocations(corpus_of(spark, rows), stop_of(spark)).collect()}
    assert got == {("hot", "drink"): 20, ("red", "cup"): 30}  # 'hot cup' is rarer than chance
    assert collocations(corpus_of(spark, []), stop_of(spark)).collect() == []


def test_vectors(spark):
    records = corpus_of(spark, [(1, "A", "tea Mint tea the"), (2, "B", "the mint, TEA tea"), (3, None, None), (4, "B", "cup")])
    vocabulary = numbered_vocabulary(records, stop_of(spark, "tea", "mint", "unused"), stop_of(spark, "the"))
    assert sorted(tuple(r) for r in vocabulary.collect()) == [(0, "mint", 2), (1, "tea", 2), (2, "unused", 0)]
    got = {r.review_id: r for r in review_vectors(records, vocabulary, stop_of(spark, "the")).collect()}
    weight = math.log(5 / 3)
    assert got[1].indices == got[2].indices == [0, 1] and got[1].weights == got[2].weights == [weight, 2 * weight]
    assert (got[3].label, got[3].indices, got[3].weights, got[4].indices) == ("", [], [], [])


def test_numbers_follow_the_order_over_many_tasks(spark):
    words = [f"w{i:05d}" for i in range(3000)]
    shuffled = random.Random(1).sample(words, len(words))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = numbered(spark.createDataFrame([(w,) for w in shuffled], "term string").repartition(5), "term").collect()
    finally:
        spark.conf.set(key, before)
    assert [r.term for r in sorted(got, key=lambda r: r["index"])] == words and {r["index"] for r in got} == set(range(3000))


def made_up_reviews(count, seed):
    rng = random.Random(seed)
    topics = {"Tea": "mint green cup leaf", "Tools": "drill saw bolt steel", "Toys": "doll ball kite cup"}
    rows = []
    for i in range(count):
        label = rng.choice(list(topics))
        words = rng.choices(topics[label].split(), k=rng.randrange(5)) + rng.choices("good bad nice cup steel".split(), k=3)
        rows.append((i, label, " ".join(words)))
    return rows


def test_selection_sizes_equal_one_model_each(spark):
    rows, stop, sizes = made_up_reviews(300, 3), stop_of(spark, "nice"), (1, 2, 50)
    rows += [(1000, "Unknown", "mint"), (1005, "Tea", "")]
    held_out = corpus_of(spark, [r for r in rows if r[0] % 5 == 0])
    train = corpus_of(spark, [r for r in rows if r[0] % 5])
    top = top_terms(chi_square_scores(contingency_table(train, stop)), k=50)
    got = accuracy_by_selection_size(train, held_out, stop, top, sizes).collect()
    assert [r.k for r in got] == list(sizes)
    for r in got:
        chosen = top.where(F.col("rank") <= r.k)
        predicted = naive_bayes_predict(naive_bayes_model(train, stop, chosen, k=r.k), held_out, stop).collect()
        correct = sum(p.label == p.predicted for p in predicted)
        assert (r.vocabulary, r.reviews, r.correct) == (chosen.select("term").distinct().count(), len(predicted), correct)
        assert r.accuracy == correct / len(predicted)
    none = accuracy_by_selection_size(train, held_out.limit(0), stop, top, sizes).collect()
    assert [(r.reviews, r.correct, r.accuracy) for r in none] == [(0, 0, None)] * 3


def test_swapped_ratings_flip_the_shift_and_keep_ranks(spark):
    rng = random.Random(2)
    stars = [1.0, 2.0, 3.0, 4.0, 5.0, None, float("nan")]
    rows = [(*r, rng.choice(stars)) for r in made_up_reviews(400, 4)] + [(900, "Calm", "leaf", 5.0)]
    reviews = spark.createDataFrame(rows, "review_id long, category string, review_text string, overall double")
    stop = stop_of(spark, "nice")

    def shifts(frame):
        corpus = project_corpus(frame, extra_cols=(rating_class(F.col("overall")).alias("rating_class"),))
        top = top_terms(chi_square_scores(contingency_table(project_corpus(frame), stop)))
        return {(r.category, r.term): r for r in term_shift(corpus, stop, top).collect()}

    one, other = shifts(reviews), shifts(reviews.withColumn("overall", 6 - F.col("overall")))
    assert one.keys() == other.keys() and {c for c, _ in one} == {"Tea", "Tools", "Toys"}  # Calm has no low review
    assert all(r.rank == other[key].rank and r.shift == -other[key].shift for key, r in one.items())
