"""Category classifiers over the selected vocabulary: the use the selected terms serve.

The multinomial naive Bayes model is computed with DataFrame aggregates; the regularised
logistic model is trained by Spark ML's iterative optimiser on sparse term-count vectors.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import tokenize
from termrank.operators.corpus import occurrence_terms
from termrank.operators import joins
from termrank.operators.joins import broadcast_if_small, drop_stop_words, has_at_most
from termrank.session import materialize


def naive_bayes_model(
    corpus: DataFrame, stop: DataFrame, top: DataFrame, n: F.Column | None = None, k: int = 75
) -> DataFrame:
    """``category, term, log_prob, prior`` for every label of ``top`` and term of its vocabulary V.

    ``prior = ln(docs_c / N)``; ``log_prob = ln((x_ct + 1) / (s_c + |V|))`` with ``x_ct`` the
    kept occurrences of t in records of c and ``s_c`` their sum over V (Laplace smoothing).
    The model is a dense labels x V table by definition. V holds at most k terms per label,
    so the table is bounded by k times the square of the number of labels. It is built
    without a join: the label list, checked against the broadcast bound, is one array that
    each vocabulary row (spread over the tasks) expands into its row per label. The
    observed counts are joined to it on (label, term); sides keyed by label are broadcast
    below the size check.
    """
    vocab = top.select("term").distinct()
    labels = top.select("category").distinct()
    vocab_size = vocab.select(F.count(F.lit(1))).scalar()
    total = n if n is not None else corpus.select(F.count(F.lit(1))).scalar()
    docs = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
    # Labels of the model are corpus labels, and V holds at most k terms per label, so one
    # cheap count of the corpus labels bounds every small side below.
    label_count = docs.count()
    small = label_count * max(k, 1) <= joins.BROADCAST_MAX_ROWS

    def side(df):
        return F.broadcast(df) if small else df

    x = (
        occurrence_terms(corpus, stop)
        .join(side(vocab), "term", "left_semi")
        .groupBy("category", "term")
        .agg(F.count(F.lit(1)).alias("x"))
    )
    s = x.groupBy("category").agg(F.sum("x").alias("s"))
    # The model is dense: its rows are all pairs of a label and a term.
    grid = labels.crossJoin(side(vocab))
    return (
        grid.join(x, ["category", "term"], "left")
        .join(side(s), "category", "left")
        .join(side(docs), "category")
        .select(
            "category",
            "term",
            F.log(
                (F.coalesce("x", F.lit(0)) + 1).cast("double")
                / (F.coalesce("s", F.lit(0)) + vocab_size).cast("double")
            ).alias("log_prob"),
            F.log(F.col("docs").cast("double") / total.cast("double")).alias("prior"),
        )
    )


#: A model of at most so many log-probabilities goes to every task; a larger one is joined.
MODEL_CELLS = 2_000_000


def naive_bayes_predict(model: DataFrame, records: DataFrame, stop: DataFrame) -> DataFrame:
    """``review_id, label, predicted`` for records with unique ``review_id``.

    A record's score for label c is the prior plus ``log_prob(c, t)`` for each of its kept
    tokens in V, repeats counted. The best score wins, ties going to the lowest label by code
    point; a record with no token in V gets the label of highest prior. Every task gets the
    model and scores its records where they are, so no scores are shuffled; only a model above
    :data:`MODEL_CELLS` is joined to the tokens. Pass a materialized model (a written table): it
    is read several times, and its size is checked.
    """
    if not has_at_most(model, MODEL_CELLS):
        return _predict_by_join(model, materialize(records, "records_to_label"), stop)
    priors = dict(model.select("category", "prior").distinct().collect())
    by_label = F.array_sort(F.collect_list(F.struct("category", "log_prob")))["log_prob"]
    rows = drop_stop_words(model.select("category", "term", "log_prob"), stop).groupBy("term").agg(by_label).collect()
    labels = sorted(priors)
    weights = np.array([r[1] for r in rows], float).reshape(len(rows), len(labels))
    predicted = best_label(tokenize("text"), labels, np.array([priors[c] for c in labels]), [r[0] for r in rows], weights)
    return records.select("review_id", F.col("category").alias("label"), predicted.alias("predicted"))


def best_label(tokens: Column, labels: list[str], prior: np.ndarray, terms: list[str], weights: np.ndarray) -> Column:
    """The first label whose ``prior`` plus ``weights`` (a row per term) of all tokens is highest."""

    @F.arrow_udf("string")
    def best(tokens: pa.Array) -> pa.Array:
        places = pc.fill_null(pc.index_in(tokens.flatten(), value_set=pa.array(terms, pa.string())), -1).to_numpy()
        edges = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()))
        edges = np.append(0, np.cumsum(places >= 0))[edges]
        places, found = places[places >= 0], []
        for own in (places[a:b] for a, b in pairwise(edges)):
            if len(own) > len(terms):  # a long text takes no more memory than the model
                score = (np.bincount(own, minlength=len(terms))[:, None] * weights).sum(axis=0)
            else:
                score = weights.take(own, axis=0).sum(axis=0)
            found.append(labels[(score + prior).argmax()] if labels else None)
        return pa.array(found, pa.string())

    return best(tokens)


def _predict_by_join(model: DataFrame, records: DataFrame, stop: DataFrame) -> DataFrame:
    """:func:`naive_bayes_predict` for a model of any size."""
    priors = model.select("category", "prior").distinct()
    weights = broadcast_if_small(model.select("category", "term", "log_prob"))
    # A record's tokens are in one task, so their weights are summed before the shuffle.
    scored = (
        occurrence_terms(records.select("review_id", "text"), stop)
        .join(weights, "term")
        .groupBy("review_id", "category")
        .agg(F.sum("log_prob").alias("_ll"))
        .join(broadcast_if_small(priors), "category")
        .select("review_id", "category", (F.col("_ll") + F.col("prior")).alias("score"))
    )
    best = scored.groupBy("review_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("category"))).alias("_best")
    )
    fallback = priors.select(
        F.min(F.struct((-F.col("prior")).alias("neg"), F.col("category")))["category"]
    ).scalar()
    return (
        records.select("review_id", F.col("category").alias("label"))
        .join(best, "review_id", "left")
        .select(
            "review_id",
            "label",
            F.coalesce(F.col("_best.category"), fallback).alias("predicted"),
        )
    )


def classification_quality(predictions: DataFrame) -> DataFrame:
    """Per label seen as label or prediction: support, predicted, correct, recall, precision."""
    # Predictions are read once; what follows has at most a row for each pair of labels.
    pairs = predictions.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    right, none = F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0), F.lit(0).cast("long")
    names = ("support", "predicted", "correct")
    row = lambda name, *sums: F.struct(F.col(name).alias("category"), *(x.alias(y) for x, y in zip(sums, names)))
    sides = F.array(row("label", F.col("n"), none, right), row("predicted", none, F.col("n"), none))
    totals = pairs.select(F.inline(sides)).groupBy("category").agg(*(F.sum(x).alias(x) for x in names))
    return totals.select(
        "*",
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
    )


def accuracy_by_selection_size(
    train: DataFrame, held_out: DataFrame, stop: DataFrame, top: DataFrame, sizes: tuple[int, ...]
) -> DataFrame:
    """``k, vocabulary, reviews, correct, accuracy`` of naive Bayes with the best k terms per label.

    ``top`` ranks the terms of the training records up to the largest size. A term belongs to the
    vocabulary of size k if its best rank in any label is at most k, so one count of the training
    records and one pass over the held-out ones serve every size: log-probabilities and scores are
    columns, one for each size. For each k the model and its predictions are those of
    :func:`naive_bayes_model` and :func:`naive_bayes_predict`.

    Held-out records need a ``review_id`` of their own; ``accuracy`` is null when there are none.
    """
    entry = materialize(top.groupBy("term").agg(F.min("rank").alias("entry")), "vocabulary")
    labels = top.select("category").distinct()
    vocabulary = entry.select(*(F.count_if(F.col("entry") <= k).alias(f"v{k}") for k in sizes))
    counts = occurrence_terms(train.select("category", "text"), stop).join(broadcast_if_small(entry), "term")
    x = materialize(counts.groupBy("category", "term", "entry").agg(F.count(F.lit(1)).alias("x")), "term_counts")
    sums = x.groupBy("category").agg(*(F.sum(F.when(F.col("entry") <= k, F.col("x"))).alias(f"s{k}") for k in sizes))
    total = train.select(F.count(F.lit(1))).scalar()
    priors = train.groupBy("category").agg(F.log(F.count(F.lit(1)) / total).alias("prior"))
    sides = labels.join(sums, "category", "left").join(priors, "category").crossJoin(F.broadcast(vocabulary))
    sides = materialize(sides, "label_sides")
    # The model is dense: its rows are all pairs of a label and a term.
    grid = sides.crossJoin(broadcast_if_small(entry)).join(x.drop("entry"), ["category", "term"], "left")

    def log_prob(k: int):
        share = (F.coalesce("x", F.lit(0)) + 1) / (F.coalesce(f"s{k}", F.lit(0)) + F.col(f"v{k}"))
        return F.when(F.col("entry") <= k, F.log(share)).otherwise(F.lit(0.0)).alias(f"p{k}")

    model = materialize(grid.select("category", "term", "prior", *map(log_prob, sizes)), "models_by_size")
    scores = (
        occurrence_terms(held_out.select("review_id", "text"), stop)
        .join(broadcast_if_small(model), "term")
        .groupBy("review_id", "category", "prior")
        .agg(*(F.sum(f"p{k}").alias(f"p{k}") for k in sizes))
    )
    best = lambda score: F.min(F.struct((-score).alias("neg"), F.col("category")))["category"]
    predicted = scores.groupBy("review_id").agg(*(best(F.col("prior") + F.col(f"p{k}")).alias(f"k{k}") for k in sizes))
    fallback = sides.select(best(F.col("prior"))).scalar()
    right = lambda k: F.count_if(F.coalesce(f"k{k}", fallback) == F.col("category")).alias(f"c{k}")
    judged = held_out.select("review_id", "category").join(predicted, "review_id", "left")
    totals = judged.agg(F.count(F.lit(1)).alias("reviews"), *map(right, sizes)).crossJoin(vocabulary)
    rows = F.inline(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"v{k}").alias("vocabulary"), F.col("reviews"), F.col(f"c{k}").alias("correct")) for k in sizes)))
    return totals.select(rows).withColumn("accuracy", F.try_divide("correct", "reviews"))


# Positions that the logistic model's terms are hashed to; terms may share one.
FEATURES = 1 << 14


def logistic_category_classifier(
    records: DataFrame,
    stop: DataFrame,
    top: DataFrame,
    test_fraction: float = 0.2,
    reg_param: float = 0.01,
    max_iter: int = 100,
    seed: int = 17,
) -> DataFrame:
    """Train a multinomial logistic model on selected-term counts and score it on held-out records.

    Features are counts of the selected vocabulary's terms per record, hashed into sparse
    vectors, so any number of terms will do; records are split by a hash of their id into training and held-out sets by ``test_fraction``. The
    model is fitted by L-BFGS with L2 penalty ``reg_param``. Returns held-out quality per
    label (as :func:`classification_quality`) with the overall held-out ``accuracy``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, StringIndexer

    vocab = top.select("term").distinct()
    # Only vocabulary terms become features, so each record gathers just those (bounded by
    # its own length) rather than every kept token.
    kept = (
        occurrence_terms(records.select("review_id", "category", "text"), stop)
        .join(broadcast_if_small(vocab), "term", "left_semi")
        .groupBy("review_id")
        .agg(F.collect_list("term").alias("terms"))
    )
    data = records.select("review_id", "category").join(kept, "review_id", "left").select(
        "review_id", "category", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
    )
    written = materialize(data, "classifier_terms")
    featured = HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features").transform(written)
    indexer = StringIndexer(inputCol="category", outputCol="label_index", handleInvalid="keep").fit(featured)
    indexed = indexer.transform(featured)
    # By record id, so that fitting and scoring agree on what is held out.
    held_out = F.pmod(F.xxhash64("review_id", F.lit(seed)), F.lit(1 << 30)) < round(test_fraction * (1 << 30))
    train, test = indexed.where(~held_out), indexed.where(held_out)
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label_index",
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
    ).fit(train)
    labels = indexer.labels
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    predictions = model.transform(test).select(
        "review_id", F.col("category").alias("label"), label_of.alias("predicted")
    )
    # Written, as the overall accuracy would otherwise predict all held-out records again.
    quality = materialize(classification_quality(predictions), "classifier_quality")
    return quality.withColumn("accuracy", quality.select(F.try_divide(F.sum("correct"), F.sum("support"))).scalar())
