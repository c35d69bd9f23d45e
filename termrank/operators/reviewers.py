"""Reviewers: the wording that sets a prolific one apart, and rings that post the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.chi import chi_square
from termrank.functions.text import tokenize
from termrank.operators.components import connected_components
from termrank.operators.counts import category_docs, corpus_size, document_frequency, term_totals
from termrank.operators.joins import broadcast_if_small
from termrank.operators.scoring import top_terms
from termrank.session import materialize


def top_terms_by_reviewer(
    corpus: DataFrame, stop: DataFrame, min_reviews: int = 20, k: int = 10
) -> DataFrame:
    """Top ``k`` terms of every reviewer with at least ``min_reviews`` records.

    ``corpus`` holds the reviewer as ``category`` and the text. Each reviewer is scored by
    document chi-square against all other records of the corpus, every reviewer included, so
    the cells are those of the whole corpus; only the ranking is limited to prolific
    reviewers. Output: ``reviewer_id, reviews, rank, term, chi2, docs, share``, where
    ``docs`` counts the reviewer's records using the term and ``share`` is ``docs /
    reviews``. A share near 1 for a rare term marks text the reviewer repeats from review to
    review, the sign of templated or paid reviews.

    The (reviewer, term) counts are written once. Term totals come from all of them; only the
    pairs of prolific reviewers are then joined to the totals and scored, and the ranking sends
    at most ``k`` rows per task and reviewer to its shuffle.
    """
    docs = materialize(category_docs(corpus), "reviewer_sizes")
    pairs = materialize(document_frequency(corpus, stop), "reviewer_terms")
    prolific = docs.where(F.col("docs") >= min_reviews).withColumnRenamed("docs", "reviews")
    own = pairs.join(broadcast_if_small(prolific), "category")
    b, c = F.col("total") - F.col("a"), F.col("reviews") - F.col("a")
    cells = own.join(term_totals(pairs), "term").withColumns({"b": b, "c": c, "n": corpus_size(docs)})
    scores = cells.withColumn("d", F.col("n") - F.col("total") - F.col("c")).select(
        "category", "term", "reviews", F.col("a").alias("docs"), chi_square().alias("chi2")
    )
    ranked = top_terms(scores, k, keep=("reviews", "docs"))
    return ranked.select(
        F.col("category").alias("reviewer_id"),
        "reviews",
        "rank",
        "term",
        "chi2",
        "docs",
        (F.col("docs") / F.col("reviews")).alias("share"),
    )


def reviewer_rings(records: DataFrame, min_tokens: int = 10) -> DataFrame:
    """Reviewers who post the same texts, directly or through others: ``ring, reviewer_id, reviewers, copied``.

    ``records`` holds one row per review: ``reviewer_id, text``. Texts are the same if their words are,
    and count from ``min_tokens`` words on. ``ring`` is the smallest reviewer id of the ring and
    ``copied`` the number of the reviewer's reviews whose text another one posted too. Every poster of
    a text is linked to its smallest one, so a text posted by very many adds one link for each.
    """
    worded = records.select("reviewer_id", tokenize("text").alias("tokens")).where(F.size("tokens") >= min_tokens)
    digest = F.sha2(F.array_join("tokens", " "), 256).alias("digest")
    posted = worded.select("reviewer_id", digest).groupBy("digest", "reviewer_id").agg(F.count(F.lit(1)).alias("copied"))
    posted = materialize(posted, "posted_texts")
    shared = posted.groupBy("digest").agg(F.min("reviewer_id").alias("first"), F.count(F.lit(1)).alias("posters"))
    shared = materialize(shared.where("posters > 1").select("digest", "first"), "shared_texts")
    copies = materialize(posted.join(broadcast_if_small(shared), "digest"), "copied_texts")
    rings = materialize(connected_components(copies.select(F.col("reviewer_id").alias("a"), F.col("first").alias("b"))), "reviewer_rings")
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("reviewers"))
    copied = copies.groupBy(F.col("reviewer_id").alias("node")).agg(F.sum("copied").alias("copied"))
    return copied.join(rings, "node").join(broadcast_if_small(sizes), "component").select(
        F.col("component").alias("ring"), F.col("node").alias("reviewer_id"), "reviewers", "copied"
    )
