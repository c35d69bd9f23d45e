"""Selected terms whose use differs between low-star and high-star records of the same label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termrank.operators.corpus import document_terms
from termrank.operators.joins import broadcast_if_small


def rating_class(overall: Column, low: float = 2, high: float = 4) -> Column:
    """'low' up to ``low`` stars, 'high' from ``high`` on; null in between, without a rating or for NaN."""
    return F.when(F.isnan(overall), None).when(overall <= low, "low").when(overall >= high, "high")


def term_shift(corpus: DataFrame, stop: DataFrame, top: DataFrame) -> DataFrame:
    """``category, rank, term, low_docs, high_docs, low_share, high_share, shift`` of selected terms.

    ``corpus`` holds ``category, text, rating_class`` (see :func:`rating_class`), ``top`` the selected
    ``category, term``. A share is the part of the label's records of that class, terms or not, that
    contain the term; ``shift`` is the high share minus the low one. Labels without a record in
    either class give no rows. Ranks go by absolute shift, then term. Within a label all shares have
    the same two denominators, so shifts are compared by their numerators over the common one:
    whole numbers, in which rounding cannot part or join two terms.

    The selected pairs reach the records by broadcast after a size check, so only counts of
    selected pairs are shuffled.
    """
    classes = F.count_if(F.col("rating_class") == "low"), F.count_if(F.col("rating_class") == "high")
    sizes = corpus.groupBy("category").agg(*(c.alias(name) for c, name in zip(classes, ("_low", "_high")))).where("_low > 0 AND _high > 0")
    selected = top.select("category", "term")
    rated = corpus.where(F.col("rating_class").isNotNull()).select("category", "rating_class", "text")
    used = document_terms(rated, stop).join(broadcast_if_small(selected), ["category", "term"], "left_semi")
    hits = used.groupBy("category", "term").agg(*(c.alias(name) for c, name in zip(classes, ("low_docs", "high_docs"))))
    counted = selected.join(broadcast_if_small(sizes), "category").join(hits, ["category", "term"], "left").fillna(0, ["low_docs", "high_docs"])
    exact = lambda name: F.col(name).cast(T.DecimalType(18, 0))
    apart = F.abs(exact("high_docs") * exact("_low") - exact("low_docs") * exact("_high"))
    low_share, high_share = F.col("low_docs") / F.col("_low"), F.col("high_docs") / F.col("_high")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("_apart"), "term"))  # at most k rows a label
    return counted.withColumn("_apart", apart).select(
        "category", rank.alias("rank"), "term", "low_docs", "high_docs",
        low_share.alias("low_share"), high_share.alias("high_share"), (high_share - low_share).alias("shift"),
    )
