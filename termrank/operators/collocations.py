"""Word pairs that stand side by side more often than chance, such as product phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.chi import chi_square, chi_square_numerator_root
from termrank.functions.text import tokenize
from termrank.operators.joins import broadcast_if_small, drop_stop_words
from termrank.session import materialize


def neighbour_counts(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """``first_term, second_term, a``: occurrences of each ordered pair of neighbouring kept terms.

    Pairs are formed inside the record from its tokens with stop words still in, and pairs that
    touch a stop word are dropped, so none bridges a removed word or two records. Counts are
    combined in each task before the shuffle.
    """
    tokens = corpus.select(tokenize("text").alias("_tokens"))
    shorter = F.greatest(F.size("_tokens") - 1, F.lit(0))
    firsts, seconds = F.slice("_tokens", F.lit(1), shorter), F.slice("_tokens", F.lit(2), shorter)
    pairs = tokens.select(F.inline(F.arrays_zip(firsts.alias("first_term"), seconds.alias("second_term"))))
    kept = drop_stop_words(drop_stop_words(pairs, stop, "first_term"), stop, "second_term")
    return kept.groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("a"))


def collocations(corpus: DataFrame, stop: DataFrame, min_count: int = 5) -> DataFrame:
    """``first_term, second_term, occurrences, chi2`` of pairs found together beyond chance.

    The 2x2 cells of a pair count all neighbouring pairs by whether they have its first and its
    second term. Returned are pairs with at least ``min_count`` occurrences that occur more often
    than if their terms were independent.

    The totals of the first and second terms are added up over the written pair counts and joined
    to the few pairs that are frequent enough, by broadcast after a size check; above it, a term
    that begins very many pairs is split by the adaptive skew join.
    """
    pairs = materialize(neighbour_counts(corpus, stop), "neighbour_counts")
    n = pairs.select(F.coalesce(F.sum("a"), F.lit(0))).scalar()
    frequent = joined = materialize(pairs.where(F.col("a") >= min_count), "frequent_pairs")
    for side in ("first", "second"):
        wanted = broadcast_if_small(frequent.select(f"{side}_term").distinct())
        used = pairs.join(wanted, f"{side}_term", "left_semi")
        totals = materialize(used.groupBy(f"{side}_term").agg(F.sum("a").alias(f"_{side}")), "pair_totals")
        joined = joined.join(broadcast_if_small(totals), f"{side}_term")
    cells = joined.select(
        "first_term", "second_term", "a",
        (F.col("_second") - F.col("a")).alias("b"), (F.col("_first") - F.col("a")).alias("c"), n.alias("n"),
    ).withColumn("d", F.col("n") - F.col("a") - F.col("b") - F.col("c"))
    together = chi_square_numerator_root("a", "b", "c", "d") > 0
    return cells.where(together).select("first_term", "second_term", F.col("a").alias("occurrences"), chi_square().alias("chi2"))
