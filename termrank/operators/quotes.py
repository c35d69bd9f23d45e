"""Short quotes that show how reviewers use the selected terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termrank.functions.text import tokenize
from termrank.operators.joins import broadcast_if_small
from termrank.session import materialize


def quote(text: Column, term: Column, around: int = 5) -> Column:
    """The first use of ``term`` in a text with up to ``around`` words on either side, as stored.

    Words are runs of ASCII letters. The fewest words before the term are matched from the leftmost
    place that reaches it, so the match is the first use with all the words before it that fit.
    """
    before = F.lit(f"(?<![A-Za-z])(?:[A-Za-z]++[^A-Za-z]++){{0,{around}}}?(?i:")
    after = F.lit(f")(?![A-Za-z])(?:[^A-Za-z]++[A-Za-z]++){{0,{around}}}")
    return F.regexp_substr(text, F.concat(before, term, after))


def term_quotes(records: DataFrame, top: DataFrame, quotes: int = 3, around: int = 5) -> DataFrame:
    """``category, term, pos, review_id, quote`` for each selected term of a label.

    ``records`` holds one row per review: ``review_id, category, text, votes``. The reviews with the
    most helpful votes come first, then the smallest id. Reviews are chosen without their texts,
    at most ``quotes`` per term and task; only the chosen ones are read again for the quote.
    """
    words = records.select("category", "review_id", "votes", F.explode(F.array_distinct(tokenize("text"))).alias("term"))
    uses = words.join(broadcast_if_small(top.select("category", "term")), ["category", "term"])
    order = Window.partitionBy("category", "term").orderBy(F.desc("votes"), "review_id")
    chosen = uses.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= quotes)
    chosen = materialize(chosen.select("category", "term", "pos", "review_id"), "chosen_reviews")
    return records.select("review_id", "text").join(broadcast_if_small(chosen), "review_id").select(
        "category", "term", "pos", "review_id", quote(F.col("text"), F.col("term"), around).alias("quote")
    )
