"""How the selected terms of each label move over time: monthly record counts and their change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.operators.corpus import document_terms
from termrank.operators.joins import has_at_most


def term_trend_by_month(corpus: DataFrame, stop: DataFrame, top: DataFrame) -> DataFrame:
    """Per selected (label, term) and month: ``docs``, ``category_docs``, ``share``, ``change``.

    ``corpus`` holds ``category, text, month``; ``top`` holds the selected ``category, rank,
    term``. Every month in which a label has records gets a row for each of the label's
    selected terms, 0 when no record of that month uses the term, so a trend never skips a
    month. ``docs`` counts the label's records of the month containing the term,
    ``category_docs`` all of the label's records of the month, ``share`` their ratio and
    ``change`` the difference in ``docs`` from the label's previous month with records
    (null in its first month).

    The selected pairs (at most k per label) are checked small and broadcast: records are
    tokenized, reduced to the selected pairs inside each task and counted with partial
    aggregation, so only counts of selected pairs are shuffled. The change is a window over
    one (label, term), which holds one row per month.
    """
    selected = top.select("category", "rank", "term").distinct()
    few = has_at_most(selected)

    def side(df):
        return F.broadcast(df) if few else df

    month_docs = corpus.groupBy("category", "month").agg(F.count(F.lit(1)).alias("category_docs"))
    hits = (
        document_terms(corpus.select("category", "month", "text"), stop)
        .join(side(selected.select("category", "term")), ["category", "term"], "left_semi")
        .groupBy("category", "month", "term")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    grid = month_docs.join(side(selected), "category")
    per_pair = Window.partitionBy("category", "term").orderBy("month")
    docs = F.coalesce(F.col("docs"), F.lit(0)).cast("long")
    return (
        grid.join(hits, ["category", "month", "term"], "left")
        .select("category", "rank", "term", "month", docs.alias("docs"), "category_docs")
        .select(
            "*",
            (F.col("docs") / F.col("category_docs")).alias("share"),
            (F.col("docs") - F.lag("docs").over(per_pair)).alias("change"),
        )
    )


def term_bursts(
    trend: DataFrame, window_months: int = 3, ratio: int = 2, min_docs: int = 3
) -> DataFrame:
    """Months in which a selected term jumps well above its recent level in its label.

    ``trend`` is :func:`term_trend_by_month` output. A month is a burst when the term's
    ``docs`` are at least ``min_docs`` and more than ``ratio`` times their average over the
    previous ``window_months`` calendar months, in which a month without records counts as 0
    (fewer at the start; never the label's first month). The comparison is made on whole counts, ``docs * n > ratio * sum``, so
    it is exact. Output: ``category, rank, term, month, docs, share, trailing_docs, lift``
    (``lift`` is null when the trailing average is 0). The window holds one (label, term)
    with one row per month.
    """
    per_pair = Window.partitionBy("category", "term")
    number = F.year("month") * 12 + F.month("month")
    previous = per_pair.orderBy("_month").rangeBetween(-window_months, -1)
    trend = trend.withColumn("_month", number)
    with_prev = trend.select(
        "category",
        "rank",
        "term",
        "month",
        "docs",
        "share",
        F.coalesce(F.sum("docs").over(previous), F.lit(0)).alias("_sum"),
        F.least(F.lit(window_months), F.col("_month") - F.min("_month").over(per_pair)).alias("_n"),
    )
    trailing = F.col("_sum") / F.col("_n")
    burst = (
        (F.col("_n") > 0)
        & (F.col("docs") >= F.lit(min_docs))
        & (F.col("docs") * F.col("_n") > F.lit(ratio) * F.col("_sum"))
    )
    return with_prev.where(burst).select(
        "category",
        "rank",
        "term",
        "month",
        "docs",
        "share",
        trailing.alias("trailing_docs"),
        F.when(F.col("_sum") > 0, F.col("docs") / trailing).alias("lift"),
    )
