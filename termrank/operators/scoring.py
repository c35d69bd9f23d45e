"""Scoring and selection: chi-square per pair, top k per label, the selected vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.functions.chi import chi_square, chi_square_denominator


#: Labels that select one term are paired in blocks of about this many.
LABEL_BLOCK = 1000


def chi_square_scores(
    cells: DataFrame,
    on_zero_denominator: str = "zero",
    label: str = "category",
    scope: list[str] | None = None,
) -> DataFrame:
    """``label, term, chi2`` for every cell row.

    A zero ``a d - b c`` or a zero denominator scores 0; with ``on_zero_denominator='error'``
    a zero denominator fails the job with a message naming the pair. Scores keep their sign.
    """
    if on_zero_denominator == "error":
        # A filter runs even where the score itself is not read, such as in a count.
        den, name = chi_square_denominator("a", "b", "c", "d"), F.format_string(
            "chi-square denominator is zero for category '%s' and term '%s'", F.col(label), F.col("term")
        )
        cells = cells.where(F.when(den == 0, F.raise_error(name).cast("boolean")).otherwise(True))
    if on_zero_denominator == "error" and label != "category":
        cells = cells.withColumnRenamed(label, "category")
        scored = cells.select("category", "term", chi_square(on_zero_denominator="error").alias("chi2"))
        return scored.withColumnRenamed("category", label)
    return cells.select(
        *(scope or []),
        label,
        "term",
        chi_square(on_zero_denominator=on_zero_denominator).alias("chi2"),
    )


def top_terms(
    scores: DataFrame,
    k: int = 75,
    label: str = "category",
    scope: list[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The best ``k`` terms per label: chi2 descending, then term ascending by code point.

    Ties at the cut are broken by that order, not kept; zero and negative scores can be
    selected; a label with fewer scored terms returns them all. The rank filter lets Spark
    keep only the top ``k`` per label in each task before the shuffle (a partial window
    group limit), so even a label holding most of the pairs sends at most ``k`` rows per
    task to the final ranking. ``keep`` names further columns of ``scores`` to carry along.
    """
    scope = scope or []
    order = Window.partitionBy(*scope, label).orderBy(F.col("chi2").desc(), F.col("term").asc())
    return (
        scores.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*scope, label, F.col("rank").cast("int").alias("rank"), "term", "chi2", *keep)
    )


def selected_vocabulary(top: DataFrame, label: str = "category") -> DataFrame:
    """Distinct selected terms with the number of labels selecting each."""
    return top.groupBy("term").agg(F.countDistinct(label).alias("categories"))


def dictionary_line(top: DataFrame) -> DataFrame:
    """Zero or one row: the distinct selected terms, code-point sorted, joined with ``', '``.

    The terms are de-duplicated by a distributed aggregate first; only the final distinct
    vocabulary, whose size is bounded by labels times k, is gathered into the single line.
    """
    terms = top.select("term").distinct()
    return (
        terms.agg(F.array_join(F.array_sort(F.collect_list("term")), ", ").alias("line"))
        .where(F.col("line") != "")
        .select("line")
    )


def selected_term_overlap(top: DataFrame, label: str = "category") -> DataFrame:
    """Pairs of labels ``cat_a < cat_b`` sharing selected terms: ``shared`` and ``jaccard``.

    Each label selects at most k terms, so the term self-join emits at most k rows per
    label pair it reports; its work is bounded by the size of its own answer. The labels of a
    term are dealt into blocks, and each pair of blocks is a join key of its own, so a term
    that every label selects is spread over many tasks.
    """
    sel = top.select(F.col(label).alias("cat"), "term").distinct()
    sizes = sel.groupBy("cat").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.count(F.lit(1)) / LABEL_BLOCK).cast("int").alias("blocks")
    dealt = sel.join(sel.groupBy("term").agg(blocks), "term").withColumn("own", F.pmod(F.xxhash64("cat"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(F.col("cat").alias("cat_a"), "term", F.col("own").alias("block_a"), other.alias("block_b"))
    right = dealt.select(F.col("cat").alias("cat_b"), "term", other.alias("block_a"), F.col("own").alias("block_b"))
    shared = (
        left.join(right, ["term", "block_a", "block_b"])
        .where(F.col("cat_a") < F.col("cat_b"))
        .groupBy("cat_a", "cat_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    size_a = sizes.select(F.col("cat").alias("cat_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("cat").alias("cat_b"), F.col("size").alias("size_b"))
    return (
        shared.join(size_a, "cat_a")
        .join(size_b, "cat_b")
        .select(
            "cat_a",
            "cat_b",
            "shared",
            (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
                "jaccard"
            ),
        )
    )
