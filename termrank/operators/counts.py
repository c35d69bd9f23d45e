"""Counting: pair counts, category sizes, term totals, postings and the 2x2 contingency cells.

Two counting modes exist. In *document* counting a cell counts records (a record counts once
per term however often the term repeats in it); in *occurrence* counting a cell counts token
occurrences, while the corpus size N stays the number of records, so ``d`` can be negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termrank.operators.corpus import document_terms, flagged_terms, occurrence_terms
from termrank.operators.joins import broadcast_if_small, has_at_most
from termrank.session import materialize

COUNTING_MODES = ("document", "occurrence")


def pair_counts(terms: DataFrame, label: str = "category", scope: list[str] | None = None) -> DataFrame:
    """Rows per (scope, label, term) as ``a``; partial counts are combined before the shuffle."""
    return terms.groupBy(*(scope or []), label, "term").agg(F.count(F.lit(1)).alias("a"))


def term_counts(corpus: DataFrame, stop: DataFrame, min_length: int = 1) -> DataFrame:
    """Occurrences of each kept term in each category (the ``a`` cell of occurrence counting)."""
    return pair_counts(occurrence_terms(corpus, stop, min_length))


def document_frequency(corpus: DataFrame, stop: DataFrame, min_length: int = 1) -> DataFrame:
    """Records of each category containing each kept term (the ``a`` cell of document counting)."""
    return pair_counts(document_terms(corpus, stop, min_length))


def category_docs(corpus: DataFrame, label: str = "category", scope: list[str] | None = None) -> DataFrame:
    """Records per label, records without any kept token included: ``label, docs``."""
    return corpus.groupBy(*(scope or []), label).agg(F.count(F.lit(1)).alias("docs"))


def category_totals(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Size of every label: ``category, docs, tokens`` (tokens = kept occurrences, 0 if none)."""
    tokens = term_counts(corpus, stop).groupBy("category").agg(F.sum("a").alias("tokens"))
    return (
        category_docs(corpus)
        .join(tokens, "category", "left")
        .select("category", "docs", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"))
    )


def term_totals(pairs: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Per term: ``total`` = sum of ``a`` over labels, ``categories`` = labels it occurs in."""
    return pairs.groupBy(*(scope or []), "term").agg(
        F.sum("a").alias("total"), F.count(F.lit(1)).alias("categories")
    )


def category_profile(
    pairs: DataFrame,
    label: str = "category",
    scope: list[str] | None = None,
    few_labels: bool = False,
) -> DataFrame:
    """Each pair with ``b``, the term's count in all other labels (0 when it occurs in one).

    With ``few_labels`` (a checked bound on the number of labels) the term total is a window
    sum over the term's pairs: one shuffle of the pair table, and a window partition holds
    at most one row per label. Otherwise term totals are aggregated (partial sums before
    their shuffle) and joined back on the term, so a term present in very many labels is
    split by AQE's skew-join handling instead of buffered in one window partition.
    """
    scope = scope or []
    if few_labels:
        per_term = Window.partitionBy(*scope, "term")
        return pairs.select(
            *scope, label, "term", "a", (F.sum("a").over(per_term) - F.col("a")).alias("b")
        )
    totals = term_totals(pairs, scope).select(*scope, "term", "total")
    return pairs.join(totals, [*scope, "term"]).select(
        *scope, label, "term", "a", (F.col("total") - F.col("a")).alias("b")
    )


def term_postings(pairs: DataFrame) -> DataFrame:
    """Inverted index: per term, ``(category, a)`` structs in category code-point order and ``df``.

    A posting list holds one entry per label containing the term, so its size is bounded by
    the number of labels.
    """
    return pairs.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("category", "a"))).alias("postings"),
        F.sum("a").alias("df"),
    )


def corpus_size(docs: DataFrame) -> Column:
    """N, the number of records, from the records per label; a scalar subquery column."""
    return docs.select(F.coalesce(F.sum("docs"), F.lit(0))).scalar()


def contingency_cells(
    pairs: DataFrame,
    sizes: DataFrame,
    n: Column | DataFrame,
    label: str = "category",
    scope: list[str] | None = None,
    few_labels: bool | None = None,
) -> DataFrame:
    """Cells ``a, b, c, d, n`` of every observed pair.

    ``sizes`` holds ``label, m``: the label's records (document counting) or kept tokens
    (occurrence counting). ``c = m - a`` and ``d = n - a - b - c``, never clamped. With a
    ``scope`` (for example a month), every count is taken within its scope and ``n`` is a
    frame of ``scope..., n`` rows. ``few_labels`` says whether the (scope, label) count is
    within the broadcast bound; when None it is checked on ``sizes``, so callers whose
    sizes are costly to compute pass a bound checked on a cheaper source.
    """
    scope = scope or []
    sizes = sizes.select(*scope, label, "m")
    if few_labels is None:
        few_labels = has_at_most(sizes)
    profile = category_profile(pairs, label, scope, few_labels=few_labels)
    joined = profile.join(F.broadcast(sizes) if few_labels else sizes, [*scope, label])
    if scope:
        joined = joined.join(broadcast_if_small(n.select(*scope, "n")), scope)
        n_col = F.col("n")
    else:
        n_col = n
    return joined.select(
        *scope,
        label,
        "term",
        "a",
        "b",
        (F.col("m") - F.col("a")).alias("c"),
        n_col.cast("long").alias("n"),
    ).withColumn("d", F.col("n") - F.col("a") - F.col("b") - F.col("c")).select(
        *scope, label, "term", "a", "b", "c", "d", "n"
    )


def contingency_table(
    corpus: DataFrame,
    stop: DataFrame,
    counting: str = "document",
    n: int | None = None,
    min_length: int = 1,
    label: str = "category",
    scope: list[str] | None = None,
) -> DataFrame:
    """2x2 cells of every observed (label, term) pair, the input of chi-square scoring.

    ``counting='document'`` counts records; ``'occurrence'`` counts token occurrences inside
    the table while N stays the number of records. ``n`` replaces the counted N with a
    size supplied by the caller (for example one read from a saved size file). ``scope``
    columns split the corpus into independent corpora (for example calendar months).

    Records per label are counted once, without reading the text, and written: the label
    sizes, N and the check of the number of labels all come from that small table.
    """
    if counting not in COUNTING_MODES:
        raise ValueError(f"counting must be one of {COUNTING_MODES}, not {counting!r}")
    scope = scope or []
    docs = materialize(category_docs(corpus, label, scope), "label_sizes")
    few_labels = has_at_most(docs)
    if counting == "document":
        pairs = pair_counts(document_terms(corpus, stop, min_length), label, scope)
        sizes = docs.withColumnRenamed("docs", "m")
    else:
        pairs = pair_counts(occurrence_terms(corpus, stop, min_length), label, scope)
        sizes = pairs.groupBy(*scope, label).agg(F.sum("a").alias("m"))
    if scope:
        if n is not None:
            raise ValueError("a supplied n cannot be combined with a scope")
        n_val = docs.groupBy(*scope).agg(F.sum("docs").alias("n"))
    else:
        n_val = F.lit(int(n)) if n is not None else corpus_size(docs)
    return contingency_cells(pairs, sizes, n_val, label, scope, few_labels=few_labels)


def global_term_totals(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Corpus-wide frequency of each kept term: ``term, docs, occurrences, categories``.

    One tokenization gives both counts (:func:`flagged_terms`); the pair table carries
    both, aggregated partially before each shuffle.
    """
    pairs = flagged_terms(corpus, stop).groupBy("category", "term").agg(
        F.count(F.when(F.col("first"), 1)).alias("docs"), F.count(F.lit(1)).alias("occurrences")
    )
    return pairs.groupBy("term").agg(
        F.sum("docs").cast("long").alias("docs"),
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("categories"),
    )


def pair_counts_both_modes(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """``category, term, docs, occ``: record and occurrence counts of every observed pair,
    from one tokenization (:func:`flagged_terms`), aggregated partially before the shuffle."""
    return flagged_terms(corpus, stop).groupBy("category", "term").agg(
        F.count(F.when(F.col("first"), 1)).alias("docs"), F.count(F.lit(1)).alias("occ")
    )


def contingency_tables_both_modes(pairs: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(document cells, occurrence cells)`` of every observed pair.

    ``pairs`` comes from :func:`pair_counts_both_modes`; pass it written to storage, since
    each mode reads a different column of it (column pruning would otherwise give each mode
    its own aggregate and tokenize the text twice). Each mode's cells are then built as in
    :func:`contingency_table`, with the label-count check taken once on the corpus labels.
    """
    docs = materialize(category_docs(corpus), "label_sizes")
    few_labels = has_at_most(docs)
    n = corpus_size(docs)
    doc_pairs = pairs.select("category", "term", F.col("docs").alias("a"))
    occ_pairs = pairs.select("category", "term", F.col("occ").alias("a"))
    occ_sizes = occ_pairs.groupBy("category").agg(F.sum("a").alias("m"))
    return (
        contingency_cells(doc_pairs, docs.withColumnRenamed("docs", "m"), n, few_labels=few_labels),
        contingency_cells(occ_pairs, occ_sizes, n, few_labels=few_labels),
    )
