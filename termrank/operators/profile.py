"""Corpus health and comparison profiles: label sizes, stop-word reach, label variants, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import fold_case, strip_whitespace, tokenize
from termrank.functions.time import MICROS_PER_DAY, days_after, utc_day_start, utc_month
from termrank.operators.corpus import document_terms, flagged_terms
from termrank.operators.joins import broadcast_if_small, drop_stop_words, stop_set


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: the row with the earliest ``arrival_time``.

    Rows equal in review_id and arrival_time are identical, so the choice is unique.
    ``min_by`` aggregates partially before the shuffle, so a review delivered many times
    never gathers all its copies in one place.
    """
    cols = [c for c in reviews.columns if c != "review_id"]
    picked = reviews.groupBy("review_id").agg(
        F.min_by(F.struct(*cols), F.col("arrival_time")).alias("_row")
    )
    return picked.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def corpus_stats_by_category(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Per label: docs, distinct_reviews, empty_docs, raw_tokens, kept_tokens, distinct_terms.

    Repeated rows count in everything but ``distinct_reviews``; ``empty_docs`` are rows
    without any kept term. Whether a row is empty depends only on its own tokens, so it is
    decided inside the row against the stop set, with no record id and no join. The text is
    tokenized once: each row gives its tokens and one entry without a term, which carries
    the row's own numbers, and stop words go after the counts per term.
    """
    stop_words = stop_set(stop)
    tokens = F.col("_tokens")
    if stop_words is not None:
        empty = F.size(F.array_except(tokens, stop_words)) == 0
    else:
        empty = F.lit(None).cast("boolean")
    tokenized = corpus.select("category", tokenize("text").alias("_tokens"))
    decided = tokenized.select("category", "_tokens", empty.alias("_empty"))  # once a row, before it is exploded
    entries = decided.select(
        "category", "_empty", F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens)).alias("term")
    )
    counted = entries.groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("a"), F.count(F.when(F.col("_empty") & F.col("term").isNull(), 1)).alias("_empty_docs")
    )
    words = broadcast_if_small(stop.select("term").distinct().withColumn("_stop", F.lit(True)))
    is_row, kept = F.col("term").isNull(), F.col("term").isNotNull() & F.col("_stop").isNull()
    totals = counted.join(words, "term", "left").groupBy("category").agg(
        F.sum(F.when(is_row, F.col("a"))).alias("docs"),
        F.sum("_empty_docs").alias("empty_docs"),
        F.sum(F.when(~is_row, F.col("a"))).alias("raw_tokens"),
        F.sum(F.when(kept, F.col("a"))).alias("kept_tokens"),
        F.count(F.when(kept, 1)).alias("distinct_terms"),
    )
    reviews = corpus.groupBy("category").agg(F.countDistinct("review_id").alias("distinct_reviews"))
    base = totals.join(reviews, "category")
    if stop_words is None:
        base = base.drop("empty_docs").join(_empty_docs_by_join(corpus, stop), "category", "left")
    return base.select(
        "category",
        "docs",
        "distinct_reviews",
        F.coalesce("empty_docs", F.lit(0)).cast("long").alias("empty_docs"),
        F.coalesce("raw_tokens", F.lit(0)).cast("long").alias("raw_tokens"),
        F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
    )


def _empty_docs_by_join(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Empty rows per label when the stop list is too large to ship as a set.

    Rows are keyed by their text: every copy of a text has the same tokens, so a text is
    empty or not for all its rows, and the anti-join runs over distinct texts only.
    """
    texts = corpus.groupBy("category", "text").agg(F.count(F.lit(1)).alias("_rows"))
    exploded = texts.select("text", F.explode(F.array_distinct(tokenize("text"))).alias("term"))
    non_empty = drop_stop_words(exploded, stop).select("text").distinct()
    return (
        texts.join(non_empty, "text", "left_anti")
        .groupBy("category")
        .agg(F.sum("_rows").alias("empty_docs"))
    )


def stopword_hits(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Per stop word (matching nothing included): token ``occurrences`` and ``docs`` it removes.

    One tokenization gives both counts (:func:`flagged_terms`), aggregated partially before
    the shuffle on the word.
    """
    words = stop.select("term").distinct()
    hits = (
        flagged_terms(corpus.select("text"))
        .join(broadcast_if_small(words), "term", "left_semi")
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count(F.when(F.col("first"), 1)).alias("docs"),
        )
    )
    return words.join(hits, "term", "left").select(
        "term",
        F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
        F.coalesce("docs", F.lit(0)).alias("docs"),
    )


def label_variants(reviews: DataFrame, label: str = "category") -> DataFrame:
    """Labels that differ only in case or surrounding white space.

    The normal form trims Unicode white space and folds case. One row per normal form
    reached by at least two byte-distinct labels: ``normal, variants`` (code-point sorted),
    ``rows``. Rows are counted per label first, so only distinct labels are gathered.
    """
    per_label = (
        reviews.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal", fold_case(strip_whitespace(label)))
    )
    return (
        per_label.groupBy("normal")
        .agg(
            F.array_sort(F.collect_list(label)).alias("variants"),
            F.sum("rows").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def repeated_texts(reviews: DataFrame) -> DataFrame:
    """Texts held by at least two distinct reviews: ``text, reviews, categories``.

    A first pass groups a 64-bit hash of each text with its review id and label, a shuffle of
    small fixed-size rows; only texts whose hash is shared by two reviews are shuffled in
    full for the exact, byte-for-byte grouping (which also separates hash collisions). The
    shared hashes (one row each) are broadcast after their size check, so a stock phrase
    repeated by a third of all reviews is filtered where its rows are; the exact grouping
    then counts distinct ids with partial aggregation.
    """
    texts = reviews.where(F.col("review_text").isNotNull()).select(
        F.xxhash64("review_text").alias("_h"), "review_id", "category", "review_text"
    )
    candidates = (
        texts.groupBy("_h")
        .agg(F.countDistinct("review_id").alias("_ids"))
        .where(F.col("_ids") >= 2)
        .select("_h")
    )
    shared = texts.join(broadcast_if_small(candidates), "_h", "left_semi")
    return (
        shared.groupBy(F.col("review_text").alias("text"))
        .agg(
            F.countDistinct("review_id").alias("reviews"),
            F.countDistinct("category").alias("categories"),
        )
        .where(F.col("reviews") >= 2)
    )


def late_arrivals_by_category(reviews: DataFrame) -> DataFrame:
    """Per UTC month of review time and label: rows, rows arriving over a day late, max delay."""
    delay = F.unix_micros("arrival_time") - F.unix_micros("review_time")
    return (
        reviews.select(
            utc_month("review_time").alias("month"),
            F.coalesce("category", F.lit("")).alias("category"),
            delay.alias("_delay"),
        )
        .groupBy("month", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > MICROS_PER_DAY, 1)).alias("late"),
            (F.max("_delay") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        )
    )


def windowed_category_volume(reviews: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Daily counts per label by review time; rows arriving after window end + lateness are late."""
    start = utc_day_start("review_time")
    deadline = days_after(start, 1 + lateness_days)
    return (
        reviews.select(
            start.alias("window_start"),
            F.coalesce("category", F.lit("")).alias("category"),
            (F.col("arrival_time") > deadline).alias("_late"),
        )
        .groupBy("window_start", "category")
        .agg(
            F.count(F.when(~F.col("_late"), 1)).alias("reviews"),
            F.count(F.when(F.col("_late"), 1)).alias("late"),
        )
    )


def term_first_seen(corpus: DataFrame, stop: DataFrame) -> DataFrame:
    """Per (label, kept term): earliest review time of a record using it, and its record count.

    ``corpus`` carries a ``review_time`` column. Both aggregates are order-independent, so the
    same result comes out of any arrival order.
    """
    terms = document_terms(corpus, stop)
    return terms.groupBy("category", "term").agg(
        F.min("review_time").alias("first_seen"), F.count(F.lit(1)).alias("docs")
    )


def score_summary_by_category(doc_scores: DataFrame, occ_scores: DataFrame) -> DataFrame:
    """Compare score distributions per label under document and occurrence counting."""
    doc = doc_scores.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.max("chi2").alias("doc_max"),
        F.count(F.when(F.col("chi2") == 0.0, 1)).alias("doc_zero"),
    )
    occ = occ_scores.groupBy("category").agg(
        F.min("chi2").alias("occ_min"),
        F.max("chi2").alias("occ_max"),
        F.count(F.when(F.col("chi2") < 0.0, 1)).alias("occ_negative"),
    )
    return doc.join(occ, "category", "left").select(
        "category",
        "pairs",
        "doc_max",
        "doc_zero",
        "occ_min",
        "occ_max",
        F.coalesce("occ_negative", F.lit(0)).alias("occ_negative"),
    )


def saved_report_term_runs(parsed: DataFrame) -> DataFrame:
    """Over parsed saved reports: per term, runs selecting it, (run, label) selections, best score."""
    return parsed.groupBy("term").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("selections"),
        F.max("chi2").alias("best"),
    )
