"""From review records to the token streams all counting starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import tokenize
from termrank.operators.joins import drop_stop_words


def project_corpus(
    reviews: DataFrame,
    label_col: str = "category",
    text_col: str = "review_text",
    id_col: str | None = "review_id",
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Keep the id, the label and the text that scoring uses; missing values become ``''``.

    No trimming or case change: labels compare byte for byte and ``''`` is a real label.
    Repeated rows stay, each a record of its own. Output: ``review_id, category, text``,
    followed by ``extra_cols`` passed through unchanged.
    """
    cols = []
    if id_col is not None:
        cols.append(F.col(id_col).alias("review_id"))
    cols.append(F.coalesce(F.col(label_col).cast("string"), F.lit("")).alias("category"))
    cols.append(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return reviews.select(*cols, *extra_cols)


def tokenize_reviews(corpus: DataFrame) -> DataFrame:
    """One row per record with its folded tokens, stop words still in."""
    keep = [c for c in corpus.columns if c != "text"]
    return corpus.select(*keep, tokenize("text").alias("tokens"))


def kept_terms(corpus: DataFrame, stop: DataFrame, min_length: int = 1) -> DataFrame:
    """One row per kept token occurrence: ``review_id, category, pos, term``.

    ``pos`` is the 0-based position of the token among all tokens of its record before stop
    words are removed. Stop words match exactly; with ``min_length`` > 1 shorter terms go too.
    """
    exploded = tokenize_reviews(corpus).select(
        *[c for c in corpus.columns if c != "text"],
        F.posexplode("tokens").alias("pos", "term"),
    )
    kept = drop_stop_words(exploded, stop)
    if min_length > 1:
        kept = kept.where(F.length("term") >= min_length)
    return kept


def document_terms(corpus: DataFrame, stop: DataFrame, min_length: int = 1) -> DataFrame:
    """One row per (record, distinct kept term): ``category, term`` plus any extra columns.

    Duplicates inside a record are removed before the explode, so document counting never
    needs a record id and repeated records each count.
    """
    keep = [c for c in corpus.columns if c != "text"]
    exploded = corpus.select(*keep, F.explode(F.array_distinct(tokenize("text"))).alias("term"))
    kept = drop_stop_words(exploded, stop)
    if min_length > 1:
        kept = kept.where(F.length("term") >= min_length)
    return kept


def occurrence_terms(corpus: DataFrame, stop: DataFrame, min_length: int = 1) -> DataFrame:
    """One row per kept token occurrence without positions: ``category, term`` plus extras."""
    keep = [c for c in corpus.columns if c != "text"]
    exploded = corpus.select(*keep, F.explode(tokenize("text")).alias("term"))
    kept = drop_stop_words(exploded, stop)
    if min_length > 1:
        kept = kept.where(F.length("term") >= min_length)
    return kept


def flagged_terms(corpus: DataFrame, stop: DataFrame | None = None, min_length: int = 1) -> DataFrame:
    """One row per kept token occurrence with ``first``, true on its term's first occurrence
    in the record: ``category, term, first`` plus any extra columns.

    Counting rows gives occurrence counts and counting flags gives record counts, so both
    come from one tokenization and one explode, with no record id. Each record's tokens are
    sorted, and a token is first when it differs from the one before it. ``stop=None``
    keeps stop words (for measuring them).
    """
    keep = [c for c in corpus.columns if c != "text"]
    tokens = F.array_sort(tokenize("text"))

    def flag(term, i):
        first = F.when(i == 0, F.lit(True)).otherwise(F.element_at("_sorted", i) != term)
        return F.struct(term.alias("term"), first.alias("first"))

    exploded = corpus.select(*keep, tokens.alias("_sorted")).select(
        *keep, F.explode(F.transform("_sorted", flag)).alias("_t")
    ).select(*keep, "_t.term", "_t.first")
    kept = exploded if stop is None else drop_stop_words(exploded, stop)
    if min_length > 1:
        kept = kept.where(F.length("term") >= min_length)
    return kept
