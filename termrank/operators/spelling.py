"""Rare terms that are one typing slip away from a far more common word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import tokenize
from termrank.operators.joins import broadcast_if_small, drop_stop_words
from termrank.session import materialize

#: Longer words are looked up by their halves, as the number of letters in all shortened forms
#: grows with the square of the length.
LONG = 40


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one letter inserted, removed or replaced, or two neighbours exchanged, turns a into b."""
    differing = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, F.lit("-")).otherwise(F.concat(x, y)))
    exchanged = (F.length(a) == F.length(b)) & F.array_join(differing, "").rlike(r"^-*([a-z])([a-z])\2\1-*$")
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & exchanged)


def edit_keys(word: Column) -> Column:
    """Keys of a word of ASCII letters; any two words one edit apart have a key in common.

    Up to :data:`LONG` letters the keys are the word and its forms with one letter removed, so a key
    belongs to a few hundred words at most. Of longer words one edit leaves the first or the second
    half as it was; the key names the length of the shorter word, and which half it is.
    """
    n = F.length(word)
    shortened = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, n)))

    def halves(shorter: Column) -> Column:
        half = F.floor((shorter - 1) / 2).cast("int")
        return F.array(F.concat(shorter, F.lit("<"), F.left(word, half)), F.concat(shorter, F.lit(">"), F.right(word, half)))

    none = F.array().cast("array<string>")
    short = F.when(n <= LONG + 1, F.array_append(shortened, word)).otherwise(none)
    return F.array_distinct(F.concat(
        short, F.when(n > LONG, halves(n)).otherwise(none), F.when(n > LONG + 1, halves(n - 1)).otherwise(none)
    ))


def misspelt_terms(corpus: DataFrame, stop: DataFrame, min_length: int = 5, ratio: int = 20) -> DataFrame:
    """``term, docs, correction, correction_docs``: kept terms that look like misspellings.

    A term is a misspelling of any word, stop words included, that is one edit away and occurs in at
    least ``ratio`` times as many records. The most common such word is the correction, ties going to
    the smallest by code point. Words are counted once; only words common enough to be a correction
    are looked up.
    """
    tokens = corpus.select(F.explode(F.array_distinct(tokenize("text"))).alias("term"))
    words = materialize(tokens.groupBy("term").agg(F.count(F.lit(1)).alias("docs")), "word_counts")
    rare = drop_stop_words(words.where(F.length("term") >= min_length), stop)
    common = words.where(F.col("docs") >= ratio).select(F.col("term").alias("correction"), F.col("docs").alias("correction_docs"))
    keyed = broadcast_if_small(common.withColumn("key", F.explode(edit_keys(F.col("correction")))))
    pairs = rare.withColumn("key", F.explode(edit_keys(F.col("term")))).join(keyed, "key").where(
        (F.col("correction_docs") >= ratio * F.col("docs")) & one_edit_apart(F.col("term"), F.col("correction"))
    )
    best = F.min(F.struct((-F.col("correction_docs")).alias("less"), "correction")).alias("best")
    return pairs.groupBy("term", "docs").agg(best).select(
        "term", "docs", "best.correction", (-F.col("best.less")).alias("correction_docs")
    )
