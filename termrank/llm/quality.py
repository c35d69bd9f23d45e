"""Quality rules: documents whose statistics lie far from those of their language and source.

Each document is measured: words, word characters, symbols, repeated lines and words in repeated
three-word windows. Fixed rules reject texts that are short or mostly repetition. The others are
compared with their language and source by Mahalanobis distance from a minimum covariance
determinant estimate, which follows the tightest half of the documents and so is not moved by
junk. It starts at the medians; each step takes the half with the smallest distances and
estimates the mean and covariance anew, which never raises the determinant.

Everything is built from SQL functions over all documents. Groups are only ever aggregated, so
one source may hold most rows. Documents of small sources are compared with all documents of their
language, and those of rare languages with all documents. Estimates reach the documents by
broadcast after a check of the number of groups, so a hot source is not gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.operators.joins import broadcast_if_small, has_at_most
from termrank.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 0.5
LEAST_GROUP = 30
STEPS = 6
#: Spread that documents may have in any case; keeps a statistic that is nearly constant from rejecting.
LEAST_SPREAD = (0.5, 0.4, 0.2, 0.1, 0.1)
#: Ratio of a normal covariance to that of its central half, in five dimensions.
HALF_TO_WHOLE = 1.9
#: A normal document exceeds this squared distance once in a million (chi-squared, 5 degrees).
LIMIT = 35.9
SIZE = len(LEAST_SPREAD)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    at = lambda w, i: F.get(w, i)
    windows = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(at(w, i), at(w, i + 1), at(w, i + 2))
    )

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        starts = _let(placed, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"])))
        gaps = lambda p: F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3))))
        return _let(starts, lambda p: F.aggregate(gaps(p), F.lit(0), lambda a, b: a + b))

    some = _let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= 4, some).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``.

    All are counts as longs, 0 for null and empty texts; ``n_lines`` counts lines with a word.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    numbers = F.struct(
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"),
    )
    plain = F.translate(text, " \t\n\x0b\f\r", "")
    measured = docs.withColumn("_m", numbers).withColumns({
        "n_words": F.col("_m.w.n").cast("long"),
        "word_chars": F.length(plain).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.col("_m.l.n").cast("long"),
        "n_dup_lines": F.col("_m.l.dup").cast("long"),
        "n_repeat_words": F.col("_m.w.repeated").cast("long"),
    })
    return measured.drop("_m")


def _vector() -> list[Column]:
    n = F.greatest("n_words", F.lit(1))
    return [
        F.log(n), F.col("word_chars") / n, F.log1p(10 * F.col("n_symbols") / n),
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / n,
    ]


def _factored(moments: DataFrame) -> DataFrame:
    """The lower triangular factor ``l_ij`` of each group's covariance, column by column."""
    for j in range(SIZE):
        rest = reduce(lambda a, k: a - F.col(f"l_{j}{k}") ** 2, range(j), F.col(f"c_{j}{j}") * HALF_TO_WHOLE + LEAST_SPREAD[j] ** 2)
        moments = moments.withColumn(f"l_{j}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))))
        below = {
            f"l_{i}{j}": reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}"), range(j), F.col(f"c_{i}{j}") * HALF_TO_WHOLE) / F.col(f"l_{j}{j}")
            for i in range(j + 1, SIZE)
        }
        moments = moments.withColumns(below) if below else moments
    return moments


def _distance(joined: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``d`` of ``x_i`` from ``m_i``, by forward substitution."""
    for i in range(SIZE):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"y_{k}"), range(i), F.col(f"x_{i}") - F.col(f"m_{i}"))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}{i}"))
    return joined.withColumn("d", reduce(lambda a, b: a + b, [F.col(f"y_{i}") ** 2 for i in range(SIZE)]))


def _estimates(points: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Minimum covariance determinant estimate (``m_i``, ``l_ij``) for each ``group`` of points.

    ``side`` marks a table of one row per group for its join.
    """
    medians = points.groupBy("group").agg(*[F.percentile_approx(f"x_{i}", 0.5).alias(f"m_{i}") for i in range(SIZE)])
    zero = {f"c_{i}{j}": F.lit(0.0) for i in range(SIZE) for j in range(i + 1)}
    model = materialize(_factored(medians.withColumns(zero)).drop(*zero), "quality_model")
    means = [F.avg(f"x_{i}").alias(f"m_{i}") for i in range(SIZE)]
    covers = [F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}{j}") for i in range(SIZE) for j in range(i + 1)]
    for _ in range(STEPS):
        far = _distance(points.join(side(model), "group")).select("group", "d", *[f"x_{i}" for i in range(SIZE)])
        half = far.groupBy("group").agg(F.percentile_approx("d", 0.5).alias("half"))
        near = far.join(side(half), "group").where("d <= half")
        model = materialize(_factored(near.groupBy("group").agg(*means, *covers)).drop(*zero), "quality_model")
    return model


def judge(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents with statistics; every row stays.

    Reads its input several times, so give it a written table. Null languages and sources are
    groups of their own.
    """
    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * words)
    language, source = (F.coalesce(c, F.lit("")) for c in ("lang", "source"))
    own, shared = F.to_json(F.array(language, source)), F.to_json(F.array(language))
    based = measured.withColumns({"base_failed": failed, "_own": own, "_shared": shared})
    sources = materialize(based.where("NOT base_failed").groupBy("_own", "_shared").count(), "quality_sources")
    languages = sources.groupBy("_shared").agg(F.sum("count").alias("_speakers"))
    total = sources.agg(F.sum("count")).first()[0] or 0
    everything = F.lit("[]" if total >= LEAST_GROUP else None).cast("string")
    group = F.when(F.col("count") >= LEAST_GROUP, F.col("_own")).when(F.col("_speakers") >= LEAST_GROUP, F.col("_shared")).otherwise(everything)
    chosen = materialize(sources.join(languages, "_shared").select("_own", group.alias("group")), "quality_groups")
    grouped = based.join(broadcast_if_small(chosen), "_own", "left")
    vector = {f"x_{i}": x for i, x in enumerate(_vector())}
    enough = materialize(chosen.where("group IS NOT NULL").select("group").distinct(), "quality_groups")
    side = F.broadcast if has_at_most(enough) else lambda groups: groups
    # A document counts in each of its groups that any document is compared with.
    within = F.explode(F.array("_own", "_shared", F.lit("[]"))).alias("group")
    points = based.where("NOT base_failed").withColumns(vector).select(within, *vector).join(side(enough), "group", "left_semi")
    model = _estimates(materialize(points, "quality_points"), side)
    near = F.coalesce(F.col("d") <= LIMIT, F.lit(True))
    judged = _distance(grouped.withColumns(vector).join(side(model), "group", "left"))
    names = [F.col(f"`{c}`") for c in measured.columns if c not in ("base_failed", "kept")]
    return judged.select(*names, "base_failed", (~F.col("base_failed") & near).alias("kept"))
