"""Approximate summaries whose size does not grow with the vocabulary or the corpus."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import tokenize
from termrank.operators.corpus import occurrence_terms
from termrank.operators.counts import document_frequency
from termrank.operators.joins import has_at_most


def approx_distinct_terms(corpus: DataFrame, stop: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct kept terms per label (HyperLogLog++, relative error ``rsd``).

    Each task folds its terms into a fixed-size sketch per label before the shuffle, so no
    term list is ever gathered.
    """
    return occurrence_terms(corpus, stop).groupBy("category").agg(
        F.approx_count_distinct("term", rsd).alias("distinct_terms")
    )


def approx_length_quantiles(corpus: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of record length in tokens, per label.

    Each result is a length present in the label, with a rank error of at most
    ``1 / accuracy`` of the label's record count.
    """
    lengths = corpus.select("category", F.size(tokenize("text")).alias("length"))
    q = lengths.groupBy("category").agg(
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select(
        "category",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def sketch_widths(pairs: DataFrame, records: DataFrame, epsilon: float) -> DataFrame:
    """Count-min width per label so the expected overcount is ``epsilon`` times its records.

    A label's sketch absorbs all its (record, term) incidences, the sum of ``a`` over its
    pairs; with width ``e * incidences / (epsilon * records)`` each row of the sketch
    overcounts by more than ``epsilon * records`` with probability at most ``1/e``.
    """
    per_label = pairs.groupBy("category").agg(F.sum("a").alias("_incidences")).join(records, "category")
    width = F.ceil(F.lit(math.e) * F.col("_incidences") / (F.lit(epsilon) * F.col("_records")))
    return per_label.select("category", F.greatest(width, F.lit(16)).cast("long").alias("width"))


def _probes(df: DataFrame, widths: DataFrame, depth: int) -> DataFrame:
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    probed = df.join(widths, "category").select("*", rows)
    return probed.withColumn("bucket", F.pmod(F.xxhash64("term", "row"), F.col("width")))


def approx_term_document_counts(
    corpus: DataFrame,
    stop: DataFrame,
    epsilon: float = 0.001,
    delta: float = 0.01,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Count-min estimates of per-label record counts for every observed (label, term) pair.

    The sketch has ``ceil(ln(1/delta))`` rows and a per-label width from
    :func:`sketch_widths`; it never undercounts, and overcounts by more than ``epsilon``
    times the label's record count with probability at most ``delta`` per pair. Its size
    depends on labels and text length, not on the vocabulary.

    A cell is the sum of the counts of the terms hashed to it, and sums commute, so the
    sketch is folded from the pair counts (``pairs``: ``category, term, a`` as
    :func:`document_frequency` gives them, computed when not passed): record incidences are
    combined per pair inside the tasks first, exactly as a combiner would. The pairs are
    also the observed pairs the estimates are listed for, so a caller passing them written
    to storage tokenizes the text once.
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    records = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("_records"))
    few_labels = has_at_most(records)
    if pairs is None:
        pairs = document_frequency(corpus, stop)
    pairs = pairs.select("category", "term", "a")

    def side(df):
        return F.broadcast(df) if few_labels else df

    widths = side(sketch_widths(pairs, side(records), epsilon))
    sketch = (
        _probes(pairs, widths, depth)
        .groupBy("category", "row", "bucket")
        .agg(F.sum("a").alias("cell"))
    )
    estimates = _probes(pairs.select("category", "term"), widths, depth).join(
        sketch, ["category", "row", "bucket"]
    )
    return estimates.groupBy("category", "term").agg(F.min("cell").cast("long").alias("a_est"))
