"""Records as sparse weighted vectors over the selected vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.operators.corpus import document_terms, occurrence_terms
from termrank.operators.joins import broadcast_if_small
from termrank.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the place in the partition in its low 33 bits


def numbered(df: DataFrame, order: str, name: str = "index") -> DataFrame:
    """``df`` with a gapless number from 0 in the order of the column ``order``, in which no value
    occurs twice.

    The rows are sorted over all tasks and written with their place in their own partition; only
    the sizes of the partitions, one row each, are added up in one place.
    """
    placed = materialize(df.orderBy(order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(F.broadcast(starts), "_part").withColumn(name, place).drop("_id", "_part", "_start")


def numbered_vocabulary(records: DataFrame, terms: DataFrame, stop: DataFrame) -> DataFrame:
    """``index, term, df`` of the distinct ``terms``: their number in code-point order and how many
    records contain them."""
    distinct = terms.select("term").distinct()
    used = document_terms(records.select("text"), stop).join(broadcast_if_small(distinct), "term", "left_semi")
    df = used.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    counted = numbered(distinct.join(df, "term", "left").fillna(0, ["df"]), "term")
    return counted.select(F.col("index").cast("int").alias("index"), "term", "df")


def review_vectors(records: DataFrame, vocabulary: DataFrame, stop: DataFrame) -> DataFrame:
    """``review_id, label, indices, weights`` for every record, whose ``review_id`` is unique.

    ``indices`` are the numbers of the vocabulary terms it contains, ascending, and ``weights``
    their occurrences times ln((N + 1) / (df + 1)) over the N records; both are empty for a record
    without any. Only vocabulary terms are shuffled, counted in the record's own task first, and a
    record gathers no more entries than it has distinct terms.
    """
    n = records.select(F.count(F.lit(1))).scalar()
    entries = (
        occurrence_terms(records.select("review_id", "text"), stop)
        .join(broadcast_if_small(vocabulary), "term")
        .groupBy("review_id", "index", "df")
        .agg(F.count(F.lit(1)).alias("_times"))
        .withColumn("weight", F.col("_times") * F.log((n + 1) / (F.col("df") + 1)))
    )
    vectors = entries.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_entries"))
    labelled = records.select("review_id", F.col("category").alias("label")).join(vectors, "review_id", "left")
    part = lambda field, kind: F.coalesce(F.col(f"_entries.{field}"), F.array().cast(f"array<{kind}>"))
    return labelled.select("review_id", "label", part("index", "int").alias("indices"), part("weight", "double").alias("weights"))
