"""Daily incremental maintenance of per-category term document counts.

Reviews are batched by the UTC date of their ``arrival_time``. The stored table has counts for
each date, and the number of records they were made from. Each run (up to an optional
``through`` date) counts anew every date that is not stored or has more records by now, and
replaces what was stored for it. A rerun changes nothing, and records that arrive late on a
date already applied are not lost. The result adds up the dates.

The stored table is versioned: ``<root>/v=<k>/counts`` and ``<root>/v=<k>/applied``. A
version counts only once its ``applied`` table is committed (written last), so a run that
dies halfway leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.functions.time import utc_date
from termrank.operators.corpus import document_terms, project_corpus
from termrank.session import materialize
from termrank.sources.fs import child_names, exists

COUNTS_SCHEMA = "batch_date date, category string, term string, a bigint"
APPLIED_SCHEMA = "batch_date date, records bigint"

# A date with more records is counted where its records are; smaller ones are brought together,
# about so many records to a task.
LARGE_DATE = 200_000
TASK_RECORDS = 25_000


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version number under ``root``, or None."""
    versions = []
    for name in child_names(spark, root):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/applied/_SUCCESS"):
            versions.append(int(name[2:]))
    return max(versions) if versions else None


def read_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int | None]:
    """``(counts, applied_dates, version)`` of the newest committed version (empty if none)."""
    version = current_version(spark, root)
    if version is None:
        return (
            spark.createDataFrame([], COUNTS_SCHEMA),
            spark.createDataFrame([], APPLIED_SCHEMA),
            None,
        )
    base = f"{root}/v={version}"
    return spark.read.parquet(f"{base}/counts"), spark.read.parquet(f"{base}/applied"), version


def daily_counts(dated: DataFrame, pending: DataFrame, stop: DataFrame) -> DataFrame:
    """``batch_date, category, term, a`` of the ``pending`` dates (``batch_date, records``).

    Few records of one date lie together in the reviews, so a task that counted them there would
    hold nearly every pair of every record. The texts of small dates are sent by date and
    category first, and each task counts its own to the end. A large date has enough records in
    every task for their pairs to be combined before they are sent.
    """
    def counted(dates: DataFrame, tasks: int | None) -> DataFrame:
        records = dated.join(dates, "batch_date", "left_semi")
        corpus = project_corpus(records, id_col=None, extra_cols=("batch_date",))
        corpus = corpus if tasks is None else corpus.repartition(tasks, "batch_date", "category")
        return document_terms(corpus, stop).groupBy("batch_date", "category", "term").agg(F.count(F.lit(1)).alias("a"))

    small, large = pending.where(F.col("records") <= LARGE_DATE), pending.where(F.col("records") > LARGE_DATE)
    tasks = -(-(small.agg(F.sum("records")).first()[0] or 0) // TASK_RECORDS)
    if large.isEmpty():
        return counted(small, tasks)
    return counted(small, tasks).unionByName(counted(large, None)) if tasks else counted(large, None)


def apply_daily_batches(
    spark: SparkSession,
    reviews: DataFrame,
    stop: DataFrame,
    root: str,
    through: dt.date | None = None,
) -> DataFrame:
    """Count every new or grown arrival date (up to ``through``) and return all counts.

    Output: ``category, term, a, last_date``, where ``last_date`` is the newest date whose
    records contain the pair. All pending dates are counted in one distributed pass.
    """
    root = root.rstrip("/")
    counts, applied, _ = read_state(spark, root)
    dated = reviews.withColumn("batch_date", utc_date("arrival_time"))
    if through is not None:
        dated = dated.where(F.col("batch_date") <= F.lit(through))
    sizes = dated.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records"))
    pending = materialize(sizes.join(applied, ["batch_date", "records"], "left_anti"), "pending_dates")
    if pending.isEmpty():
        return _total(counts)
    new = daily_counts(dated, pending, stop)
    # Past any version that a run left unfinished: nothing written earlier is replaced.
    target = f"{root}/v={1 + max([0, *(int(n[2:]) for n in child_names(spark, root) if n.startswith('v='))])}"
    for name, kept, added in (("counts", counts, new), ("applied", applied, pending)):
        merged = kept.join(pending, "batch_date", "left_anti").unionByName(added)
        merged.write.parquet(f"{target}/{name}")
    return _total(spark.read.parquet(f"{target}/counts"))


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("category", "term").agg(F.sum("a").alias("a"), F.max("batch_date").alias("last_date"))
