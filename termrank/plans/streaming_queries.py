"""Named streaming queries: each runs its stream over the table until it is drained, then
returns the current result. A fresh checkpoint and output folder under the work folder is
taken per call; the functions in :mod:`termrank.streaming.jobs` accept fixed ones to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termrank.plans.queries import _stop
from termrank.session import work_path
from termrank.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, "streams", name, unique=True)
    return f"{root}/checkpoint", f"{root}/out"


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def streaming_corpus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count kept current over the review stream."""
    checkpoint, out = _paths(spark, "corpus_count")
    stream = jobs.table_stream(spark, _table(data_dir, "reviews"))
    jobs.start_corpus_count(stream, checkpoint, out).awaitTermination()
    return jobs.read_corpus_count(spark, out)


def streaming_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category record counts of kept terms over the review stream."""
    checkpoint, out = _paths(spark, "document_frequency")
    stream = jobs.table_stream(spark, _table(data_dir, "reviews"))
    jobs.start_document_frequency(stream, _stop(spark, data_dir), checkpoint, out).awaitTermination()
    return jobs.read_document_frequency(spark, out)


def streaming_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 terms per category by document chi-square over all reviews received so far."""
    checkpoint, out = _paths(spark, "top_terms")
    stream = jobs.table_stream(spark, _table(data_dir, "reviews"))
    jobs.start_top_terms(stream, _stop(spark, data_dir), checkpoint, out).awaitTermination()
    return jobs.read_top_terms(spark, out)


def streaming_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines validated as they arrive; good and bad lines written apart."""
    checkpoint, out = _paths(spark, "quarantine")
    stream = jobs.table_stream(spark, _table(data_dir, "review_lines"))
    jobs.start_quarantine(stream, checkpoint, out).awaitTermination()
    return jobs.read_quarantine_lines(spark, out)


def windowed_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review counts per category over the review stream, late records counted apart."""
    checkpoint, out = _paths(spark, "windowed_volume")
    stream = jobs.table_stream(spark, _table(data_dir, "reviews"))
    jobs.start_windowed_volume(stream, checkpoint, out).awaitTermination()
    return jobs.read_windowed_volume(spark, out)


def streaming_term_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review time and record count of each kept term per category, over the stream."""
    checkpoint, out = _paths(spark, "term_first_seen")
    stream = jobs.table_stream(spark, _table(data_dir, "reviews"))
    jobs.start_term_first_seen(stream, _stop(spark, data_dir), checkpoint, out).awaitTermination()
    return jobs.read_term_first_seen(spark, out)
