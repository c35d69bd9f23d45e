"""Reading the landed tables (Parquet) of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``reviews`` table."""
    return read_table(spark, data_dir, "reviews")
