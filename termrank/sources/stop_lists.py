"""Stop-word files: one word per line, trimmed of white space, never lower-cased."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import strip_whitespace


def load_stop_list(stop_lines: DataFrame) -> DataFrame:
    """One row per (list_name, distinct word) of stop-file lines.

    A word is the line with leading and trailing Unicode white space removed (tabs and
    carriage returns included); lines left empty are dropped. Case and every other
    character are kept, so ``And`` and ``and`` are different words.
    Input columns: ``list_name``, ``value``. Output: ``list_name``, ``term``.
    """
    return (
        stop_lines.select("list_name", strip_whitespace("value").alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def stop_terms(stop_lines: DataFrame, lists: Iterable[str] = ("default",)) -> DataFrame:
    """The distinct words of the named lists, as one ``term`` column."""
    names = list(lists)
    return (
        load_stop_list(stop_lines.where(F.col("list_name").isin(names)))
        .select("term")
        .distinct()
    )


def read_stop_file(spark, path: str) -> DataFrame:
    """A stop-word text file (or folder of files) as stop lines of one list named ``default``."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.lit("default").alias("list_name"), "value"
    )
