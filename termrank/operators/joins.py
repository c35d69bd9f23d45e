"""Joins with a small side: broadcast only after the side's size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast; larger sides take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (default :data:`BROADCAST_MAX_ROWS`).

    Reads no more than ``max_rows + 1`` rows of a written table; an aggregate or a join is
    computed first, so write such a side once where it is used again.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    A side above the bound is joined by shuffle (sort-merge, with AQE's skew
    split), so nothing unbounded is ever shipped to every executor.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def drop_stop_words(tokens: DataFrame, stop: DataFrame, col: str = "term") -> DataFrame:
    """Rows of ``tokens`` whose ``col`` is not a stop word (exact, case-sensitive match)."""
    stop_side = broadcast_if_small(stop.select(F.col("term").alias(col)).distinct())
    return tokens.join(stop_side, col, "left_anti").select(*tokens.columns)


def stop_set(stop: DataFrame, max_rows: int | None = None):
    """The stop words as one array column (a scalar subquery), or None above ``max_rows``.

    Lets a per-record check such as ``array_except(tokens, stop_set)`` run inside the row,
    with no record id and no join; the set is computed once and shipped like a broadcast.
    """
    words = stop.select("term").distinct()
    if not has_at_most(words, max_rows):
        return None
    return words.select(F.coalesce(F.collect_list("term"), F.array())).scalar()
