"""Exactly-once micro-batch sinks: a change log keyed by batch id, snapshots of it, and
versioned publication of whole results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.sources.fs import child_names, exists

BATCH_COLUMN = "batch_id"


def _write_attempt(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the next ``attempt=<n>`` under ``folder``; earlier attempts stay untouched."""
    df.write.parquet(f"{folder}/attempt={len(child_names(df.sparkSession, folder))}")


def _complete(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The path of the newest complete attempt in each ``<name>=<number>`` folder, by number."""
    found = {}
    for folder in child_names(spark, root):
        if folder.startswith(f"{name}="):
            attempts = sorted(child_names(spark, f"{root}/{folder}"), key=lambda a: int(a.split("=")[1]), reverse=True)
            done = next((a for a in attempts if exists(spark, f"{root}/{folder}/{a}/_SUCCESS")), None)
            if done:
                found[int(folder.split("=")[1])] = f"{root}/{folder}/{done}"
    return found


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<root>/batch_id=<id>``.

    A replayed batch adds an attempt, and readers take the newest complete one, so every batch
    counts once and nothing written earlier is removed.
    """
    _write_attempt(df, f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_log(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All complete batches of a change log with their ``batch_id`` column (empty when none yet)."""
    root = root.rstrip("/")
    batches = _complete(spark, root, BATCH_COLUMN)
    if not batches:
        if schema is None:
            raise FileNotFoundError(f"no batches under {root}")
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    return spark.read.option("basePath", root).parquet(*batches.values()).drop("attempt")


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The current table of an update-mode change log: per key, the row of the newest batch.

    ``max_by`` aggregates partially before the shuffle, so a key updated in every batch never
    gathers its whole history in one place.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}.snapshots"


def read_current(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of a change log: its newest snapshot plus the batches after it.

    Only batches newer than the snapshot are read (the batch id is a partition column, so
    the filter prunes whole folders); without a snapshot the whole log is read.
    """
    log = read_log(spark, root, schema)
    snapshots = _complete(spark, _snapshots(root), "upto")
    if not snapshots:
        return latest_rows(log, keys)
    upto = max(snapshots)
    snapshot = spark.read.parquet(snapshots[upto]).withColumn(BATCH_COLUMN, F.lit(upto).cast("long"))
    recent = log.where(F.col(BATCH_COLUMN) > upto)
    return latest_rows(snapshot.unionByName(recent), keys)


def compact(spark: SparkSession, root: str, keys: list[str], schema: str) -> int | None:
    """Write the current table as a snapshot up to the newest batch; returns that batch id.

    Later reads start from the snapshot, so their cost no longer grows with the number of
    batches. Batches themselves are kept; retention is left to the owner of the folder.
    """
    log = read_log(spark, root, schema)
    newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    current = read_current(spark, root, keys, schema)
    _write_attempt(current, f"{_snapshots(root)}/upto={newest}")
    return int(newest)


def publish(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole current result as version ``batch_id`` under ``root``.

    :func:`read_published` only reads complete versions, so a batch that dies while writing
    leaves the previous version readable.
    """
    write_batch(df, root, batch_id)


def read_published(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest complete version under ``root`` (an empty frame of ``schema`` when none)."""
    versions = _complete(spark, root.rstrip("/"), BATCH_COLUMN)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"nothing published under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(versions[max(versions)])
