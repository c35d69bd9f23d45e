"""Streaming jobs over review records and raw review lines.

Each ``start_*`` function takes a streaming DataFrame, a checkpoint folder and an output
folder, and returns the running :class:`StreamingQuery`. ``read_*`` functions give the
current result from the output folder at any time. ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` drains what is there and stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termrank.functions.time import days_after, utc_day_start
from termrank.operators import corpus as corpus_ops
from termrank.operators import counts, scoring
from termrank.sources import review_lines as raw_lines
from termrank.sources.fs import is_dir
from termrank.streaming.sinks import (
    compact,
    publish,
    read_current,
    read_log,
    read_published,
    write_batch,
)

DEFAULT_TRIGGER = {"availableNow": True}


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream of its files.

    The schema is taken from the table once, so the stream never infers it per batch.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if not is_dir(spark, path):
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, mode: str, checkpoint: str, handler, trigger) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler).trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


# Corpus size ---------------------------------------------------------------------------------


def start_corpus_count(reviews: DataFrame, checkpoint: str, out: str, trigger=None) -> StreamingQuery:
    """Keep N, the number of records received, in ``out``; the running count lives in state."""
    totals = reviews.groupBy().agg(F.count(F.lit(1)).alias("n"))
    return _start(
        totals, "complete", checkpoint, lambda df, batch_id: write_batch(df, out, batch_id), trigger
    )


def read_corpus_count(spark: SparkSession, out: str) -> DataFrame:
    """The count of the newest batch, or 0 when nothing was received yet."""
    log = read_log(spark, out, "n bigint")
    newest = log.agg(F.max_by("n", "batch_id").alias("n"))
    return newest.select(F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# Document frequency ------------------------------------------------------------------------


def start_document_frequency(
    reviews: DataFrame, stop: DataFrame, checkpoint: str, out: str, trigger=None
) -> StreamingQuery:
    """Per-(category, term) record counts; each batch appends the pairs it changed to ``out``."""
    corpus = corpus_ops.project_corpus(reviews)
    pairs = counts.pair_counts(corpus_ops.document_terms(corpus, stop))
    return _start(
        pairs, "update", checkpoint, lambda df, batch_id: write_batch(df, out, batch_id), trigger
    )


DOCUMENT_FREQUENCY_SCHEMA = "category string, term string, a bigint"


def read_document_frequency(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: the newest value of every pair (from the newest snapshot on)."""
    return read_current(spark, out, ["category", "term"], DOCUMENT_FREQUENCY_SCHEMA)


def compact_document_frequency(spark: SparkSession, out: str) -> int | None:
    """Snapshot the current counts so later reads skip the batches before it."""
    return compact(spark, out, ["category", "term"], DOCUMENT_FREQUENCY_SCHEMA)


# Top terms -------------------------------------------------------------------------------------


def _label_and_pair_counts(reviews: DataFrame, stop: DataFrame) -> DataFrame:
    """One running aggregate feeding both cells: rows with a term count (category, term) pairs,
    rows with a null term count the category's records."""
    corpus = corpus_ops.project_corpus(reviews)
    terms = corpus_ops.document_terms(corpus, stop).select("category", "term")
    records = corpus.select("category", F.lit(None).cast("string").alias("term"))
    return terms.unionByName(records).groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("a")
    )


def top_terms_from_counts(state: DataFrame, k: int = 75) -> DataFrame:
    """Top ``k`` per category by document chi-square from the running counts."""
    pairs = state.where(F.col("term").isNotNull())
    sizes = state.where(F.col("term").isNull()).select("category", F.col("a").alias("m"))
    n = sizes.select(F.sum("m")).scalar()
    cells = counts.contingency_cells(pairs, sizes, n)
    return scoring.top_terms(scoring.chi_square_scores(cells), k)


def start_top_terms(
    reviews: DataFrame, stop: DataFrame, checkpoint: str, out: str, k: int = 75, trigger=None
) -> StreamingQuery:
    """Keep the top ``k`` ranking current: after each batch the published ranking is replaced.

    The running counts are a stateful aggregate restored from the checkpoint on restart. In
    complete output mode each batch hands over the whole current count table straight from
    the state store, so republishing costs one pass over the state, however many batches
    came before. After every batch the ranking is published as a new version under
    ``<out>/published``; readers take the newest complete one, so a batch that fails while
    publishing never leaves them without a ranking.
    """
    published = f"{out.rstrip('/')}/published"

    def handle(df: DataFrame, batch_id: int) -> None:
        state = df.persist()
        publish(top_terms_from_counts(state, k), published, batch_id)
        state.unpersist()

    return _start(_label_and_pair_counts(reviews, stop), "complete", checkpoint, handle, trigger)


TOP_TERMS_SCHEMA = "category string, rank int, term string, chi2 double"


def read_top_terms(spark: SparkSession, out: str) -> DataFrame:
    """The ranking published after the newest completed batch (empty before the first)."""
    return read_published(spark, f"{out.rstrip('/')}/published", TOP_TERMS_SCHEMA)


# Raw line validation ---------------------------------------------------------------------------


def start_quarantine(lines: DataFrame, checkpoint: str, out: str, trigger=None) -> StreamingQuery:
    """Classify raw lines as they arrive: good records, quarantined lines and the full ledger.

    Writes ``<out>/good`` (ok records), ``<out>/quarantine`` (malformed lines with file, line
    and raw value) and ``<out>/lines`` (every line with its status), one folder per batch.
    """
    root = out.rstrip("/")

    def handle(df: DataFrame, batch_id: int) -> None:
        classified = raw_lines.classify_review_lines(df).persist()
        write_batch(
            classified.select("line_id", "file_name", "line_no", "status", "category", "text"),
            f"{root}/lines",
            batch_id,
        )
        write_batch(
            classified.where(F.col("status") == "ok").select(
                "line_id", "file_name", "line_no", "category", "text"
            ),
            f"{root}/good",
            batch_id,
        )
        write_batch(
            classified.where(F.col("status") == "malformed").select(
                "line_id", "file_name", "line_no", "value"
            ),
            f"{root}/quarantine",
            batch_id,
        )
        classified.unpersist()

    return _start(lines, "append", checkpoint, handle, trigger)


def read_quarantine_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every line processed so far with its status, category and text."""
    log = read_log(
        spark,
        f"{out.rstrip('/')}/lines",
        "line_id bigint, file_name string, line_no bigint, status string, category string, text string",
    )
    return log.drop("batch_id")


# Daily volume with a lateness allowance ----------------------------------------------------------


def start_windowed_volume(
    reviews: DataFrame, checkpoint: str, out: str, lateness_days: int = 2, trigger=None
) -> StreamingQuery:
    """Daily record counts per category by review time, with a lateness allowance on arrival.

    A record counts in the UTC day of its ``review_time`` when it arrives no later than the
    day's end plus ``lateness_days``; a later record is counted in ``late`` instead. Whether a
    record is late depends only on its own two times, so the result does not depend on how
    the stream is batched. After each batch the changed windows are logged under
    ``<out>/windows`` and ``<out>/final`` is replaced by the windows whose allowance has
    passed on the stream's clock (the newest arrival time seen): those rows are final, since
    any record still to come for them is late by definition. The running state holds one
    row per day and category; in complete output mode each batch receives it whole, so the
    current tables are republished without re-reading earlier output. Both are published
    as a new version per batch (``<out>/windows`` and ``<out>/final``), and readers take
    the newest complete version.
    """
    root = out.rstrip("/")
    start = utc_day_start("review_time")
    rows = reviews.select(
        start.alias("window_start"),
        F.coalesce("category", F.lit("")).alias("category"),
        (F.col("arrival_time") > days_after(start, 1 + lateness_days)).alias("_late"),
        "arrival_time",
    )
    volume = rows.groupBy("window_start", "category").agg(
        F.count(F.when(~F.col("_late"), 1)).alias("reviews"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
        F.max("arrival_time").alias("last_arrival"),
    )

    def handle(df: DataFrame, batch_id: int) -> None:
        publish(df, f"{root}/windows", batch_id)
        current = read_published(df.sparkSession, f"{root}/windows")
        clock = current.select(F.max("last_arrival")).scalar()
        deadline = days_after("window_start", 1 + lateness_days)
        publish(current.where(deadline < clock).drop("last_arrival"), f"{root}/final", batch_id)

    return _start(volume, "complete", checkpoint, handle, trigger)


WINDOW_SCHEMA = "window_start timestamp, category string, reviews bigint, late bigint"


def read_windowed_volume(spark: SparkSession, out: str) -> DataFrame:
    """Current counts of every window seen so far, final or still open."""
    windows = read_published(
        spark, f"{out.rstrip('/')}/windows", f"{WINDOW_SCHEMA}, last_arrival timestamp"
    )
    return windows.drop("last_arrival")


def read_final_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows whose lateness allowance had passed at the newest completed batch."""
    return read_published(spark, f"{out.rstrip('/')}/final", WINDOW_SCHEMA)


# First appearance of terms ------------------------------------------------------------------------


def start_term_first_seen(
    reviews: DataFrame, stop: DataFrame, checkpoint: str, out: str, trigger=None
) -> StreamingQuery:
    """Per (category, term): earliest review time and record count, kept over the stream.

    Both aggregates are order-independent, so any arrival order gives the same final table.
    """
    corpus = corpus_ops.project_corpus(reviews, extra_cols=("review_time",))
    first_seen = corpus_ops.document_terms(corpus, stop).groupBy("category", "term").agg(
        F.min("review_time").alias("first_seen"), F.count(F.lit(1)).alias("docs")
    )
    return _start(
        first_seen, "update", checkpoint, lambda df, batch_id: write_batch(df, out, batch_id), trigger
    )


FIRST_SEEN_SCHEMA = "category string, term string, first_seen timestamp, docs bigint"


def read_term_first_seen(spark: SparkSession, out: str) -> DataFrame:
    """The current first-seen table (from the newest snapshot on)."""
    return read_current(spark, out, ["category", "term"], FIRST_SEEN_SCHEMA)


def compact_term_first_seen(spark: SparkSession, out: str) -> int | None:
    """Snapshot the current first-seen table so later reads skip the batches before it."""
    return compact(spark, out, ["category", "term"], FIRST_SEEN_SCHEMA)
