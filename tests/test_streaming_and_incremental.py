"""Streams stopped and restarted between batches, and the daily upsert resumed after a stop."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termrank.operators.corpus import project_corpus
from termrank.operators.counts import document_frequency
from termrank.operators.scoring import chi_square_scores, top_terms
from termrank.operators.counts import contingency_table
from termrank.plans import incremental
from termrank.plans.incremental import apply_daily_batches, current_version
from termrank.session import work_path
from termrank.sources.stop_lists import stop_terms
from termrank.streaming import jobs

from .conftest import rows


def _inputs(spark, data_dir):
    reviews = spark.read.parquet(os.path.join(data_dir, "reviews.parquet"))
    stop = stop_terms(spark.read.parquet(os.path.join(data_dir, "stop_lines.parquet")))
    return reviews, stop


def _write_part(df, path, part):
    df.where(F.pmod(F.xxhash64("review_id"), F.lit(2)) == part).repartition(3).write.mode("append").parquet(path)


def test_streams_survive_a_restart(spark, sf001):
    reviews, stop = _inputs(spark, sf001)
    root = work_path(spark, "tests", "stream-restart", unique=True)
    source = f"{root}/source"
    _write_part(reviews, source, 0)
    trigger = {"availableNow": True}

    def run_all():
        stream = jobs.table_stream(spark, source, max_files_per_trigger=1)
        queries = [
            jobs.start_corpus_count(stream, f"{root}/ck/count", f"{root}/out/count", trigger),
            jobs.start_document_frequency(stream, stop, f"{root}/ck/df", f"{root}/out/df", trigger),
            jobs.start_top_terms(stream, stop, f"{root}/ck/top", f"{root}/out/top", trigger=trigger),
        ]
        for q in queries:
            q.awaitTermination()

    run_all()
    first = jobs.read_corpus_count(spark, f"{root}/out/count").first()["n"]
    assert 0 < first < reviews.count()
    before = rows(jobs.read_document_frequency(spark, f"{root}/out/df"))
    assert jobs.compact_document_frequency(spark, f"{root}/out/df") is not None
    assert rows(jobs.read_document_frequency(spark, f"{root}/out/df")) == before
    _write_part(reviews, source, 1)
    run_all()
    assert jobs.read_corpus_count(spark, f"{root}/out/count").first()["n"] == reviews.count()
    corpus = project_corpus(reviews)
    assert rows(jobs.read_document_frequency(spark, f"{root}/out/df")) == rows(document_frequency(corpus, stop))
    expected_top = top_terms(chi_square_scores(contingency_table(corpus, stop)))
    assert rows(jobs.read_top_terms(spark, f"{root}/out/top")) == rows(expected_top)
    run_all()
    assert jobs.read_corpus_count(spark, f"{root}/out/count").first()["n"] == reviews.count()


def test_daily_upsert_resumes_and_is_idempotent(spark, sf001):
    reviews, stop = _inputs(spark, sf001)
    root = work_path(spark, "tests", "upsert", unique=True)
    dates = sorted(r[0] for r in reviews.select(F.to_date("arrival_time")).distinct().collect())
    middle = dates[len(dates) // 2]
    apply_daily_batches(spark, reviews, stop, root, through=middle)
    assert current_version(spark, root) == 1
    partial = spark.read.parquet(f"{root}/v=1/counts")
    assert partial.agg(F.max("batch_date")).first()[0] <= middle
    final = apply_daily_batches(spark, reviews, stop, root)
    again = apply_daily_batches(spark, reviews, stop, root)
    assert current_version(spark, root) == 2
    corpus = project_corpus(reviews, extra_cols=("arrival_time",))
    expected = (
        document_frequency(corpus.withColumn("d", F.to_date("arrival_time")).drop("arrival_time"), stop)
    )
    assert rows(final.select("category", "term", "a")) == rows(expected)
    assert rows(again) == rows(final)
    applied = spark.read.parquet(f"{root}/v=2/applied")
    assert applied.count() == len(dates)
    assert isinstance(final.first()["last_date"], dt.date)


def test_windowed_volume_and_first_seen_streams(spark, sf001):
    from termrank.operators.profile import term_first_seen, windowed_category_volume

    reviews, stop = _inputs(spark, sf001)
    root = work_path(spark, "tests", "stream-windows", unique=True)
    source = f"{root}/source"
    _write_part(reviews, source, 1)
    trigger = {"availableNow": True}

    def run_all():
        stream = jobs.table_stream(spark, source, max_files_per_trigger=2)
        queries = [
            jobs.start_windowed_volume(stream, f"{root}/ck/w", f"{root}/out/w", trigger=trigger),
            jobs.start_term_first_seen(stream, stop, f"{root}/ck/f", f"{root}/out/f", trigger),
        ]
        for q in queries:
            q.awaitTermination()

    run_all()
    _write_part(reviews, source, 0)
    run_all()
    assert rows(jobs.read_windowed_volume(spark, f"{root}/out/w")) == rows(windowed_category_volume(reviews))
    final = jobs.read_final_windows(spark, f"{root}/out/w")
    clock = reviews.agg(F.max("arrival_time")).first()[0]
    assert final.count() > 0
    assert final.agg(F.max("window_start")).first()[0] < clock
    corpus = project_corpus(reviews, extra_cols=("review_time",))
    assert rows(jobs.read_term_first_seen(spark, f"{root}/out/f")) == rows(term_first_seen(corpus, stop))


def test_readers_skip_an_unfinished_published_version(spark):
    from termrank.streaming.sinks import publish, read_published

    root = work_path(spark, "tests", "published", unique=True)
    schema = "category string, n bigint"
    assert read_published(spark, root, schema).count() == 0
    publish(spark.createDataFrame([("Tea", 1)], schema), root, 0)
    publish(spark.createDataFrame([("Tea", 2)], schema), root, 1)
    # Batch 2 dies while writing: its files are there, its commit marker is not.
    publish(spark.createDataFrame([("Tea", 3)], schema), root, 2)
    os.remove(os.path.join(root, "batch_id=2", "attempt=0", "_SUCCESS"))
    assert [tuple(r) for r in read_published(spark, root).collect()] == [("Tea", 2)]
    publish(spark.createDataFrame([("Tea", 3)], schema), root, 2)
    assert [tuple(r) for r in read_published(spark, root).collect()] == [("Tea", 3)]


def test_replayed_batches_count_once_and_keep_earlier_files(spark):
    from termrank.streaming.sinks import compact, read_current, read_log, write_batch

    root = work_path(spark, "tests", "replayed", unique=True)
    schema = "category string, n bigint"
    for batch, n in ((0, 1), (1, 2), (1, 2)):
        write_batch(spark.createDataFrame([("Tea", n)], schema), root, batch)
    assert rows(read_log(spark, root)) == [("Tea", 1, 0), ("Tea", 2, 1)]
    assert sorted(os.listdir(os.path.join(root, "batch_id=1"))) == ["attempt=0", "attempt=1"]
    assert compact(spark, root, ["category"], schema) == compact(spark, root, ["category"], schema) == 1
    assert rows(read_current(spark, root, ["category"], schema)) == [("Tea", 2)]


def test_daily_upsert_leaves_an_unfinished_version_alone(spark, sf001):
    reviews, stop = _inputs(spark, sf001)
    root = work_path(spark, "tests", "upsert-unfinished", unique=True)
    os.makedirs(os.path.join(root, "v=1", "counts"))
    apply_daily_batches(spark, reviews, stop, root)
    assert current_version(spark, root) == 2
    assert os.listdir(os.path.join(root, "v=1", "counts")) == []


@pytest.mark.parametrize("large", [0, 3, 1000])
def test_dates_of_any_size_are_counted_once(spark, monkeypatch, large):
    monkeypatch.setattr(incremental, "LARGE_DATE", large)
    days = [dt.datetime(2015, 1, 1 + i % 3 * (i > 5), i % 24) for i in range(20)]
    rows_in = [("Tea", "mint mint cup", d) for d in days] + [(None, "mint", days[0]), ("Tea", None, days[0]), ("Tea", "lost", None)]
    reviews = spark.createDataFrame(rows_in, "category string, review_text string, arrival_time timestamp")
    dated = reviews.withColumn("batch_date", F.to_date("arrival_time"))
    pending = dated.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records"))
    got = incremental.daily_counts(dated, pending, spark.createDataFrame([("cup",)], "term string"))
    on = Counter(d.date() for d in days)
    assert rows(got) == rows(spark.createDataFrame([*((d, "Tea", "mint", n) for d, n in on.items()), (days[0].date(), "", "mint", 1)], "d date, c string, t string, a long"))


def test_small_dates_send_texts_and_not_terms(spark, sf001, capsys, monkeypatch):
    monkeypatch.setattr(incremental, "TASK_RECORDS", 1000)
    reviews, stop = _inputs(spark, sf001)
    dated = reviews.withColumn("batch_date", F.to_date("arrival_time"))
    pending = dated.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records"))
    incremental.daily_counts(dated, pending, stop).explain()
    plan = capsys.readouterr().out
    exchanged = [x for x in plan.splitlines() if "Exchange hashpartitioning(batch_date" in x]
    assert any("category" in x for x in exchanged) and not any("term" in x for x in exchanged)
