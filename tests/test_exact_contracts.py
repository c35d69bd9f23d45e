"""Cases at the edges: several objects on a line, late records, clock changes, odd labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termrank.functions.time import days_after
from termrank.operators.corpus import project_corpus
from termrank.operators.counts import contingency_table, document_frequency
from termrank.operators.profile import label_variants
from termrank.operators.scoring import chi_square_scores
from termrank.plans.incremental import apply_daily_batches
from termrank.plans.queries import sampled_records
from termrank.sources.tables import read_table


@pytest.mark.parametrize("fraction, seed", [(0.1, 1), (0.1, 2), (0.5, 7)])
def test_a_sample_is_one_set_of_records(spark, sf001, fraction, seed):
    reviews = read_table(spark, sf001, "reviews")
    records = sampled_records(reviews, fraction, seed)
    stop = spark.createDataFrame([("the",)], "term string")
    cells = contingency_table(project_corpus(records), stop)
    low, n = cells.select(F.least(F.min("a"), F.min("b"), F.min("c"), F.min("d")), F.max("n")).first()
    assert low >= 0 and n == records.count()
    assert abs(n / reviews.count() - fraction) < 0.1


def test_records_arriving_later_on_an_applied_day_are_counted(spark, tmp_path):
    rows = [(i, "Tea", f"mint cup{i}", dt.datetime(2015, 1, 1 + i // 4, i % 4 * 5)) for i in range(8)]
    stop = spark.createDataFrame([("the",)], "term string")
    frame = lambda r: spark.createDataFrame(r, "review_id long, category string, review_text string, arrival_time timestamp")
    for seen in (2, 6, 8, 8):
        got = apply_daily_batches(spark, frame(rows[:seen]), stop, str(tmp_path))
        true = document_frequency(project_corpus(frame(rows[:seen])), stop)
        assert {r[:3] for r in got.select("category", "term", "a").collect()} == {r[:3] for r in true.collect()}


def test_days_have_24_hours_whatever_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        start = F.timestamp_seconds(F.lit(1_425_686_400))  # 2015-03-07, a day before the clocks change
        assert spark.range(1).select(F.unix_seconds(days_after(start, 3))).first()[0] == 1_425_686_400 + 3 * 86_400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_zero_denominator_fails_even_a_count(spark):
    cells = spark.createDataFrame([("Tea", "mint", 1, 0, 0, 0, 1)], "category string, term string, a long, b long, c long, d long, n long")
    with pytest.raises(Exception, match="denominator is zero"):
        chi_square_scores(cells, on_zero_denominator="error").count()
