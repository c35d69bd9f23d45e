"""Profiles of small made-up reviews against rows worked out by hand."""

from datetime import datetime, timezone

import pytest

from termrank.operators import profile
from termrank.operators.corpus import project_corpus


def _at(month, day, hour=0):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


# Review 1 was delivered twice; review 4 has no text and no category.
REVIEWS = [
    (1, "Tea", "The pear, the PEAR", _at(1, 1), _at(1, 1, 6)),
    (1, "Tea", "The pear, the PEAR", _at(1, 1), _at(1, 4)),
    (2, "Tea", "the", _at(1, 31), _at(2, 1)),
    (3, "Tools", "the", _at(2, 1), _at(2, 3, 12)),
    (4, None, None, _at(2, 1), _at(2, 1)),
]


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame(
        REVIEWS, "review_id long, category string, review_text string, review_time timestamp, arrival_time timestamp"
    )


@pytest.fixture()
def stop(spark):
    return spark.createDataFrame([("the",), ("unused",)], "term string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_corpus_stats(reviews, stop):
    # category, docs, distinct_reviews, empty_docs, raw_tokens, kept_tokens, distinct_terms
    assert _rows(profile.corpus_stats_by_category(project_corpus(reviews), stop)) == [
        ("", 1, 1, 1, 0, 0, 0), ("Tea", 3, 2, 1, 9, 4, 1), ("Tools", 1, 1, 1, 1, 0, 0),
    ]


def test_stopword_hits(reviews, stop):
    assert _rows(profile.stopword_hits(project_corpus(reviews), stop)) == [("the", 6, 4), ("unused", 0, 0)]


def test_repeated_texts(reviews):
    assert _rows(profile.repeated_texts(reviews)) == [("the", 2, 2)]


def test_late_arrivals(reviews):
    got = [(str(month)[:7], *rest) for month, *rest in _rows(profile.late_arrivals_by_category(reviews))]
    assert got == [("2024-01", "Tea", 3, 1, 3.0), ("2024-02", "", 1, 0, 0.0), ("2024-02", "Tools", 1, 1, 2.5)]
