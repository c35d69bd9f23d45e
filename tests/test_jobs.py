"""Files written by whole jobs: report text, size file, score maps, per-run files, raw-file runs."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from termrank.operators.corpus import project_corpus

# Made-up reviews: two categories, a label with no kept token, an empty text.
REVIEWS = [
    (1, "Tea", "Green tea, mint tea"),
    (2, "Tea", "mint"),
    (3, "Tools", "drill drill bits"),
    (4, "Tools", "hammer"),
    (5, "Quiet", "the"),
    (6, "Tools", ""),
]


def _lines(spark, path):
    """The lines of a text output: its part files concatenated in name order."""
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8", newline="") as f:
            lines.extend(f.read().split("\n")[:-1])
    return lines


@pytest.fixture()
def inputs(spark):
    reviews = spark.createDataFrame(REVIEWS, "review_id long, category string, review_text string")
    stop = spark.createDataFrame([("the",)], "term string")
    return project_corpus(reviews), stop


def test_written_results_stay_with_their_call(spark, sf001, odd_dir):
    from termrank.plans import queries

    def fingerprint(df):
        return df.select(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]

    first = queries.dedupe_reviews(spark, sf001)
    before = fingerprint(first)
    second = queries.dedupe_reviews(spark, odd_dir)
    assert fingerprint(second) != before
    # The second call wrote its own folder, so the first result still reads its own rows.
    assert fingerprint(first) == before
