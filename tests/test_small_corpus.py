"""Hand-checked cells and scores on tiny corpora built in the test, both counting modes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termrank.operators.corpus import project_corpus
from termrank.operators.counts import contingency_table
from termrank.operators.scoring import chi_square_scores, top_terms

# Ten made-up reviews: punctuation, case, digits, an empty text, a missing text and label.
SMALL = [
    ("Tools", "The drill, the DRILL!"),
    ("Tools", "a great drill"),
    ("Tools", "18V"),
    ("Tea", "Great aroma w/ mint"),
    ("Tea", "It isn't mint"),
    ("Tea", ""),
    ("Toys", "great-puzzle"),
    ("Toys", None),
    (None, "puzzle"),
    ("Quiet", "the 123"),
]
SMALL_STOP = ["a", "isn", "it", "t", "the", "v"]


def _corpus(spark, rows):
    reviews = spark.createDataFrame(
        [(i, c, t) for i, (c, t) in enumerate(rows)], "review_id long, category string, review_text string"
    )
    return project_corpus(reviews)


def _stop(spark, words):
    return spark.createDataFrame([(w,) for w in words], "term string")


def _cells(spark, counting):
    cells = contingency_table(_corpus(spark, SMALL), _stop(spark, SMALL_STOP), counting=counting)
    return {(r.category, r.term): (r.a, r.b, r.c, r.d) for r in cells.collect()}


EXPECTED = {
    # (category, term): (occurrence cells, occurrence chi2, document cells, document chi2)
    ("", "puzzle"): ((1, 1, 0, 8), 4.444444, (1, 1, 0, 8), 4.444444),
    ("Tea", "mint"): ((2, 0, 3, 5), 2.5, (2, 0, 1, 7), 5.833333),
    ("Tea", "aroma"): ((1, 0, 4, 5), 1.111111, (1, 0, 2, 7), 2.592593),
    ("Tea", "w"): ((1, 0, 4, 5), 1.111111, (1, 0, 2, 7), 2.592593),
    ("Tea", "great"): ((1, 2, 4, 3), 0.476190, (1, 2, 2, 5), 0.022676),
    ("Tools", "drill"): ((3, 0, 1, 6), 6.428571, (2, 0, 1, 7), 5.833333),
    ("Tools", "great"): ((1, 2, 3, 4), 0.079365, (1, 2, 2, 5), 0.022676),
    ("Toys", "puzzle"): ((1, 1, 1, 7), 1.406250, (1, 1, 1, 7), 1.406250),
    ("Toys", "great"): ((1, 2, 1, 6), 0.476190, (1, 2, 1, 6), 0.476190),
}


@pytest.mark.parametrize("counting,cell_at,score_at", [("occurrence", 0, 1), ("document", 2, 3)])
def test_cells_and_scores(spark, counting, cell_at, score_at):
    cells = _cells(spark, counting)
    assert set(cells) == set(EXPECTED)
    for key, expected in EXPECTED.items():
        assert cells[key] == expected[cell_at], key
    corpus = _corpus(spark, SMALL)
    table = contingency_table(corpus, _stop(spark, SMALL_STOP), counting=counting)
    assert {r.n for r in table.collect()} == {10}
    scores = {(r.category, r.term): r.chi2 for r in chi_square_scores(table).collect()}
    for key, expected in EXPECTED.items():
        assert scores[key] == pytest.approx(expected[score_at], abs=1e-6), key


# Made-up rows where occurrence counting gives a negative d and a zero denominator.
NEGATIVE = [("X", "red red red blue"), ("Y", "green"), ("Y", "blue")]


def test_negative_score_and_zero_denominator(spark):
    corpus = _corpus(spark, NEGATIVE)
    stop = _stop(spark, [])
    occ = contingency_table(corpus, stop, counting="occurrence")
    scores = {(r.category, r.term): r.chi2 for r in chi_square_scores(occ).collect()}
    assert scores[("X", "red")] == 0.0
    assert scores[("X", "blue")] == pytest.approx(-9.375)
    assert scores[("Y", "blue")] == pytest.approx(0.75)
    doc = contingency_table(corpus, stop, counting="document")
    dscores = {(r.category, r.term): r.chi2 for r in chi_square_scores(doc).collect()}
    assert dscores[("X", "red")] == pytest.approx(3.0)
    assert dscores[("X", "blue")] == pytest.approx(0.75)
    strict = chi_square_scores(occ, on_zero_denominator="error")
    with pytest.raises(Exception, match="denominator is zero for category 'X' and term 'red'"):
        strict.collect()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    import os

    from pyspark.sql import functions as F

    from termrank.sources.stop_lists import stop_terms

    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    stop = stop_terms(spark.read.parquet(os.path.join(sf001, "stop_lines.parquet")))

    def ranked(df):
        cells = contingency_table(project_corpus(df), stop, counting="occurrence")
        return sorted(tuple(r) for r in top_terms(chi_square_scores(cells)).collect())

    one = ranked(reviews.coalesce(1))
    shuffled = ranked(reviews.orderBy(F.xxhash64("review_id", "arrival_time")).repartition(7))
    assert one == shuffled


def test_flagged_terms_give_document_and_occurrence_counts(spark):
    from pyspark.sql import functions as F

    from termrank.operators.corpus import flagged_terms
    from termrank.operators.counts import document_frequency, term_counts

    # Made-up texts: repeats in and across records, case variants, a duplicate record, empties.
    rows = SMALL + [("Tea", "mint MINT mint tea, Tea"), ("Tea", "mint MINT mint tea, Tea"), ("Tea", "b a b a")]
    corpus = _corpus(spark, rows)
    stop = _stop(spark, SMALL_STOP)
    flagged = flagged_terms(corpus, stop).groupBy("category", "term").agg(
        F.count(F.when(F.col("first"), 1)).alias("docs"), F.count(F.lit(1)).alias("occ")
    )
    got = {(r.category, r.term): (r.docs, r.occ) for r in flagged.collect()}
    docs = {(r.category, r.term): r.a for r in document_frequency(corpus, stop).collect()}
    occ = {(r.category, r.term): r.a for r in term_counts(corpus, stop).collect()}
    assert got == {key: (docs[key], occ[key]) for key in occ}
    assert got[("Tea", "mint")] == (4, 8)


def _python_counts(rows, stop):
    """Record and occurrence counts per (category, term), computed directly in Python."""
    import re
    from collections import Counter

    docs, occ = Counter(), Counter()
    for category, text in rows:
        label = category if category is not None else ""
        tokens = [t.lower() for t in re.findall("[A-Za-z]+", text or "")]
        kept = [t for t in tokens if t not in stop]
        occ.update((label, t) for t in kept)
        docs.update((label, t) for t in set(kept))
    return {key: (docs[key], occ[key]) for key in occ}


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B", None]),
            st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("abAB ,'9é")), max_size=30)),
        ),
        max_size=12,
    )
)
@settings(max_examples=25, deadline=None)
def test_flagged_terms_match_direct_counting(spark, rows):
    from pyspark.sql import functions as F

    from termrank.operators.corpus import flagged_terms

    stop = ["b"]
    flagged = flagged_terms(_corpus(spark, rows), _stop(spark, stop)).groupBy("category", "term").agg(
        F.count(F.when(F.col("first"), 1)).alias("docs"), F.count(F.lit(1)).alias("occ")
    )
    got = {(r.category, r.term): (r.docs, r.occ) for r in flagged.collect()}
    assert got == _python_counts(rows, set(stop))
