"""Scalar expressions: tokenizer, white-space stripping, formatting and the chi-square formula."""

import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termrank.functions.chi import chi_square
from termrank.functions.text import format_two_decimals, strip_whitespace, tokenize


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("don't", ["don", "t"]),
        ("mp3 a_b", ["mp", "a", "b"]),
        ("café", ["caf"]),
        ("&quot;", ["quot"]),
        ("İzmir", ["zmir"]),
        ("Kelvin", ["elvin"]),
        ("Hello, WORLD--again", ["hello", "world", "again"]),
        ("", []),
        ("123 !!", []),
    ],
)
def test_tokenize(spark, text, tokens):
    assert _one(spark, tokenize(F.col("s")), text) == tokens


@given(st.text(alphabet=st.sampled_from(list("aZ9 _-'éİK\n\t.")), max_size=40))
@settings(max_examples=40, deadline=None)
def test_tokenize_matches_letter_runs(spark, text):
    expected = [t.lower() for t in re.findall("[A-Za-z]+", text)]
    assert _one(spark, tokenize(F.col("s")), text) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("\tthe", "the"), ("very \r", "very"), ("  ", ""), ("a b", "a b"), ("　x ", "x"), ("x\n", "x")],
)
def test_strip_whitespace(spark, value, expected):
    assert _one(spark, strip_whitespace(F.col("s")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(0.125, "0.13"), (-9.375, "-9.37"), (-0.001, "0.00"), (1e7, "10000000.00"), (642.4, "642.40"), (0.0, "0.00")],
)
def test_two_decimals(spark, value, expected):
    assert _one(spark, format_two_decimals(F.col("s")), value, "s double") == expected


@pytest.mark.parametrize(
    "a,b,c,d,expected",
    [
        (2, 0, 498, 78329, 313.32),
        (5, 0, 495, 78329, 783.34),
        (2, 1, 498, 78328, 207.55),
        (4, 2, 496, 78327, 415.12),
        (3, 0, 913, 77913, 255.18),
        (3, 0, 1371, 77455, 169.12),
    ],
)
def test_formula_anchors(spark, a, b, c, d, expected):
    df = spark.createDataFrame([(a, b, c, d, a + b + c + d)], "a long, b long, c long, d long, n long")
    assert round(df.select(chi_square().alias("x")).first()["x"], 2) == expected


def test_no_overflow(spark):
    a = d = 4_000_000_000
    b = c = 1_000_000_000
    df = spark.createDataFrame([(a, b, c, d, a + b + c + d)], "a long, b long, c long, d long, n long")
    assert df.select(chi_square().alias("x")).first()["x"] == pytest.approx(3.6e9, rel=1e-12)


def _exact(a, b, c, d):
    n = a + b + c + d
    den = (a + b) * (a + c) * (b + d) * (c + d)
    num = a * d - b * c
    if num == 0 or den == 0:
        return 0.0
    return float(Fraction(n * num * num, den))


@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=4, max_size=4))
@settings(max_examples=30, deadline=None)
def test_formula_matches_exact_arithmetic(spark, cells):
    a, b, c, d = cells
    df = spark.createDataFrame([(a, b, c, d, a + b + c + d)], "a long, b long, c long, d long, n long")
    got = df.select(chi_square().alias("x")).first()["x"]
    expected = _exact(a, b, c, d)
    assert math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-300)


def test_calendar_queries_ignore_the_session_time_zone(spark, sf001):
    from termrank.plans import queries

    def snapshot():
        return (
            sorted(tuple(r) for r in queries.late_arrivals_by_category(spark, sf001).collect()),
            sorted(tuple(r) for r in queries.windowed_category_volume(spark, sf001).collect()),
            queries.top_terms_monthly(spark, sf001).groupBy("month").count().orderBy("month").collect(),
        )

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_helpfulness_label_handles_odd_vote_pairs(spark):
    from termrank.functions.labels import helpfulness_label

    cases = [
        (None, "unrated"),
        ([], "unrated"),
        ([3], "unrated"),
        ([1, 2, 3], "unrated"),
        ([0, 0], "unrated"),
        ([None, 4], "unrated"),
        ([2, None], "unrated"),
        ([2, 4], "helpful"),
        ([4, 4], "helpful"),
        ([1, 4], "unhelpful"),
        ([0, 7], "unhelpful"),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, helpful array<bigint>")
    got = {r.i: r.label for r in df.select("i", helpfulness_label().alias("label")).collect()}
    assert got == {i: label for i, (_, label) in enumerate(cases)}
