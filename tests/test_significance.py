"""Significant terms against a brute-force run of the step-up rule, and the tail probability."""

import math
import random

from pyspark.sql import functions as F

from termrank.functions.chi import chi_square_tail
from termrank.operators.significance import LEAST_EXPECTED, discoveries, significant_terms
from termrank.plans import queries


def tail(x):
    return math.erfc(math.sqrt(x / 2))


def brute_force(cells, q):
    """All four expected counts and every p-value in plain Python, sorted and cut at the limit."""
    tests = []
    for r in cells:
        rows, columns = (r.a + r.b, r.c + r.d), (r.a + r.c, r.b + r.d)
        if all(x * y >= LEAST_EXPECTED * r.n for x in rows for y in columns):
            x = float(r.a * r.d - r.b * r.c)
            den = float(rows[0]) * columns[0] * columns[1] * rows[1]
            chi2 = r.n * x * x / den if x else 0.0
            tests.append((tail(chi2), r.category, r.term, round(chi2, 6), x > 0))
    tests.sort()
    limit = max((p for i, (p, *_) in enumerate(tests, 1) if p <= i * q / len(tests)), default=-1.0)
    return sorted(t[1:] for t in tests if t[0] <= limit)


def test_equals_brute_force_and_grows_with_q(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        cells = queries.contingency_table(spark, folder).collect()
        frame = spark.createDataFrame(cells)
        before = set()
        for q in (0.001, 0.05, 0.5, 1.0):
            got = sorted((r.category, r.term, round(r.chi2, 6), r.over) for r in significant_terms(frame, q).collect())
            assert got == brute_force(cells, q)
            assert before <= set(got)
            before = set(got)
        assert before


def test_step_up_rule_on_made_up_values(spark):
    rng = random.Random(6)
    for share in (0.0, 0.02, 0.5):
        # The third smallest value alone passes its own limit but not those of the first two.
        values = [rng.random() ** (9 if rng.random() < share else 1) for _ in range(500)] + [0.0002] * 3
        got = discoveries(spark.createDataFrame([(v,) for v in values], "p double"), 0.05).count()
        assert got == max((i for i, v in enumerate(sorted(values), 1) if v <= i * 0.05 / len(values)), default=0)
    assert discoveries(spark.createDataFrame([], "p double"), 0.05).count() == 0


def test_tail_probability(spark):
    values = [-1.0, 0.0, 1e-9, 0.3, 3.84, 7.999, 8.0, 8.001, 30.0, 900.0, 1e7]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(chi_square_tail("x")).collect()
    assert all(math.isclose(p, tail(max(x, 0.0)), rel_tol=1e-12, abs_tol=1e-300) for (p,), x in zip(got, values))


def test_empty_corpus_has_no_significant_terms(spark):
    cells = spark.createDataFrame([], "category string, term string, a long, b long, c long, d long, n long")
    assert significant_terms(cells).where(F.lit(True)).count() == 0
