"""Terms tied to a label beyond chance, with the share of false finds held down over all tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termrank.functions.chi import chi_square, chi_square_numerator_root, chi_square_tail
from termrank.session import materialize

#: The chi-square test is valid only where every cell is expected to hold this many records.
LEAST_EXPECTED = 5


def tested_pairs(cells: DataFrame) -> DataFrame:
    """``category, term, chi2, over, p`` of the pairs whose four expected counts are large enough.

    ``over`` tells whether the term is more frequent inside the label than outside it, and ``p`` is
    the probability of at least this statistic if label and term had nothing to do with each other.
    """
    exact = T.DecimalType(19, 0)
    inside, outside = F.col("a") + F.col("c"), F.col("b") + F.col("d")
    with_term, without = F.col("a") + F.col("b"), F.col("c") + F.col("d")
    # The smallest expected count is that of the smaller row and the smaller column.
    expected = F.least(with_term, without).cast(exact) * F.least(inside, outside).cast(exact)
    return cells.where(expected >= LEAST_EXPECTED * F.col("n")).select(
        "category",
        "term",
        chi_square().alias("chi2"),
        (chi_square_numerator_root("a", "b", "c", "d") > 0).alias("over"),
    ).withColumn("p", chi_square_tail("chi2"))


def discoveries(tests: DataFrame, q: float, p: str = "p") -> DataFrame:
    """The rows that Benjamini and Hochberg's step-up rule accepts at false discovery rate ``q``.

    Of m tests the rule accepts those with p at most k q / m, for the largest k such that k tests
    reach that limit. Counting the tests below the limit for k = m gives a smaller k, whose limit
    gives a smaller one again; where the count stays the same, it is the largest such k. Every
    step is one count over the written tests, so nothing is sorted and no task ranks all rows.
    Equal values are accepted together. ``tests`` is read several times: pass a written table.
    """
    m = accepted = tests.count()
    while accepted:
        reached = tests.where(F.col(p) <= accepted * q / m).count()
        if reached == accepted:
            break
        accepted = reached
    return tests.where(F.col(p) <= accepted * q / max(m, 1)) if accepted else tests.limit(0)


def significant_terms(cells: DataFrame, q: float = 0.05) -> DataFrame:
    """``category, term, chi2, over`` of all pairs found significant at false discovery rate ``q``."""
    tests = materialize(tested_pairs(cells), "tested_pairs")
    return discoveries(tests, q).select("category", "term", "chi2", "over")
