"""Pearson's 2x2 chi-square statistic as a column expression.

    chi2 = n (a d - b c)^2 / ((a + b) (a + c) (b + d) (c + d))

No continuity correction. Products of counts exceed 64 bits on large corpora, so the
numerator difference is taken exactly in decimal arithmetic before it becomes a double, and
the denominator is multiplied out in double precision, left to right.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = T.DecimalType(20, 0)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def chi_square_numerator_root(a, b, c, d) -> Column:
    """a d - b c, computed exactly and returned as a double."""
    a, b, c, d = (_c(x).cast(_EXACT) for x in (a, b, c, d))
    return (a * d - b * c).cast("double")


def chi_square_denominator(a, b, c, d) -> Column:
    """(a + b) (a + c) (b + d) (c + d) in double precision, multiplied left to right."""
    a, b, c, d = (_c(x) for x in (a, b, c, d))
    return (a + b).cast("double") * (a + c).cast("double") * (b + d).cast("double") * (
        c + d
    ).cast("double")


def chi_square(a="a", b="b", c="c", d="d", n="n", on_zero_denominator: str = "zero") -> Column:
    """The statistic of one cell row; 0.0 when a d - b c = 0 or the denominator is 0.

    ``on_zero_denominator='error'`` makes a zero denominator fail the job instead, with a
    message naming the pair (the row must carry ``category`` and ``term`` columns).
    """
    x = chi_square_numerator_root(a, b, c, d)
    den = chi_square_denominator(a, b, c, d)
    value = _c(n).cast("double") * x * x / den
    if on_zero_denominator == "zero":
        return F.when((x == 0) | (den == 0), F.lit(0.0)).otherwise(value)
    if on_zero_denominator == "error":
        message = F.format_string(
            "chi-square denominator is zero for category '%s' and term '%s'",
            F.col("category"),
            F.col("term"),
        )
        return (
            F.when(den == 0, F.raise_error(message).cast("double"))
            .when(x == 0, F.lit(0.0))
            .otherwise(value)
        )
    raise ValueError(f"on_zero_denominator must be 'zero' or 'error', not {on_zero_denominator!r}")


# Where the tail probability changes from a power series to a continued fraction, and their lengths;
# each is exact to about 14 digits on its side.
_SERIES_BELOW, _SERIES_TERMS, _FRACTION_LEVELS = 8.0, 45, 60


def chi_square_tail(x: Column | str) -> Column:
    """Probability that a chi-square variable with one degree of freedom is at least ``x``.

    With z = sqrt(x / 2) this is the complementary error function of z: one minus a power series
    near zero, and a continued fraction further out, where the difference from one would lose
    digits. Zero and negative statistics give 1; the result never rises with ``x``.
    """
    x = _c(x)
    z = F.sqrt(x / 2)
    series = F.lit(1.0)
    for n in range(_SERIES_TERMS, 0, -1):  # 1 + x/3 (1 + x/5 (1 + ...))
        series = 1 + x / (2 * n + 1) * series
    near = 1 - 2 / math.sqrt(math.pi) * z * F.exp(-x / 2) * series
    fraction = z
    for n in range(_FRACTION_LEVELS, 0, -1):  # z + (1/2) / (z + (2/2) / (z + (3/2) / ...))
        fraction = z + n / 2 / fraction
    far = F.exp(-x / 2) / (math.sqrt(math.pi) * fraction)
    return F.when(x <= 0, F.lit(1.0)).when(x < _SERIES_BELOW, near).otherwise(far)
