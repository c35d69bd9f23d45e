"""String expressions: Unicode white-space stripping, the ASCII-letter tokenizer, score formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex character class that both
# Java regexes (Spark) and RE2 (DuckDB) read the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and carriage returns included)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def fold_case(c: Column | str) -> Column:
    """Unicode case folding: forms that differ only in case become equal.

    Upper case comes first, as it alone writes letters such as the sharp s in full; its capital form
    and the Greek sigma at the end of a word, which lower case writes differently, are mapped after.
    """
    folded = F.lower(F.upper(_col(c)))
    return F.replace(F.replace(folded, F.lit("\u00df"), F.lit("ss")), F.lit("\u03c2"), F.lit("\u03c3"))


def tokenize(text: Column | str) -> Column:
    """Maximal runs of ASCII letters, lower-cased after they are found, in text order.

    Every character that is not A-Z or a-z separates tokens: digits, apostrophes,
    underscores, hyphens and non-ASCII letters alike. Non-letters are replaced by a space
    before lower-casing, so only ASCII letters are ever folded: a non-ASCII letter whose
    lower case is ASCII (U+0130, the Kelvin sign) cannot turn into an extra token. The whole
    expression is built from code-generated string functions, with no lambda.
    """
    spaced = F.lower(F.regexp_replace(_col(text), "[^A-Za-z]+", " "))
    return F.array_remove(F.split(spaced, " "), "")


def format_two_decimals(score: Column | str) -> Column:
    """Round half up to two decimals, floor(x * 100 + 0.5) / 100, and print exactly two decimals.

    No thousands separator; a result of zero prints as 0.00 whatever the sign of the input.
    """
    rounded = F.floor(_col(score) * 100 + F.lit(0.5)).cast("double") / F.lit(100.0)
    return F.format_string("%.2f", rounded + F.lit(0.0))


def format_full_precision(score: Column | str) -> Column:
    """The score as Spark prints a double: a decimal that reads back to the same value."""
    return _col(score).cast("string")
