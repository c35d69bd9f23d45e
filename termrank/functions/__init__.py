"""Column expressions shared by the operators: text cleanup, tokenizing, scoring, formatting,
derived labels."""

from termrank.functions.text import (
    WHITESPACE_CLASS,
    format_full_precision,
    format_two_decimals,
    strip_whitespace,
    tokenize,
)
from termrank.functions.chi import chi_square, chi_square_denominator
from termrank.functions.labels import helpfulness_label

__all__ = [
    "WHITESPACE_CLASS",
    "chi_square",
    "chi_square_denominator",
    "format_full_precision",
    "format_two_decimals",
    "helpfulness_label",
    "strip_whitespace",
    "tokenize",
]
