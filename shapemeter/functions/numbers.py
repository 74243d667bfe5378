"""Reading dimension text as numbers, as Spark Column expressions.

A dimension arrives as text. It is numeric when, after white space is removed
from both ends, it is an optional sign followed by decimal digits (any Unicode
decimal digit, single underscores allowed between digits) with an optional
point and an optional exponent, or one of ``nan``, ``inf`` and ``infinity`` in
any case. Values too large for a double become infinities, values too small
become zero, and ``-0`` stays a negative zero. This is the rule of Python's
``float()`` on strings.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whitespace() -> str:
    # Characters that str.isspace() accepts, minus the ASCII information
    # separators U+001C..U+001F, which float() does not strip.
    return "".join(
        chr(c) for c in range(sys.maxunicode + 1)
        if chr(c).isspace() and not 0x1C <= c <= 0x1F
    )


def _decimal_digits() -> tuple[str, str]:
    # Every Unicode decimal digit and the ASCII digit of the same value.
    digits = [
        chr(c) for c in range(128, sys.maxunicode + 1)
        if unicodedata.decimal(chr(c), None) is not None
    ]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


NUMBER_WHITESPACE = _whitespace()
UNICODE_DIGITS, ASCII_DIGITS = _decimal_digits()

# Digits with single underscores between them.
_DIGITS = r"[0-9](?:_?[0-9])*"
# Numeric text once trimmed and folded to ASCII digits.
NUMBER_PATTERN = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))\z"
)
# Digits with an optional fraction and nothing else: numeric as they stand.
PLAIN_NUMBER_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"
# Underscores, and a sign before nan, which Spark's cast does not take.
_CAST_CLEANUP = r"(?i)^[+-](?=nan\z)|_"


class ParsedNumber(NamedTuple):
    """A dimension text read as a number: the flag and the double (null when not numeric)."""

    numeric: Column
    value: Column


def normalized_number_text(text: Column) -> Column:
    """Trim white space and fold Unicode decimal digits to ASCII."""
    trimmed = F.btrim(text, F.lit(NUMBER_WHITESPACE))
    return F.translate(trimmed, UNICODE_DIGITS, ASCII_DIGITS)


def number_value(text: Column) -> Column:
    """The double that ``text`` reads as under the numeric rule, or null when it is not numeric.

    NaN is a value, so a non-null result means the text is numeric. Once the
    text has passed the pattern, Spark's cast reads it exactly, infinities and
    NaN included.
    """
    norm = normalized_number_text(text)
    cleaned = F.regexp_replace(F.when(norm.rlike(NUMBER_PATTERN), norm), _CAST_CLEANUP, "")
    # Most texts are plain ASCII digits, which Spark's cast reads as they are;
    # only the rest pay for trimming, digit folding and the full pattern.
    plain = text.rlike(PLAIN_NUMBER_PATTERN)
    return F.when(plain, text.try_cast("double")).otherwise(cleaned.try_cast("double"))


def parse_number(text: Column) -> ParsedNumber:
    """Read ``text`` under the numeric rule. Null text is not numeric."""
    value = number_value(text)
    return ParsedNumber(value.isNotNull(), value)


def is_finite(value: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def is_infinite(value: Column) -> Column:
    return F.abs(value) == F.lit(float("inf"))
