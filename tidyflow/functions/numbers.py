"""Lenient and strict text-to-number conversions as Spark column expressions.

Spark 4 runs with ANSI mode on by default, where ``cast`` raises on junk.
These helpers validate the text with a pattern first and then use
``try_cast``, so they never fail a row and behave the same with ANSI mode
on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits, and an optional fraction that is dropped.
LENIENT_INT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# A decimal or scientific number with optional edge spaces, or NaN/Infinity.
DECIMAL_OR_SCIENTIFIC = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
SPECIAL_DOUBLE = r"^ *[+-]?(NaN|Infinity) *\z"


def lenient_int(c: Column) -> Column:
    """Whole-number part of ``c`` as a 32-bit int, or NULL.

    Edge spaces are dropped, then the entire text must match
    :data:`LENIENT_INT`. The fraction is truncated, not rounded. Values that
    do not fit 32 bits become NULL.
    """
    whole = F.regexp_extract(F.trim(c), LENIENT_INT, 1)
    return F.when(whole != "", whole).try_cast("int")


def is_number(c: Column) -> Column:
    """True when ``c`` spells a double (decimal, scientific, NaN or Infinity)."""
    return c.rlike(DECIMAL_OR_SCIENTIFIC) | c.rlike(SPECIAL_DOUBLE)


def strict_double(c: Column) -> Column:
    """The double that ``c`` spells, or NULL for any other text."""
    return F.when(is_number(c), F.trim(c).try_cast("double"))


def in_range(c: Column, lo, hi) -> Column:
    """``c`` when ``lo <= c <= hi``, else NULL."""
    return F.when(c.between(lo, hi), c)
