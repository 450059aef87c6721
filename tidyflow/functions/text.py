"""Column expressions for cleaning free text.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so it runs inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that a normalised cell never keeps: space, tab, newline,
# vertical tab, form feed and carriage return. Non-breaking and other Unicode
# spaces are data, not layout, and are left alone.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Placeholder words that stand for a missing value once text is normalised.
# Matching is on the whole cell and case-sensitive.
SENTINELS = ("na", "n/a", "null", "none", "unknown", "")


def normalize_text(c: Column) -> Column:
    """Collapse whitespace runs to one space, trim edge spaces, lower-case.

    The order matters: collapsing first turns edge tabs and newlines into
    spaces, which ``trim`` (spaces only) then removes. ``lower`` applies the
    default full Unicode case mapping. NULL stays NULL.
    """
    return F.lower(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")))


def nullify(c: Column, tokens=SENTINELS) -> Column:
    """NULL when the whole cell equals one of ``tokens``; otherwise the cell."""
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def strip_text(c: Column, unit: str = " yrs") -> Column:
    """Delete every literal occurrence of ``unit`` (case-sensitive)."""
    return F.replace(c, F.lit(unit), F.lit(""))
