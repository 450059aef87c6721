"""Cleaning operators: DataFrame in, DataFrame out.

Each operator is one ``select`` over the input so that Catalyst collapses a
chain of them into a single projection. Column names are quoted with
backticks, so headers such as ``a.b`` or ``Total Spent`` are taken literally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyflow.functions import numbers, text


def quoted(name: str):
    """A column reference that treats dots and spaces in ``name`` literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _map_columns(df: DataFrame, cols, fn) -> DataFrame:
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(
        *[fn(quoted(c)).alias(c) if c in targets else quoted(c) for c in df.columns]
    )


def normalize_strings(df: DataFrame, cols=None) -> DataFrame:
    """Collapse whitespace, trim and lower-case every string column (or ``cols``)."""
    return _map_columns(df, cols, text.normalize_text)


def nullify_sentinels(df: DataFrame, tokens=text.SENTINELS, cols=None) -> DataFrame:
    """Turn whole-cell placeholders into NULL in every string column (or ``cols``)."""
    return _map_columns(df, cols, lambda c: text.nullify(c, tokens))


def strip_unit(df: DataFrame, col: str = "age", unit: str = " yrs") -> DataFrame:
    """Delete every occurrence of ``unit`` from ``col``."""
    return _map_columns(df, [col], lambda c: text.strip_text(c, unit))


def lenient_int_cast(df: DataFrame, col: str = "age", out: str | None = None) -> DataFrame:
    """Convert ``col`` to int leniently (see :func:`tidyflow.functions.lenient_int`).

    With ``out`` the result is appended under that name; otherwise ``col`` is
    replaced in place.
    """
    if out is None:
        return _map_columns(df, [col], numbers.lenient_int)
    return df.select("*", numbers.lenient_int(quoted(col)).alias(out))


def range_mask(df: DataFrame, col: str = "age", lo=18, hi=65) -> DataFrame:
    """Set values of ``col`` outside ``[lo, hi]`` to NULL; every row stays."""
    return _map_columns(df, [col], lambda c: numbers.in_range(c, lo, hi))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL).

    Spark plans this as a partial hash aggregate before the shuffle, so
    heavy duplication is collapsed map-side; a hot row costs one entry per
    task, not one per copy.
    """
    return df.dropDuplicates()


def clean_records(df: DataFrame, int_col: str = "age", unit: str = " yrs", lo=18, hi=65,
                  tokens=text.SENTINELS) -> DataFrame:
    """The full Clean job: normalise, nullify, deduplicate, then parse and mask ``int_col``.

    Deduplication runs before the number is parsed, so rows that only differ
    in how the number was spelled (``30`` and ``30 yrs``) both survive.
    """
    return (
        df.transform(normalize_strings)
        .transform(lambda d: nullify_sentinels(d, tokens))
        .transform(drop_duplicates)
        .transform(lambda d: strip_unit(d, int_col, unit))
        .transform(lambda d: lenient_int_cast(d, int_col))
        .transform(lambda d: range_mask(d, int_col, lo, hi))
    )


def normalized_records(df: DataFrame, tokens=text.SENTINELS) -> DataFrame:
    """Steps one and two of the Clean job: normalised text, placeholders as NULL."""
    return nullify_sentinels(normalize_strings(df), tokens)
