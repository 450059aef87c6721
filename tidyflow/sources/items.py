"""Priced-item CSV files of a landing directory.

Item files are CSV with the columns ``id, name, value``. Their first line is
a header that is skipped whatever it holds, blank lines are skipped, and
fields bind by position. Lines come from :mod:`tidyflow.sources.files`, or
from any table of ``(source_file, line, is_first)`` rows; fields are split
by Spark's CSV parser through ``from_csv``, so the same rules apply as for
:func:`tidyflow.sources.csv.csv_scan_typed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.functions.numbers import is_number, strict_double
from tidyflow.sources import files

ITEM_SCHEMA = "id string, name string, value double"
ITEM_COLUMNS = ("id", "name", "value")
_FIELDS = "id string, name string, value string, _corrupt_record string"
_PARSE_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                  "columnNameOfCorruptRecord": "_corrupt_record"}
EXPECTED_HEADER = "id,name,value"


def landed_item_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of the ``*.csv`` files directly in ``landing`` (``_`` names included)."""
    return files.file_lines(spark, landing, suffix=".csv")


def parse_item_lines(lines: DataFrame, is_first: Column | None = None) -> DataFrame:
    """Item rows from raw lines, with a ``bad`` flag per row.

    ``lines`` needs ``source_file`` and ``line``; ``is_first`` marks each
    file's first line (default: ``line_offset == 0``). Returns every input
    column plus ``id``, ``name``, ``value`` (double) and ``bad``: the line has
    other than three fields, or a non-empty value that is not a number. Rows
    that have an ``error`` instead of a line stay, without fields.
    """
    first = files.is_first_line() if is_first is None else is_first
    data = ~first & (F.col("line") != "")
    if "error" in lines.columns:
        data = data | F.col("error").isNotNull()
    parsed = lines.filter(data).select(
        "*", F.from_csv(F.col("line"), _FIELDS, _PARSE_OPTIONS).alias("_f")
    )
    raw_value = F.col("_f.value")
    return parsed.select(
        *[c for c in lines.columns],
        F.col("_f.id").alias("id"),
        F.col("_f.name").alias("name"),
        strict_double(raw_value).alias("value"),
        (F.col("_f._corrupt_record").isNotNull() | (raw_value.isNotNull() & ~is_number(raw_value))).alias("bad"),
    )


def read_landed_items(spark: SparkSession, landing: str, with_flags: bool = False) -> DataFrame:
    """All landed item rows in one scan: ``source_file, id, name, value``."""
    rows = parse_item_lines(landed_item_lines(spark, landing))
    cols = ["source_file", *ITEM_COLUMNS] + (["bad", "split_start", "line_index", "line", "line_offset"] if with_flags else [])
    return rows.select(*cols)


def line_numbers(lines: DataFrame) -> DataFrame:
    """``(source_file, split_start, lines_before)`` for every byte range read.

    ``lines_before`` is the number of lines in earlier ranges of the same
    file, so a line's 1-based number is ``lines_before + line_index + 1``.
    Only one small row per range is aggregated and windowed.
    """
    per_range = lines.groupBy("source_file", "split_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(
        "source_file", "split_start", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("lines_before")
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, first_line)``: each file's first line, found by byte offset 0."""
    return lines.filter(F.col("line_offset") == 0).select("source_file", F.col("line").alias("first_line"))


def header_ok(first_line: Column, expected: str = EXPECTED_HEADER) -> Column:
    """True when ``first_line`` (less a leading byte-order mark) equals ``expected``, ignoring case."""
    stripped = F.regexp_replace(first_line, "^\ufeff", "")
    return F.coalesce(F.lower(stripped) == F.lit(expected.lower()), F.lit(False))
