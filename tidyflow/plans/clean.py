"""The Clean job and its diagnostics, over a dirty all-text CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidyflow.operators import clean, profile
from tidyflow.sinks import csv as csv_sink
from tidyflow.sinks import json as json_sink
from tidyflow.sources.csv import csv_scan_strings


@dataclass
class CleanResult:
    """The cleaned rows and the NULL profile taken before deduplication."""

    rows: DataFrame
    null_profile: DataFrame


def clean_csv(spark: SparkSession, path: str, int_col: str = "age", unit: str = " yrs",
              lo: int = 18, hi: int = 65, split: bool = False) -> CleanResult:
    """Read a dirty CSV as text and run the Clean job on it; ``split`` reads large files with many tasks.

    Plan: one scan, one projection chain, and one shuffle for the
    deduplication (a partial aggregate runs before it, so repeated rows are
    merged inside each task first).
    """
    raw = csv_scan_strings(spark, path, split=split)
    normalized = clean.normalized_records(raw)
    return CleanResult(
        rows=clean.clean_records(raw, int_col, unit, lo, hi),
        null_profile=profile.null_profile(normalized),
    )


def export_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write cleaned rows as CSV with a header and return them read back."""
    csv_sink.csv_sink(rows, path)
    return csv_sink.read_csv_back(spark, path, rows.schema)


def export_json_lines(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write cleaned rows as JSON Lines and return them parsed back."""
    json_sink.json_lines_sink(rows, path)
    return spark.read.schema(rows.schema).json(path)
