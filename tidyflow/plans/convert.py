"""The Convert job: typed CSV to JSON, with a summary of the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidyflow.operators import profile
from tidyflow.sinks import json as json_sink
from tidyflow.sources.csv import csv_scan_inferred


@dataclass
class ConvertResult:
    summary: DataFrame
    head: DataFrame
    written: DataFrame


def csv_to_json(spark: SparkSession, src: str, dst: str, arrays: bool = False,
                head_n: int = 3, head_order=None) -> ConvertResult:
    """Read ``src`` with inferred types and write it as JSON under ``dst``.

    With ``arrays`` the rows go into JSON array documents, one for each
    partition; without it they are written as JSON Lines. Rows are counted while
    they are written. ``written`` is the output parsed back with the inferred
    schema.
    """
    df = csv_scan_inferred(spark, src)
    if arrays:
        n_rows = json_sink.json_array_sink(df, dst)
        written = json_sink.read_json_documents(spark, dst, df.schema)
    else:
        n_rows = json_sink.json_lines_sink(df, dst)
        written = spark.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(dst)
    return ConvertResult(
        summary=profile.table_summary(df, n_rows),
        head=profile.head_records(df, head_n, head_order),
        written=written,
    )
