"""Questions about the files of a landing directory, and enriching a single one.

Runs that take all landed files and keep a journal are in :mod:`tidyflow.plans.runs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.enrich import add_taxed_value, stamp_processed_at
from tidyflow.operators.ordering import with_position
from tidyflow.sinks.csv import WRITE_OPTIONS, read_csv_back
from tidyflow.sources import files, items

ENRICHED_SCHEMA = (
    "id string, name string, value double, value_with_tax double, processed_at timestamp, source_file string"
)
ENRICHED_COLUMNS = ["source_file", "id", "name", "value", "value_with_tax", "processed_at"]
LEDGER_COLUMNS = ["source_file", "n_rows", "n_bad", "ok"]


def landed_csv_files(spark: SparkSession, landing: str) -> DataFrame:
    """``(source_file, n_bytes)`` for every ``*.csv`` file directly in ``landing``."""
    return files.file_listing(spark, landing, suffix=".csv").select("source_file", "n_bytes")


def file_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """``(source_file, n_bytes, position)``: CSV files in name order (code point)."""
    return with_position(landed_csv_files(spark, landing), ["source_file"])


def ledger_from_rows(manifest: DataFrame, rows: DataFrame, max_bad_rows: int | None = None) -> DataFrame:
    """Ledger rows for every manifest file from parsed item rows with a ``bad`` flag."""
    counts = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if("bad").cast("bigint").alias("n_bad"),
    )
    ledger = manifest.select("source_file").join(counts, "source_file", "left").na.fill(0, ["n_rows", "n_bad"])
    ok = F.lit(True) if max_bad_rows is None else F.col("n_bad") <= F.lit(max_bad_rows)
    return ledger.select("source_file", "n_rows", "n_bad", ok.alias("ok"))


def file_ledger(spark: SparkSession, landing: str, max_bad_rows: int | None = None) -> DataFrame:
    """``(source_file, n_rows, n_bad, ok)`` per landed CSV file.

    A malformed row never fails the scan: it is counted in ``n_bad``, and a
    file fails only when ``n_bad`` exceeds ``max_bad_rows`` (never when unset).
    Zero-byte and header-only files are listed with zero rows.
    """
    rows = items.read_landed_items(spark, landing, with_flags=True)
    return ledger_from_rows(landed_csv_files(spark, landing), rows, max_bad_rows)


def batch_numbering(ledger: DataFrame) -> DataFrame:
    """``(source_file, ok, batch_num)``: ok files numbered from 0 in name order.

    A failed file gets NULL and uses up no number.
    """
    numbered = with_position(ledger.filter("ok").select("source_file"), ["source_file"], "batch_num")
    return ledger.select("source_file", "ok").join(numbered, "source_file", "left")


def item_header_check(spark: SparkSession, landing: str, expected: str = items.EXPECTED_HEADER) -> DataFrame:
    """``(source_file, first_line, header_ok)`` per landed CSV file.

    Only the first line of each file is read, whatever the file's size.
    """
    first = files.file_lines(spark, landing, suffix=".csv", first_only=True)
    return (
        landed_csv_files(spark, landing)
        .join(items.first_lines(first), "source_file", "left")
        .select("source_file", "first_line", items.header_ok(F.col("first_line"), expected).alias("header_ok"))
    )


def quarantine_bad_rows(spark: SparkSession, landing: str) -> DataFrame:
    """``(source_file, line_number, line)`` for every malformed item row.

    ``line_number`` counts every line of the file from 1, header and blank
    lines included. It is derived from per-range line counts, so the lines
    themselves are never shuffled.
    """
    lines = items.landed_item_lines(spark, landing)
    bad = items.parse_item_lines(lines).filter("bad")
    return bad.join(items.line_numbers(lines), ["source_file", "split_start"]).select(
        "source_file",
        (F.col("lines_before") + F.col("line_index") + 1).cast("bigint").alias("line_number"),
        "line",
    )


def enrich_rows(rows: DataFrame, at: dt.datetime | None = None, factor: float = 1.1) -> DataFrame:
    """``source_file, id, name, value`` rows plus ``value_with_tax`` and ``processed_at``."""
    return stamp_processed_at(add_taxed_value(rows.select("source_file", "id", "name", "value"), factor=factor), at)


def append_ledger(spark: SparkSession, ledger: DataFrame, path: str) -> None:
    """Add the outcomes of one more ledger run to the log at ``path``; what it holds already is not touched."""
    ledger.write.parquet(f"{path}/run={len(files.names_in(spark, path)) + 1}")


def current_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The last outcome of every file in the log at ``path``, one row for each."""
    log = spark.read.schema("source_file string, n_rows bigint, n_bad bigint, ok boolean, run int").parquet(path)
    last = F.max_by(F.struct("n_rows", "n_bad", "ok"), "run").alias("last")
    return log.groupBy("source_file").agg(last).select("source_file", "last.*")


def enrich_one_file(spark: SparkSession, src: str, out: str, batch_num: int = 0,
                    at: dt.datetime | None = None) -> DataFrame:
    """Enrich one CSV file as batch ``batch_num``; return the written output read back.

    The file is read in byte ranges, so its size only changes the number of
    tasks. A one-row ledger is written next to the output under ``_ledger``: the
    file is ``ok`` if none of its rows is malformed.
    """
    rows = items.parse_item_lines(files.one_file_lines(spark, src))
    enriched = stamp_processed_at(add_taxed_value(rows.select(*items.ITEM_COLUMNS)), at)
    target = out.rstrip("/") + f"/batch_{batch_num}"
    enriched.write.mode("overwrite").options(**WRITE_OPTIONS).csv(target)
    back = read_csv_back(spark, target, "id string, name string, value double, value_with_tax double, processed_at timestamp",
                         multi_line=False)
    ledger = rows.agg(F.count("*").alias("n_rows"), F.count_if("bad").alias("n_bad")).select(
        F.lit(src).alias("source"), F.lit(batch_num).alias("batch_num"), "n_rows", "n_bad", (F.col("n_bad") == 0).alias("ok"))
    ledger.write.mode("overwrite").parquet(out.rstrip("/") + f"/_ledger/batch_{batch_num}")
    return back


def isolate_unreadable_files(spark: SparkSession, landing: str, suffix: str = ".csv") -> DataFrame:
    """(source_file, readable, error) for every landed file, from one pass over all of them.

    A file is unreadable if it cannot be opened or any of it is not UTF-8 text.
    """
    listed = files.file_listing(spark, landing, suffix)
    lines = files.read_lines(listed.select("source_file", "path", "n_bytes"), errors=True)
    errors = lines.where("error IS NOT NULL").groupBy("source_file").agg(F.min("error").alias("error"))
    return listed.select("source_file").join(errors, "source_file", "left").select("source_file", F.col("error").isNull().alias("readable"), "error")
