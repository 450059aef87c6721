"""Jobs over the stored tables of a dataset folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one
parquet table per name (``driver_records.parquet``, ``landing_files.parquet``,
...), and returns a lazy DataFrame. Parquet scans prune to the columns the
job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidyflow.operators import clean, enrich, profile
from tidyflow.plans import calendar, changes, sales
from tidyflow.sinks import json as json_io

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

DRIVER_COLUMNS = ["driver_id", "name", "platform", "city", "age", "rating", "total_rides", "vehicle_type", "joined_on"]
DRIVER_SCHEMA = ", ".join(f"{c} string" for c in DRIVER_COLUMNS)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "driver_records").select(*DRIVER_COLUMNS)


def normalized_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver records with every text column normalised."""
    return clean.normalize_strings(drivers(spark, data_dir))


def drivers_without_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver records as stored, with exact placeholder cells turned into NULL."""
    return clean.nullify_sentinels(drivers(spark, data_dir))


def drivers_without_age_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver records with every `` yrs`` deleted from ``age``."""
    return clean.strip_unit(drivers(spark, data_dir), "age", " yrs")


def driver_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(driver_id, age_int)``: the stored age text converted leniently."""
    d = load(spark, data_dir, "driver_records").select("driver_id", "age")
    return clean.lenient_int_cast(d, "age", out="age_int").select("driver_id", "age_int")


def driver_valid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(driver_id, age)``: lenient ages kept only between 18 and 65."""
    ages = driver_ages(spark, data_dir).withColumnRenamed("age_int", "age")
    return clean.range_mask(ages, "age", 18, 65)


def driver_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(driver_id, service, age_text)``: picked and renamed columns."""
    return enrich.project_columns(drivers(spark, data_dir), "driver_id", service="platform", age_text="age")


def drivers_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(driver_id, json)``: each stored row as one compact JSON object."""
    return json_io.json_records(drivers(spark, data_dir), keep=["driver_id"])


def drivers_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver rows serialised to JSON and parsed back with the table's schema."""
    return json_io.json_parse_records(drivers_as_json(spark, data_dir), "json", DRIVER_SCHEMA)


def repaired_cafe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cafe sales without placeholders or repeated rows, a single missing amount filled in."""
    return sales.repair_sales(load(spark, data_dir, "cafe_sales"))


def cafe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and item, with a subtotal per month and a grand total."""
    return sales.revenue_report(repaired_cafe_sales(spark, data_dir))


def conflicting_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with several differing records after cleaning, and the columns that differ."""
    return profile.conflicts(clean.clean_records(drivers(spark, data_dir)), "driver_id")


def driver_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each driver, merged from all of the driver's cleaned records."""
    return profile.merged_records(clean.clean_records(drivers(spark, data_dir)), "driver_id")


def ingest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long landed files waited for the run that took them."""
    return calendar.ingest_waits(load(spark, data_dir, "landing_files"), load(spark, data_dir, "ingest_runs"))


def file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows that each landed file added or removed."""
    return changes.landed_file_changes(load(spark, data_dir, "landed_blobs"))


def item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of time in which an item kept its price."""
    return calendar.price_history(load(spark, data_dir, "landing_files"), load(spark, data_dir, "file_lines"))


def relanded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths that received more than one file."""
    return calendar.relanded_file_names(load(spark, data_dir, "landing_files"))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after runs that started once they were already modified."""
    return calendar.late_arrivals(load(spark, data_dir, "landing_files"), load(spark, data_dir, "ingest_runs"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per started hourly run: files found, processed and failed, rows written."""
    return calendar.hourly_run_history(
        load(spark, data_dir, "landing_files"), load(spark, data_dir, "file_lines"), load(spark, data_dir, "ingest_runs")
    )


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` of this module returns, over the same tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
