"""CSV readers built on Spark's own CSV data source.

Quotes are escaped by doubling (``""``), the RFC 4180 convention; Spark's
default escape character is a backslash, which would misread such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from tidyflow.functions.numbers import is_number, lenient_int, strict_double
from tidyflow.operators.clean import quoted
from tidyflow.sources import files
from tidyflow.sources.records import read_records

CSV_QUOTING = {"quote": '"', "escape": '"'}

# Unquoted empty fields read as NULL and quoted empty fields ("") as the
# empty string. The null marker is a character that never occurs in text.
DISTINCT_EMPTY = {"nullValue": "\u0000", "emptyValue": ""}


def _as_struct(schema) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def csv_scan_strings(spark: SparkSession, path, multi_line: bool = True,
                     keep_empty: bool = False, split: bool = False) -> DataFrame:
    """Read CSV with a header, every column as text, exactly as written.

    ``multi_line`` lets quoted cells hold line breaks. Spark then reads each
    file with one task, which suits many files; ``split`` reads large files with
    many tasks (see :mod:`tidyflow.sources.records`), at the cost of reading
    them twice. Empty cells read as NULL unless ``keep_empty`` keeps quoted
    ``""`` as empty strings.
    """
    opts = dict(CSV_QUOTING, header="true", multiLine=str(multi_line).lower())
    if keep_empty:
        opts.update(DISTINCT_EMPTY)
    rows = spark.read.options(**opts).csv(path)
    if not split:
        return rows
    found = spark.read.format("binaryFile").load(path).select(F.col("path"), F.col("length").alias("n_bytes"))
    records = read_records(found).where((F.col("record_offset") > 0) & (F.trim("record") != ""))
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in rows.columns)
    return records.select(F.from_csv("record", fields, {k: v for k, v in opts.items() if k != "header"}).alias("row")).select("row.*")


def _convert(c, dtype):
    if isinstance(dtype, (DoubleType, FloatType)):
        return strict_double(c).cast(dtype)
    if isinstance(dtype, (IntegerType, LongType)):
        return lenient_int(c).cast(dtype)
    if isinstance(dtype, StringType):
        return c
    return c.try_cast(dtype)


def typed_columns(df: DataFrame, schema) -> DataFrame:
    """Convert text columns of ``df`` to the types of ``schema`` by position.

    Numbers must be spelled exactly (see :mod:`tidyflow.functions.numbers`);
    anything else becomes NULL instead of failing the row.
    """
    schema = _as_struct(schema)
    cols = df.columns
    return df.select(
        *[_convert(F.col(cols[i]), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def text_schema(schema) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in _as_struct(schema).fields])


def csv_scan_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one CSV file with a header against a declared schema, binding fields by position.

    The first line is skipped whatever it holds, and so are empty lines; every
    other line is a row. Short rows are padded with NULL, long rows cut, and
    values that do not spell their type become NULL (see
    :func:`typed_columns`). A large file is read by many tasks.
    """
    lines = files.one_file_lines(spark, path).filter(~files.is_first_line() & (F.col("line") != ""))
    fields = ", ".join(f"`{f.name}` string" for f in _as_struct(schema).fields)
    return typed_columns(lines.select(F.from_csv("line", fields, CSV_QUOTING).alias("row")).select("row.*"), schema)


def csv_scan_inferred(spark: SparkSession, path, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header and infer column types from every value.

    A column is int, bigint, double, boolean or date if all of its non-empty
    cells spell one, else string. Spark infers the types in one pass; columns
    that it takes for doubles are checked in another, as it also accepts
    spellings such as ``1d``.
    """
    reader = spark.read.options(**CSV_QUOTING, header="true", multiLine=str(multi_line).lower())
    inferred = reader.option("inferSchema", "true").csv(path).schema
    text = reader.schema(text_schema(inferred)).csv(path)
    wide = [f.name for f in inferred if isinstance(f.dataType, (DoubleType, DecimalType))]
    plain = text.agg(*[F.coalesce(F.bool_and(is_number(quoted(c))), F.lit(True)).alias(c) for c in wide]).first().asDict() if wide else {}
    kept = (IntegerType, LongType, BooleanType, DateType)
    types = {f.name: f.dataType if isinstance(f.dataType, kept) else DoubleType() if plain.get(f.name) else StringType() for f in inferred}
    return reader.schema(StructType([StructField(c, t, True) for c, t in types.items()])).csv(path)
