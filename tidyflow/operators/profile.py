"""Profiling operators: NULL counts, summaries, distinct values and audits.

All of them are single global or grouped aggregates. Global aggregates are
computed as per-task partial results merged in one final step, so their
cost grows with the data but their shuffle is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.operators.clean import quoted


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for each column, the number of rows holding NULL there.

    An empty input gives one row of zeros (a global aggregate always returns
    one row).
    """
    return df.agg(
        *[F.count_if(quoted(c).isNull()).cast("bigint").alias(c) for c in df.columns]
    )


def schema_string(df: DataFrame) -> str:
    """Columns as ``name TYPE`` joined by ``, `` (types in upper case)."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields)


def table_summary(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row: ``n_rows``, ``n_cols`` and the schema string. Rows are counted unless ``n_rows`` is known."""
    counted = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")) if n_rows is None else df.sparkSession.createDataFrame([(n_rows,)], "n_rows bigint")
    return counted.select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        F.lit(schema_string(df)).alias("schema"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``; NULL appears once if present."""
    return df.select(quoted(col).alias(col)).distinct()


def _whole_row(df: DataFrame):
    # A struct is never NULL itself, so rows holding NULL fields still count.
    return F.struct(*[quoted(c) for c in df.columns])


def dedup_audit(df: DataFrame) -> DataFrame:
    """One row: rows before and after removing exact duplicate rows."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_distinct(_whole_row(df)).cast("bigint").alias("rows_after"),
    )


def _estimate(value: Column) -> Column:
    """Estimated number of distinct non-NULL texts or whole numbers, within about 1%."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, 14)).cast("bigint")


def approx_dedup_audit(df: DataFrame) -> DataFrame:
    """Like :func:`dedup_audit` but with an estimate of distinct rows from a HyperLogLog sketch.

    Needs no shuffle of rows at all: each task keeps a fixed-size sketch.
    """
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        _estimate(F.xxhash64(_whole_row(df))).alias("rows_after_est"),
    )


def approx_distinct_per_column(df: DataFrame) -> DataFrame:
    """One row: a HyperLogLog estimate of distinct non-NULL values per column."""
    return df.agg(
        *[F.coalesce(_estimate(quoted(c).cast("string")), F.lit(0)).alias(c) for c in df.columns]
    )


def head_records(df: DataFrame, n: int = 3, order_by=None) -> DataFrame:
    """First ``n`` rows in a stated order (all columns, NULLs first, by default).

    The limit stays in the plan, where Spark runs it as a per-task top-n
    followed by a merge of ``n`` rows per task.
    """
    keys = order_by if order_by is not None else df.columns
    return df.orderBy(*[quoted(k).asc_nulls_first() for k in keys]).limit(n)


def conflicts(df: DataFrame, key: str) -> DataFrame:
    """Keys with several different rows: ``(key, n_records, differing)``.

    ``differing`` names the columns with more than one value, NULL being a
    value of its own. Rows without a key are ignored.
    """
    others = [c for c in df.columns if c != key]
    n_known = {c: F.count(quoted(c)) for c in others}
    differs = {c: (F.min(quoted(c)) != F.max(quoted(c))) | ((n_known[c] > 0) & (n_known[c] < F.count("*"))) for c in others}
    differing = F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in differs.items()]))
    rows = df.where(quoted(key).isNotNull()).distinct().groupBy(key)
    return rows.agg(F.count("*").alias("n_records"), differing.alias("differing")).where("n_records > 1")


def merged_records(df: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` with the value that its records agree on in every other column.

    NULLs are passed over, so a gap in one record is filled from another. A
    column with several different values is NULL and named in ``disputed``.
    Rows without a key are left out.
    """
    others = [c for c in df.columns if c != key]
    ends = df.where(quoted(key).isNotNull()).groupBy(quoted(key).alias(key)).agg(
        *[end(quoted(c)).alias(f"{name}_{i}") for i, c in enumerate(others) for name, end in (("least", F.min), ("most", F.max))])
    agreed = [F.when(F.col(f"least_{i}") == F.col(f"most_{i}"), F.col(f"least_{i}")).alias(c) for i, c in enumerate(others)]
    disputed = F.array_compact(F.array(*[F.when(F.col(f"least_{i}") != F.col(f"most_{i}"), F.lit(c)) for i, c in enumerate(others)]))
    return ends.select(quoted(key), *agreed, disputed.alias("disputed"))
