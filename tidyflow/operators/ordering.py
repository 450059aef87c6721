"""Global positions in a sort order without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every
row into one task. Here rows are range-partitioned and sorted instead; each
row's position is its index inside its range plus the sizes of all earlier
ranges. Only one count per range is aggregated, so the work stays spread
over all tasks however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def with_position(df: DataFrame, order_cols: list[str], out: str = "position") -> DataFrame:
    """Append the 0-based position of each row in ascending ``order_cols``.

    Ties are broken by the remaining columns' order within a range, so give
    ``order_cols`` that identify a row when positions must be unique.
    """
    # Sizes and positions must come from the same ranges, so the ranges are stored once.
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint()
    tagged = ordered.select("*", F.monotonically_increasing_id().alias("_mid")).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_range"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the shuffle partition count, safe to broadcast.
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))
    )
