"""Projection operators used by the Enrich job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.operators.clean import quoted

TAX_FACTOR = 1.1


def project_columns(df: DataFrame, *cols: str, **aliased: str) -> DataFrame:
    """Pick ``cols`` in order, then ``aliased`` as ``new_name=old_name``.

    Names resolve the way Spark resolves them (case-insensitively by default).
    """
    return df.select(
        *[quoted(c) for c in cols],
        *[quoted(old).alias(new) for new, old in aliased.items()],
    )


def add_taxed_value(df: DataFrame, col: str = "value", factor: float = TAX_FACTOR,
                    out: str = "value_with_tax") -> DataFrame:
    """Append ``col * factor`` as one double multiplication, never rounded."""
    return df.select("*", (quoted(col) * F.lit(float(factor)).cast("double")).alias(out))


def run_instant(at: dt.datetime | None = None) -> dt.datetime:
    """The instant a run stamps on its rows: ``at``, or now (UTC) taken once."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at


def stamp_processed_at(df: DataFrame, at: dt.datetime | None = None,
                       out: str = "processed_at") -> DataFrame:
    """Append one fixed instant to every row.

    The instant is a literal fixed when the plan is built, so a preview, a
    write and a count of the same DataFrame all see the same value (unlike
    ``current_timestamp()``, which is re-evaluated per action).
    """
    return df.select("*", F.lit(run_instant(at)).cast("timestamp").alias(out))
