"""What each landed file changed, so that a copy of the data can follow without reloading whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.sources import items


def landed_file_changes(landings: DataFrame) -> DataFrame:
    """(landing_id, file_name, id, name, value, change): item rows that a landing has more or less often than the one before.

    ``landings`` has landing_id, file_name, arrived_at and content. The ``*.csv``
    files of one name follow each other by time of arrival; the first is compared
    with an empty file, and content that is not UTF-8 is passed over. ``change``
    is the new number of equal rows less the old one, and never 0. All changes of
    a name add up to its last readable file.

    A file's rows count once for itself and once, negated, for the landing that
    follows, so two versions are compared without a join of their rows.
    """
    text = F.col("content").cast("string")
    valid = landings.where(F.col("file_name").endswith(".csv") & F.is_valid_utf8(text))
    in_order = Window.partitionBy("file_name").orderBy("arrived_at", "landing_id")
    followed = valid.select("landing_id", "file_name", "arrived_at").select("landing_id", F.lead("landing_id").over(in_order).alias("next_id"))
    lines = valid.select("landing_id", "file_name", F.posexplode(F.split(text, "\n")).alias("place", "line")).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    rows = items.parse_item_lines(lines, F.col("place") == 0).groupBy("landing_id", "file_name", *items.ITEM_COLUMNS).agg(F.count("*").alias("n"))
    counts = rows.join(followed, "landing_id")
    signed = F.explode(F.array(F.struct(F.col("landing_id").alias("at"), F.col("n").alias("change")), F.struct(F.col("next_id").alias("at"), (-F.col("n")).alias("change"))))
    changes = counts.select("file_name", *items.ITEM_COLUMNS, signed.alias("by")).where("by.at IS NOT NULL")
    totals = changes.groupBy(F.col("by.at").alias("landing_id"), "file_name", *items.ITEM_COLUMNS).agg(F.sum("by.change").alias("change"))
    return totals.where("change <> 0")
