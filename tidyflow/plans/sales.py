"""Cafe sales: repair the raw text table, and report revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.functions.numbers import strict_double
from tidyflow.operators import clean

AMOUNTS = ("quantity", "price_per_unit", "total_spent")


def repair_sales(raw: DataFrame) -> DataFrame:
    """Typed sales without placeholders or repeated rows.

    Of quantity, price and total, one that is missing alone is worked out from
    the other two, unless that divides by zero or gives a broken quantity.
    """
    rows = clean.normalized_records(raw)
    rows = clean.nullify_sentinels(rows, ["error"])
    whole = F.when(F.col("quantity").rlike(r"^[+-]?[0-9]+\z"), F.col("quantity")).try_cast("int")
    day = F.when(F.col("transaction_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("transaction_date")).try_cast("date")
    rows = rows.withColumns({"quantity": whole, "price_per_unit": strict_double(F.col("price_per_unit")),
                             "total_spent": strict_double(F.col("total_spent")), "transaction_date": day})
    quantity, price, total = map(F.col, AMOUNTS)
    units = F.try_divide(total, price)
    return rows.select(
        "transaction_id", "item",
        F.coalesce(quantity, F.when(units == F.floor(units), units.try_cast("int"))).alias("quantity"),
        F.coalesce(price, F.try_divide(total, quantity)).alias("price_per_unit"),
        F.coalesce(total, quantity * price).alias("total_spent"),
        "payment_method", "location", "transaction_date",
    ).distinct()


def revenue_report(sales: DataFrame) -> DataFrame:
    """Per month and item (level 0), month (1) and in all (2): sales, those without an amount, revenue.

    Sales without a date or an item form groups of their own, with NULL there.
    """
    by = sales.select(F.trunc("transaction_date", "month").alias("month"), "item", "total_spent").rollup("month", "item")
    return by.agg(
        F.bit_count(F.grouping_id()).alias("level"), F.count("*").alias("n_sales"),
        F.count_if(F.col("total_spent").isNull()).alias("n_unpriced"), F.sum("total_spent").alias("revenue"),
    ).select(F.col("level").cast("int").alias("level"), "month", "item", "n_sales", "n_unpriced", "revenue")
