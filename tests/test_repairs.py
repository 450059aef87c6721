"""Edge cases of readers, number and JSON texts, positions, archives and table reports."""

import datetime as dt
import json

from made_files import write
from pyspark.sql import functions as F

from tidyflow.functions import numbers
from tidyflow.operators import ordering, profile
from tidyflow.plans import ingest, sales
from tidyflow.sinks import json as json_io
from tidyflow.sources import csv as csv_src


def test_numbers_must_match_to_the_very_end(spark):
    df = spark.createDataFrame([("34",), ("34\n",), ("34\r",)], "v string")
    assert [r.n for r in df.select(numbers.lenient_int(F.col("v")).alias("n")).collect()] == [34, None, None]
    assert [r.n for r in df.select(numbers.strict_double(F.col("v")).alias("n")).collect()] == [34.0, None, None]


def test_json_escapes_every_other_control_character_in_full(spark):
    texts = ["a\fb\bc", "back\\f \\\\b", "\\\f", "tab\tnew\nline\x01"]
    rows = json_io.json_records(spark.createDataFrame([(t,) for t in texts], "v string")).collect()
    assert [json.loads(r.json)["v"] for r in rows] == texts
    assert rows[0].json == '{"v":"a\\u000Cb\\u0008c"}' and "\\t" in rows[3].json


def test_positions_of_a_long_list_with_more_columns(spark):
    df = spark.range(300_000).select(F.sha1(F.col("id").cast("string")).alias("k"), F.col("id").alias("extra"))
    got = ordering.with_position(df, ["k"]).select("k", "position").toPandas().sort_values("k").position.tolist()
    assert got == list(range(300_000))


def test_typed_scan_keeps_lines_of_spaces_and_skips_a_blank_header(spark, workdir):
    path = write(f"{workdir}/a.csv", "\n1,x,2.5\n   \n\n2,y\n")
    rows = csv_src.csv_scan_typed(spark, path, "id string, name string, value double").collect()
    assert sorted(map(tuple, rows)) == sorted([("1", "x", 2.5), ("   ", None, None), ("2", "y", None)])


def test_inferred_types_are_the_simple_ones(spark, workdir):
    write(f"{workdir}/a.csv", "a,b,c,d\n1d,99999999999999999999,2026-01-01 10:00:00,1.5\n2,1,2026-01-01 11:00:00,\n")
    assert [t for _, t in csv_src.csv_scan_inferred(spark, workdir).dtypes] == ["string", "double", "string", "double"]


def test_one_file_run_reports_malformed_rows(spark, workdir):
    path = write(f"{workdir}/a.csv", "id,name,value\n1,x,oops\n2,y,3\n")
    assert ingest.enrich_one_file(spark, path, f"{workdir}/out", 4).count() == 2
    ledger = spark.read.parquet(f"{workdir}/out/_ledger/batch_4").first()
    assert (ledger.n_rows, ledger.n_bad, ledger.ok) == (2, 1, False)


def test_sales_repair_and_report(spark):
    columns = "transaction_id string, item string, quantity string, price_per_unit string, total_spent string, payment_method string, location string, transaction_date string"
    raw = [("T1", "Tea ", "2", "1.5", "ERROR", "Cash", None, "2026-06-03"), ("T1", "tea", "2", "1.5", "", "cash", "NA", "2026-06-03"),
           ("T2", "Cake", None, "3.0", "9.0", None, None, "2026-06-09"), ("T3", "Cake", None, "2.0", "3.0", None, None, "2026-07-01"),
           ("T4", "Cake", "0", None, "3.0", None, None, None), ("T5", None, "2", None, None, None, None, "2026-07-01")]
    rows = sales.repair_sales(spark.createDataFrame(raw, columns))
    amounts = {r.transaction_id: (r.quantity, r.price_per_unit, r.total_spent) for r in rows.collect()}
    assert rows.count() == 5 and amounts == {"t1": (2, 1.5, 3.0), "t2": (3, 3.0, 9.0), "t3": (None, 2.0, 3.0), "t4": (0, None, 3.0), "t5": (2, None, None)}
    report = {(r.level, r.month, r["item"]): (r.n_sales, r.n_unpriced, r.revenue) for r in sales.revenue_report(rows).collect()}
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    assert report == {(0, june, "tea"): (1, 0, 3.0), (0, june, "cake"): (1, 0, 9.0), (0, july, "cake"): (1, 0, 3.0), (0, july, None): (1, 1, None),
                      (0, None, "cake"): (1, 0, 3.0), (1, june, None): (2, 0, 12.0), (1, july, None): (2, 1, 3.0), (1, None, None): (1, 0, 3.0),
                      (2, None, None): (5, 1, 18.0)}


def test_conflicts_count_null_as_a_value(spark):
    df = spark.createDataFrame([("a", "x", None), ("a", "x", "1"), ("a", "x", "1"), ("b", "y", None), ("b", "y", None), (None, "p", "q"), (None, "r", "s")],
                               "k string, c string, d string")
    assert [tuple(r) for r in profile.conflicts(df, "k").collect()] == [("a", 2, ["d"])]
