"""Column functions and cleaning operators on small hand-made rows."""

from pyspark.sql import functions as F

from tidyflow.functions import lenient_int, normalize_text, nullify, strict_double, strip_text
from tidyflow.operators import clean, profile


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_normalize_text(spark):
    got = one_col(spark, ["\tA  B\n", None, "a b", "  X\x0b\f\rY  ", "İSTANBUL", ""]) \
        .select(normalize_text(F.col("c"))).collect()
    assert [r[0] for r in got] == ["a b", None, "a b", "x y", "i̇stanbul", ""]


def test_normalize_is_idempotent(spark):
    df = one_col(spark, ["  A\t\tb ", "C  D", None])
    once = clean.normalize_strings(df)
    assert sorted(once.collect(), key=str) == sorted(clean.normalize_strings(once).collect(), key=str)


def test_nullify_whole_cell_case_sensitive(spark):
    got = one_col(spark, ["na", "NA", "nana", "", " n/a ", "unknown", None]).select(nullify(F.col("c"))).collect()
    assert [r[0] for r in got] == [None, "NA", "nana", None, " n/a ", None, None]


def test_nullify_leaves_other_types(spark):
    df = spark.createDataFrame([("na", 1)], "s string, n int")
    assert clean.nullify_sentinels(df).collect()[0] == (None, 1)


def test_strip_unit(spark):
    got = one_col(spark, ["41 yrs", "41yrs", " 34 yrs ", "34  YRS", None]).select(strip_text(F.col("c"))).collect()
    assert [r[0] for r in got] == ["41", "41yrs", " 34 ", "34  YRS", None]


def test_lenient_int(spark):
    good = one_col(spark, ["41", " 41 ", "+41", "41.9", "41.", "-3"]).select(lenient_int(F.col("c"))).collect()
    assert [r[0] for r in good] == [41, 41, 41, 41, 41, -3]
    bad = one_col(spark, ["4e1", "4_1", "0x1f", "", "99999999999", ".5", "forty", "٣٤", None, "\t41"]) \
        .select(lenient_int(F.col("c"))).collect()
    assert all(r[0] is None for r in bad)


def test_range_mask(spark):
    df = one_col(spark, [17, 18, 65, 66, None], "int")
    assert [r[0] for r in clean.range_mask(df, "c").collect()] == [None, 18, 65, None, None]


def test_strict_double(spark):
    got = one_col(spark, ["1.5", " 45.10 ", "1e3", "NaN", "Infinity", "-Infinity", "oops", "$12.00", "1,234.50",
                          "1d", "Inf", "−5.00", "", None, "5."]).select(strict_double(F.col("c"))).collect()
    vals = [r[0] for r in got]
    assert vals[:3] == [1.5, 45.1, 1000.0]
    assert vals[3] != vals[3] and vals[4] == float("inf") and vals[5] == float("-inf")
    assert vals[6:14] == [None] * 8
    assert vals[14] == 5.0


def test_clean_keeps_rows_equal_after_parsing(spark):
    # Made-up driver rows: the third differs from the first only by age spelling.
    rows = [("d1", " Ann ", "NA", "30"), ("d1", "ann", "na", "30"), ("d1", "ANN", None, "30 yrs"), ("d2", "Bo", "x", "70")]
    df = spark.createDataFrame(rows, "driver_id string, name string, platform string, age string")
    got = sorted(clean.clean_records(df).collect(), key=str)
    assert got == sorted([("d1", "ann", None, 30), ("d1", "ann", None, 30), ("d2", "bo", "x", None)], key=str)


def test_column_names_taken_literally(spark):
    df = spark.createDataFrame([(" A ", "na")], "`a.b` string, `Total Spent` string")
    out = clean.normalized_records(df)
    assert out.columns == ["a.b", "Total Spent"] and out.collect()[0] == ("a", None)
    assert profile.null_profile(df).collect()[0] == (0, 0)


def test_null_profile_empty_input(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert profile.null_profile(df).collect()[0] == (0, 0)


def test_dedup_audit_counts_rows_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None)], "x string, y string")
    assert profile.dedup_audit(df).collect()[0] == (3, 2)
    assert clean.drop_duplicates(df).count() == 2


def test_head_records_order(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in profile.head_records(df, 3).collect()] == [(None, 3), ("a", 1), ("a", 2)]
