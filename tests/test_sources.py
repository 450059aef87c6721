"""CSV readers and the landing-directory sources on small hand-made files."""

import os
import random

import pytest
from made_files import write
from pyarrow import fs
from pyspark.sql import functions as F

from tidyflow.sources import csv as csv_src
from tidyflow.sources import files, items
from tidyflow.sources.records import read_records


def test_csv_scan_typed_binds_by_position(spark, workdir):
    path = write(f"{workdir}/a.csv", "name,id,value\r\n007,a,1.5\r\n\r\n2,b,oops\n3,c\n4,d,2.5,extra\n5,\"x,\"\"y\"\"\", 45.10 \n")
    got = csv_src.csv_scan_typed(spark, path, items.ITEM_SCHEMA).collect()
    assert [tuple(r) for r in got] == [("007", "a", 1.5), ("2", "b", None), ("3", "c", None), ("4", "d", 2.5),
                                       ("5", 'x,"y"', 45.1)]


def test_csv_scan_inferred_types(spark, workdir):
    write(f"{workdir}/s.csv", "a,b,c,d\n007,1,,2026-06-03\n8,ERR,,2026-06-04\n")
    df = csv_src.csv_scan_inferred(spark, workdir)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "string", "date"]


def test_csv_scan_strings_multiline(spark, workdir):
    write(f"{workdir}/d.csv", 'id,name\n1,"two\r\nlines"\n2,  edge  \n')
    got = csv_src.csv_scan_strings(spark, workdir).collect()
    assert [tuple(r) for r in got] == [("1", "two\r\nlines"), ("2", "  edge  ")]


def test_listing_keeps_underscore_and_skips_subfolders(spark, workdir):
    write(f"{workdir}/_x.csv", "id,name,value\n1,a,2\n")
    write(f"{workdir}/h.csv", "id,name,value\n")
    write(f"{workdir}/z.csv", "")
    write(f"{workdir}/x.txt", "note\n")
    write(f"{workdir}/sub/y.csv", "id,name,value\n9,b,1\n")
    names = sorted(r.source_file for r in files.file_listing(spark, workdir, suffix=".csv").collect())
    assert names == ["_x.csv", "h.csv", "z.csv"]
    rows = items.read_landed_items(spark, workdir).collect()
    assert [tuple(r) for r in rows] == [("_x.csv", "1", "a", 2.0)]


def test_line_source_splits_match_whole_files(spark, workdir):
    lines = [f"{i},name {i},{i}.5" + ("\r" if i % 3 == 0 else "") for i in range(300)] + ["", "last"]
    write(f"{workdir}/big.csv", "\n".join(lines))  # no trailing newline on purpose
    small = files.file_lines(spark, workdir, range_bytes=97)
    got = small.join(items.line_numbers(small), ["source_file", "split_start"]) \
        .selectExpr("lines_before + line_index + 1 AS n", "line").orderBy("n").collect()
    assert [r.line for r in got] == [ln.rstrip("\r") for ln in lines]
    assert [r.n for r in got] == list(range(1, len(lines) + 1))
    assert small.rdd.getNumPartitions() > 1


def test_first_line_only(spark, workdir):
    write(f"{workdir}/a.csv", "\ufeffID,Name,Value\r\n1,a,2\n")
    write(f"{workdir}/b.csv", "name,id,value\n")
    write(f"{workdir}/c.csv", "")
    first = files.file_lines(spark, workdir, first_only=True)
    got = {r.source_file: r.line for r in first.collect()}
    assert got == {"a.csv": "\ufeffID,Name,Value", "b.csv": "name,id,value"}


def test_bad_rows_flagged(spark, workdir):
    write(f"{workdir}/f.csv", "id,name,value\n1,a,1e3\n2,b,NaN\n3,c, 45.10 \n4,d\n5,e,1,x\n6,f,$1\n7,g,\n")
    got = {r.id: r.bad for r in items.read_landed_items(spark, workdir, with_flags=True).collect()}
    assert got == {"1": False, "2": False, "3": False, "4": True, "5": True, "6": True, "7": False}
    assert os.path.exists(f"{workdir}/f.csv")


def test_a_missing_landing_directory_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        files.file_lines(spark, f"{workdir}/mistyped")


def test_any_form_of_a_local_path_works(spark, workdir):
    write(f"{workdir}/a b%20.csv", "id,name,value\n1,x,2\n")
    for path in (workdir, f"file:{workdir}", f"file://{workdir}/"):
        assert [r.source_file for r in items.read_landed_items(spark, path).collect()] == ["a b%20.csv"]


def test_stores_of_other_kinds_are_addressed_alike(monkeypatch):
    class Stores:
        from_uri = staticmethod(lambda uri: (uri, uri.split("://")[1].rstrip("/")))

    monkeypatch.setattr(fs, "FileSystem", Stores)
    assert files.open_store("s3a://bucket/in/a b.csv") == ("s3://bucket/", "bucket/in/a b.csv")


def test_errors_are_rows_of_their_range(spark, workdir):
    write(f"{workdir}/good.csv", "id,name,value\n1,x,2\n")
    with open(f"{workdir}/bad.csv", "wb") as f:
        f.write(b"id,name,value\n" + b"1,x,2\n" * 40 + b"2,\xe9t\xe9,3\n" + b"3,y,4\n" * 40)  # made-up Latin-1 text
    listed = files.file_listing(spark, workdir).select("source_file", "path", "n_bytes")
    missing = spark.createDataFrame([("gone.csv", f"file:{workdir}/gone.csv", None)], listed.schema)
    found = files.read_lines(listed.union(missing), range_bytes=50, errors=True).where("error IS NOT NULL").groupBy("source_file").count()
    assert {tuple(r) for r in found.collect()} == {("bad.csv", 1), ("gone.csv", 1)}


def test_large_files_with_line_breaks_in_cells_are_split(spark, workdir):
    rng = random.Random(1)
    cells = ["x", "", '"a,b"', '"two\r\nlines"', '"say ""hi"""', '""', '""""', '"\n\n"', '5" pipe', "é 🙂", '"a"",\n""b"', "  ", '",\n"', '""","""']
    for name in ("a", "b"):
        rows = [",".join(rng.choice(cells) for _ in range(3)) for _ in range(400)]
        write(f"{workdir}/in/{name}.csv", "p,`q r,s.t\n" + rng.choice(["\n", "\r\n"]).join(rows))
    whole = csv_src.csv_scan_strings(spark, f"{workdir}/in", keep_empty=True)
    want = sorted(map(str, whole.collect()))
    listed = files.file_listing(spark, f"{workdir}/in")
    for size in (1, 7, 64, 1000, 1 << 24):
        records = read_records(listed.select("path", "n_bytes"), range_bytes=size).where("record_offset > 0 AND trim(record) <> ''")
        parsed = records.select(F.from_csv("record", "a string, b string, c string", {**csv_src.CSV_QUOTING, **csv_src.DISTINCT_EMPTY, "multiLine": "true"}).alias("r"))
        assert sorted(map(str, parsed.select("r.*").toDF(*whole.columns).collect())) == want, size
    split = csv_src.csv_scan_strings(spark, f"{workdir}/in", keep_empty=True, split=True)
    assert split.columns == whole.columns and sorted(map(str, split.collect())) == want
