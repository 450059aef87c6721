"""Writers read back to the same rows."""

import json
import os

import pyarrow as pa
from tidyflow.sinks import json as json_io

SCHEMA = "a string, b string"
# Made-up cells covering NULL vs empty, edge spaces, quotes, line breaks and non-ASCII text.
ROWS = [("a", None), ("", "x\ny"), ("  sp  ", "tab\there"), ('q"uote', "cr\r\nlf"), (None, "ü, é")]


def test_json_records_and_parse(spark):
    df = spark.createDataFrame([("1", None, 'q"\t\n\\é')], "a string, b string, c string")
    js = json_io.json_records(df).collect()[0].json
    assert js == '{"a":"1","c":"q\\"\\t\\n\\\\é"}'
    back = json_io.json_parse_records(json_io.json_records(df), "json", "a string, b string, c string")
    assert back.collect() == df.collect()


def test_json_arrays_in_one_folder_and_empty(spark, workdir):
    df = spark.createDataFrame(ROWS * 50, SCHEMA)
    assert json_io.json_array_sink(df, f"{workdir}/arr", documents=3) == len(ROWS) * 50
    texts = [open(f"{workdir}/arr/{f}", encoding="utf-8", newline="").read() for f in os.listdir(f"{workdir}/arr") if f.startswith("part")]
    parsed = [json.loads(t) for t in texts]
    assert len(texts) == 3 and all(isinstance(d, list) for d in parsed) and sum(map(len, parsed)) == len(ROWS) * 50
    assert sorted(json_io.read_json_documents(spark, f"{workdir}/arr", SCHEMA).collect(), key=str) == \
        sorted(df.collect(), key=str)
    assert json_io.json_array_sink(spark.createDataFrame([], SCHEMA), f"{workdir}/none") == 0
    assert [r.value.strip() for r in spark.read.text(f"{workdir}/none", wholetext=True).collect()] == ["[]"]


def test_json_lines_are_counted(spark, workdir):
    assert json_io.json_lines_sink(spark.createDataFrame(ROWS, SCHEMA), f"{workdir}/lines") == len(ROWS)
    assert json_io.json_lines_sink(spark.createDataFrame([], SCHEMA), f"{workdir}/none") == 0


def test_json_documents_are_read_in_parts(workdir):
    text = '[\n{"a": "x]},{\\"", "b": [1, 2]}\n, null,{"a":"\u00e9"}]'
    with open(f"{workdir}/d.json", "w", encoding="utf-8") as f:
        f.write(text)
    for size in (1, 7, 1000):
        parts = list(json_io._objects(iter([pa.RecordBatch.from_pydict({"path": [f"file:{workdir}/d.json"]})]), size))
        assert [x for part in parts for x in part["json"].to_pylist()] == ['{"a": "x]},{\\"", "b": [1, 2]}', "null", '{"a":"\u00e9"}']
