"""JSON writers and the row/JSON conversions they rest on."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.clean import quoted
from tidyflow.sources.files import open_store


def json_records(df: DataFrame, keep=()) -> DataFrame:
    """Each row as one compact JSON object in ``json``; NULL fields are left out.

    Columns named in ``keep`` are carried along unchanged before ``json``.
    """
    body = F.to_json(F.struct(*[quoted(c) for c in df.columns]))
    # Form feeds and backspaces get the general escape; an even run of backslashes before one belongs to the text.
    for short, general in (("f", "000C"), ("b", "0008")):
        body = F.regexp_replace(body, rf"(?<!\\)((?:\\\\)*)\\{short}", rf"$1\\u{general}")
    return df.select(*[quoted(c) for c in keep], body.alias("json"))


def json_parse_records(df: DataFrame, col: str, schema) -> DataFrame:
    """Parse JSON object strings in ``col`` into the columns of ``schema``.

    A missing key gives NULL; text that is not an object gives a row of NULLs.
    """
    return df.select(F.from_json(quoted(col), schema).alias("_r")).select("_r.*")


def json_lines_sink(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with JSON Lines, one object per row, in parallel; return the number of rows."""
    return _write_counted(df, lambda rows: rows.write.mode("overwrite").option("ignoreNullFields", "true").json(path))


def json_array_sink(df: DataFrame, path: str, documents: int | None = None) -> int:
    """Overwrite ``path`` with JSON array documents, one for each partition; return the number of rows.

    A task writes its rows one after another, so no document is ever held as a
    whole. ``documents`` deals the rows to so many partitions first. An empty
    input still writes one document, ``[]``.
    """
    if df.isEmpty():
        df.sparkSession.createDataFrame([("[]",)], "line string").coalesce(1).write.mode("overwrite").text(path)
        return 0
    dealt = df if documents is None else df.repartition(documents)

    def write(rows: DataFrame) -> None:
        objects = rows.select(F.to_json(F.struct(*[quoted(c) for c in rows.columns])).alias("line"))
        objects.mapInArrow(_array_lines, "line string").write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)

    return _write_counted(dealt, write)


def _array_lines(batches):
    """The lines of one array document with an object from each row."""
    import pyarrow as pa
    import pyarrow.compute as pc

    yield pa.RecordBatch.from_arrays([pa.array(["["])], ["line"])
    begun = False
    for batch in batches:
        lines = pc.binary_join_element_wise(pa.scalar(","), batch["line"], "")
        if not begun and len(batch):
            lines, begun = pa.concat_arrays([batch["line"][:1], lines[1:]]), True
        yield pa.RecordBatch.from_arrays([lines], ["line"])
    yield pa.RecordBatch.from_arrays([pa.array(["]"])], ["line"])


def _write_counted(df: DataFrame, write) -> int:
    """Write ``df`` and return how many rows it had, counted on their way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return seen.get["n"]


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of every JSON array document under ``path``, parsed with ``schema``.

    A task reads its documents a little at a time, so their size doesn't matter.
    """
    docs = spark.read.format("binaryFile").load(path).select("path")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    objects = docs.repartition(tasks).mapInArrow(_objects, "json string")
    return objects.select(F.from_json("json", f"struct<{_ddl_struct(schema)}>").alias("r")).select("r.*")


def _objects(batches, chunk: int = 1024 * 1024):
    """The text of each element of the array documents at ``path``."""
    import codecs
    import json
    import re

    import pyarrow as pa

    decode, between = json.JSONDecoder().raw_decode, re.compile(r"[\s,\[\]]*")
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, name = open_store(path)
            text, rest, size = codecs.getincrementaldecoder("utf-8-sig")("replace"), "", chunk
            with store.open_input_stream(name) as f:
                while data := f.read(size):
                    rest += text.decode(data)
                    found, at = [], between.match(rest).end()
                    while at < len(rest):
                        try:
                            end = decode(rest, at)[1]
                        except json.JSONDecodeError:
                            break  # it goes on in the next part
                        found.append(rest[at:end])
                        at = between.match(rest, end).end()
                    size = chunk if found else size * 2
                    rest = rest[at:]
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["json"])
            if rest:
                raise ValueError(f"{path} is not a JSON array: {rest[:100]}")


def _ddl_struct(schema) -> str:
    from pyspark.sql.types import StructType

    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in st.fields)


# Tasks get this module's code by value, so executors need no installed copy of the package to write and read arrays.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
