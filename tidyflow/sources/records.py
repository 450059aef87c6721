"""CSV records of files whose cells hold line breaks, read by many tasks even from one large file.

Whether a line break ends a record depends on the quotes before it, back to the
start of the file. A first pass over fixed byte ranges says what each range does
to that state; a window over these few rows gives the state that each range
starts in; a second pass then cuts the ranges into whole records.

A run of quotes changes the state only if it is odd in length. At the start of a
cell it opens a quoted cell, or ends one; anywhere else it ends a quoted cell,
or is a plain character. So the state after a range depends on what came before
it only if it has no run of the second kind.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.sources.files import open_store

_RANGE = 16 * 1024 * 1024
_QUOTE, _BREAK = ord('"'), ord("\n")


def read_records(files: DataFrame, sep: str = ",", range_bytes: int = _RANGE) -> DataFrame:
    """(path, record, record_offset) of every CSV record in ``files`` (path, n_bytes); offset 0 is a file's first.

    Records have no line break at their end, and quotes are escaped by doubling.
    Blank records are kept. A task holds one range and the records that begin in it.
    """
    spark, delimiter = files.sparkSession, ord(sep)
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranges = files.where("n_bytes > 0").select("path", start).repartition(tasks)
    effects = ranges.mapInArrow(lambda batches: _effects(batches, range_bytes, delimiter), "path string, start bigint, resets int, toggles int")
    in_order = Window.partitionBy("path").orderBy("start")
    since_reset = Window.partitionBy("path", "n_resets").orderBy("start")
    states = effects.withColumn("n_resets", F.sum("resets").over(in_order)).withColumn("after", F.sum("toggles").over(since_reset) % 2)
    begun = states.select("path", "start", F.coalesce(F.lag("after").over(in_order), F.lit(0)).cast("int").alias("quoted")).repartition(tasks)
    return begun.mapInArrow(lambda batches: _records(batches, range_bytes, delimiter), "path string, record string, record_offset bigint")


def _quote_runs(data: bytes, before: int, delimiter: int):
    """Places of the odd runs of quotes that begin in ``data``, and which of them are at the start of a cell."""
    import numpy as np

    text = np.frombuffer(data, dtype=np.uint8)
    quotes = np.flatnonzero(text == _QUOTE)
    if not len(quotes):
        return quotes, quotes.astype(bool)
    first = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd = np.diff(first, append=len(quotes)) % 2 == 1
    if quotes[0] == 0 and before == _QUOTE:
        odd[0] = False  # the end of a run that began earlier
    places = quotes[first[odd]]
    previous = np.where(places > 0, text[places - 1], before)
    return places, (previous == delimiter) | (previous == _BREAK)


def _read(f, start: int, size: int) -> tuple[bytes, int]:
    """Bytes from ``start`` on, with all of a run of quotes that reaches past the end, and the byte before them."""
    f.seek(max(0, start - 1))
    before = f.read(1)[0] if start else _BREAK
    data = f.read(size)
    while data and data[-1] == _QUOTE and (more := f.read(1)):
        data += more
    return data, before


def _effects(batches: Iterator, size: int, delimiter: int) -> Iterator:
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        resets, toggles = [], []
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as f:
                _, opens = _quote_runs(*_read(f, start, size), delimiter)
            ends = np.flatnonzero(~opens)
            resets.append(int(len(ends) > 0))
            toggles.append(int(opens[ends[-1] + 1 :].sum() if len(ends) else opens.sum()) % 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(resets, pa.int32()), pa.array(toggles, pa.int32())], ["path", "start", "resets", "toggles"])


def _record_ends(data: bytes, before: int, quoted: int, delimiter: int):
    """Places of the line breaks in ``data`` that end a record, if it begins inside a quoted cell or not."""
    import numpy as np

    places, opens = _quote_runs(data, before, delimiter)
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == _BREAK)
    toggles = np.concatenate(([quoted], quoted + np.cumsum(opens)))
    resets = np.maximum.accumulate(np.concatenate(([0], np.where(opens, 0, np.arange(1, len(opens) + 1)))))
    state = np.where(resets > 0, toggles - toggles[resets], toggles) % 2
    return breaks[state[np.searchsorted(places, breaks)] == 0]


def _records(batches: Iterator, size: int, delimiter: int) -> Iterator:
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for path, start, quoted in zip(*[batch[c].to_pylist() for c in ("path", "start", "quoted")]):
            store, name = open_store(path)
            with store.open_input_file(name) as f:
                length, more = f.size(), 64 * 1024
                data, before = _read(f, start, size)
                ends = _record_ends(data, before, quoted, delimiter)
                # The last record that begins here may go on past the range.
                while start + len(data) < length and not (len(ends) and ends[-1] >= size - 1):
                    data, before = _read(f, start, len(data) + more)
                    ends, more = _record_ends(data, before, quoted, delimiter), more * 2
            begins = np.concatenate(([0] if before == _BREAK and not quoted else [], ends + 1)).astype(np.int64)
            begins = begins[begins < min(size, len(data))]
            stops = np.append(ends, len(data))[np.searchsorted(ends, begins)]
            texts = [data[a:b].removesuffix(b"\r").decode("utf-8", "replace") for a, b in zip(begins.tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(texts), pa.string()), pa.array(texts, pa.string()), pa.array(start + begins)], ["path", "record", "record_offset"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
