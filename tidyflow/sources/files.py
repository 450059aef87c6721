"""Files of a landing directory as DataFrames: what is there, and every line of it.

Spark's own file sources skip names that start with ``_`` or ``.``, cannot tell
which line was the first of its file, cannot number lines, and fail as a whole
if one file cannot be read. Landing directories receive such names and such
files, so their lines are read here: files are cut into byte ranges, Spark deals
the ranges to its tasks, and each task turns its ranges into Arrow batches.

Paths may be in any store that Spark and pyarrow both reach, such as ``file:/``,
``hdfs://`` and ``s3a://``. Lines end at ``\\n``; one ``\\r`` before it is dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "source_file string, path string, n_bytes bigint, modified_at timestamp"
_RANGE = 64 * 1024 * 1024
_CHUNK = 1024 * 1024
_BATCH = 10_000


# ---------------------------------------------------------------- stores
def hadoop_path(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that it is in."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there, there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def located(spark: SparkSession, path: str) -> str:
    """Full address of an existing file or folder, with its store."""
    there, store = hadoop_path(spark, path)
    if not store.exists(there):
        raise FileNotFoundError(path)
    return store.resolvePath(there).toString()


def made_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, if it is not there, and return its full address."""
    there, store = hadoop_path(spark, path)
    store.mkdirs(there)
    return located(spark, path).rstrip("/")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of all that is directly in ``folder``, in order; none if there is no such folder."""
    there, store = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(there)) if store.exists(there) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; an existing one stays as it is."""
    there, store = hadoop_path(spark, path)
    store.mkdirs(there.getParent())
    store.createNewFile(there)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new file."""
    there, store = hadoop_path(spark, path)
    out = store.create(there)
    try:
        out.write(text.encode())
    finally:
        out.close()


def open_store(address: str):
    """The pyarrow file system of a full address, and the path in it."""
    from pyarrow import fs

    scheme, _, rest = address.partition(":")
    if scheme == "file" or not rest:
        return fs.LocalFileSystem(), "/" + (rest or address).lstrip("/")
    host, _, path = rest.lstrip("/").partition("/")
    store, root = fs.FileSystem.from_uri(f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme)}://{host}/")
    return store, f"{root.rstrip('/')}/{path}"


# ---------------------------------------------------------------- listings
def file_listing(spark: SparkSession, directory: str, suffix: str = "") -> DataFrame:
    """(source_file, path, n_bytes, modified_at) of every file directly in ``directory``.

    Names that start with ``_`` or ``.`` are listed too; subfolders are not. The
    directory must exist. It is listed anew whenever the result is computed.
    """
    address = located(spark, directory)

    def listed(batches):
        import pyarrow as pa
        from pyarrow import fs

        if sum(map(len, batches)) == 0:
            return
        store, root = open_store(address)
        found = [f for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and f.base_name.endswith(suffix)]
        for some in (found[i : i + _BATCH] for i in range(0, len(found), _BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.base_name for f in some], pa.string()), pa.array([f"{address.rstrip('/')}/{f.base_name}" for f in some], pa.string()),
                 pa.array([f.size for f in some], pa.int64()), pa.array([f.mtime for f in some], pa.timestamp("us", "UTC"))],
                ["source_file", "path", "n_bytes", "modified_at"])

    # Spark doesn't know the size of a table made here, so it takes neither listings nor the lines of their files for small ones to broadcast.
    return spark.createDataFrame([(0,)], "start int").coalesce(1).mapInArrow(listed, LISTING_SCHEMA)


def with_status(files: DataFrame) -> DataFrame:
    """``files`` with n_bytes and modified_at of each ``path`` as it is now; null if there is no such file."""
    def looked_up(batches):
        import pyarrow as pa

        for batch in batches:
            found = [store.get_file_info(path) for store, path in map(open_store, batch["path"].to_pylist())]
            status = {"n_bytes": pa.array([f.size for f in found], pa.int64()), "modified_at": pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))}
            yield pa.RecordBatch.from_arrays([*batch.columns, *status.values()], [*batch.schema.names, *status])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return files.mapInArrow(looked_up, f"{schema}, n_bytes bigint, modified_at timestamp")


# ---------------------------------------------------------------- lines
def file_lines(spark: SparkSession, directory: str, suffix: str = "", first_only: bool = False, range_bytes: int = _RANGE) -> DataFrame:
    """(source_file, split_start, line_index, line_offset, line): every line of the files in ``directory``."""
    listed = file_listing(spark, directory, suffix).select("source_file", "path", "n_bytes")
    return read_lines(listed, first_only, range_bytes).drop("path")


def one_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same for one file."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    one = spark.createDataFrame([(name, located(spark, path))], "source_file string, path string")
    return read_lines(with_status(one).drop("modified_at")).drop("path")


def read_lines(files: DataFrame, first_only: bool = False, range_bytes: int = _RANGE, errors: bool = False) -> DataFrame:
    """Every line of ``files`` (path, n_bytes, ...), or each file's first line.

    A line has the columns of its file but n_bytes, and ``split_start``, the
    byte range that it begins in; ``line_index``, its place there; and
    ``line_offset``, its first byte, 0 for the first line of a file.

    Text that is not UTF-8 has its bad bytes replaced, and a file that cannot
    be opened fails the job. With ``errors`` such a range ends with a row that
    has no line but an ``error`` instead, and all other files are read on.
    """
    kept = [f for f in files.schema if f.name != "n_bytes"]
    last = F.lit(0) if first_only else F.col("n_bytes") - 1
    ranges = files.where("n_bytes > 0 OR n_bytes IS NULL").select(
        *[F.col(f"`{f.name}`") for f in kept], F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(last, F.lit(0)).cast("long"), F.lit(range_bytes).cast("long"))).alias("split_start"))
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), files.sparkSession.sparkContext.defaultParallelism)
    size, chunk = (1, 64 * 1024) if first_only else (range_bytes, _CHUNK)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", split_start bigint, line_index bigint, line_offset bigint, line string"
    return ranges.repartition(tasks).mapInArrow(lambda batches: _together(_read(batches, size, chunk, errors)), schema + (", error string" if errors else ""))


def _together(batches: Iterator) -> Iterator:
    """The same rows with the small batches of small files put together."""
    import pyarrow as pa

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= _BATCH:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _read(batches: Iterator, size: int, chunk: int, errors: bool) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for i in range(len(batch)):
            path, start = batch["path"][i].as_py(), batch["split_start"][i].as_py()

            def rows(lines, row=i, batch=batch):
                same = [pa.repeat(column[row], len(lines[0])) for column in batch.columns]
                return pa.RecordBatch.from_arrays(same + lines, batch.schema.names + ["line_index", "line_offset", "line"] + ["error"] * errors)

            try:
                for lines in read_range(path, start, start + size, chunk, strict=errors):
                    yield rows(lines + [pa.nulls(len(lines[0]), pa.string())] * errors)
            except (OSError, UnicodeError, pa.ArrowInvalid) as e:
                if not errors:
                    raise
                nothing = pa.nulls(1, pa.int64())
                yield rows([nothing, nothing, pa.nulls(1, pa.string()), pa.array([f"{type(e).__name__}: {e}"[:500]])])


def read_range(path: str, start: int, end: int, chunk: int = _CHUNK, strict: bool = False) -> Iterator[list]:
    """Arrays of index, offset and text of the lines that begin inside ``[start, end)``."""
    import numpy as np

    store, p = open_store(path)
    with store.open_input_file(p) as f:
        begin = _first_line_start(f, start)
        if begin >= end:
            return
        f.seek(begin)
        buf, buf_off, index = b"", begin, 0
        while True:
            data = f.read(chunk)
            if not data:
                if buf and buf_off < end:
                    yield _lines(index, [buf_off], [buf], strict)
                return
            buf += data
            last = buf.rfind(b"\n")
            if last < 0:
                continue
            complete = buf[:last]
            starts = np.concatenate(([0], np.flatnonzero(np.frombuffer(complete, dtype=np.uint8) == 10) + 1)) + buf_off
            parts = complete.split(b"\n")
            keep = int(np.searchsorted(starts, end, side="left"))
            if keep:
                yield _lines(index, starts[:keep], parts[:keep], strict)
                index += keep
            if keep < len(parts):
                return
            buf_off += last + 1
            buf = buf[last + 1:]


def _first_line_start(f, start: int) -> int:
    """Offset of the first line that begins at or after ``start``."""
    if start == 0:
        return 0
    f.seek(start - 1)
    pos = start - 1
    while True:
        chunk = f.read(64 * 1024)
        if not chunk:
            return pos
        i = chunk.find(b"\n")
        if i >= 0:
            return pos + i + 1
        pos += len(chunk)


def _lines(first_index: int, starts, parts: list[bytes], strict: bool) -> list:
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    try:
        text = pa.array(parts, type=pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        text = pa.array([p.decode("utf-8", "strict" if strict else "replace") for p in parts], type=pa.string())
    text = pc.replace_substring_regex(text, pattern="\r$", replacement="")
    return [pa.array(np.arange(first_index, first_index + len(parts), dtype=np.int64)), pa.array(np.asarray(starts, dtype=np.int64)), text]


def is_first_line() -> Column:
    return F.col("line_offset") == 0


# Tasks get this module's code by value, so executors need no installed copy of the package to read files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
