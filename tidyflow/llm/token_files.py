"""Token ids as binary files: every id in as few bits as the vocabulary needs.

A file holds blocks of whole documents, then an index. Numbers are little-endian.

- block: ``bits, n_documents, n_ids`` (uint64 each), the documents' ids (int64)
  and numbers of token ids (uint64), the packed token ids, a line feed.
- index: for each block its offset in the file and the token ids before it
  (uint64 each), then ``n_blocks, n_ids`` of the file (uint64 each), a line feed.

Documents are in ascending order within a file and from file to file. Spark
writes the files, so a folder is complete or absent, in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.llm.words import task_encoder

#: Token ids in a block, and documents encoded at once.
_BLOCK_IDS, _BATCH_ROWS = 1 << 18, 1 << 11
#: Text that goes into one file, on average. A file is read as a single row, which must stay well below 2 GB.
_FILE_BYTES = 256 << 20
_NO_ID = np.iinfo(np.int64).max


def write_token_files(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` and write the files into the new folder ``path``.

    A null text is an empty one. A null doc_id is stored as the largest bigint.
    Repeated rows are stored as often as they occur.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    n_files = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _FILE_BYTES + 1
    least = [n_files] if n_files > int(spark.conf.get("spark.sql.shuffle.partitions")) else []  # else Spark's own number is enough
    rows = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange(*least, "doc_id").sortWithinPartitions("doc_id", "text")
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, shared.value, end_id), "block binary")
    blocks.select(F.col("block").cast("string")).write.text(path)  # as it is: the writer copies bytes


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids_crc32) for each document in the files of ``path``.

    ``start`` counts the ids of all documents before it. The checksum is that
    of the ids as unsigned 32-bit numbers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint").alias("file")
    rows = files.select(number, "content").mapInArrow(_documents, "file bigint, doc_id bigint, start bigint, n_tokens bigint, token_ids_crc32 bigint")
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(starts, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "token_ids_crc32")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another, ``bits`` each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(rows, bitorder="little").tobytes()


def unpack(packed: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed row of bytes; reads no others."""
    if bits in (8, 16, 32):
        return packed[start * bits // 8 : stop * bits // 8].view(f"<u{bits // 8}").astype(np.uint32)
    first = start * bits // 8
    flat = np.unpackbits(packed[first : -(-stop * bits // 8)], bitorder="little")[start * bits - first * 8 :][: (stop - start) * bits]
    rows = np.zeros((stop - start, 32), np.uint8)
    rows[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """One file, as bytes or a memory map. ``ids`` reads any stretch of token ids through the index."""

    def __init__(self, content: bytes | np.ndarray) -> None:
        self.content = np.frombuffer(content, np.uint8) if isinstance(content, bytes) else content
        n_blocks, self.n_ids = self._numbers(len(self.content) - 17, 2).tolist()
        self.index = self._numbers(len(self.content) - 17 - 16 * n_blocks, 2 * n_blocks).reshape(-1, 2)

    def _numbers(self, at: int, n: int, kind: str = "<u8") -> np.ndarray:
        return np.frombuffer(self.content[at : at + 8 * n].tobytes(), kind)

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        """The block's documents, their numbers of ids, the bits per id and the packed ids."""
        at = int(self.index[number, 0])
        bits, n_documents, n_ids = self._numbers(at, 3).tolist()
        lengths = at + 24 + 8 * n_documents
        packed = lengths + 8 * n_documents
        return (self._numbers(at + 24, n_documents, "<i8"), self._numbers(lengths, n_documents).astype(np.int64), bits,
                self.content[packed : packed - (-n_ids * bits // 8)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        parts, stop = [np.empty(0, np.uint32)], min(stop, self.n_ids)
        number = int(np.searchsorted(self.index[:, 1], start, "right")) - 1
        while start < stop:
            _, lengths, bits, packed = self.block(number)
            before = int(self.index[number, 1])
            upto = min(stop, before + int(lengths.sum()))
            parts.append(unpack(packed, bits, start - before, upto - before))
            start, number = upto, number + 1
        return np.concatenate(parts)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = task_encoder(tokenizer_json)
    bits = max(1, (max(encoder.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
    index, at, n_ids = [], 0, 0
    for batch in (batch.slice(i, _BATCH_ROWS) for batch in batches for i in range(0, len(batch), _BATCH_ROWS)):
        ids, ends = encoder.encode(batch.column("text"))
        ids = np.insert(ids, ends[1:], end_id)
        ends = ends + np.arange(len(ends))
        names, first = np.asarray(batch.column("doc_id")), 0
        while first < len(names):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _BLOCK_IDS, "right")) - 1)
            own = ids[ends[first] : ends[last]]
            block = b"".join((np.array([bits, last - first, len(own)], "<u8").tobytes(), names[first:last].astype("<i8").tobytes(),
                              np.diff(ends[first : last + 1]).astype("<u8").tobytes(), pack(own, bits)))
            index.append((at, n_ids))
            at, n_ids, first = at + len(block) + 1, n_ids + len(own), last
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])
    if index:
        yield pa.RecordBatch.from_arrays([pa.array([np.array([*index, (len(index), n_ids)], "<u8").tobytes()], pa.binary())], ["block"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            if not len(content.as_buffer()):
                continue  # Spark writes a file without bytes for a task without rows
            file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
            for i, (_, before) in enumerate(file.index.tolist()):
                names, lengths, bits, packed = file.block(i)
                ends = np.concatenate(([0], np.cumsum(lengths)))
                ids = unpack(packed, bits, 0, int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(names), number)), pa.array(names), pa.array(before + ends[:-1]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "start", "n_tokens", "token_ids_crc32"])
