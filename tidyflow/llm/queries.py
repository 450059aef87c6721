"""Corpus jobs over the stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm import chat, decontaminate, lexicon, line_dedup, passages, quality, routed_vectors, secrets, similar_vectors, simhash, token_files
from tidyflow.llm.storage import shared_folder

#: Documents whose ids and texts are held at once.
_AT_ONCE = 500


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(name: str) -> str:
    """The text of a tokenizers file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def speaker_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return chat.rotate_speakers(_table(spark, folder, "conversations"))


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines that an earlier document has are dropped."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are probably neither poor nor toxic, with their grades."""
    kept = quality.select_by_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return kept.select("doc_id", "expected_grade", "tail_probability")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and list what the files hold."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).withColumnRenamed("token_ids_crc32", "ids_crc32")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by a ledger that starts empty."""
    found = secrets.scan_versions(_table(spark, folder, "documents"), shared_folder(spark, "secrets-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    counts = [F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontaminate.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def passage_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages that occur elsewhere are removed."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    encoded = lexicon.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)

    def digests(lists: pa.Array) -> pa.Array:
        rows = []
        for own in (lists[i : i + _AT_ONCE] for i in range(0, len(lists), _AT_ONCE)):
            ids, texts = lexicon.join_lists(own, own.flatten().cast(pa.string())), lexicon.decode_lists(own, tokenizer)
            rows += [(n, _digest(a), _digest(b)) for n, a, b in zip(pc.list_value_length(own).to_pylist(), ids, texts)]
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    digest = F.arrow_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return encoded.select("doc_id", digest("token_ids").alias("digest")).select("doc_id", "digest.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return similar_vectors.most_similar(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def routed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest found for every twentieth embedding."""
    return routed_vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _digest(text: pa.StringScalar) -> str:
    return hashlib.sha256(text.as_buffer() or b"").hexdigest()


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
