"""Find secrets in every version of every text, scanning each content once.

Contents are known by their SHA-256. A ledger holds the findings for each pair
of content and rule version; only pairs that it lacks are scanned, however many
documents or versions share a content. Findings are then joined back to all.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.storage import exists

#: Changes whenever a rule does, so that old contents are scanned anew.
RULES_VERSION = 1
#: Kinds of secret in the order in which they are listed: the pattern, the group that must be long enough, and its length.
_RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
_FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str | None) -> list[dict[str, str | int]]:
    """Spans of secrets in code points, end exclusive, by start and then kind."""
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, length) in enumerate(_RULES)
             for m in pattern.finditer(text or "") if m.end(group) - m.start(group) >= length]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """(doc_id, blob, findings) for every row of ``versions``, which has ``doc_id`` and ``text``.

    ``ledger`` is the path of the ledger's table; it is made by the first scan
    and grows by the contents that each scan finds new. A null text counts as
    empty.
    """
    spark = versions.sparkSession
    texts = versions.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("blob")).checkpoint()
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("of"))
    if exists(spark, ledger):
        unseen = unseen.join(_findings(spark, ledger), "blob", "left_anti")
    # One document stands for all with the same content, so that no text is gathered by its hash.
    scanned = texts.join(unseen, texts["doc_id"].eqNullSafe(unseen["of"])).where(F.unhex(F.sha2("text", 256)) == F.col("blob"))
    scan = F.arrow_udf(lambda texts: pa.array([find_secrets(t) for t in texts.to_pylist()], pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))), _FINDINGS)
    scanned.select("blob", F.lit(RULES_VERSION).alias("rules"), scan("text").alias("findings")).write.mode("append").parquet(ledger)
    found = _findings(spark, ledger).where(F.size("findings") > 0).dropDuplicates(["blob"])
    return blobs.join(found, "blob", "left").select("doc_id", F.lower(F.hex("blob")).alias("blob"), F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def _findings(spark, ledger: str) -> DataFrame:
    return spark.read.parquet(ledger).where(F.col("rules") == RULES_VERSION).select("blob", "findings")
