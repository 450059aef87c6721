"""Drop lines that an earlier document already has, with DataFrame functions alone.

A line is known by a 128-bit hash of its key: the line without ASCII white
space at its ends and with A-Z lower-cased. Hashes are range-partitioned and
sorted by document and position, and each run of equal hashes is streamed: the
first document keeps its lines, later ones lose theirs. What is kept comes back
as a bitmap per document, so line texts are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
#: A line that very many documents share is streamed in this many parts, then once more over the parts' firsts.
_PARTS = 4096


def line_keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_hash, keep) for every document that loses lines.

    ``keep`` maps a word number to 64 bits, one per line: bit i of word w is 1
    if line 64 * w + i stays. Words without a lost line are left out. Lines
    whose key is shorter than ``min_chars`` code points always stay. Rows with
    the same doc_id are one document; a null doc_id comes after all others.
    """
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines("text")).alias("line", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(_SPACE))).where(F.char_length("key") >= min_chars)
    lines = lines.withColumn("key", F.translate("key", string.ascii_uppercase, string.ascii_lowercase))
    lines = lines.select("doc_id", "text_hash", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int").alias("part"))
    parts = _with_first(lines, ["h1", "h2", "part"])
    wholes = _with_first(parts.where("is_first").drop("is_first"), ["h1", "h2"])
    lost = parts.where("not is_first").union(wholes.where("not is_first").select(parts.columns))
    words = lost.groupBy("doc_id", "text_hash", F.expr("line div 64").alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line % 64)"))).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """``documents`` with ``text`` cut to the lines that stay, and ``n_lines`` and ``n_dropped``.

    A null or empty text has one empty line and stays as it is, as does every
    document without repeated lines. Columns of the two new names are replaced.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    masks = line_keep_bitmaps(documents, min_chars).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "keep")
    rows = rows.join(masks, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    last = F.array_max(F.map_keys("keep"))
    rows = rows.select("row", F.when(F.col("keep").isNotNull(), F.transform(
        F.sequence(F.lit(0), last), lambda word: F.coalesce(F.try_element_at("keep", word), F.lit(-1).cast("long")))).alias("bits"))
    text = F.col("row.text")
    n_lines = F.coalesce(F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1, F.lit(1)).cast("long")
    stays = F.filter(_lines(text), lambda _, i: F.coalesce(F.getbit(F.get("bits", F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True)))
    rows = rows.select("row", n_lines.alias("n_lines"), F.when(F.col("bits").isNotNull(), stays).alias("stays"))
    row = (F.col("row").withField("text", F.when(F.col("stays").isNull(), text).otherwise(F.array_join("stays", "\n")))
           .withField("n_lines", F.col("n_lines")).withField("n_dropped", F.coalesce(F.col("n_lines") - F.size("stays"), F.lit(0)).cast("long")))
    return rows.select(row.alias("row")).select("row.*")


def _with_first(lines: DataFrame, key: list[str]) -> DataFrame:
    """Append whether a line's document is the first one of its run of equal ``key``."""
    run = Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last(), "line")
    first = F.first("doc_id").over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return lines.repartitionByRange(*key).withColumn("is_first", F.col("doc_id").eqNullSafe(first))


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
