"""A Merkle manifest of a dataset: one digest vouches for every document of it.

Documents are the leaves of one tree for each source, and the roots of these are
the leaves of another tree. Runs of up to 16 nodes share a parent. Builders each
take an aligned block of leaves, two levels high, and write its nodes in the
order in which they are complete: a node comes right after all below it. So a
node's position in that log follows from the sizes of the subtrees before it,
and a proof finds the siblings that it needs without any index. The tops of the
blocks are the leaves of the next storey, until one node is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.ordering import with_position

_RUN, _HEIGHT = 16, 2
_BLOCK = _RUN**_HEIGHT
_HEX = 64  # characters of a digest
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<place:int,siblings:string>>"
_FOUND = {"leaf": "string", "subroot": "string", "root": "string", "proof": _PATH, "folded_root": "string"}
#: The tree over the roots of all sources.
_TOP = -1


def write_manifest(documents: DataFrame, path: str) -> str | None:
    """Write the manifest of ``documents`` to the new folder ``path``; return its root, None without documents.

    A leaf is the digest of doc_id, source, lang, n_chars and text. The leaves
    of a source are in order of doc_id, nulls first, repeated ids by digest. A
    null source is a source of its own, the first one.
    """
    spark = documents.sparkSession
    placed = with_position(documents.select("doc_id", "source", _digest().alias("leaf")).checkpoint(), ["source", "doc_id", "leaf"], "at")
    sources = placed.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("size")).checkpoint()
    trees = with_position(sources, ["source"], "tree").withColumnRenamed("source", "of")
    leaves = placed.join(trees, F.col("source").eqNullSafe(F.col("of")))
    leaves.select("tree", "size", (F.col("at") - F.col("first")).alias("place"), "leaf", "source", "doc_id").write.parquet(f"{path}/leaves")
    roots = _grow(spark.read.parquet(f"{path}/leaves").select("tree", "size", "place", F.col("leaf").alias("digest")), f"{path}/sources")
    size = roots.count()
    root = _grow(roots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(size).cast("long").alias("size"), F.col("tree").alias("place"), "digest"), f"{path}/top").first()
    return root and root["digest"]


def check_documents(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for each of ``documents``, by the manifest at ``path``.

    ``leaf`` is the digest on record and ``proof`` holds, from the leaf up, a
    node's place in its run and the digests of the run's other nodes, joined.
    ``folded_root`` is what the document as it is now and its proof lead to;
    ``verified`` says whether that is the root.

    A document is looked up by all its content, or else by source and doc_id;
    of several equal ones the first is taken. If the manifest knows neither,
    the document is not verified and all else but its doc_id is null.
    """
    leaves = spark.read.parquet(f"{path}/leaves")
    at = F.min(F.struct("tree", "place", "leaf"))
    same = leaves.groupBy(F.col("leaf").alias("same")).agg(at.alias("by_content"))
    named = leaves.groupBy(F.col("source").alias("of"), F.col("doc_id").alias("id")).agg(at.alias("by_name"))
    asked = documents.select("doc_id", "source", _digest().alias("now")).join(same, F.col("now") == F.col("same"), "left")
    asked = asked.join(named, F.col("source").eqNullSafe(F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    asked = asked.select("doc_id", "now", F.coalesce("by_content", "by_name").alias("at")).select("doc_id", "now", "at.*").checkpoint()

    top = _logs(spark, f"{path}/top", leaves.select("tree").distinct().count())
    if not top:
        return asked.select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in _FOUND.items()], F.lit(False).alias("verified"))
    root = top[-1].select(_last_node("nodes")).first()[0]
    opened = top[-1].withColumns({"above": F.array().cast(_PATH), "subroot": F.lit("")})
    for log in top[-2::-1]:
        opened = _open(log, _prove(log.select("tree", F.col("block").alias("place")), opened))
    top_tree, opened_above = opened, None
    for log in _logs(spark, f"{path}/sources", leaves.agg(F.max("size")).first()[0])[::-1]:
        ends = log.where(F.col("size") <= _BLOCK)  # these hold the root of their source
        ends = ends.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("place"), _last_node("nodes").alias("own"))
        ways = _prove(ends, top_tree).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "above", F.col("own").alias("subroot"))
        if opened_above is not None:
            ways = ways.union(_prove(log.where(F.col("size") > _BLOCK).select("tree", F.col("block").alias("place")), opened_above))
        opened_above = _open(log, ways)
    found = _prove(asked.where("tree IS NOT NULL"), opened_above).withColumns({
        "root": F.lit(root), "proof": F.col("above"), "folded_root": F.aggregate("above", F.col("now"), _fold)})
    unknown = asked.where("tree IS NULL").select("doc_id")
    found = found.select("doc_id", *_FOUND).unionByName(unknown, allowMissingColumns=True)
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _digest() -> Column:
    """Digest of a document: of each field its bytes, counted, so that no two documents are written alike."""
    text = [F.col(c).cast("string") for c in _FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def _last_node(nodes: str) -> Column:
    return F.right(F.col(nodes), F.lit(_HEX))


def _fold(digest: Column, step: Column) -> Column:
    cut = step["place"] * _HEX
    siblings = step["siblings"]
    return F.sha2(F.concat(siblings.substr(F.lit(1), cut), digest, siblings.substr(cut + 1, F.char_length(siblings))), 256)


# ---------------------------------------------------------------- building
def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Build all trees of ``nodes``, storey by storey, into logs below ``folder``; return (tree, digest) of their roots.

    ``nodes`` has tree, size (how many nodes its tree has there), place and
    digest. Each round leaves one node of 256.
    """
    spark, roots, storey = nodes.sparkSession, None, 0
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("place") / _BLOCK)).groupBy("tree", "block")
        blocks.applyInArrow(_build, "tree long, block long, size long, nodes string").write.parquet(f"{folder}/{storey}")
        log = spark.read.parquet(f"{folder}/{storey}")
        done = log.where(F.col("size") <= _BLOCK).select("tree", _last_node("nodes").alias("digest"))
        roots = done if roots is None else roots.union(done)
        nodes = log.where(F.col("size") > _BLOCK).select("tree", F.ceil(F.col("size") / _BLOCK).alias("size"), F.col("block").alias("place"), _last_node("nodes").alias("digest"))
        storey += 1
        if nodes.isEmpty():
            return roots


def _levels(size: int) -> int:
    """How many levels a block of a tree of ``size`` nodes has above its leaves."""
    levels = 0
    while levels < _HEIGHT and _RUN**levels < size:
        levels += 1
    return levels


def _build(block: pa.Table) -> pa.Table:
    """One block's nodes, in the order in which they are complete."""
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    levels, written = _levels(size), []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> None:
        written.append(digest)
        open_runs[level].append(digest)
        if level < levels and len(open_runs[level]) == _RUN:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = "".join(open_runs[level]), []
        add(level + 1, hashlib.sha256(run.encode()).hexdigest())

    for digest in block["digest"].to_pylist():
        add(0, digest)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "size": [size], "nodes": ["".join(written)]})


# ---------------------------------------------------------------- proofs
def position(level: int, i: int, leaves: int, levels: int) -> int:
    """Where node ``i`` of ``level`` stands in the log of a block of so many leaves and levels.

    Before it stand all nodes up to its level that end where it does or
    earlier, and all higher ones that end before it starts.
    """
    end = min((i + 1) * _RUN**level, leaves)
    return sum(-(-end // _RUN**m) for m in range(level + 1)) + sum(i // _RUN ** (m - level) for m in range(level + 1, levels + 1)) - 1


def _logs(spark: SparkSession, folder: str, size: int) -> list[DataFrame]:
    """The logs of every storey, lowest first, for trees of at most ``size`` leaves."""
    logs = []
    while size:
        logs.append(spark.read.parquet(f"{folder}/{len(logs)}"))
        size = 0 if size <= _BLOCK else -(-size // _BLOCK)
    return logs


def _prove(asked: DataFrame, log: DataFrame) -> DataFrame:
    """``asked`` (tree, place, ...) with the way from each node up to the root, and the root of its source.

    ``log`` holds the blocks that the nodes are in, each with the way up from its top.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema) + f", above {_PATH}, subroot string"
    key = [F.col("tree"), F.floor(F.col("place") / _BLOCK)]
    return asked.groupBy(*key).cogroup(log.groupBy("tree", "block")).applyInArrow(_ways, schema)


def _open(log: DataFrame, ways: DataFrame) -> DataFrame:
    """The blocks of one storey, each with the way up from its top; stored, as several steps read it."""
    return log.join(ways.withColumnRenamed("place", "block"), ["tree", "block"]).checkpoint()


def _ways(asked: pa.Table, log: pa.Table) -> pa.Table:
    if not len(asked) or not len(log):
        nothing = {"above": pa.array([], pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))), "subroot": pa.array([], pa.string())}
        return pa.table(dict(zip(asked.column_names, asked[:0].columns)) | nothing)
    block = log.to_pylist()[0]
    first, nodes = block["block"] * _BLOCK, block["nodes"]
    leaves, levels = min(_BLOCK, block["size"] - first), _levels(block["size"])
    runs: dict[tuple[int, int], str] = {}

    def run(level: int, number: int) -> str:
        if (level, number) not in runs:
            among = range(number * _RUN, min((number + 1) * _RUN, -(-leaves // _RUN**level)))
            at = [position(level, i, leaves, levels) * _HEX for i in among]
            runs[level, number] = "".join(nodes[p : p + _HEX] for p in at)
        return runs[level, number]

    places, siblings = [], []
    for node in asked["place"].to_pylist():
        i = node - first
        for level in range(levels):
            i, place = divmod(i, _RUN)
            whole = run(level, i)
            places.append(place)
            siblings.append(whole[: place * _HEX] + whole[(place + 1) * _HEX :])
        places += [step["place"] for step in block["above"]]
        siblings += [step["siblings"] for step in block["above"]]
    steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
    offsets = np.arange(len(asked) + 1, dtype=np.int32) * (levels + len(block["above"]))
    return asked.append_column("above", pa.ListArray.from_arrays(pa.array(offsets), steps)).append_column("subroot", pa.array([block["subroot"]] * len(asked), pa.string()))
