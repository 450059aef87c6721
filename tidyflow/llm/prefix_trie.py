"""A trie of conversations: which share their first turns, and what computing each shared start once would save.

Sums over subtrees are made in bands of a fixed height. Every node adds its
values to its ancestors in its own band only. The roots of bands form a smaller
tree, whose sums are made the same way and then handed to the nodes that the
bands hang from. So no node is copied more than a band's height, and a tree of
any depth takes few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.operators.ordering import with_position

_WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation that are hashed in one group, and neighbouring conv_ids that are written as one text.
_STRETCH, _IDS = 4096, 512
_SUMS = ("n_leaves", "saved_tokens")


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with turns numbered from 0 in each conversation.

    They are in order of turn, nulls first, then role and text. A null role or
    text becomes empty, and rows without conv_id are left out.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    placed = with_position(turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *said), ["conv_id", "turn", "role", "text"], "at")
    first = placed.groupBy("conv_id").agg(F.min("at").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("at") - F.col("first")).alias("turn"), "role", "text")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = 16) -> DataFrame:
    """One row for each distinct start of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text, see :func:`number_turns`;
    ``conversations`` may add conv_ids that have no turns. Columns:

    - conv_id, depth: the smallest conv_id that starts so, and with how many turns
    - parent_conv_id: conv_id of the start that is one turn shorter
    - n_convs, n_children: conversations that start so, and starts that are one turn longer
    - n_leaves: longest starts among these and all longer ones
    - saved_tokens: words that need not be read again if all these starts are read once
    - ends_sha256: digest of the conv_ids that end here, ascending and joined by commas

    Repeated rows are repeated turns. Without conversations there is no row.
    """
    paths = _paths(turns, conversations)
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                      F.max("parent").alias("parent"), F.max("words").alias("words")).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    values = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(paths.select("conv_id", "depth", "node"), values, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.join(sums, "node").join(_ends(paths), "node", "left").join(parents, "parent", "left")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_SUMS, F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, words): every start of every conversation.

    A node is named by two hashes. Each is the exclusive or of one hash for each
    turn, made from its number, role and text, so that a long conversation can
    be hashed in stretches.
    """
    said = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))
    depth = (F.col("turn") + 1).alias("depth")
    steps = number_turns(turns).select("conv_id", depth, said.alias("said"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    steps = steps.select("conv_id", "depth", "words", *[F.xxhash64(F.lit(i), "depth", "said").alias(c) for i, c in enumerate("ab")], F.floor(F.col("depth") / _STRETCH).alias("stretch"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = steps.groupBy("conv_id", "stretch").agg(*[F.bit_xor(c).alias(c) for c in "ab"])
    earlier = stretches.select("conv_id", "stretch", *[F.bit_xor(c).over(before).alias(f"earlier_{c}") for c in "ab"]).where("stretch > 0")
    hashed = steps.select("*", *[F.bit_xor(c).over(so_far).alias(f"own_{c}") for c in "ab"]).join(earlier, ["conv_id", "stretch"], "left")
    node = {c: F.col(f"own_{c}").bitwiseXOR(F.coalesce(f"earlier_{c}", F.lit(0))) for c in "ab"}
    longer = hashed.select("conv_id", "depth", F.struct(*[node[c].alias(c) for c in "ab"]).alias("node"), F.struct(*[node[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"), "words")
    ids = turns.where("conv_id IS NOT NULL").select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id"))).distinct()
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in "ab"])
    empty = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("words"))
    return longer.union(empty).checkpoint()


def subtree_sums(paths: DataFrame, values: DataFrame, band: int) -> DataFrame:
    """(node, n_leaves, saved_tokens): the values of each node and all below it.

    ``paths`` has conv_id, depth and node for every node on the way to each
    conversation's end, ``values`` each node's own values and its parent.
    """
    in_band = Window.partitionBy("conv_id", F.floor(F.col("depth") / band)).orderBy("depth")
    ways = paths.withColumn("up", F.collect_list("node").over(in_band)).groupBy("node").agg(F.min("depth").alias("depth"), F.max_by("up", "conv_id").alias("up"))
    nodes = ways.join(values, "node").checkpoint()
    add = [F.sum(c).alias(c) for c in _SUMS]
    if (nodes.agg(F.max("depth")).first()[0] or 0) >= band:
        hangs = nodes.where((F.col("depth") % band == 0) & (F.col("depth") > 0)).select(F.col("node").alias("root"), "parent")
        above = nodes.select(F.col("node").alias("parent"), F.col("up")[0].alias("above"))
        hangs = hangs.join(above, "parent").checkpoint()
        own = nodes.groupBy(F.col("up")[0].alias("node")).agg(*add).join(hangs.select(F.col("root").alias("node"), F.col("above").alias("parent")), "node", "left")
        roots = paths.where(F.col("depth") % band == 0).withColumn("depth", (F.col("depth") / band).cast("long"))
        whole = subtree_sums(roots, own, band).withColumnRenamed("node", "root")
        below = whole.join(hangs, "root").select(F.col("parent").alias("node"), *_SUMS)
        nodes = nodes.select("node", "up", *_SUMS).union(below.join(nodes.select("node", "up"), "node").select("node", "up", *_SUMS))
    return nodes.select(F.explode("up").alias("node"), *_SUMS).groupBy("node").agg(*add)


def _ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) of nodes that conversations end in.

    Ids are first joined into texts of at most 512, then one task reads a
    node's texts one after another: it never holds them all, however many
    equal conversations there are.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = last.groupBy("node", F.floor(F.col("conv_id") / _IDS).alias("part")).agg(ids.alias("ids"))
    ordered = texts.repartition("node").sortWithinPartitions("node", "part").select("node.a", "node.b", "ids")
    return ordered.mapInArrow(_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _rows(done)
    if node:
        yield _rows([(*node, digest.hexdigest())])


def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], ["a", "b", "ends_sha256"])
