"""Prefix trie, Merkle manifest and routed vector search against brute-force versions. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyflow.llm import merkle, prefix_trie, routed_vectors, storage

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, node string"
DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string, place int, leaf string"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _trie(rows, more=()):
    said = collections.defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(own)) for c, own in said.items()}
    members = collections.defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in members[node] if said[c] == node)
        found[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                       sum(r[5] for r in below) or 1, sum(r[6] for r in below) + (len(members[node]) - 1) * words, _hash(ends))
    return set(found.values())


def test_trie_counts_shared_starts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_STRETCH", 7)
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        turns = [(rng.choice("ab"), rng.choice(["hi", "so what", None])) for _ in range(rng.choice([1, 2, 3, 30]))]
        rows += [(conv, i, *said, 0, "x") for i, said in enumerate(turns)]
    rows += [(100 + i, t, "a", "same\tend x", 0, None) for i in range(700) for t in range(2)]  # many equal conversations
    rows += [(-5, None, None, None, 0, None), (-5, 1, "b", ""), (900, 1, "a", "hi"), (900, 1, "a", "hi"), (900, 1, "a", None), (None, 1, "a", "hi")]
    rows = [(*r, None, None)[:6] for r in rows]
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    silent = spark.createDataFrame([(7000,), (7001,), (3,), (None,)], "conv_id bigint")
    want = _trie([r for r in rows if r[0] is not None], more=(7000, 7001))
    for band in (2, 3, 16):
        assert {tuple(r) for r in prefix_trie.build_trie(frame, silent, band).collect()} == want
    assert prefix_trie.build_trie(frame.limit(0)).count() == 0


def _tree(level):
    levels = [level]
    while len(level) > 1:
        level = [_hash(*level[i : i + 16]) for i in range(0, len(level), 16)]
        levels.append(level)
    return levels


@pytest.mark.parametrize("size", [1, 16, 17, 256, 300])
def test_positions_follow_from_subtree_sizes(size):
    leaves = min(size, merkle._BLOCK)
    levels, log = merkle._levels(size), []

    def write(level, i):
        if level:
            for child in range(16 * i, min(16 * i + 16, -(-leaves // 16 ** (level - 1)))):
                write(level - 1, child)
        log.append((level, i))

    write(levels, 0)
    assert [merkle.position(level, i, leaves, levels) for level, i in log] == list(range(len(log)))


def test_manifest_tells_changed_documents(spark):
    rows = [(i, "big", "en", 5, f"text {i}") for i in range(4500)] + [(i, f"s{i % 40}", None, None, None if i % 3 else "É 🙂") for i in range(9000, 9100)]
    rows += [(1, None, "en", 1, "x"), (2, "", "en", 1, ""), (None, "odd", None, None, None), (6, "odd", "a", 1, "b"), (6, "odd", "a", 1, "b"), (6, "odd", "a", 1, "c"), (7, "long", "a", 1, "w " * 200_000)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCUMENTS).repartition(4)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: _hash(*[field(v) for v in r])
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, leaf(r)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([x[2] for x in sorted(by_source[s])]) for s in sources}
    root = _tree([trees[s][-1][0] for s in sources])[-1][0]

    path = storage.shared_folder(spark, "manifest")
    assert merkle.write_manifest(frame, path) == root
    now = frame.withColumn("text", F.when(F.col("doc_id") % 100 == 7, "changed").otherwise(F.col("text")))
    now = now.union(spark.createDataFrame([(1, "new source", "en", 1, "x", 1, "x")], DOCUMENTS))
    found = merkle.check_documents(spark, path, now).collect()
    assert len(found) == len(rows) + 1
    subroots = {t[-1][0] for t in trees.values()}
    for r in found:
        if r.leaf is None:
            assert r.doc_id == 1 and not r.verified and r.proof is None
            continue
        assert r.root == root and r.subroot in subroots and r.verified == (r.doc_id is None or r.doc_id % 100 != 7) == (r.folded_root == root)
        digest = r.leaf
        for step in r.proof:
            digest = _hash(step.siblings[: 64 * step.place], digest, step.siblings[64 * step.place :])
        assert digest == root
    assert {r.leaf for r in found if r.leaf} == {leaf(r) for r in rows}


def test_manifest_of_nothing(spark):
    none, path = spark.createDataFrame([], DOCUMENTS), storage.shared_folder(spark, "manifest")
    assert merkle.write_manifest(none, path) is None
    one = spark.createDataFrame([(1, "a", "en", 1, "x", 1, "x")], DOCUMENTS)
    assert merkle.check_documents(spark, path, none).count() == 0
    assert [r.verified for r in merkle.check_documents(spark, path, one).collect()] == [False]


def test_routed_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(3000, 12)), np.tile(rng.normal(size=12), (1500, 1))]).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [1.0] * 11 + [None], 1), (5040, [float("nan")] * 12, 1), (5060, [0.0] * 12, 1), (5080, [], 1), (None, [9.0] * 12, 1), rows[40], rows[41]]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, part int").repartition(3)
    is_query = F.col("vec_id") % 20 == 0
    found = collections.defaultdict(list)
    for r in routed_vectors.nearest(frame, is_query).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 4500, 20))
    hits = 0
    for query, own in found.items():
        scores = np.add.accumulate(vectors * vectors[query], axis=1)[:, -1]
        best = sorted((i for i in range(4500) if i != query), key=lambda i: (-scores[i], i))[:20]
        assert [r for r, _, _ in own] == list(range(1, 21)) and all(score == scores[i] for _, i, score in own)
        assert own == sorted(own, key=lambda x: (-x[2], x[1]))
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    assert routed_vectors.nearest(frame.limit(0), is_query).count() == 0
    few = routed_vectors.nearest(frame.where("vec_id < 3"), is_query).orderBy("rank").collect()
    assert [(r.query_id, r.rank) for r in few] == [(0, 1), (0, 2)]


def test_parts_are_balanced():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1000, 6)) + np.repeat(np.eye(6)[:5] * 20, 200, axis=0)
    parts = routed_vectors.balanced_parts(routed_vectors._neighbours(vectors, vectors, 8, own=True), vectors, 10)
    assert np.bincount(parts, minlength=10).max() <= 110
