"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a sample of the vectors is cut into parts of about equal
size, so that neighbours mostly share a part. A small classifier then learns to
tell a vector's part. It places every vector in one part and sends each query
to its most probable ones, where all vectors are compared exactly. How many
parts a query visits is set from held-out sample vectors, to find the wanted
share of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in the sample that the parts and the classifier are fitted on; a quarter of it is held out.
_SAMPLE = 12_288
#: Vectors to a part that are aimed at, and how many parts there are at least and at most.
_PART, _LEAST, _MOST = 4096, 16, 512
#: Vectors and queries that one group compares.
_ROWS, _QUERIES = 8192, 2048


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, wanted_recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` nearest rows found, by inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows.
    Ties go to the smaller vec_id. A score is the sum of products in double
    precision, added from first to last. Rows with a null id, and vectors that
    are null, empty, zero or hold a null or non-finite component take no part.
    A row never matches rows with its own id, and repeated rows count once. All
    vectors must have the same length.

    Of many equal vectors only the ``k + 1`` with the smallest ids can be among
    anyone's nearest, so no more are compared. A part that has grown large, as
    one with many near copies, is compared in blocks by several tasks.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    queries = usable.where("is_query").select("vec_id", "vector").distinct()
    alike = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("vec_id")
    rows = usable.select("vec_id", "vector").distinct().withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    router = fit_router(_matrix(sample), int(np.clip(rows.count() // _PART, _LEAST, _MOST)), k, wanted_recall)

    placed = rows.mapInArrow(lambda batches: _route(batches, router, 1), "vec_id bigint, vector array<double>, part int").checkpoint()
    asked = queries.mapInArrow(lambda batches: _route(batches, router, router.visits), "vec_id bigint, vector array<double>, part int").checkpoint()
    placed, asked = _blocks(placed, asked, "row", _ROWS), _blocks(asked, placed, "query", _QUERIES)
    meet = ["part", "row", "query"]
    found = placed.groupBy(*meet).cogroup(asked.groupBy(*meet)).applyInArrow(lambda a, b: _compare(a, b, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(own: DataFrame, other: DataFrame, name: str, size: int) -> DataFrame:
    """``own`` dealt into blocks of about ``size`` rows to a part, each sent to every block of ``other`` there.

    Only one count a part passes the driver, and there are at most ``_MOST`` parts.
    """
    other_name, other_size = ("query", _QUERIES) if name == "row" else ("row", _ROWS)

    def blocks(rows: DataFrame, size: int) -> Column:
        counts = {r.part: r["count"] // size + 1 for r in rows.groupBy("part").count().collect()}
        return F.element_at(F.lit([counts.get(i, 1) for i in range(_MOST)]), F.col("part") + 1)

    block = F.pmod(F.xxhash64("vec_id"), blocks(own, size)).cast("int")
    return own.select("*", block.alias(name), F.explode(F.sequence(F.lit(0), blocks(other, other_size) - 1)).alias(other_name))


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and the number of parts that a query visits."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    visits: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.maximum(unit @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def best(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :n]


def fit_router(sample: np.ndarray, n_parts: int, k: int, wanted_recall: float) -> Router:
    """A router into ``n_parts`` parts, fitted on three quarters of ``sample`` and set on the rest."""
    n_fit = max(1, len(sample) * 3 // 4)
    fit, held_out = sample[:n_fit], sample[n_fit:]
    graph = _neighbours(fit, fit, min(10, n_fit - 1), own=True)
    parts = balanced_parts(graph, fit, n_parts)
    likely = np.zeros((n_fit, n_parts))  # a vector's own part, and those of its neighbours
    np.add.at(likely, (np.arange(n_fit)[:, None], parts[np.column_stack([np.arange(n_fit), graph])]), 1)
    router = _train(fit, likely / likely.sum(axis=1, keepdims=True))
    if not len(held_out):
        return Router(*_weights(router), visits=n_parts)
    home = router.best(fit, 1)[:, 0][_neighbours(held_out, fit, min(k, n_fit), own=False)]
    place = np.argsort(router.best(held_out, n_parts), axis=1)  # how early a query would visit each part
    needed = np.sort(np.take_along_axis(place, home, axis=1).ravel())
    return Router(*_weights(router), visits=int(needed[int(np.ceil(wanted_recall * len(needed))) - 1]) + 1)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, n_parts: int, rounds: int = 12) -> np.ndarray:
    """The part of each vertex of a neighbour graph; no part is over a tenth larger than the mean.

    It starts from equal halves along the widest direction, halved again and
    again. Vertices then move to the part that most of their neighbours are in,
    those that gain most first, while it has room.
    """
    n = len(vectors)
    parts = np.zeros(n, np.int64)
    todo = [(np.arange(n), 0, n_parts)]
    while todo:
        rows, first, count = todo.pop()
        if count == 1 or len(rows) < 2:
            parts[rows] = first
            continue
        own = vectors[rows] - vectors[rows].mean(axis=0)
        widest = np.linalg.eigh(own.T @ own)[1][:, -1]
        ranked, left = rows[np.argsort(own @ widest, kind="stable")], count // 2
        cut = len(rows) * left // count
        todo += [(ranked[:cut], first, left), (ranked[cut:], first + left, count - left)]
    room = np.full(n_parts, int(np.ceil(1.1 * n / n_parts))) - np.bincount(parts, minlength=n_parts)
    ends = np.concatenate([graph, np.full_like(graph, -1)], axis=1)[:, : graph.shape[1]]
    for _ in range(rounds):
        votes = np.zeros((n, n_parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(n), ends.shape[1]), parts[ends].ravel()), 1)
        np.add.at(votes, (ends.ravel(), np.repeat(parts, ends.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), parts]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if room[best[i]] > 0:
                room[best[i]] -= 1
                room[parts[i]] += 1
                parts[i] = best[i]
                moved += 1
        if not moved:
            break
    return parts


def _neighbours(queries: np.ndarray, vectors: np.ndarray, k: int, own: bool) -> np.ndarray:
    """Rows of the ``k`` vectors with the highest inner product; with ``own``, query i is vector i and left out."""
    found = np.zeros((len(queries), k), np.int64)
    for start in range(0, len(queries) if k else 0, 1024):
        scores = queries[start : start + 1024] @ vectors.T
        if own:
            scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found[start : start + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def _train(vectors: np.ndarray, likely: np.ndarray, width: int = 128, steps: int = 400, batch: int = 1024) -> Router:
    """Fit the classifier to the parts' shares by gradient descent with momentum and adapted steps (Adam)."""
    rng = np.random.default_rng(0)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    d, m = unit.shape[1], likely.shape[1]
    weights = [rng.normal(size=(d, width)), np.zeros(width), rng.normal(size=(width, m)) / np.sqrt(width), np.zeros(m)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(unit), min(batch, len(unit)))
        x, hidden = unit[rows], np.maximum(unit[rows] @ weights[0] + weights[1], 0)
        out = hidden @ weights[2] + weights[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        error = (out / out.sum(axis=1, keepdims=True) - likely[rows]) / len(rows)
        back = (error @ weights[2].T) * (hidden > 0)
        for i, slope in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
            mean[i] += 0.1 * (slope - mean[i])
            square[i] += 0.001 * (slope**2 - square[i])
            weights[i] -= 0.01 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Router(*weights)


def _weights(router: Router) -> tuple[np.ndarray, ...]:
    return router.hidden, router.hidden_bias, router.out, router.out_bias


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def _route(batches: Iterator[pa.RecordBatch], router: Router, visits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        parts = router.best(_matrix(batch["vector"]), visits)
        again = batch.take(pa.array(np.repeat(np.arange(len(batch)), parts.shape[1])))
        yield pa.RecordBatch.from_arrays([again["vec_id"], again["vector"].cast(pa.list_(pa.float64())), pa.array(parts.ravel().astype(np.int32))], ["vec_id", "vector", "part"])


def _compare(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query of one block."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(queries):
        ids, vectors = np.asarray(rows["vec_id"]), _matrix(rows["vector"].combine_chunks())
        query_ids, asked = np.asarray(queries["vec_id"]), _matrix(queries["vector"].combine_chunks())
        for start in range(0, len(asked), 256):
            scores = asked[start : start + 256] @ vectors.T
            scores[query_ids[start : start + 256, None] == ids] = -np.inf
            last = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # The product of matrices rounds in no set order, so rows within its error of the last place are kept too.
            q, r = np.nonzero((scores >= (last - 1e-9 * np.abs(last))[:, None]) & np.isfinite(scores))
            exact = np.add.accumulate(asked[start + q] * vectors[r], axis=1)[:, -1]
            order = np.lexsort((ids[r], -exact, q))
            q, r, exact = q[order], r[order], exact[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            found.append((query_ids[start + q[place < k]], ids[r[place < k]], exact[place < k]))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])
