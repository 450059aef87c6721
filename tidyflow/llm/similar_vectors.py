"""Exact search for the vectors with the highest inner product, through M-trees.

Vectors are stored in pages. A page has one of its vectors as centre, a radius
that covers all below it, and its centre's distance from the parent's. With the
triangle inequality these bound every score below a page:

    query . x  <=  query . centre + |query| * radius

and, before the page's own centre is even looked at,

    query . x  <=  query . parent + |query| * (distance to parent + radius)

Pages are visited best bound first, until none can beat the scores found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.llm.storage import shared_folder

_PAGE, _FANOUT, _TREE = 128, 16, 1 << 16
_QUERIES = 1 << 14
_SLACK = 1 + 1e-9


def most_similar(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` best other rows, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows. A
    component x counts as floor(scale * x), and a score is an exact integer.
    Rows with a null id, a null vector or a component that is null or not
    finite take no part. All vectors must have the same length, and sums of
    squares must stay below 2**53. A row never matches rows with its own id;
    repeated rows are one query, but each of them can be a match.

    Queries meet all vectors one block after another. Each block's matches are
    written to the shared folder, so that only one block is ever held.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    rows = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(number, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query"))
    queries = rows.where("is_query").select("vec_id", "vector").distinct()
    n_blocks = queries.count() // _QUERIES + 1
    spark, matches = vectors.sparkSession, "query_id bigint, vec_id bigint, score bigint"
    folder = shared_folder(spark, "similar-vectors")
    for i in range(n_blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).toArrow()
        shared = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), _matrix(block["vector"].combine_chunks())))
        found = rows.select("vec_id", "vector").mapInArrow(lambda batches, shared=shared: _search(batches, *shared.value, k), matches)
        found.write.mode("append").parquet(folder)
        shared.destroy()
    best = spark.read.schema(matches).parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best of this task's vectors for each query, from one bounded tree after another."""
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    held: list[pa.RecordBatch] = []

    def look() -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        tree = MTree(np.asarray(table["vec_id"]), _matrix(table["vector"].combine_chunks()))
        for i, (own, query) in enumerate(zip(query_ids.tolist(), queries)):
            tree.search(own, query, k, best[i])
        held.clear()

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _TREE:
            look()
    if held and len(query_ids):
        look()
    rows = [(query, -vec, score) for query, own in zip(query_ids.tolist(), best) for score, vec in own]
    yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])


@dataclass
class _Page:
    centre: np.ndarray
    radius: float
    to_parent: float
    rows: np.ndarray | None = None
    children: list[_Page] = field(default_factory=list)


class MTree:
    """M-tree over the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.root = self._page(np.arange(len(ids)), None)

    def _page(self, rows: np.ndarray, parent: np.ndarray | None) -> _Page:
        own = self.vectors[rows]
        centre = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        page = _Page(centre, float(away.max()), 0.0 if parent is None else float(np.sqrt(((centre - parent) ** 2).sum())))
        if len(rows) <= _PAGE or page.radius == 0:
            page.rows = rows
            return page
        seeds, nearest = [int(np.argmax(away))], np.full(len(rows), np.inf)
        belongs = np.zeros(len(rows), np.int64)
        while len(seeds) <= min(_FANOUT, 1 + len(rows) // _PAGE):  # each new centre is the row farthest from the others
            gap = ((own - own[seeds[-1]]) ** 2).sum(axis=1)
            belongs[gap < nearest] = len(seeds) - 1
            nearest = np.minimum(nearest, gap)
            seeds.append(int(np.argmax(nearest)))
        page.children = [self._page(rows[belongs == i], centre) for i in np.unique(belongs)]
        return page

    def search(self, own_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Add the rows to ``best``, a heap of the ``k`` highest (score, -id), leaving out the query's own id."""
        length = float(np.sqrt(query @ query)) * _SLACK
        at = float(query @ self.root.centre)
        queue = [(-(at + length * self.root.radius), 0, at, self.root)]
        n = 0
        while queue:
            bound, _, at, page = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                return
            if page.rows is not None:
                self._add(page.rows, own_id, query, k, best)
                continue
            for child in page.children:
                if len(best) == k and at + length * (child.to_parent + child.radius) < best[0][0]:
                    continue  # the stored distance is enough to pass it by
                n += 1
                score = float(query @ child.centre)
                heapq.heappush(queue, (-(score + length * child.radius), n, score, child))

    def _add(self, rows: np.ndarray, own_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        scores, ids = self.vectors[rows] @ query, self.ids[rows]
        able = ids != own_id
        if len(best) == k:
            able &= scores >= best[0][0]
        scores, ids = scores[able], ids[able]
        first = np.lexsort((ids, -scores))[:k] if len(ids) > k else slice(None)
        for score, vec in zip(scores[first].tolist(), ids[first].tolist()):
            (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -vec))
