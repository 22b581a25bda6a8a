"""Approximate nearest neighbours by an inverted multi-index.

Both halves of the vectors are quantised with a codebook of their own, so that two small
codebooks make many cells. A query sorts both codebooks by its halves' inner products with the
centroids and walks through the pairs of centroids with a heap, nearest sum first, until the cells
it has seen hold the wanted share of all rows. Those rows are ranked by their exact inner product.

The share is set on a bounded sample: the smallest that finds the wanted part of the true
neighbours there. Vectors with structure need a small one; directions that are close to random need over half.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from fraudlens.llm.common import bounded, broadcast_if_small
from fraudlens.llm.vectors import highest, matrix, part_of, search_parts, valid_vectors
from fraudlens.warehouse import shared_dir


def codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids of `points` by k-means from a fixed start; fewer if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:size]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        for i in range(len(centres)):
            if (own == i).any():
                centres[i] = points[own == i].mean(0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Codebooks of the two halves, the rows in each cell, and the share of rows that a query looks at."""

    first: np.ndarray
    second: np.ndarray
    rows: np.ndarray | None = None
    share: float = 1.0

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return nearest(vectors[:, : self.half], self.first) * len(self.second) + nearest(vectors[:, self.half :], self.second)

    def walk(self, query: np.ndarray):
        """All cells, (i, j), by falling sum of the two halves' inner products with the centroids."""
        a, b = self.first @ query[: self.half], self.second @ query[self.half :]
        i_order, j_order = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b = np.sort(-a).tolist(), np.sort(-b).tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, x, y = heapq.heappop(heap)
            yield i_order[x], j_order[y]
            if y + 1 < len(b):
                heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))

    def visited(self, query: np.ndarray) -> np.ndarray:
        """For each centroid of the first half, a bit for each of the second whose cell the query looks at."""
        seen, left = np.zeros(len(self.first), np.int64), self.share * self.rows.sum()
        for i, j in self.walk(query):
            seen[i] |= 1 << j
            left -= self.rows[i * len(self.second) + j]
            if left <= 0:
                break
        return seen


def fit(sample: np.ndarray, centroids: int, k: int, recall: float, tried: int = 300) -> MultiIndex:
    """Codebooks from `sample`, and the share that finds `recall` of its first vectors' `k` neighbours."""
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(codebook(sample[:, :half], centroids), codebook(sample[:, half:], centroids))
    cells = index.cells(sample)
    counts = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for n, query in enumerate(sample[:tried]):
        scores = sample @ query
        scores[n] = -np.inf
        order = np.array([i * len(index.second) + j for i, j in index.walk(query)])
        depth = np.empty(len(counts))
        depth[order] = np.cumsum(counts[order]) / len(sample)
        needed.append(depth[cells[np.argsort(-scores)[: min(k, len(sample) - 1)]]])
    needed = np.concatenate(needed)
    index.share = float(np.quantile(needed, recall)) if len(needed) else 1.0
    return index


def visited_scores(vectors: np.ndarray, seen: np.ndarray, points: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Inner products of queries with the points whose cell they look at, -inf elsewhere.

    `column` is each point's centroid of the second half. Points are multiplied cell by cell, with the queries that see it.
    """
    scores = np.full((len(vectors), len(points)), -np.inf)
    for cell in np.unique(column):
        who, which = np.flatnonzero((seen >> cell) & 1), np.flatnonzero(column == cell)
        # Rounded, so that equal vectors tie however the product was summed.
        scores[np.ix_(who, which)] = np.round(vectors[who] @ points[which].T, 12)
    return scores


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding", centroids: int = 16,
    recall: float = 0.97, sample: int = 10_000, part: int = 2048,
) -> DataFrame:
    """Each query's `k` neighbours found among `rows`: query_id, rank, vec_id, score (the inner product).

    Both tables have vec_id and `vector`; a query's own vec_id is no neighbour of it. Vectors that are NULL or
    zero, or hold a NULL, NaN or infinity, take no part. Of queries with one vec_id the smallest vector counts; repeated
    rows are neighbours each; an empty table has no neighbours. `recall` is the part of true neighbours to find. Each half has
    `centroids` centroids, 62 at most; more make finer cells, of which clustered vectors need a smaller share, and longer walks.
    The index is fitted on about `sample` rows and holds all of them, in parts of about `part` rows.
    """
    shared_dir(rows.sparkSession)
    nonzero = F.exists("v", lambda x: x != 0)
    valid, asked = valid_vectors(rows, vector).where(nonzero), valid_vectors(queries, vector).where(nonzero)
    fitted = np.array([r.v for r in bounded(valid, sample, "vec_id").orderBy(F.xxhash64("vec_id"), "v").toLocalIterator()])
    if not len(fitted):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit(fitted, centroids, k, recall)
    width = len(index.second)

    @F.arrow_udf(IntegerType())
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(index.cells(matrix(vectors)), pa.int32())

    placed = valid.select("vec_id", "v", cell("v").alias("cell")).checkpoint()
    counts = placed.groupBy("cell").count().collect()  # at most centroids * centroids rows
    index.rows = np.zeros(len(index.first) * width, np.int64)
    index.rows[[r.cell for r in counts]] = [r["count"] for r in counts]
    parts = np.maximum(1, -(-index.rows.reshape(-1, width).sum(1) // part)).tolist()

    @F.arrow_udf(ArrayType(LongType()))
    def visited(vectors: pa.Array) -> pa.Array:
        return pa.array([index.visited(q) for q in matrix(vectors)], pa.list_(pa.int64()))

    def search(near: pa.Table, asked: pa.Table) -> tuple:
        ids, points, column = near.column("vec_id").to_numpy(), matrix(near.column("v")), near.column("cell").to_numpy() % width
        found = []
        for at in range(0, len(asked), 1024):
            some = asked.slice(at, 1024)
            own, vectors, seen = some.column("query_id").to_numpy(), matrix(some.column("v")), some.column("seen").to_numpy()
            scores = visited_scores(vectors, seen, points, column)
            scores[own[:, None] == ids] = -np.inf
            q, e = highest(scores, k)
            found.append((own[q], ids[e], np.einsum("ij,ij->i", vectors[q], points[e])))
        return tuple(map(np.concatenate, zip(*found)))

    count = F.element_at(F.array(*map(F.lit, parts)), F.col("first") + 1)
    blocks = max(1, -(-asked.count() // 8192))
    entries = (
        placed.withColumn("first", F.floor(F.col("cell") / width).cast("int")).withColumn("part", part_of(F.struct("vec_id", "v"), count))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    sent = (
        asked.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))
        .select("query_id", "v", F.posexplode(visited("v")).alias("first", "seen")).where("seen != 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).withColumn("block", part_of(F.col("query_id"), blocks))
    )
    return search_parts(entries, sent, ["first", "part", "block"], search, k, "double")
