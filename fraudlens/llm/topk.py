"""Exact top-k search by integer inner product, pruned a block at a time.

Rows are cut into parts, and each part into short ranges of rows, the blocks. A block knows the
largest and smallest weight of every term in it, which bound the score that a query can reach there.
A query takes a part's blocks by falling bound, scores each through its forward index, the
rows' own weights, and stops where the bound falls below its k-th best score so far: no row
behind that can be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.vectors import highest, matrix, part_of, search_parts, valid_vectors


def search_blocks(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, size: int) -> tuple[np.ndarray, int]:
    """Scores of all queries and rows, -inf where pruned or the query's own, and the number of blocks scored."""
    strongest = np.argsort(np.abs(rows).argmax(1) * 2 + (rows.max(1) > -rows.min(1)), kind="stable")
    blocks = np.array_split(strongest, -(-len(rows) // size))  # rows led by one term lie together, which tightens the bounds
    top, low = np.array([rows[b].max(0) for b in blocks]), np.array([rows[b].min(0) for b in blocks])
    bound = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    scores = np.full((len(queries), len(rows)), -np.inf)
    best, work = np.full((len(queries), k), -np.inf), 0
    for step in range(len(blocks)):
        now = order[:, step]
        going = bound[np.arange(len(queries)), now] >= best.min(1)
        if not going.any():
            break
        for b in np.unique(now[going]):
            q, block = np.flatnonzero(going & (now == b)), blocks[b]
            got = np.where(own[q, None] == ids[block], -np.inf, queries[q] @ rows[block].T)
            scores[np.ix_(q, block)] = got
            best[q] = np.partition(np.hstack([best[q], got]), -k, axis=1)[:, -k:]
            work += len(q)
    return scores, work


def top_inner_products(
    rows: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", scale: int = 1024, part: int = 4096, block: int = 128
) -> DataFrame:
    """Each query's `k` highest scores among `rows`: query_id, rank, vec_id, score.

    A weight is floor(scale * x) of a component x, and the score the inner product of the weights; it is exact
    while sums stay below 2^53. Both tables have vec_id and `vector`; a query's own vec_id is no hit.
    Vectors that are NULL or hold a NULL, NaN or infinity take no part; zero ones do. Of queries with
    one vec_id the smallest vector counts; repeated rows are hits each.
    """
    weights = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    valid = valid_vectors(rows, vector).select("vec_id", weights.alias("w"))
    asked = valid_vectors(queries, vector).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v")).select("query_id", weights.alias("w"))
    parts, groups = max(1, -(-valid.count() // part)), max(1, -(-asked.count() // 8192))

    def search(near: pa.Table, asked: pa.Table) -> tuple:
        ids, points, found = near.column("vec_id").to_numpy(), matrix(near.column("w")), []
        for at in range(0, len(asked), 1024):
            some = asked.slice(at, 1024)
            own = some.column("query_id").to_numpy()
            scores, _ = search_blocks(matrix(some.column("w")), own, points, ids, k, block)
            q, e = highest(scores, k)
            found.append((own[q], ids[e], scores[q, e].astype(np.int64)))
        return tuple(map(np.concatenate, zip(*found)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    entries = valid.withColumn("part", part_of(F.struct("vec_id", "w"), parts)).withColumn("group", every(groups))
    sent = asked.withColumn("group", part_of(F.col("query_id"), groups)).withColumn("part", every(parts))
    return search_parts(entries, sent, ["part", "group"], search, k, "long")
