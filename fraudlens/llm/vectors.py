"""What searches over tables of vectors share: valid rows, and joining queries to parts of the rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIT = "query_id long, vec_id long, score {}"


def valid_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and `v`, an array of doubles, of the rows whose vector has no NULL, NaN or infinity.

    Only vectors of the most frequent length stay, as others can't be compared with them; so do
    no rows without a vec_id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col(vector).cast("array<double>")
    rows = rows.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("v") == (length.length if length else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's `k` highest finite scores; of equal ones the first columns."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above, level = scores > least, scores == least
        keep = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True)))
    else:
        keep = np.ones(scores.shape, bool)
    return np.nonzero(keep & (scores > -np.inf))


def search_parts(
    entries: DataFrame, queries: DataFrame, by: list[str], search: Callable[[pa.Table, pa.Table], tuple], k: int, score: str
) -> DataFrame:
    """The `k` best hits of each query: query_id, rank, vec_id, score; of equal scores the smaller vec_id first.

    `search` gets the entries, ordered by vec_id, and the queries that share the values of `by`, and returns
    arrays of query ids, entry ids and scores. What it finds in each part is cut to `k` before it is brought together.
    """
    kind = pa.float64() if score == "double" else pa.int64()

    def run(part: pa.Table, asked: pa.Table) -> pa.Table:
        found = search(part.sort_by("vec_id"), asked) if len(part) and len(asked) else ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), kind))], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        entries.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(run, HIT.format(score))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def part_of(key: Column, parts: Column | int) -> Column:
    """A number below `parts` that spreads `key` evenly."""
    return F.pmod(F.xxhash64(key), F.lit(parts) if isinstance(parts, int) else parts).cast("int")
