"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components are found by spectrum slicing. For a shift s, the LDL^T factorisation of V - s has as
many positive pivots as the covariance V has eigenvalues above s. Bisection with such counts brackets each leading
eigenvalue alone, Rayleigh quotient iteration then converges cubically inside the bracket, and a
last pair of counts certifies that the eigenvalue found is the one with that number. V is first brought
to tridiagonal form, which keeps its eigenvalues and makes a count cheap and stable.

Spark computes sums and products over all rows, in whole numbers; only V itself, of the size of one
vector squared, is worked on in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.vectors import matrix, valid_vectors
from fraudlens.warehouse import shared_dir

RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and second diagonal of a tridiagonal matrix with the eigenvalues of the symmetric `v`."""
    a = v.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(t: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """The number of eigenvalues above `shift`: the positive pivots of the LDL^T factorisation."""
    diagonal, beside = t
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    pivot, positive = 1.0, 0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *beside.tolist()]):
        pivot = d - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def bracket(t: tuple[np.ndarray, np.ndarray], number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """An interval that holds eigenvalue `number`, from 1 by falling size, and no other that is over `width` away."""
    while high - low > width:
        if count_above(t, high) == number - 1 and count_above(t, low) == number:
            break
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(t, middle) >= number else (low, middle)
    return low, high


def leading_eigenvectors(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `wanted` largest eigenvalues of a covariance and their unit eigenvectors, as rows.

    Eigenvalues that are zero up to rounding are left out. Equal ones get vectors at right angles to each other.
    """
    t, scale = tridiagonal(v), float(np.abs(v).sum(1).max(initial=0))
    noise = scale * len(v) * np.finfo(float).eps
    values, vectors, draw = [], np.zeros((0, len(v))), np.random.default_rng(0)
    for number in range(1, min(wanted, count_above(t, noise) if scale else 0) + 1):
        low, high = bracket(t, number, 0.0, scale * 1.01, 4 * noise)
        while True:
            value, u = (low + high) / 2, draw.normal(size=len(v))
            for step in range(12):
                u -= vectors.T @ (vectors @ u)
                try:
                    u = np.linalg.solve(v - value * np.eye(len(v)), u / np.linalg.norm(u))
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                    u = np.linalg.solve(v - (value + noise) * np.eye(len(v)), u)
                u -= vectors.T @ (vectors @ u)
                u /= np.linalg.norm(u)
                if step:  # the first step, at the middle of the bracket, finds the direction
                    value = u @ v @ u
                if step and np.linalg.norm(v @ u - value * u) <= noise:
                    break
            certified = count_above(t, value + 4 * noise) < number <= count_above(t, value - 4 * noise)
            if certified or high - low <= 4 * noise:
                break
            middle = (low + high) / 2  # it went to a neighbour: start closer
            low, high = (middle, high) if count_above(t, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, u])
    return np.array(values), vectors


@dataclass
class Whitener:
    """Exact sums of the fitted rows, and the leading eigenvalues and eigenvectors of their covariance."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - S/n. The whole part of the mean goes first, so that nothing is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The sum over dimensions of (n*x - S)^2, exact also beyond 64 bits."""
        sums = np.array(self.sums, object)
        far = max(abs(self.n * int(x.max()) - min(self.sums)), abs(self.n * int(x.min()) - min(self.sums)),
                  abs(self.n * int(x.max()) - max(self.sums)), abs(self.n * int(x.min()) - max(self.sums)))
        if far * far * x.shape[1] < 1 << 63 and self.n * max(abs(int(x.max())), abs(int(x.min()))) < 1 << 63:
            d = self.n * x - sums.astype(np.int64)
            return pa.array((d * d).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([str(s) for s in ((x.astype(object) * self.n - sums) ** 2).sum(1)], pa.string()).cast(pa.decimal128(38, 0))


def _sum_rows(rows: DataFrame, products, kind: str) -> dict[int, list]:
    """Sums over all batches of the rows of the small matrix that `products` makes of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = products(matrix(batch.column("x")))
                total = new if total is None else total + new
        if total is not None:
            i, j = np.indices(total.shape)
            value = [str(x) for x in total.ravel()] if kind != "double" else total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(value)], names=["i", "j", "value"])

    parts = rows.select("x").mapInArrow(run, f"i long, j long, value {'double' if kind == 'double' else 'string'}")
    found: dict[int, list] = {}
    for r in parts.groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("i", "j").toLocalIterator():
        found.setdefault(r.i, []).append(r.value)
    return found


def _gram(y: np.ndarray) -> np.ndarray:
    """Products of the columns of `y`, as exact whole numbers."""
    if int(np.abs(y).max()) ** 2 * len(y) < 1 << 53:
        return (y.T.astype(float) @ y.astype(float)).astype(np.int64).astype(object)
    y = y.astype(object)
    return y.T @ y


def fit(rows: DataFrame, components: int) -> Whitener | None:
    """Fit on all of `rows`, whose `x` are equally long arrays of whole numbers; None if there are none.

    Products are taken of the rows less their mean, rounded to whole numbers, and corrected by exact fractions, so the
    covariance is that of the centred rows to the last digit, in whatever order the rows come.
    """
    count = _sum_rows(rows, lambda x: np.array([[len(x), *x.sum(0).tolist()]], object), "decimal(38,0)")
    if not count:
        return None
    n, *sums = (int(s) for s in count[0])
    centre = [round(Fraction(s, n)) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    products = _sum_rows(rows, lambda x: _gram(x - np.array(centre, np.int64)), "decimal(38,0)")
    v = np.array([[float(Fraction(n * int(p) - rest[i] * rest[j], n * n)) for j, p in enumerate(products[i])] for i in products])
    values, vectors = leading_eigenvectors(v, components)
    return Whitener(n, sums, float(np.trace(v)), values, vectors)


def identity_error(rows: DataFrame, model: Whitener) -> float:
    """The largest absolute entry of the covariance of the whitened rows, less the identity, measured on the rows."""
    if not len(model.values):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = np.hstack([np.ones((len(x), 1)), model.whiten(x)])
        return w.T @ w

    sums = np.array(list(_sum_rows(rows, products, "double").values())) / model.n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max().round(12))


def whiten(rows: DataFrame, components: int = 32, vector: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id with each of its leading components, numbered from 1 by falling variance.

    A vector's entries c are first turned into x = floor(scale * c) + offset. `whitened` is the centred x on the
    component, over the component's deviation; `explained` the component's share of all variance; `deviation` the sum over
    dimensions of (n*x - S)^2, for n rows with sums S; `identity_error` how far the covariance of what was whitened is from the identity.

    Vectors that are NULL or hold a NULL, NaN or infinity take no part, nor do those of another length than
    most. Repeated rows count each. There are fewer components where the vectors vary in fewer directions, and no rows if they
    are all equal or the table is empty. Vectors with an entry of 2^30 / scale or more take no part either.
    """
    shared_dir(rows.sparkSession)
    x = F.transform("v", lambda c: F.floor(c * scale).cast("long") + offset)
    entries = valid_vectors(rows, vector).where(F.forall("v", lambda c: F.abs(c * scale) < 1 << 30)).select("vec_id", x.alias("x")).checkpoint()
    model = fit(entries, components)
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], f"vec_id long, {RESULT}")
    error, shares = identity_error(entries, model), F.array(*(F.lit(float(e / model.trace)) for e in model.values))
    n = model.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entry = matrix(batch.column("x"))
                white = pa.array(list(model.whiten(entry)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), model.deviation(entry), white], names=["vec_id", "deviation", "white"])

    found = entries.mapInArrow(run, "vec_id long, deviation decimal(38,0), white array<double>")
    return found.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
