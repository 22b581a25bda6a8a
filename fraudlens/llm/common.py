"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_hash(df: DataFrame, *salt: Column) -> Column:
    """A 64-bit hash of all columns of a row; another `salt` gives another hash."""
    return F.xxhash64(*salt, *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in df.columns))


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id written as text, modulo `folds`; an id of NULL counts as the text ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def bounded(df: DataFrame, rows: int, *identity: str) -> DataFrame:
    """About `rows` rows of `df`, or all if it has fewer, chosen by a hash of `identity`.

    The choice needs no sort and no order, and a rerun chooses the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*identity), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """`df` marked for broadcast when it has at most `rows` rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def text_runs(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of whole texts of about `limit` bytes.

    Yields the row number of the run's first text, the texts' UTF-8 bytes joined, and the
    offset of each text in them with the end as a last item. NULL counts as ''.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last
