"""Exactly-once outputs for `foreachBatch` streams.

Each micro-batch writes every output to a folder of its own, then commits one marker
(`_commits/<batch id>-<attempt>`) listing those folders. A marker counts once Spark's output
committer has marked it as complete; what a stopped attempt leaves of one is never read. When a stream restarts, Structured Streaming
replays the batches whose offsets were not committed; a replayed batch whose marker
already exists is skipped, and one without a marker writes fresh folders and commits
them, so the folders an interrupted attempt left behind are never read. Readers take
exactly the folders named by markers: no row is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fraudlens.sources.tables import filesystem

_MARKER_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("output", StringType()), StructField("path", StringType())]
)


class BatchLedger:
    """Committed per-batch outputs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self, only: int | None = None) -> dict[int, str]:
        """The first complete marker of each committed batch, or of one batch."""
        fs, base = filesystem(self.spark, f"{self.root}/_commits")
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(base), key=lambda s: s.getPath().getName()) if fs.exists(base) else []:
            batch_id = int(status.getPath().getName().split("-")[0])
            if only in (None, batch_id) and batch_id not in found and fs.exists(filesystem(self.spark, f"{status.getPath()}/_SUCCESS")[1]):
                found[batch_id] = str(status.getPath())
        return found

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._markers(batch_id)

    def commit(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write each output of a batch to a new folder, then commit the batch's marker."""
        if self.committed(batch_id):
            return
        attempt = os.urandom(6).hex()
        rows = []
        for name, df in outputs.items():
            path = f"{self.root}/{name}/{batch_id:012d}-{attempt}"
            df.write.mode("errorifexists").parquet(path)
            rows.append((batch_id, name, path))
        self.spark.createDataFrame(rows, _MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/{batch_id:012d}-{attempt}"
        )

    def paths(self, output: str, batches: range | None = None) -> list[str]:
        complete = [marker for batch_id, marker in self._markers().items() if batches is None or batch_id in batches]
        if not complete:
            return []
        markers = self.spark.read.schema(_MARKER_SCHEMA).json(complete)
        return [r.path for r in markers.where(markers.output == output).select("path").collect()]

    def read(self, output: str, schema: StructType | str, batches: range | None = None) -> DataFrame:
        """Union of one output over all committed batches, or those in `batches` (empty when none)."""
        paths = self.paths(output, batches)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def run_batches(
    stream: DataFrame,
    ledger: BatchLedger,
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Run `outputs` on each micro-batch of `stream` and commit them through `ledger`.

    With `until_caught_up`, the query processes everything available and stops
    (`availableNow`); otherwise it keeps running and the caller manages it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.commit(batch_id, outputs(batch))

    return run_handler(stream, handle, checkpoint, until_caught_up)


def run_handler(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Start `stream` with a `foreachBatch` handler and a checkpoint location."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
