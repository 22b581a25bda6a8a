"""A SparkSession configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "fraudlens", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and switches a join to broadcast when a side turns out small at run
    time. Timestamps are wall-clock (timestamp_ntz) throughout, so the session time
    zone does not change any result.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
