"""Streaming jobs: hourly exposure, velocity alerts, burst sessions, live scores, feed ingest.

Each job reads a table as a file stream and commits per-batch outputs through a
`BatchLedger`. What a batch stores is chosen so that the current result is exact
however late rows arrive:

- hourly exposure and live scores store per-batch partial aggregates (sums and counts
  per hour and customer, or per customer), which merge by summing;
- velocity alerts and burst sessions depend on a customer's whole ordered history (a
  late row can break a pair or join two sessions), so batches store the arriving rows
  and the current result is computed over the committed history with the skew-safe
  sequence operators;
- feed ingest stores each batch's clean files and quarantined reject lines.

No state lives in the Spark state store, so no watermark can drop a late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.config import DEFAULT_SCORECARD, DEFAULT_VELOCITY, Scorecard, VelocityRules
from fraudlens.functions.numeric import gap_minutes2, hour_start
from fraudlens.operators.aggregates import flagged_amount, zero_money
from fraudlens.operators.sequence import previous_rows, run_sessions
from fraudlens.plans import scoring
from fraudlens.plans._output import conform
from fraudlens.sources import feed
from fraudlens.sources.tables import filesystem, table_locations
from fraudlens.streaming.ledger import BatchLedger, run_batches, run_handler
from fraudlens.warehouse import FEED_SCHEMA, Warehouse, table_path


def stream_table(
    spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A warehouse table (or the delivery lines) under `root` read as a file stream."""
    path = table_locations(spark, root).get(name, table_path(root, name))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", parent[1]).parquet(parent[0])
    return reader.parquet(path)


# --------------------------------------------------------------------------- hourly exposure

_HOURLY_PARTS = (
    "window_start timestamp_ntz, customer_key bigint, _n bigint, _flagged bigint, "
    "_volume decimal(22,2), _flagged_volume decimal(22,2)"
)
STREAM_HOURLY_EXPOSURE = (
    "window_start timestamp_ntz, transactions bigint, customers bigint, flagged bigint, "
    "total_volume decimal(22,2), flagged_volume decimal(22,2)"
)


def hourly_parts(rows: DataFrame) -> DataFrame:
    """Per wall-clock hour and customer: rows, flags and volumes (rows without a timestamp left out)."""
    return (
        rows.where(F.col("transaction_datetime").isNotNull())
        .withColumn("window_start", hour_start("transaction_datetime"))
        .groupBy("window_start", "customer_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("is_flagged").alias("_flagged"),
            F.sum("amount_usd").alias("_volume"),
            F.sum(flagged_amount()).alias("_flagged_volume"),
        )
    )


def hourly_from_parts(parts: DataFrame) -> DataFrame:
    g = parts.groupBy("window_start").agg(
        F.sum("_n").alias("transactions"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("_flagged").alias("flagged"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
    )
    return conform(g.orderBy("window_start"), STREAM_HOURLY_EXPOSURE)


def hourly_exposure_stream(stream: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True):
    ledger = BatchLedger(stream.sparkSession, out)
    return run_batches(stream, ledger, lambda b: {"parts": conform(hourly_parts(b), _HOURLY_PARTS)}, checkpoint,
                       until_caught_up)


def hourly_exposure_current(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly totals over every committed batch."""
    return hourly_from_parts(BatchLedger(spark, out).read("parts", _HOURLY_PARTS))


# --------------------------------------------------------------------------- arriving rows

_HISTORY = "customer_key bigint, transaction_key bigint, transaction_datetime timestamp_ntz, amount_usd decimal(12,2), is_flagged int"


def history_stream(stream: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True):
    """Commit the arriving rows (the columns the sequence monitors need) batch by batch."""
    ledger = BatchLedger(stream.sparkSession, out)
    cols = ["customer_key", "transaction_key", "transaction_datetime", "amount_usd", "is_flagged"]
    return run_batches(stream, ledger, lambda b: {"rows": b.select(*cols)}, checkpoint, until_caught_up)


def history(spark: SparkSession, out: str) -> DataFrame:
    return BatchLedger(spark, out).read("rows", _HISTORY)


STREAM_VELOCITY_PAIRS = (
    "customer_key bigint, transaction_key bigint, transaction_datetime timestamp_ntz, "
    "prev_transaction_key bigint, gap_minutes decimal(22,2)"
)


def velocity_alerts(rows: DataFrame, rules: VelocityRules = DEFAULT_VELOCITY) -> DataFrame:
    """Rows whose customer's previous row (timestamp, then key order) is within the velocity limit."""
    timed = rows.where(F.col("transaction_datetime").isNotNull())
    prev = previous_rows(
        timed, "customer_key", "transaction_datetime", ["transaction_key"], slice_seconds=rules.slice_seconds
    )
    out = prev.withColumn("gap_minutes", gap_minutes2("transaction_datetime", "prev_transaction_datetime"))
    return conform(out.where(F.col("gap_minutes") <= rules.max_gap_minutes), STREAM_VELOCITY_PAIRS)


STREAM_BURST_SESSIONS = (
    "customer_key bigint, session_start timestamp_ntz, session_end timestamp_ntz, transactions bigint, "
    "total_amount decimal(22,2), flagged bigint"
)


def burst_sessions(
    rows: DataFrame, max_gap_minutes: int = 60, min_rows: int = 6, slice_seconds: int = 7 * 86_400
) -> DataFrame:
    """Runs of at least `min_rows` rows of one customer, each at most `max_gap_minutes` after the last."""
    timed = rows.where(F.col("customer_key").isNotNull() & F.col("transaction_datetime").isNotNull())
    sessions = run_sessions(
        timed,
        "customer_key",
        "transaction_datetime",
        ["transaction_key"],
        max_gap_micros=max_gap_minutes * 60 * 1_000_000,
        slice_seconds=slice_seconds,
    )
    g = sessions.groupBy("customer_key", "session_start").agg(
        F.max("transaction_datetime").alias("session_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_usd").alias("total_amount"),
        F.sum("is_flagged").alias("flagged"),
    )
    g = g.where(F.col("transactions") >= min_rows)
    return conform(g.orderBy("customer_key", "session_start"), STREAM_BURST_SESSIONS)


# --------------------------------------------------------------------------- live scores

_SIGNAL_PARTS = (
    "customer_key bigint, _n bigint, _off bigint, _shell bigint, _high_risk bigint, _early_rows bigint, "
    "_late_rows bigint, _early_sum decimal(22,2), _late_sum decimal(22,2), _early_null bigint, _late_null bigint"
)


def watchlist_stream(
    stream: DataFrame, wh: Warehouse, out: str, checkpoint: str, card: Scorecard = DEFAULT_SCORECARD,
    until_caught_up: bool = True,
):
    """Commit per-batch scorecard parts; the merchant and location flags come from fixed tables."""
    ledger = BatchLedger(stream.sparkSession, out)

    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        return {"parts": conform(scoring.signal_parts(scoring.signal_rows(batch, wh), card), _SIGNAL_PARTS)}

    return run_batches(stream, ledger, parts, checkpoint, until_caught_up)


def watchlist_current(spark: SparkSession, out: str, wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """The watchlist over every committed batch: merged parts, signals, points, tier, percentile."""
    merged = scoring.merge_parts(BatchLedger(spark, out).read("parts", _SIGNAL_PARTS))
    return scoring.watchlist_from_signals(scoring.signals_from_parts(merged, card), wh, card)


# --------------------------------------------------------------------------- delivery ingest

_REJECTS = "file_name string, line_number bigint, field_count int, bad_column string"


def feed_ingest_stream(stream: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True):
    """Per batch of delivery lines (whole files): commit clean files' rows and bad files' reject lines.

    The batch is parsed once and kept while both outputs are written.
    """
    ledger = BatchLedger(stream.sparkSession, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        parsed = feed.parsed_feed(batch).persist()
        try:
            ledger.commit(batch_id, {"rows": feed.clean_rows(parsed), "quarantine": feed.reject_rows(parsed)})
        finally:
            parsed.unpersist()

    return run_handler(stream, handle, checkpoint, until_caught_up)


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    return BatchLedger(spark, out).read("rows", S.FACT_SCHEMA)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return BatchLedger(spark, out).read("quarantine", _REJECTS)


__all__ = [
    "FEED_SCHEMA",
    "burst_sessions",
    "feed_ingest_stream",
    "history",
    "history_stream",
    "hourly_exposure_current",
    "hourly_exposure_stream",
    "ingested_rows",
    "quarantined_lines",
    "stream_table",
    "velocity_alerts",
    "watchlist_current",
    "watchlist_stream",
]
