"""Streaming jobs end at the batch answer, whatever the arrival order, batching or restarts."""

from __future__ import annotations

import glob
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.plans import scoring
from fraudlens.sources import feed
from fraudlens.streaming import monitors
from fraudlens.streaming.ledger import BatchLedger
from fraudlens.warehouse import FEED_SCHEMA, read_feed_lines


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals(spark, wh):
    """The fact written as six arrival files in shuffled order, split into two deliveries."""
    base = tempfile.mkdtemp(prefix="fl-test-arrivals-")
    shuffled = wh.fact.orderBy(F.rand(42)).repartition(6)
    shuffled.write.parquet(f"{base}/all")
    files = sorted(glob.glob(f"{base}/all/*.parquet"))
    return base, files


def _stream_of(spark, base, files, name):
    """Copy `files` into a landing folder, as files arriving one per micro-batch."""
    folder = f"{base}/{name}"
    for path in files:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(S.FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_hourly_exposure_equals_batch(spark, wh, arrivals):
    base, files = arrivals
    out = tempfile.mkdtemp(prefix="fl-test-hourly-")
    monitors.hourly_exposure_stream(_stream_of(spark, base, files, "hourly"), out, f"{out}/_ckpt")
    got = monitors.hourly_exposure_current(spark, out)
    fact = wh.fact.where(F.col("transaction_datetime").isNotNull())
    want = fact.withColumn("window_start", F.date_format("transaction_datetime", "yyyy-MM-dd HH:00:00").cast("timestamp_ntz")) \
        .groupBy("window_start").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("customer_key").alias("customers"),
            F.sum("is_flagged").alias("flagged"),
            F.sum("amount_usd").alias("total_volume"),
            F.coalesce(F.sum(F.when(F.col("is_flagged") == 1, F.col("amount_usd"))), F.lit(0).cast("decimal(22,2)")).alias("flagged_volume"),
        )
    assert same(got, want.select(got.columns))
    assert len(BatchLedger(spark, out).paths("parts")) == 6


def test_restart_resumes_without_loss_or_repeats(spark, wh, arrivals):
    base, files = arrivals
    out = tempfile.mkdtemp(prefix="fl-test-restart-")
    landing = f"{base}/restart"
    for path in files[:3]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(S.FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    monitors.watchlist_stream(stream, wh, out, f"{out}/_ckpt")
    partial = monitors.watchlist_current(spark, out, wh)
    assert partial.count() > 0
    for path in files[3:]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(S.FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    monitors.watchlist_stream(stream, wh, out, f"{out}/_ckpt")
    assert same(monitors.watchlist_current(spark, out, wh), scoring.customer_watchlist(wh))


def test_replayed_batch_is_not_counted_twice(spark, wh):
    out = tempfile.mkdtemp(prefix="fl-test-replay-")
    ledger = BatchLedger(spark, out)
    part = monitors.hourly_parts(wh.fact.limit(50))
    ledger.commit(0, {"parts": part})
    ledger.commit(0, {"parts": part})
    assert len(ledger.paths("parts")) == 1


def test_burst_sessions_equal_plain_scan(spark, wh, arrivals):
    base, files = arrivals
    out = tempfile.mkdtemp(prefix="fl-test-bursts-")
    monitors.history_stream(_stream_of(spark, base, files, "bursts"), out, f"{out}/_ckpt")
    got = sorted((r.customer_key, r.session_start, r.session_end, r.transactions) for r in
                 monitors.burst_sessions(monitors.history(spark, out)).collect())
    pdf = wh.fact.where("customer_key is not null and transaction_datetime is not null").select(
        "customer_key", "transaction_datetime").toPandas().sort_values(["customer_key", "transaction_datetime"])
    expected = []
    for c, g in pdf.groupby("customer_key"):
        run = []
        for ts in g.transaction_datetime:
            if run and ts - run[-1] > pd.Timedelta(minutes=60):
                if len(run) >= 6:
                    expected.append((int(c), run[0].to_pydatetime(), run[-1].to_pydatetime(), len(run)))
                run = []
            run.append(ts)
        if len(run) >= 6:
            expected.append((int(c), run[0].to_pydatetime(), run[-1].to_pydatetime(), len(run)))
    assert got and got == sorted(expected)


def test_feed_ingest_equals_batch_load(spark):
    from tests.conftest import sf_dir

    lines = read_feed_lines(spark, sf_dir("0.01"))
    base = tempfile.mkdtemp(prefix="fl-test-feed-")
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy(F.rand(3)).collect()]
    for name in names:  # each delivery file lands whole, in shuffled order
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 4).parquet(f"{base}/landing")
    monitors.feed_ingest_stream(stream, f"{base}/out", f"{base}/out/_ckpt")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(monitors.ingested_rows(spark, f"{base}/out")) == rows(feed.load_transaction_feed(lines))
    assert rows(monitors.quarantined_lines(spark, f"{base}/out")) == rows(feed.feed_rejects(lines))
