"""Runnable jobs: each takes a SparkSession and the folder holding the warehouse tables.

A job opens the warehouse (checking every stored schema against the declared one) and
returns the analysis as a lazy DataFrame; the caller decides whether to show, count or
write it. Jobs that write tables write under the session's shared folder
(`spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import (
    rings,
    anomaly,
    audits,
    baseline,
    behaviour,
    change_points,
    deliveries,
    executive,
    investigation,
    merchant,
    model,
    network,
    profiles,
    reach,
    rules,
    scoring,
    trends,
    wide,
)
from fraudlens import warehouse
from fraudlens import schema as S
from fraudlens.schema import FACT_SCHEMA
from fraudlens.sources import csv_load, feed
from fraudlens.streaming import monitors


def _wh(spark: SparkSession, root: str):
    return warehouse.open_warehouse(spark, root)


# --- baseline
def portfolio_stats(spark: SparkSession, root: str) -> DataFrame:
    return baseline.portfolio_stats(_wh(spark, root))


def channel_share(spark: SparkSession, root: str) -> DataFrame:
    return baseline.channel_share(_wh(spark, root))


def kyc_distribution(spark: SparkSession, root: str) -> DataFrame:
    return baseline.kyc_distribution(_wh(spark, root))


def kyc_distribution_active_only(spark: SparkSession, root: str) -> DataFrame:
    return baseline.kyc_distribution_active_only(_wh(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return baseline.monthly_trend(_wh(spark, root))


def country_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return baseline.country_monthly_trend(_wh(spark, root))


def country_monthly_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return baseline.country_monthly_trend_by_year(_wh(spark, root))


def time_window_activity(spark: SparkSession, root: str) -> DataFrame:
    return baseline.time_window_activity(_wh(spark, root))


# --- anomaly
def transaction_gaps(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.transaction_gaps(_wh(spark, root))


def rapid_transactions(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.rapid_transactions(_wh(spark, root))


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.amount_outliers(_wh(spark, root))


def daily_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.daily_spikes(_wh(spark, root))


# --- behaviour
def behavior_shift(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.behavior_shift(_wh(spark, root))


def customer_period_features(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.customer_period_features(_wh(spark, root))


def foreign_high_risk(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.foreign_high_risk(_wh(spark, root))


# --- merchant, channel, country
def merchant_risk(spark: SparkSession, root: str) -> DataFrame:
    return merchant.merchant_risk(_wh(spark, root))


def merchant_risk_exact_rates(spark: SparkSession, root: str) -> DataFrame:
    return merchant.merchant_risk_exact_rates(_wh(spark, root))


def shell_merchant_flows(spark: SparkSession, root: str) -> DataFrame:
    return merchant.shell_merchant_flows(_wh(spark, root))


def channel_risk(spark: SparkSession, root: str) -> DataFrame:
    return merchant.channel_risk(_wh(spark, root))


def country_risk(spark: SparkSession, root: str) -> DataFrame:
    return merchant.country_risk(_wh(spark, root))


# --- scoring
def customer_risk_signals(spark: SparkSession, root: str) -> DataFrame:
    return scoring.customer_risk_signals(_wh(spark, root))


def customer_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return scoring.customer_watchlist(_wh(spark, root))


def risk_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return scoring.risk_tier_summary(scoring.customer_watchlist(_wh(spark, root)))


def watchlist_history(spark: SparkSession, root: str) -> DataFrame:
    return scoring.watchlist_history(_wh(spark, root))


def mule_account_rings(spark: SparkSession, root: str) -> DataFrame:
    return rings.mule_account_rings(_wh(spark, root))


# --- exposure and actions
def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return executive.fraud_summary(_wh(spark, root))


def fraud_type_impact(spark: SparkSession, root: str) -> DataFrame:
    return executive.fraud_type_impact(_wh(spark, root))


def monthly_exposure(spark: SparkSession, root: str) -> DataFrame:
    return executive.monthly_exposure(_wh(spark, root))


def account_actions(spark: SparkSession, root: str) -> DataFrame:
    return executive.account_actions(_wh(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return executive.executive_kpis(wh, executive.fraud_summary(wh))


# --- audits
def orphan_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_key_audit(_wh(spark, root))


def fact_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.fact_consistency_audit(_wh(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_transactions(_wh(spark, root))


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated fact under the shared folder and return it."""
    return audits.write_dedup_transactions(_wh(spark, root), warehouse.scratch_path(spark, "dedup") + "/fact_transactions.parquet")


def closed_account_activity(spark: SparkSession, root: str) -> DataFrame:
    return audits.closed_account_activity(_wh(spark, root))


def account_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return audits.account_owner_mismatch(_wh(spark, root))


# --- profiles
def kyc_flag_rates(spark: SparkSession, root: str) -> DataFrame:
    return profiles.kyc_flag_rates(_wh(spark, root))


def segment_risk(spark: SparkSession, root: str) -> DataFrame:
    return profiles.segment_risk(_wh(spark, root))


def merchant_category_risk(spark: SparkSession, root: str) -> DataFrame:
    return profiles.merchant_category_risk(_wh(spark, root))


def account_type_risk(spark: SparkSession, root: str) -> DataFrame:
    return profiles.account_type_risk(_wh(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_profile(_wh(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weekday_profile(_wh(spark, root))


# --- trends
def channel_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.channel_monthly_trend(_wh(spark, root))


def fraud_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    return trends.fraud_type_monthly(_wh(spark, root))


def customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_monthly_spend(_wh(spark, root))


def customer_daily_spikes(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_daily_spikes(_wh(spark, root))


def merchant_daily_spikes(spark: SparkSession, root: str) -> DataFrame:
    return trends.merchant_daily_spikes(_wh(spark, root))


# --- investigation
def high_risk_country_spread(spark: SparkSession, root: str) -> DataFrame:
    return investigation.high_risk_country_spread(_wh(spark, root))


def takeover_onset(spark: SparkSession, root: str) -> DataFrame:
    return investigation.takeover_onset(_wh(spark, root))


def tier_freeze_overlap(spark: SparkSession, root: str) -> DataFrame:
    return investigation.tier_freeze_overlap(_wh(spark, root))


def tier_flag_backtest(spark: SparkSession, root: str) -> DataFrame:
    return investigation.tier_flag_backtest(_wh(spark, root))


def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return investigation.customer_risk_profile(_wh(spark, root))


def run_investigation(spark: SparkSession, root: str) -> DataFrame:
    return investigation.run_investigation(warehouse.open_warehouse(spark, root, register=True))


def open_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Open and register the six tables by name; one row per table with its row count."""
    return warehouse.open_warehouse_job(spark, root)


# --- sources
def load_transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivery's clean files into typed fact rows, write them and return them."""
    lines = warehouse.read_feed_lines(spark, root)
    return feed.write_transaction_feed(lines, warehouse.scratch_path(spark, "feed") + "/fact_transactions.parquet")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_rejects(warehouse.read_feed_lines(spark, root))


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Check the given tables' schemas, then create the six tables empty under the shared folder."""
    wh = warehouse.open_warehouse(spark, root)
    for name in S.TABLE_ORDER:
        wh.table(name)
    return csv_load.create_warehouse(spark, warehouse.scratch_path(spark, "warehouse"))


# --- streams: each run reads the table as a file stream to the end, then reports
def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    out = warehouse.scratch_path(spark, label)
    return out, f"{out}/_checkpoint"


def stream_hourly_exposure(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-hourly")
    monitors.hourly_exposure_stream(monitors.stream_table(spark, root, "fact_transactions", FACT_SCHEMA), out, ckpt)
    return monitors.hourly_exposure_current(spark, out)


def stream_velocity_pairs(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-velocity")
    monitors.history_stream(monitors.stream_table(spark, root, "fact_transactions", FACT_SCHEMA), out, ckpt)
    return monitors.velocity_alerts(monitors.history(spark, out))


def stream_burst_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-bursts")
    monitors.history_stream(monitors.stream_table(spark, root, "fact_transactions", FACT_SCHEMA), out, ckpt)
    return monitors.burst_sessions(monitors.history(spark, out))


def stream_watchlist_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    out, ckpt = _stream_dirs(spark, "stream-watchlist")
    monitors.watchlist_stream(monitors.stream_table(spark, root, "fact_transactions", FACT_SCHEMA), wh, out, ckpt)
    return monitors.watchlist_current(spark, out, wh)


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-feed")
    warehouse.read_feed_lines(spark, root)
    monitors.feed_ingest_stream(monitors.stream_table(spark, root, "feed_lines", warehouse.FEED_SCHEMA), out, ckpt)
    return monitors.ingested_rows(spark, out)


# --- sketches and model
def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return model.approx_amount_quantiles(_wh(spark, root))


def approx_merchant_reach(spark: SparkSession, root: str) -> DataFrame:
    return model.approx_merchant_reach(_wh(spark, root))


def flag_score_model(spark: SparkSession, root: str) -> DataFrame:
    return model.flag_score_model(_wh(spark, root))


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide transaction table under the shared folder and return it."""
    dest = warehouse.scratch_path(spark, "wide") + "/enriched_transactions.parquet"
    return wide.write_enriched_transactions(_wh(spark, root), dest)


def velocity_windows(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.velocity_windows(_wh(spark, root))


def channel_switch_alerts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.channel_switch_alerts(_wh(spark, root))


def detection_dates(spark: SparkSession, root: str) -> DataFrame:
    return scoring.detection_dates(_wh(spark, root))


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.impossible_travel(_wh(spark, root))


def compromise_points(spark: SparkSession, root: str) -> DataFrame:
    return merchant.compromise_points(_wh(spark, root))


def delivery_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Take the next delivery into a scored copy of the warehouse under the shared folder; whose tier changed."""
    scored = deliveries.ScoredWarehouse(_wh(spark, root), warehouse.scratch_path(spark, "scored"))
    scored.start()
    scored.deliver(1, warehouse.read_feed_lines(spark, root))
    return scored.tier_changes(1)


def exposure_rollup(spark: SparkSession, root: str) -> DataFrame:
    return executive.exposure_rollup(_wh(spark, root))


def risk_propagation(spark: SparkSession, root: str) -> DataFrame:
    return network.risk_propagation(_wh(spark, root))


def spend_change_points(spark: SparkSession, root: str) -> DataFrame:
    return change_points.spend_change_points(_wh(spark, root))


def reach_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly summaries under the shared folder, and answer every span of months from them."""
    path = warehouse.scratch_path(spark, "reach")
    reach.monthly_reach(_wh(spark, root)).write.parquet(path)
    return reach.reach_by_period(spark.read.parquet(path))


def detection_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.detection_rules(_wh(spark, root))


def freeze_backtest(spark: SparkSession, root: str) -> DataFrame:
    return rules.freeze_backtest(_wh(spark, root))
