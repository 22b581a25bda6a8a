"""Investigation views that combine the watchlist, velocity, foreign activity and account actions,
and the full investigation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from fraudlens.config import DEFAULT_ACTIONS, DEFAULT_VELOCITY, Thresholds
from fraudlens.functions.numeric import pct2
from fraudlens.operators.aggregates import flagged_amount, share_of_total, zero_money
from fraudlens.plans import anomaly, baseline, behaviour, executive, merchant, scoring
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse, materialize, release


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, F.col(key).eqNullSafe(F.col("_rkey")), how).drop("_rkey")


HIGH_RISK_COUNTRY_SPREAD = (
    "customer_key bigint, full_name string, high_risk_countries bigint, foreign_transactions bigint, "
    "foreign_volume decimal(22,2), flagged_rows bigint, first_date date, last_date date"
)


def high_risk_country_spread(wh: Warehouse) -> DataFrame:
    """Per customer: distinct foreign high-risk countries, rows, value, flagged rows and dates."""
    g = behaviour.foreign_high_risk_days(wh).groupBy("customer_key", "full_name").agg(
        F.count_distinct("transaction_country").alias("high_risk_countries"),
        F.sum("_n").alias("foreign_transactions"),
        F.sum("_volume").alias("foreign_volume"),
        F.sum("_flagged").alias("flagged_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return conform(g, HIGH_RISK_COUNTRY_SPREAD)


TAKEOVER_ONSET = "onset_date date, new_customers bigint, cumulative_customers bigint, flagged_rows bigint"


def takeover_onset(wh: Warehouse) -> DataFrame:
    """Per day, customers whose first foreign high-risk transaction falls on it, and the running total."""
    dated = behaviour.foreign_high_risk_days(wh).where("customer_key is not null and transaction_date is not null")
    per_day = dated.groupBy("customer_key", "transaction_date").agg(F.sum("_flagged").alias("_flagged"))
    onset = per_day.groupBy(F.col("customer_key").alias("_onset_customer")).agg(
        F.min("transaction_date").alias("onset_date")
    )
    firsts = per_day.join(
        onset,
        (F.col("customer_key") == F.col("_onset_customer")) & (F.col("transaction_date") == F.col("onset_date")),
    )
    g = firsts.groupBy("onset_date").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("_flagged").alias("flagged_rows")
    )
    running = Window.orderBy("onset_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("cumulative_customers", F.sum("new_customers").over(running))
    return conform(g.orderBy("onset_date"), TAKEOVER_ONSET)


TIER_FREEZE_OVERLAP = (
    "risk_tier string, recommended_actions string, pairs bigint, customers bigint, flagged_amount decimal(22,2)"
)


def tier_freeze_overlap(wh: Warehouse, watchlist: DataFrame | None = None) -> DataFrame:
    """Account actions across customer risk tiers."""
    wl = watchlist if watchlist is not None else scoring.customer_watchlist(wh)
    pairs = executive.account_pairs(wh, DEFAULT_ACTIONS)
    j = _null_safe_join(pairs, wl.select("customer_key", "risk_tier"), "customer_key")
    g = j.groupBy("risk_tier", "recommended_actions").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("flagged_amount").alias("flagged_amount"),
    )
    order = [scoring.severity(F.col("risk_tier")), F.col("recommended_actions")]
    return conform(g.orderBy(*order), TIER_FREEZE_OVERLAP)


def _customer_flags(wh: Warehouse) -> DataFrame:
    return wh.fact.groupBy("customer_key").agg(
        F.sum("is_flagged").alias("flagged_transactions"),
        F.count_if(F.col("is_flagged") == 1).alias("_flagged_rows"),
        F.coalesce(F.sum(flagged_amount()), zero_money()).alias("flagged_volume"),
    )


TIER_FLAG_BACKTEST = (
    "risk_tier string, customers bigint, flagged_customers bigint, flagged_customer_pct decimal(22,2), "
    "flagged_volume decimal(22,2), volume_share_pct decimal(22,2)"
)


def tier_flag_backtest(wh: Warehouse, watchlist: DataFrame | None = None) -> DataFrame:
    """Per risk tier, customers that actually had flagged rows and the flagged value they carry."""
    wl = watchlist if watchlist is not None else scoring.customer_watchlist(wh)
    j = _null_safe_join(wl.select("customer_key", "risk_tier"), _customer_flags(wh), "customer_key")
    g = j.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_flagged_rows") > 0).alias("flagged_customers"),
        F.coalesce(F.sum("flagged_volume"), zero_money()).alias("flagged_volume"),
    )
    g = g.withColumn("flagged_customer_pct", pct2("flagged_customers", "customers"))
    g = share_of_total(g, {"volume_share_pct": ("flagged_volume", 2)})
    return conform(g.orderBy(scoring.severity(F.col("risk_tier"))), TIER_FLAG_BACKTEST)


CUSTOMER_RISK_PROFILE = (
    "customer_key bigint, full_name string, kyc_status string, total_risk_score int, risk_tier string, "
    "rapid_pairs bigint, high_risk_countries bigint, flagged_transactions bigint, flagged_volume decimal(22,2), "
    "freeze_accounts bigint, escalate_accounts bigint"
)


def customer_risk_profile(wh: Warehouse, watchlist: DataFrame | None = None) -> DataFrame:
    """One investigation row per scored customer: score, velocity, foreign spread, exposure, actions."""
    wl = watchlist if watchlist is not None else scoring.customer_watchlist(wh)
    base = wl.select("customer_key", "full_name", "kyc_status", "total_risk_score", "risk_tier")
    rapid = anomaly.velocity_counts(wh, DEFAULT_VELOCITY).select(
        "customer_key", F.col("total_transactions").alias("rapid_pairs")
    )
    spread = high_risk_country_spread(wh).select("customer_key", "high_risk_countries")
    # Flag totals per customer and the account actions share one aggregation per pair.
    totals = executive.pair_totals(wh)
    flags = totals.groupBy("customer_key").agg(
        F.sum("flagged_transactions").alias("flagged_transactions"),
        F.coalesce(F.sum("flagged_amount"), zero_money()).alias("flagged_volume"),
    )
    rules = DEFAULT_ACTIONS
    actions = executive.account_pairs(wh, rules, totals).groupBy("customer_key").agg(
        F.count_if(F.col("recommended_actions") == rules.freeze_label).alias("freeze_accounts"),
        F.count_if(F.col("recommended_actions") == rules.escalate_label).alias("escalate_accounts"),
    )
    out = base
    for part in (rapid, spread, flags, actions):
        out = _null_safe_join(out, part, "customer_key")
    out = out.fillna(0, subset=["rapid_pairs", "high_risk_countries", "freeze_accounts", "escalate_accounts"])
    out = out.withColumn("flagged_volume", F.coalesce(F.col("flagged_volume"), zero_money()))
    return conform(out, CUSTOMER_RISK_PROFILE)


RUN_INVESTIGATION = "step int, analysis string, row_count bigint"


def run_investigation(wh: Warehouse, thresholds: Thresholds | None = None) -> DataFrame:
    """Run the twenty-two analyses in report order in one session.

    The watchlist and the fraud summary are kept (checkpointed) for the reports that
    read them, then released. Returns one row per analysis with its row count.
    """
    t = thresholds or Thresholds()
    spark = wh.spark
    counts: list[tuple[int, str, int]] = []

    def run(name: str, df: DataFrame) -> None:
        counts.append((len(counts) + 1, name, df.count()))

    run("portfolio_stats", baseline.portfolio_stats(wh))
    run("channel_share", baseline.channel_share(wh))
    run("kyc_distribution", baseline.kyc_distribution(wh))
    run("monthly_trend", baseline.monthly_trend(wh))
    run("country_monthly_trend", baseline.country_monthly_trend(wh))
    run("rapid_transactions", anomaly.rapid_transactions(wh, t.velocity))
    run("time_window_activity", baseline.time_window_activity(wh, t.bands))
    run("amount_outliers", anomaly.amount_outliers(wh))
    run("daily_spikes", anomaly.daily_spikes(wh, t.spikes))
    run("behavior_shift", behaviour.behavior_shift(wh, t.shift, t.bands))
    run("foreign_high_risk", behaviour.foreign_high_risk(wh, bands=t.bands))
    run("merchant_risk", merchant.merchant_risk(wh))
    run("shell_merchant_flows", merchant.shell_merchant_flows(wh))
    run("channel_risk", merchant.channel_risk(wh))
    run("country_risk", merchant.country_risk(wh))
    watchlist = materialize(scoring.customer_watchlist(wh, t.scorecard), "temp_customer_watchlist")
    run("customer_watchlist", watchlist)
    run("risk_tier_summary", scoring.risk_tier_summary(watchlist, t.scorecard))
    summary = materialize(executive.fraud_summary(wh), "temp_fraud_summary")
    run("fraud_summary", summary)
    run("fraud_type_impact", executive.fraud_type_impact(wh))
    run("monthly_exposure", executive.monthly_exposure(wh))
    run("account_actions", executive.account_actions(wh, t.actions))
    run("executive_kpis", executive.executive_kpis(wh, summary, t.kpis))
    release(spark, "temp_customer_watchlist")
    release(spark, "temp_fraud_summary")
    schema = StructType(
        [StructField("step", IntegerType()), StructField("analysis", StringType()), StructField("row_count", LongType())]
    )
    return conform(spark.createDataFrame(counts, schema), RUN_INVESTIGATION)
