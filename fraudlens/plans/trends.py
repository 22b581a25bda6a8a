"""Monthly trends per channel, fraud type and customer, and per-entity daily spikes.

Each series is first aggregated to one row per entity and month (or day), combining
map-side, so the windows that follow see at most one row per calendar period for an
entity, however many transactions a hot customer or merchant has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_SPIKES, SpikeRules
from fraudlens.operators.sequence import period_change, trailing_ratio
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse


def month_start(date: str = "transaction_date"):
    return F.trunc(F.col(date), "month")


def _monthly(df: DataFrame, entity: str, aggs: list, value: str, prev: str) -> DataFrame:
    g = df.withColumn("month_start", month_start()).groupBy(entity, "month_start").agg(*aggs)
    order = [F.col("month_start").asc_nulls_last()]
    g = period_change(g, value, order, by=[entity], prev=prev, change=None, pct="mom_change_pct")
    return g.orderBy(F.col(entity).asc_nulls_last(), *order)


CHANNEL_MONTHLY_TREND = (
    "channel string, month_start date, transactions bigint, flagged bigint, total_volume decimal(22,2), "
    "prev_month_volume decimal(22,2), mom_change_pct decimal(22,2)"
)


def channel_monthly_trend(wh: Warehouse) -> DataFrame:
    """Monthly volume and flagged count per stored channel, with the change from its previous month."""
    aggs = [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_flagged").alias("flagged"),
        F.sum("amount_usd").alias("total_volume"),
    ]
    return conform(_monthly(wh.fact, "channel", aggs, "total_volume", "prev_month_volume"), CHANNEL_MONTHLY_TREND)


FRAUD_TYPE_MONTHLY = (
    "fraud_type string, month_start date, flagged_transactions bigint, customers_affected bigint, "
    "exposure decimal(22,2), prev_exposure decimal(22,2), mom_change_pct decimal(22,2)"
)


def fraud_type_monthly(wh: Warehouse) -> DataFrame:
    """Monthly flagged exposure per fraud type, with the change from that type's previous month."""
    aggs = [
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.count_distinct("customer_key").alias("customers_affected"),
        F.sum("amount_usd").alias("exposure"),
    ]
    flagged = wh.fact.where(F.col("is_flagged") == 1)
    return conform(_monthly(flagged, "fraud_type", aggs, "exposure", "prev_exposure"), FRAUD_TYPE_MONTHLY)


CUSTOMER_MONTHLY_SPEND = (
    "customer_key bigint, month_start date, transactions bigint, flagged bigint, total_volume decimal(22,2), "
    "prev_month_volume decimal(22,2), mom_change_pct decimal(22,2)"
)


def customer_monthly_spend(wh: Warehouse) -> DataFrame:
    """Each customer's monthly spend (NULL key one customer) with the change from its previous active month."""
    aggs = [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_flagged").alias("flagged"),
        F.sum("amount_usd").alias("total_volume"),
    ]
    return conform(
        _monthly(wh.fact, "customer_key", aggs, "total_volume", "prev_month_volume"), CUSTOMER_MONTHLY_SPEND
    )


def _daily_spikes(
    wh: Warehouse, entity: str, extra: list, rules: SpikeRules
) -> DataFrame:
    days = (
        wh.fact.where(F.col(entity).isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(entity, "transaction_date")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount_usd").alias("daily_volume"), *extra)
    )
    out = trailing_ratio(days, "daily_volume", [F.col("transaction_date").asc()], by=[entity], rows=rules.rows)
    return out.where(F.col("spike_ratio") >= rules.spike)


CUSTOMER_DAILY_SPIKES = (
    "customer_key bigint, transaction_date date, transactions bigint, daily_volume decimal(22,2), "
    "rolling_avg decimal(22,2), spike_ratio decimal(22,2)"
)


def customer_daily_spikes(wh: Warehouse, rules: SpikeRules = DEFAULT_SPIKES) -> DataFrame:
    """Customer days with spend at least `spike` times the customer's trailing mean of daily spend."""
    return conform(_daily_spikes(wh, "customer_key", [], rules), CUSTOMER_DAILY_SPIKES)


MERCHANT_DAILY_SPIKES = (
    "merchant_key bigint, transaction_date date, transactions bigint, daily_volume decimal(22,2), "
    "flagged bigint, rolling_avg decimal(22,2), spike_ratio decimal(22,2)"
)


def merchant_daily_spikes(wh: Warehouse, rules: SpikeRules = DEFAULT_SPIKES) -> DataFrame:
    """Merchant days with volume at least `spike` times the merchant's trailing mean of daily volume."""
    extra = [F.sum("is_flagged").alias("flagged")]
    return conform(_daily_spikes(wh, "merchant_key", extra, rules), MERCHANT_DAILY_SPIKES)
