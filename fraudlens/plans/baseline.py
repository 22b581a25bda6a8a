"""Baseline analyses: portfolio size, channel and KYC mix, monthly trends, time-of-day bands.

Every fact row counts, repeated records included. Text keys are grouped exactly as
stored: case and trailing spaces make separate groups, and NULL is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_BANDS, HourBands
from fraudlens.functions.numeric import mean2, stddev2
from fraudlens.operators.aggregates import share_of_total
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import time_bands
from fraudlens.operators.sequence import period_change
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

PORTFOLIO_STATS = (
    "total_transaction bigint, total_distinct_transaction bigint, total_customer bigint, "
    "total_account bigint, total_amount decimal(22,2), avg_transaction_amount decimal(22,2), "
    "min_transaction_amount decimal(12,2), max_transaction_amount decimal(12,2), "
    "stv_dev_amount decimal(22,2)"
)


def portfolio_stats(wh: Warehouse) -> DataFrame:
    """One row of portfolio counts and amount statistics."""
    amt = F.col("amount_usd")
    out = wh.fact.agg(
        F.count(F.lit(1)).alias("total_transaction"),
        F.count_distinct("transaction_id").alias("total_distinct_transaction"),
        F.count_distinct("customer_key").alias("total_customer"),
        F.count_distinct("account_key").alias("total_account"),
        F.sum(amt).alias("total_amount"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_transaction_amount"),
        F.min(amt).alias("min_transaction_amount"),
        F.max(amt).alias("max_transaction_amount"),
        stddev2(amt).alias("stv_dev_amount"),
    )
    return conform(out, PORTFOLIO_STATS)


CHANNEL_SHARE = (
    "channel string, total_transactions bigint, distinct_customers bigint, "
    "total_volume decimal(22,2), avg_transaction_amount decimal(22,2), "
    "transaction_pct decimal(22,2), volume_pct decimal(22,2)"
)


def channel_share(wh: Warehouse) -> DataFrame:
    """Count and value per channel with each channel's share of all rows and of all value."""
    amt = F.col("amount_usd")
    g = wh.fact.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_key").alias("distinct_customers"),
        F.sum(amt).alias("total_volume"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_transaction_amount"),
    )
    g = share_of_total(g, {"transaction_pct": ("total_transactions", 0), "volume_pct": ("total_volume", 2)})
    return conform(g.orderBy(F.col("total_volume").desc()), CHANNEL_SHARE)


KYC_DISTRIBUTION = (
    "kyc_status string, total_transactions bigint, total_volume decimal(22,2), "
    "avg_transaction_amount decimal(22,2), transaction_pct decimal(22,2), "
    "volume_pct decimal(22,2), customer_pct decimal(22,2)"
)


def kyc_distribution(wh: Warehouse, count_idle: bool = True) -> DataFrame:
    """Transactions, value and customers per KYC status, starting from every customer.

    The fact is aggregated per customer before it meets the customer table, so the
    join moves one row per customer. With `count_idle`, a customer without
    transactions counts as one transaction (the unpaired row of a customer-to-fact
    left join); without it, idle customers add no transaction but still count among
    customers.
    """
    amt = F.col("amount_usd")
    per_customer = (
        wh.fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(amt).alias("_s"), F.count(amt).alias("_c"))
    )
    paired = wh.customer.select("customer_key", "kyc_status").join(per_customer, "customer_key", "left")
    idle_rows = F.lit(1) if count_idle else F.lit(0)
    g = paired.groupBy("kyc_status").agg(
        F.sum(F.coalesce(F.col("_n"), idle_rows)).alias("total_transactions"),
        F.sum("_s").alias("total_volume"),
        mean2(F.sum("_s"), F.sum("_c")).alias("avg_transaction_amount"),
        F.count_distinct("customer_key").alias("_customers"),
    )
    g = share_of_total(
        g,
        {
            "transaction_pct": ("total_transactions", 0),
            "volume_pct": ("total_volume", 2),
            "customer_pct": ("_customers", 0),
        },
    )
    return conform(g.orderBy(F.col("total_volume").desc()), KYC_DISTRIBUTION)


def kyc_distribution_active_only(wh: Warehouse) -> DataFrame:
    """The KYC distribution in which idle customers add no transaction."""
    return kyc_distribution(wh, count_idle=False)


MONTHLY_TREND = (
    "year_number int, month_number int, month_name string, quarter_name string, "
    "total_transactions bigint, distinct_customers bigint, total_volume decimal(22,2), "
    "avg_transaction_amount decimal(22,2), prevs_month_volume decimal(22,2), "
    "mom_volume_change decimal(22,2), mom_change_pct decimal(22,2)"
)


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Volume per calendar month of date_key with the change from the previous month present."""
    amt = F.col("amount_usd")
    rows = enrich(
        wh.fact.select("date_key", "customer_key", "amount_usd"),
        wh,
        date={
            "year_number": "year_number",
            "month_number": "month_number",
            "month_name": "month_name",
            "quarter_name": "quarter_name",
        },
    )
    g = rows.groupBy("year_number", "month_number", "month_name", "quarter_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_key").alias("distinct_customers"),
        F.sum(amt).alias("total_volume"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_transaction_amount"),
    )
    order = [F.col("year_number").asc_nulls_last(), F.col("month_number").asc_nulls_last()]
    g = period_change(
        g, "total_volume", order, prev="prevs_month_volume", change="mom_volume_change", pct="mom_change_pct"
    )
    return conform(g.orderBy(*order), MONTHLY_TREND)


COUNTRY_MONTHLY_TREND = (
    "country string, month_number int, month_name string, total_transactions bigint, "
    "avg_volume decimal(22,2), total_volume decimal(22,2), prevs_month_volume decimal(22,2), "
    "mom_volume_change decimal(22,2), mom_volume_pt_change decimal(22,2)"
)

COUNTRY_MONTHLY_TREND_BY_YEAR = (
    "country string, year_number int, month_number int, month_name string, "
    "total_transactions bigint, avg_volume decimal(22,2), total_volume decimal(22,2), "
    "prevs_month_volume decimal(22,2), mom_volume_change decimal(22,2), "
    "mom_volume_pt_change decimal(22,2)"
)


def country_monthly_trend(wh: Warehouse, by_year: bool = False) -> DataFrame:
    """Monthly volume per transaction country with the change from its previous month present.

    Without `by_year`, the same month of different years is one row.
    """
    amt = F.col("amount_usd")
    date_attrs = {"month_number": "month_number", "month_name": "month_name"}
    if by_year:
        date_attrs["year_number"] = "year_number"
    rows = enrich(
        wh.fact.select("location_key", "date_key", "amount_usd"),
        wh,
        location={"country": "country"},
        date=date_attrs,
    )
    keys = ["country", "year_number", "month_number", "month_name"] if by_year else [
        "country",
        "month_number",
        "month_name",
    ]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_volume"),
        F.sum(amt).alias("total_volume"),
    )
    order = ([F.col("year_number").asc_nulls_last()] if by_year else []) + [
        F.col("month_number").asc_nulls_last()
    ]
    g = period_change(
        g,
        "total_volume",
        order,
        by=["country"],
        prev="prevs_month_volume",
        change="mom_volume_change",
        pct="mom_volume_pt_change",
    )
    ddl = COUNTRY_MONTHLY_TREND_BY_YEAR if by_year else COUNTRY_MONTHLY_TREND
    return conform(g.orderBy(F.col("country").asc_nulls_last(), *order), ddl)


def country_monthly_trend_by_year(wh: Warehouse) -> DataFrame:
    return country_monthly_trend(wh, by_year=True)


TIME_WINDOW_ACTIVITY = (
    "time_window string, total_transactions bigint, distinct_customers bigint, "
    "total_volume decimal(22,2), avg_volume decimal(22,2), transactions_pct decimal(22,2)"
)


def time_window_activity(wh: Warehouse, bands: HourBands = DEFAULT_BANDS) -> DataFrame:
    """Activity per time-of-day band of the stored hour, with each band's share of all rows."""
    amt = F.col("amount_usd")
    g = (
        wh.fact.withColumn("time_window", time_bands("transaction_hour", bands))
        .groupBy("time_window")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_distinct("customer_key").alias("distinct_customers"),
            F.sum(amt).alias("total_volume"),
            mean2(F.sum(amt), F.count(amt)).alias("avg_volume"),
        )
    )
    g = share_of_total(g, {"transactions_pct": ("total_transactions", 0)})
    return conform(g, TIME_WINDOW_ACTIVITY)
