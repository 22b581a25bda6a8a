"""Flag profiles by customer, merchant, account and time attributes.

Attributes of the growing dimensions (customers, accounts) are attached after the fact
has been aggregated per key, so each join moves one row per key instead of one per
transaction. The small fixed dimensions (merchants, dates) are attached per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import mean2, pct2, ratio2
from fraudlens.operators.aggregates import flagged_amount, zero_money
from fraudlens.operators.enrich import enrich
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse


def _per_key(wh: Warehouse, key: str) -> DataFrame:
    fa = flagged_amount()
    return wh.fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_flagged").alias("_flagged"),
        F.sum("amount_usd").alias("_volume"),
        F.sum(fa).alias("_flagged_volume"),
        F.count(fa).alias("_flagged_amounts"),
    )


KYC_FLAG_RATES = (
    "kyc_status string, customers bigint, transactions bigint, flagged bigint, flagged_pct decimal(22,2), "
    "total_volume decimal(22,2), flagged_volume decimal(22,2), avg_flagged_amount decimal(22,2)"
)


def kyc_flag_rates(wh: Warehouse) -> DataFrame:
    """Flag rate and flagged value per customer KYC status (NULL or unknown customers: NULL)."""
    per = enrich(_per_key(wh, "customer_key"), wh, customer={"kyc_status": "kyc_status"})
    g = per.groupBy("kyc_status").agg(
        F.count("customer_key").alias("customers"),
        F.sum("_n").alias("transactions"),
        F.sum("_flagged").alias("flagged"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
        mean2(F.sum("_flagged_volume"), F.sum("_flagged_amounts")).alias("avg_flagged_amount"),
    )
    g = g.withColumn("flagged_pct", pct2("flagged", "transactions"))
    return conform(g.orderBy(F.col("transactions").desc()), KYC_FLAG_RATES)


SEGMENT_RISK = (
    "customer_segment string, customers bigint, transactions bigint, flagged bigint, flagged_pct decimal(22,2), "
    "total_volume decimal(22,2), flagged_volume decimal(22,2), flagged_volume_pct decimal(22,2)"
)


def segment_risk(wh: Warehouse) -> DataFrame:
    """Flagged count, rate and value per customer segment."""
    per = enrich(_per_key(wh, "customer_key"), wh, customer={"customer_segment": "customer_segment"})
    g = per.groupBy("customer_segment").agg(
        F.count("customer_key").alias("customers"),
        F.sum("_n").alias("transactions"),
        F.sum("_flagged").alias("flagged"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
    )
    g = g.withColumns(
        {
            "flagged_pct": pct2("flagged", "transactions"),
            "flagged_volume_pct": pct2("flagged_volume", "total_volume", part_scale=2, whole_scale=2),
        }
    )
    return conform(g.orderBy(F.col("transactions").desc()), SEGMENT_RISK)


MERCHANT_CATEGORY_RISK = (
    "merchant_category string, merchants bigint, transactions bigint, flagged bigint, flagged_pct decimal(22,2), "
    "total_volume decimal(22,2), flagged_volume decimal(22,2), flagged_volume_pct decimal(22,2)"
)


def merchant_category_risk(wh: Warehouse) -> DataFrame:
    """Flagged count, rate and value per merchant category (NULL for unknown merchants)."""
    per = enrich(
        _per_key(wh, "merchant_key"),
        wh,
        merchant={"_merchant": "merchant_key", "merchant_category": "merchant_category"},
    )
    g = per.groupBy("merchant_category").agg(
        F.count_distinct("_merchant").alias("merchants"),
        F.sum("_n").alias("transactions"),
        F.sum("_flagged").alias("flagged"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
    )
    g = g.withColumns(
        {
            "flagged_pct": pct2("flagged", "transactions"),
            "flagged_volume_pct": pct2("flagged_volume", "total_volume", part_scale=2, whole_scale=2),
        }
    )
    return conform(g.orderBy(F.col("transactions").desc()), MERCHANT_CATEGORY_RISK)


ACCOUNT_TYPE_RISK = (
    "account_type string, account_status string, accounts bigint, transactions bigint, flagged bigint, "
    "flagged_pct decimal(22,2), total_volume decimal(22,2), flagged_volume decimal(22,2)"
)


def account_type_risk(wh: Warehouse) -> DataFrame:
    """Flagged activity per account type and status, closed and dormant accounts included."""
    per = enrich(
        _per_key(wh, "account_key"),
        wh,
        account={"_account": "account_key", "account_type": "account_type", "account_status": "account_status"},
    )
    g = per.groupBy("account_type", "account_status").agg(
        F.count("_account").alias("accounts"),
        F.sum("_n").alias("transactions"),
        F.sum("_flagged").alias("flagged"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
    )
    g = g.withColumn("flagged_pct", pct2("flagged", "transactions"))
    return conform(g.orderBy(F.col("transactions").desc()), ACCOUNT_TYPE_RISK)


HOURLY_PROFILE = (
    "transaction_hour int, transactions bigint, customers bigint, flagged bigint, flagged_pct decimal(22,2), "
    "total_volume decimal(22,2), avg_amount decimal(22,2), off_hours_flags bigint"
)


def hourly_profile(wh: Warehouse) -> DataFrame:
    """Activity and flag rate per stored hour of day (NULL hour its own row)."""
    amt = F.col("amount_usd")
    g = wh.fact.groupBy("transaction_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("is_flagged").alias("flagged"),
        F.sum(amt).alias("total_volume"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_amount"),
        F.sum("is_off_hours").alias("off_hours_flags"),
    )
    g = g.withColumn("flagged_pct", pct2("flagged", "transactions"))
    return conform(g.orderBy(F.col("transaction_hour").asc_nulls_last()), HOURLY_PROFILE)


WEEKDAY_PROFILE = (
    "day_of_week string, is_weekend int, days bigint, transactions bigint, flagged bigint, "
    "flagged_pct decimal(22,2), total_volume decimal(22,2), avg_daily_volume decimal(22,2)"
)


def weekday_profile(wh: Warehouse) -> DataFrame:
    """Activity and flag rate per day of the week (from date_key), with mean daily volume."""
    rows = enrich(
        wh.fact.select("date_key", "transaction_date", "is_flagged", "amount_usd"),
        wh,
        date={"day_of_week": "day_of_week", "is_weekend": "is_weekend"},
    )
    g = rows.groupBy("day_of_week", "is_weekend").agg(
        F.count_distinct("transaction_date").alias("days"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_flagged").alias("flagged"),
        F.sum("amount_usd").alias("total_volume"),
    )
    g = g.withColumns(
        {
            "flagged_pct": pct2("flagged", "transactions"),
            "avg_daily_volume": ratio2("total_volume", "days", num_scale=2),
        }
    )
    return conform(g.orderBy(F.col("transactions").desc()), WEEKDAY_PROFILE)
