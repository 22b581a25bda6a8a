"""Merchant, channel and country risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import REPORT, mean2, pct2, ratio2
from fraudlens.operators.aggregates import flag_profile, share_of_total
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import yes_no
from fraudlens.operators.sequence import global_rank
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

MERCHANT_RISK = (
    "merchant_key bigint, merchant_name string, merchant_category string, is_shell_merchant string, "
    "risk_rating string, country string, total_transactions bigint, unique_customer bigint, "
    "flagged_count bigint, total_volume decimal(22,2), avg_volume decimal(22,2), "
    "flagged_rate_pct decimal(22,2), risk_rank int, off_hour_count bigint, off_hours_pct decimal(22,2)"
)


def merchant_risk(wh: Warehouse, exact_rates: bool = False) -> DataFrame:
    """Profile and flagged-count rank of every merchant seen in the fact.

    Rows are grouped by the merchant dimension's own key, so NULL and unknown merchant
    keys form one group with NULL merchant fields. By default the two rates are
    whole-number quotients (a flag rate of 0 or 100, a truncated off-hours percentage),
    comparable with earlier reports; `exact_rates` gives true rounded rates.
    """
    amt = F.col("amount_usd")
    rows = enrich(
        wh.fact.select("merchant_key", "customer_key", "amount_usd", "is_flagged", "is_off_hours"),
        wh,
        merchant={
            "_merchant": "merchant_key",
            "merchant_name": "merchant_name",
            "merchant_category": "merchant_category",
            "_shell": "is_shell_merchant",
            "risk_rating": "risk_rating",
            "country": "country",
        },
    )
    g = rows.groupBy("_merchant", "merchant_name", "merchant_category", "_shell", "risk_rating", "country").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_key").alias("unique_customer"),
        F.sum("is_flagged").cast("bigint").alias("flagged_count"),
        F.sum(amt).alias("total_volume"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_volume"),
        F.sum("is_off_hours").cast("bigint").alias("off_hour_count"),
    )
    n = F.col("total_transactions")
    if exact_rates:
        flag_rate = pct2("flagged_count", n)
        off_rate = pct2("off_hour_count", n)
    else:
        flag_rate = (F.call_function("div", F.col("flagged_count"), n) * 100).cast(REPORT)
        off_rate = F.call_function("div", F.col("off_hour_count") * 100, n).cast(REPORT)
    g = g.withColumns(
        {
            "merchant_key": F.col("_merchant"),
            "is_shell_merchant": yes_no("_shell"),
            "flagged_rate_pct": flag_rate,
            "off_hours_pct": off_rate,
        }
    )
    g = global_rank(g, "flagged_count", "risk_rank")
    order = [F.col("flagged_count").desc_nulls_first(), F.col("merchant_key").asc_nulls_last()]
    return conform(g.orderBy(*order), MERCHANT_RISK)


def merchant_risk_exact_rates(wh: Warehouse) -> DataFrame:
    return merchant_risk(wh, exact_rates=True)


SHELL_MERCHANT_FLOWS = (
    "merchant_name string, merchant_category string, merchant_country string, "
    "transaction_country string, is_high_risk_country string, channel string, "
    "total_transactions bigint, unique_customer bigint, total_volume decimal(22,2), avg_volume decimal(22,2)"
)


def shell_merchant_flows(wh: Warehouse) -> DataFrame:
    """Flow through shell merchants by merchant name (merchants sharing a name merge),
    merchant and transaction country, high-risk flag and channel."""
    amt = F.col("amount_usd")
    rows = enrich(
        wh.fact.select("merchant_key", "location_key", "customer_key", "channel", "amount_usd"),
        wh,
        merchant={
            "merchant_name": "merchant_name",
            "merchant_category": "merchant_category",
            "merchant_country": "country",
            "_shell": "is_shell_merchant",
        },
    ).where(F.col("_shell") == 1)
    rows = enrich(
        rows, wh, location={"transaction_country": "country", "_high_risk": "is_high_risk_country"}
    )
    g = rows.groupBy(
        "merchant_name", "merchant_category", "merchant_country", "transaction_country", "_high_risk", "channel"
    ).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_key").alias("unique_customer"),
        F.sum(amt).alias("total_volume"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_volume"),
    )
    g = g.withColumn("is_high_risk_country", yes_no("_high_risk"))
    return conform(g.orderBy(F.col("total_volume").desc()), SHELL_MERCHANT_FLOWS)


CHANNEL_RISK = (
    "channel string, unique_customer bigint, total_transactions bigint, total_flagged bigint, "
    "flagged_pct decimal(22,2), total_volume decimal(22,2), flagged_volume decimal(22,2), "
    "flagged_volume_pct decimal(22,2), avg_volume decimal(22,2), off_hour_count bigint"
)


def channel_risk(wh: Warehouse) -> DataFrame:
    """Flagged count, rate and value per channel, and the flagged share of its own volume."""
    amt = F.col("amount_usd")
    extra = [
        F.count_distinct("customer_key").alias("unique_customer"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_volume"),
        F.sum("is_off_hours").cast("bigint").alias("off_hour_count"),
    ]
    g = flag_profile(wh.fact, ["channel"], extra=extra).withColumnsRenamed(
        {"transactions": "total_transactions", "flagged": "total_flagged"}
    )
    return conform(g.orderBy(F.col("flagged_volume").desc()), CHANNEL_RISK)


COUNTRY_RISK = (
    "country string, is_high_risk_country string, total_transactions bigint, unique_customer bigint, "
    "flagged_count bigint, flagged_pct decimal(22,2), total_volume decimal(22,2), total_volume_pct decimal(22,2)"
)


def country_risk(wh: Warehouse) -> DataFrame:
    """Flag rate and share of all value per transaction country, with its high-risk marker."""
    rows = enrich(
        wh.fact.select("location_key", "customer_key", "is_flagged", "amount_usd"),
        wh,
        location={"country": "country", "_high_risk": "is_high_risk_country"},
    )
    g = rows.groupBy("country", "_high_risk").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_key").alias("unique_customer"),
        F.sum("is_flagged").cast("bigint").alias("flagged_count"),
        F.sum("amount_usd").alias("total_volume"),
    )
    g = g.withColumns(
        {
            "is_high_risk_country": yes_no("_high_risk"),
            "flagged_pct": pct2("flagged_count", "total_transactions"),
        }
    )
    g = share_of_total(g, {"total_volume_pct": ("total_volume", 2)})
    return conform(g.orderBy(F.col("flagged_pct").desc(), F.col("country").asc_nulls_last()), COUNTRY_RISK)


COMPROMISE_POINTS = (
    "merchant_key bigint, merchant_name string, exposed_customers bigint, later_flagged_customers bigint, "
    "later_flagged_pct decimal(22,2), lift decimal(22,2)"
)


def compromise_points(wh: Warehouse) -> DataFrame:
    """Merchants where customers shopped before their first flagged transaction, to find where data was stolen.

    A visit is clean if it lies before the customer's first flagged transaction anywhere, not at the same moment.
    `exposed_customers` made a clean visit to the merchant, and `later_flagged_customers` of them were flagged
    afterwards. `lift` compares that share with the one among all customers with a clean visit: well above 1, the merchant is
    a likely point of compromise. Repeated rows change nothing.
    """
    when = F.col("transaction_datetime")
    visits = (
        wh.fact.where("customer_key is not null and transaction_datetime is not null")
        .groupBy("customer_key", "merchant_key")
        .agg(F.min(when).alias("first_visit"), F.min(F.when(F.col("is_flagged") == 1, when)).alias("flagged_at"))
    )
    # One row per customer and merchant, so a window over a customer is no longer than the merchant table.
    customer = Window.partitionBy("customer_key")
    clean = (
        visits.withColumns({"first_flag": F.min("flagged_at").over(customer), "start": F.min("first_visit").over(customer)})
        .where(F.col("first_flag").isNull() | (F.col("first_visit") < F.col("first_flag")))
        .select("merchant_key", F.col("first_flag").isNotNull().alias("later"), (F.col("first_visit") == F.col("start")).alias("opening"), "customer_key")
    )
    per_merchant = clean.groupBy("merchant_key").agg(
        F.count("*").alias("exposed_customers"), F.count_if("later").alias("later_flagged_customers")
    )
    everyone = clean.where("opening").select("customer_key", "later").distinct().agg(
        F.count("*").alias("everyone"), F.count_if("later").alias("everyone_later")
    )
    share = F.col("later_flagged_customers") * everyone.select("everyone").scalar()
    base = F.col("exposed_customers") * everyone.select("everyone_later").scalar()
    found = per_merchant.where("merchant_key is not null").withColumns(
        {"later_flagged_pct": pct2("later_flagged_customers", "exposed_customers"), "lift": ratio2(share, base)}
    )
    named = enrich(found, wh, merchant={"merchant_name": "merchant_name"})
    return conform(named.orderBy(F.col("lift").desc_nulls_last(), "merchant_key"), COMPROMISE_POINTS)
