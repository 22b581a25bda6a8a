"""Behaviour analyses: early-against-late shifts and activity in foreign high-risk countries.

The early period is every row dated before the cutoff; everything else, undated rows
included, is late. Each customer's two periods are computed in one conditional
aggregation, so the fact is scanned and shuffled once (map-side combined), instead of
aggregating per period and joining the two halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import CUTOFF, DEFAULT_BANDS, DEFAULT_SHIFT, HourBands, ShiftRules
from fraudlens.functions.numeric import REPORT, mean2, pct2, ratio2
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import classify, in_band
from fraudlens.operators.periods import period_compare, period_features
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse


def quotient_at_least(num: Column, den: Column, k: int) -> Column:
    """Whether num / den >= k, exactly; NULL when den is 0 or NULL."""
    return F.when(den > 0, num >= den * k).when(den < 0, num <= den * k)


BEHAVIOR_SHIFT = (
    "customer_key bigint, full_name string, home_country string, kyc_status string, "
    "customer_segment string, preferred_channel string, early_avg_spend decimal(22,2), "
    "late_avg_spend decimal(22,2), spend_multiplier decimal(22,2), early_total_txn bigint, "
    "late_total_txn bigint, txn_difference bigint, early_off_hours_pct decimal(22,2), "
    "late_off_hours_pct decimal(22,2), off_hours_shift decimal(22,2), early_country bigint, "
    "late_country bigint, risk_flag string"
)


def behavior_shift(
    wh: Warehouse, rules: ShiftRules = DEFAULT_SHIFT, bands: HourBands = DEFAULT_BANDS, top: int = 200
) -> DataFrame:
    """Spend, off-hours share and countries before and after the cutoff, with a risk label."""
    rows = enrich(
        wh.fact.where(F.col("customer_key").isNotNull()).select(
            "customer_key", "location_key", "transaction_date", "transaction_hour", "amount_usd"
        ),
        wh,
        location={"country": "country"},
    )
    per = period_compare(
        rows, "customer_key", "transaction_date", rules.cutoff, bands=bands, min_rows=rules.min_rows
    )
    e_avg, l_avg = F.col("early_avg_spend"), F.col("late_avg_spend")
    per = per.withColumns(
        {
            "spend_multiplier": ratio2(l_avg, e_avg, num_scale=2, den_scale=2),
            "txn_difference": F.col("late_total_txn") - F.col("early_total_txn"),
        }
    )
    per = per.withColumn(
        "off_hours_shift", (F.col("late_off_hours_pct") - F.col("early_off_hours_pct")).cast(REPORT)
    )
    s = F.abs(F.col("off_hours_shift"))
    per = per.withColumn(
        "risk_flag",
        classify(
            [
                (quotient_at_least(l_avg, e_avg, rules.high_multiplier) & (s >= rules.high_shift), rules.high_label),
                (quotient_at_least(l_avg, e_avg, rules.medium_multiplier) | (s >= rules.medium_shift), rules.medium_label),
            ],
            rules.normal_label,
        ),
    )
    order = [F.col("spend_multiplier").desc_nulls_first(), F.col("customer_key").asc()]
    best = per.orderBy(*order).limit(top)
    named = enrich(
        best,
        wh,
        customer={
            "full_name": "full_name",
            "home_country": "country",
            "kyc_status": "kyc_status",
            "customer_segment": "customer_segment",
            "preferred_channel": "preferred_channel",
        },
    )
    return conform(named.orderBy(*order), BEHAVIOR_SHIFT)


CUSTOMER_PERIOD_FEATURES = (
    "customer_key bigint, period string, total_txn bigint, avg_spend decimal(22,2), "
    "stddev_spend decimal(22,2), off_hours_pct decimal(22,2), business_hours_pct decimal(22,2), "
    "other_hours_pct decimal(22,2), country_count bigint"
)


def customer_period_features(
    wh: Warehouse, cutoff=CUTOFF, bands: HourBands = DEFAULT_BANDS
) -> DataFrame:
    """Per customer (NULL key included) and period: count, mean and spread, band shares, countries."""
    rows = enrich(
        wh.fact.select("customer_key", "location_key", "transaction_date", "transaction_hour", "amount_usd"),
        wh,
        location={"country": "country"},
    )
    g = period_features(rows, "customer_key", "transaction_date", cutoff, bands=bands)
    return conform(g, CUSTOMER_PERIOD_FEATURES)


def foreign_high_risk_days(wh: Warehouse, bands: HourBands = DEFAULT_BANDS) -> DataFrame:
    """Activity in high-risk locations outside the customer's own country, per customer, country and day.

    A NULL country on either side drops the rows; countries are compared exactly. Rows are added up,
    combined map-side, before they meet the customer table, so a customer with very many
    transactions brings one row per country and day to the join.
    """
    amt = F.col("amount_usd")
    days = (
        enrich(wh.fact, wh, location={"transaction_country": "country", "is_high_risk_country": "is_high_risk_country"})
        .where((F.col("is_high_risk_country") == 1) & F.col("transaction_country").isNotNull())
        .groupBy("customer_key", "transaction_country", "is_high_risk_country", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(amt).alias("_volume"),
            F.count(amt).alias("_amounts"),
            F.count_if(in_band("transaction_hour", bands.off_hours)).alias("_off"),
            F.count_if(F.col("is_flagged") == 1).alias("_flagged"),
        )
    )
    named = enrich(days, wh, customer={"full_name": "full_name", "registered_country": "country"})
    return named.where(F.col("transaction_country") != F.col("registered_country"))


FOREIGN_HIGH_RISK = (
    "customer_key bigint, full_name string, registered_country string, transaction_country string, "
    "is_high_risk_country int, foreign_transaction_count bigint, foreign_volume_usd decimal(22,2), "
    "avg_foreign_txn_value decimal(22,2), off_hours_txn_count bigint, off_hours_pct decimal(22,2), "
    "first_foreign_txn date, last_foreign_txn date"
)


def foreign_high_risk(
    wh: Warehouse, min_txn: int = 3, bands: HourBands = DEFAULT_BANDS
) -> DataFrame:
    """Per customer and foreign high-risk country with at least `min_txn` rows."""
    g = (
        foreign_high_risk_days(wh, bands)
        .groupBy("customer_key", "full_name", "registered_country", "transaction_country", "is_high_risk_country")
        .agg(
            F.sum("_n").alias("foreign_transaction_count"),
            F.sum("_volume").alias("foreign_volume_usd"),
            mean2(F.sum("_volume"), F.sum("_amounts")).alias("avg_foreign_txn_value"),
            F.sum("_off").alias("off_hours_txn_count"),
            F.min("transaction_date").alias("first_foreign_txn"),
            F.max("transaction_date").alias("last_foreign_txn"),
        )
        .where(F.col("foreign_transaction_count") >= min_txn)
    )
    g = g.withColumn("off_hours_pct", pct2("off_hours_txn_count", "foreign_transaction_count"))
    return conform(g.orderBy(F.col("foreign_volume_usd").desc(), F.col("customer_key")), FOREIGN_HIGH_RISK)


CHANNEL_SWITCH_ALERTS = (
    "customer_key bigint, early_total_txn bigint, late_total_txn bigint, channel_shift_pct decimal(22,2), "
    "late_new_channels bigint"
)


def channel_switch_alerts(wh: Warehouse, cutoff=CUTOFF, min_rows: int = 3) -> DataFrame:
    """How far each customer's channel mix moved between the periods, a takeover signal.

    channel_shift_pct is 100 times the total-variation distance between the early and
    late channel shares, half the sum over channels of |early share - late share|: 0
    for the same mix, 100 for disjoint channels. late_new_channels counts channels used
    late but never early. Customers need `min_rows` rows in each period; channels are
    compared as stored. The rows are counted per customer and channel first, so the
    per-customer totals are a window over at most a few rows per customer.
    """
    early = F.coalesce(F.col("transaction_date") < F.lit(cutoff), F.lit(False))
    per_channel = (
        wh.fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "channel")
        .agg(F.count_if(early).alias("_e"), F.count_if(~early).alias("_l"))
    )
    by_customer = Window.partitionBy("customer_key")
    per_channel = per_channel.withColumns(
        {"_early_total": F.sum("_e").over(by_customer), "_late_total": F.sum("_l").over(by_customer)}
    )
    # |e/E - l/L| = |e*L - l*E| / (E*L), summed exactly over the customer's channels.
    g = per_channel.groupBy("customer_key").agg(
        F.first("_early_total").alias("early_total_txn"),
        F.first("_late_total").alias("late_total_txn"),
        F.sum(F.abs(F.col("_e") * F.col("_late_total") - F.col("_l") * F.col("_early_total"))).alias("_gap"),
        F.count_if((F.col("_e") == 0) & (F.col("_l") > 0)).alias("late_new_channels"),
    ).where((F.col("early_total_txn") >= min_rows) & (F.col("late_total_txn") >= min_rows))
    g = g.withColumn(
        "channel_shift_pct", ratio2("_gap", F.col("early_total_txn") * F.col("late_total_txn") * 2, times=100)
    )
    order = [F.col("channel_shift_pct").desc(), F.col("customer_key")]
    return conform(g.orderBy(*order), CHANNEL_SWITCH_ALERTS)
