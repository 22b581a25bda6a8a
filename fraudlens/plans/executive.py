"""Fraud exposure reports: portfolio summary, fraud types, monthly exposure, account actions, KPIs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_ACTIONS, DEFAULT_KPIS, ActionRules, KpiLabels
from fraudlens.functions.numeric import mean2, pct2, whole_dollars_text
from fraudlens.operators.aggregates import flag_profile, flagged_amount, share_of_total
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import classify
from fraudlens.operators.sequence import period_change
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse, stored

FRAUD_SUMMARY = (
    "total_transaction bigint, flagged_txns bigint, flagged_pct decimal(22,2), total_volume decimal(22,2), "
    "flagged_volume decimal(22,2), flagged_volume_pct decimal(22,2), flagged_amount_avg decimal(22,2)"
)


def fraud_summary(wh: Warehouse) -> DataFrame:
    """One row of portfolio fraud exposure; flagged figures are NULL when nothing is flagged."""
    g = flag_profile(wh.fact, zero_fill=False).withColumnsRenamed(
        {
            "transactions": "total_transaction",
            "flagged": "flagged_txns",
            "avg_flagged_amount": "flagged_amount_avg",
        }
    )
    return conform(g, FRAUD_SUMMARY)


FRAUD_TYPE_IMPACT = (
    "fraud_type string, flagged_transactions bigint, customers_affected bigint, "
    "total_volume_flagged decimal(22,2), avg_volume_flagged decimal(22,2), pct_of_volume_flagged decimal(22,2)"
)


def flagged_rows(wh: Warehouse) -> DataFrame:
    return wh.fact.where(F.col("is_flagged") == 1)


def fraud_type_impact(wh: Warehouse) -> DataFrame:
    """Flagged rows per fraud type, with each type's share of all flagged value."""
    amt = F.col("amount_usd")
    g = flagged_rows(wh).groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.count_distinct("customer_key").alias("customers_affected"),
        F.sum(amt).alias("total_volume_flagged"),
        mean2(F.sum(amt), F.count(amt)).alias("avg_volume_flagged"),
    )
    g = share_of_total(g, {"pct_of_volume_flagged": ("total_volume_flagged", 2)})
    return conform(g.orderBy(F.col("total_volume_flagged").desc()), FRAUD_TYPE_IMPACT)


MONTHLY_EXPOSURE = (
    "month_name string, quarter_name string, flagged_transactions bigint, customers_affected bigint, "
    "monthly_exposure decimal(22,2), prevs_month_exposure decimal(22,2), mom_exposure_change decimal(22,2), "
    "mom_change_pct decimal(22,2)"
)


def monthly_exposure(wh: Warehouse) -> DataFrame:
    """Flagged value per calendar month of date_key, with the change from the previous month present."""
    rows = enrich(
        flagged_rows(wh).select("date_key", "customer_key", "amount_usd"),
        wh,
        date={
            "year_number": "year_number",
            "month_number": "month_number",
            "month_name": "month_name",
            "quarter_name": "quarter_name",
        },
    )
    g = rows.groupBy("year_number", "month_number", "month_name", "quarter_name").agg(
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.count_distinct("customer_key").alias("customers_affected"),
        F.sum("amount_usd").alias("monthly_exposure"),
    )
    order = [F.col("year_number").asc_nulls_last(), F.col("month_number").asc_nulls_last()]
    g = period_change(
        g,
        "monthly_exposure",
        order,
        prev="prevs_month_exposure",
        change="mom_exposure_change",
        pct="mom_change_pct",
    )
    return conform(g.orderBy(*order), MONTHLY_EXPOSURE)


ACCOUNT_ACTIONS = (
    "account_id string, full_name string, country string, kyc_status string, account_type string, "
    "account_status string, current_balance decimal(10,2), total_transactions bigint, "
    "flagged_transactions bigint, flagged_rate_pct decimal(22,2), flagged_amount decimal(22,2), "
    "last_transaction_date date, recommended_actions string"
)


def pair_totals(wh: Warehouse) -> DataFrame:
    """Per (customer_key, account_key), NULLs their own pairs: rows, flagged rows and amount, last date."""
    return wh.fact.groupBy("customer_key", "account_key").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_flagged").cast("bigint").alias("flagged_transactions"),
        F.sum(flagged_amount()).alias("flagged_amount"),
        F.count_if(F.col("is_flagged") == 1).alias("flagged_rows"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def account_pairs(wh: Warehouse, rules: ActionRules = DEFAULT_ACTIONS, totals: DataFrame | None = None) -> DataFrame:
    """Per (customer_key, account_key) with at least `min_flagged` flagged rows: counts,
    rounded flag rate, flagged amount, last date and the recommended action."""
    g = (totals if totals is not None else pair_totals(wh)).where(F.col("flagged_transactions") >= rules.min_flagged)
    g = g.withColumn("flagged_rate_pct", pct2("flagged_transactions", "total_transactions"))
    rate, amount = F.col("flagged_rate_pct"), F.col("flagged_amount")
    action = classify(
        [
            ((rate >= rules.freeze_rate) & (amount >= rules.freeze_amount), rules.freeze_label),
            ((rate >= rules.escalate_rate) | (amount >= rules.escalate_amount), rules.escalate_label),
            (rate >= rules.monitor_rate, rules.monitor_label),
        ],
        rules.review_label,
    )
    return g.withColumn("recommended_actions", action)


def account_actions(wh: Warehouse, rules: ActionRules = DEFAULT_ACTIONS) -> DataFrame:
    """Recommended action for every customer-account pair with enough flagged rows.

    The fact is aggregated per pair first; only the qualifying pairs meet the account
    and customer tables. Closed accounts are included.
    """
    named = enrich(
        account_pairs(wh, rules),
        wh,
        account={
            "account_id": "account_id",
            "account_type": "account_type",
            "account_status": "account_status",
            "current_balance": "current_balance",
        },
        customer={"full_name": "full_name", "country": "country", "kyc_status": "kyc_status"},
    )
    order = [F.col("flagged_amount").desc(), F.col("account_key").asc_nulls_last(), F.col("customer_key").asc_nulls_last()]
    return conform(named.orderBy(*order), ACCOUNT_ACTIONS)


EXECUTIVE_KPIS = "metric string, value string"


def _top_label(grouped: DataFrame, label: str, measure: str, nulls_first: bool) -> DataFrame:
    m = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return grouped.orderBy(m, F.col(label).asc_nulls_last()).limit(1).select(F.col(label).alias("value"))


def executive_kpis(wh: Warehouse, summary: DataFrame | None = None, labels: KpiLabels = DEFAULT_KPIS) -> DataFrame:
    """Six formatted headline rows: reviewed, exposure, rate, riskiest channel and fraud type,
    accounts to freeze. `summary` is a kept `fraud_summary` result, computed when absent."""
    s = summary if summary is not None else fraud_summary(wh)
    flagged = flagged_rows(wh)
    top_channel = _top_label(
        flagged.groupBy("channel").agg(F.count(F.lit(1)).alias("_n")), "channel", "_n", nulls_first=False
    )
    top_type = _top_label(
        flagged.groupBy("fraud_type").agg(F.sum("amount_usd").alias("_v")), "fraud_type", "_v", nulls_first=True
    )
    per_account = wh.fact.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_flagged").alias("_f"),
        F.coalesce(F.sum(flagged_amount()), F.lit(0)).alias("_fa"),
    )
    freeze = per_account.where(
        (F.col("_f") * 100 >= F.col("_n") * labels.freeze_rate) & (F.col("_fa") >= labels.freeze_amount)
    ).agg(F.count(F.lit(1)).cast("string").alias("value"))
    parts = [
        s.select(F.col("total_transaction").cast("string").alias("value")),
        s.select(F.concat(F.lit("$"), whole_dollars_text("flagged_volume")).alias("value")),
        s.select(F.concat(F.col("flagged_pct").cast("string"), F.lit("%")).alias("value")),
        top_channel,
        top_type,
        freeze,
    ]
    names = [labels.reviewed, labels.exposure, labels.rate, labels.channel, labels.fraud_type, labels.freeze]
    out = None
    for i, (name, part) in enumerate(zip(names, parts)):
        row = part.select(F.lit(i).alias("_pos"), F.lit(name).alias("metric"), "value")
        out = row if out is None else out.unionByName(row)
    return conform(out.orderBy("_pos"), EXECUTIVE_KPIS)


EXPOSURE_ROLLUP = (
    "all_channels int, all_countries int, all_months int, channel string, country string, year_number int, "
    "month_number int, transactions bigint, customers bigint, flagged bigint, total_volume decimal(22,2), "
    "flagged_volume decimal(22,2)"
)


def exposure_rollup(wh: Warehouse) -> DataFrame:
    """Exposure by channel, transaction country and calendar month, with every subtotal and the grand total.

    `all_channels`, `all_countries` and `all_months` are 1 where a row covers all values of that trait, which tells a
    subtotal from the group of rows that lack it. Customers are counted anew for each row. Amounts are
    summed up per group first, and the subtotals are taken of those few sums. Customers are counted for one choice of
    traits at a time, so that no task holds every customer once for each of the eight.
    """
    amount, flagged = F.col("amount_usd"), F.col("is_flagged") == 1
    rows = enrich(
        wh.fact.select("channel", "location_key", "date_key", "customer_key", "is_flagged", "amount_usd"),
        wh,
        location={"country": "country"},
        date={"year_number": "year_number", "month_number": "month_number"},
    ).withColumn("month", F.struct("year_number", "month_number"))
    traits = {"channel": "all_channels", "country": "all_countries", "month": "all_months"}
    summed = rows.groupBy(*traits).agg(
        F.count("*").alias("n"), F.count_if(flagged).alias("k"), F.sum(amount).alias("v"), F.sum(F.when(flagged, amount)).alias("fv")
    )
    parts = summed.cube(*traits).agg(
        *[F.grouping(trait).cast("int").alias(name) for trait, name in traits.items()],
        F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum("v").alias("v"), F.sum("fv").alias("fv"),
    )
    seen = stored(rows.where("customer_key is not null").select(*traits, "customer_key").distinct())
    for kept in itertools.product([True, False], repeat=len(traits)):
        chosen = [trait for trait, keep in zip(traits, kept) if keep]
        found = seen if all(kept) else seen.select(*chosen, "customer_key").distinct()
        flags = {name: F.lit(int(not keep)) for name, keep in zip(traits.values(), kept)}
        counted = found.withColumns(flags).groupBy(*flags, *chosen).agg(F.count("*").alias("c"))
        parts = parts.unionByName(counted, allowMissingColumns=True)
    g = parts.groupBy(*traits.values(), *traits).agg(
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("customers"),
        F.sum("k").alias("flagged"),
        F.sum("v").alias("total_volume"),
        F.coalesce(F.sum("fv"), F.lit(0)).alias("flagged_volume"),
    )
    return conform(g.select("*", "month.*"), EXPOSURE_ROLLUP)
