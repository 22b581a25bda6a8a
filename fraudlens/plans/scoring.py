"""Customer scorecard: four fraud signals, banded points, a tier and a percentile.

All four signals come from one aggregation of the fact (with the merchant and location
flags attached by key), one row per customer_key present in the fact, the NULL key
included. The watchlist then joins the customer table once, on these per-customer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_SCORECARD, Scorecard, Signal
from fraudlens.functions.numeric import ratio2, pct2
from fraudlens.operators.aggregates import share_of_total
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import classify
from fraudlens.operators.sequence import global_rank
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

CUSTOMER_RISK_SIGNALS = (
    "customer_key bigint, total_txns bigint, off_hours_pct decimal(22,2), spend_multiplier decimal(22,2), "
    "shell_rate_pct decimal(22,2), high_risk_country_rate_pct decimal(22,2)"
)


def signal_rows(fact: DataFrame, wh: Warehouse) -> DataFrame:
    """Fact rows with the merchant's shell flag and the location's high-risk flag attached."""
    return enrich(
        fact.select("customer_key", "merchant_key", "location_key", "transaction_date", "amount_usd", "is_off_hours"),
        wh,
        merchant={"_shell": "is_shell_merchant"},
        location={"_high_risk": "is_high_risk_country"},
    )


def signal_parts(rows: DataFrame, card: Scorecard = DEFAULT_SCORECARD, by: tuple[str, ...] = ("customer_key",)) -> DataFrame:
    """Per customer_key (or per `by`): the sums and counts the signals are made of.

    Every column is a sum or a count, so parts computed over separate slices of the
    fact (for example, micro-batches of a stream, or days) merge by summing them again.
    """
    d, amt = F.col("transaction_date"), F.col("amount_usd")
    early = d < F.lit(card.cutoff)
    late = d >= F.lit(card.cutoff)
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_off_hours").alias("_off"),
        F.sum("_shell").alias("_shell"),
        F.sum("_high_risk").alias("_high_risk"),
        F.count_if(early).alias("_early_rows"),
        F.count_if(late).alias("_late_rows"),
        F.coalesce(F.sum(F.when(early, amt)), F.lit(0)).alias("_early_sum"),
        F.coalesce(F.sum(F.when(late, amt)), F.lit(0)).alias("_late_sum"),
        F.count_if(early & amt.isNull()).alias("_early_null"),
        F.count_if(late & amt.isNull()).alias("_late_null"),
    )


PART_COLUMNS = ["_n", "_off", "_shell", "_high_risk", "_early_rows", "_late_rows", "_early_sum", "_late_sum",
                "_early_null", "_late_null"]


def merge_parts(parts: DataFrame) -> DataFrame:
    """Sum signal parts of the same customer_key (NULL key included)."""
    return parts.groupBy("customer_key").agg(*[F.sum(c).alias(c) for c in PART_COLUMNS])


def signals_from_parts(parts: DataFrame, card: Scorecard = DEFAULT_SCORECARD, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four signals from merged parts.

    The multiplier is the ratio of the two zero-filled means (a row outside a period
    counts as 0 for that period, a NULL amount is left out), for customers with at least
    `min_period_rows` rows dated on each side of the cutoff. The NULL customer key has
    no multiplier, shell or high-risk share.
    """
    n = F.col("_n")
    known = F.col("customer_key").isNotNull()
    eligible = known & (F.col("_early_rows") >= card.min_period_rows) & (F.col("_late_rows") >= card.min_period_rows)
    # L / E = (late_sum / late_count) / (early_sum / early_count), with each count the
    # rows whose zero-filled value is not NULL.
    late_count = n - F.col("_late_null")
    early_count = n - F.col("_early_null")
    multiplier = ratio2(
        F.col("_late_sum") * early_count, F.col("_early_sum") * late_count, num_scale=2, den_scale=2
    )
    g = parts.withColumns(
        {
            "total_txns": n,
            "off_hours_pct": pct2("_off", n),
            "spend_multiplier": F.when(eligible, multiplier),
            "shell_rate_pct": F.when(known, pct2("_shell", n)),
            "high_risk_country_rate_pct": F.when(known, pct2("_high_risk", n)),
        }
    )
    return g.select(*StructType.fromDDL(CUSTOMER_RISK_SIGNALS).fieldNames(), *keep) if keep else conform(
        g, CUSTOMER_RISK_SIGNALS
    )


def customer_risk_signals(wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Off-hours share, late-to-early spend multiplier, shell-merchant and high-risk-country shares."""
    return signals_from_parts(signal_parts(signal_rows(wh.fact, wh), card), card)


def band_points(signal: Signal) -> Column:
    c = F.col(signal.column)
    rules = [] if signal.when_null is None else [(c.isNull(), signal.when_null)]
    rules += [(c >= band.at_least, band.points) for band in signal.bands]
    return classify(rules, signal.otherwise).cast("int")


CUSTOMER_WATCHLIST = (
    "customer_key bigint, full_name string, country string, kyc_status string, customer_segment string, "
    "off_hours_pct decimal(22,2), spend_multiplier decimal(22,2), shell_rate_pct decimal(22,2), "
    "high_risk_country_rate_pct decimal(22,2), off_hours_score int, spend_multiplier_score int, "
    "shell_merchant_score int, high_risk_country_score int, kyc_status_score int, total_risk_score int, "
    "risk_tier string, risk_percentile decimal(22,2)"
)


def score(signals: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Band each signal into points, add KYC points, the total and its tier."""
    points = {s.score_column: band_points(s) for s in card.signals}
    kyc = classify([(F.col("kyc_status") == status, pts) for status, pts in card.kyc_points], 0).cast("int")
    out = signals.withColumns(points | {card.kyc_score_column: kyc})
    total = sum((F.col(c) for c in [*points, card.kyc_score_column]), F.lit(0))
    out = out.withColumn("total_risk_score", total.cast("int"))
    *graded, (last_label, _) = card.tiers
    tier = classify([(F.col("total_risk_score") >= floor, label) for label, floor in graded], last_label)
    return out.withColumn("risk_tier", tier)


def customer_watchlist(wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Score every transacting customer from 4 to 100, with tier and percentile."""
    return watchlist_from_signals(customer_risk_signals(wh, card), wh, card)


def watchlist_from_signals(signals: DataFrame, wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Name, score, tier and rank customers from their four signals."""
    named = enrich(
        signals,
        wh,
        customer={
            "full_name": "full_name",
            "country": "country",
            "kyc_status": "kyc_status",
            "customer_segment": "customer_segment",
        },
    )
    scored = score(named, card)
    ranked = global_rank(scored, "total_risk_score", "risk_percentile", kind="percent_rank_asc")
    return conform(ranked, CUSTOMER_WATCHLIST)


RISK_TIER_SUMMARY = (
    "risk_tier string, customer_count bigint, customer_pct decimal(22,2), avg_risk_score decimal(22,2), "
    "min_risk_score int, max_risk_score int"
)


def severity(tier: Column, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Position of a tier label in severity order (most severe first)."""
    return classify([(tier == label, i) for i, (label, _) in enumerate(card.tiers)], len(card.tiers))


def risk_tier_summary(watchlist: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Customers per tier with their share and score range, in severity order."""
    g = watchlist.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        ratio2(F.sum("total_risk_score"), F.count("total_risk_score")).alias("avg_risk_score"),
        F.min("total_risk_score").alias("min_risk_score"),
        F.max("total_risk_score").alias("max_risk_score"),
    )
    g = share_of_total(g, {"customer_pct": ("customer_count", 0)})
    return conform(g.orderBy(severity(F.col("risk_tier"), card)), RISK_TIER_SUMMARY)


def daily_scores(wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Score and tier of each customer after each day on which they were active.

    Signal parts are summed per customer and day, then accumulated over the customer's
    days with a running window (one row per active day, however many transactions), and
    scored exactly as the watchlist scores the whole history. Rows without a date have no
    place in the history and are left out.
    """
    daily = signal_parts(
        signal_rows(wh.fact.where(F.col("transaction_date").isNotNull()), wh),
        card,
        by=("customer_key", "transaction_date"),
    )
    running = Window.partitionBy("customer_key").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.withColumns({c: F.sum(c).over(running) for c in PART_COLUMNS})
    signals = signals_from_parts(cumulative, card, keep=("transaction_date",))
    return score(enrich(signals, wh, customer={"kyc_status": "kyc_status"}), card)


DETECTION_DATES = "customer_key bigint, first_alert_date date, alert_score int, alert_tier string"


def detection_dates(wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD, alert_tiers: tuple[str, ...] = ("CRITICAL", "HIGH")) -> DataFrame:
    """Per customer, the first day on which the scorecard over the history up to that day
    reaches an alert tier, with the score and tier that day. Customers never reaching one do not appear.
    """
    alerts = daily_scores(wh, card).where(F.col("risk_tier").isin(*alert_tiers))
    g = alerts.groupBy("customer_key").agg(
        F.min("transaction_date").alias("first_alert_date"),
        F.min_by("total_risk_score", "transaction_date").alias("alert_score"),
        F.min_by("risk_tier", "transaction_date").alias("alert_tier"),
    )
    return conform(g.orderBy("first_alert_date", F.col("customer_key").asc_nulls_last()), DETECTION_DATES)


WATCHLIST_HISTORY = "as_of_date date, customer_key bigint, total_risk_score int, risk_tier string"


def watchlist_history(wh: Warehouse, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Every customer's score and tier after each day with transactions, from their first day on.

    A score holds until the customer's next active day. The days present in the fact are numbered, and the days
    between are filled in by number, so that a wrong date far away adds one day and no more.
    """
    dates = wh.fact.select(F.col("transaction_date").alias("as_of_date")).where("as_of_date is not null").distinct()
    days = dates.withColumn("day", F.row_number().over(Window.orderBy("as_of_date")))  # a calendar, not the fact
    last = days.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("customer_key").orderBy("day"))
    scores = daily_scores(wh, card).join(days.withColumnRenamed("as_of_date", "transaction_date"), "transaction_date")
    scores = scores.withColumn("until", F.coalesce(following - 1, last))
    every = scores.withColumn("day", F.explode(F.sequence("day", "until")))
    return conform(every.join(days, "day"), WATCHLIST_HISTORY)
