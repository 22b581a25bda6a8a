"""Approximate aggregates and a fraud score learned from flagged history.

`approx_amount_quantiles` and `approx_merchant_reach` use Spark's mergeable sketches
(the Greenwald-Khanna quantile summary behind `percentile_approx`, and HyperLogLog), so each group's sketch is built map-side and merged, and no
group's values are gathered in one place.

`flag_score_model` learns a naive-Bayes score: for each categorical feature value, the
smoothed log-ratio of its frequency among flagged and unflagged training rows. Learning
is one grouped count per feature; the weight tables are small (one row per feature
value) and are joined to the rows being scored. The score is the logistic function of
the prior log-odds plus the weights of a row's feature values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.enrich import enrich
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

APPROX_AMOUNT_QUANTILES = "channel string, amounts bigint, p50 decimal(12,2), p90 decimal(12,2), p99 decimal(12,2)"


def approx_amount_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of non-NULL amounts per stored channel.

    Each value is an actual amount whose rank is within n / accuracy of the exact rank.
    """
    amounts = wh.fact.where(F.col("amount_usd").isNotNull())
    g = amounts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    g = g.select("channel", "amounts", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
    return conform(g.orderBy(F.col("amounts").desc()), APPROX_AMOUNT_QUANTILES)


APPROX_MERCHANT_REACH = "merchant_key bigint, transactions bigint, approx_customers bigint"


def approx_merchant_reach(wh: Warehouse, precision: int = 14) -> DataFrame:
    """Rows and an estimate of distinct customers per merchant key (NULL key its own row).

    A sketch has up to 2**precision small registers, and stays far smaller for few customers.
    """
    g = wh.fact.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", precision)).alias("approx_customers"),
    )
    return conform(g, APPROX_MERCHANT_REACH)


SCORE_CUTOFF = dt.date(2024, 8, 1)
FLAG_SCORE_MODEL = "transaction_key bigint, fraud_score double"


def _features(wh: Warehouse) -> tuple[DataFrame, dict[str, Column]]:
    rows = enrich(
        wh.fact,
        wh,
        merchant={"_shell": "is_shell_merchant"},
        location={"_high_risk": "is_high_risk_country"},
        customer={"_kyc": "kyc_status"},
    )
    amount = F.col("amount_usd")
    magnitude = F.floor(F.log2(F.abs(amount.cast("double")) + 1)).cast("int")
    features = {
        "channel": F.col("channel"),
        "transaction_type": F.col("transaction_type"),
        "hour": F.col("transaction_hour").cast("string"),
        "amount_band": F.concat_ws(":", F.when(amount < 0, F.lit("-")).otherwise(F.lit("+")), magnitude.cast("string")),
        "shell": F.col("_shell").cast("string"),
        "high_risk": F.col("_high_risk").cast("string"),
        "kyc": F.col("_kyc"),
        "off_hours": F.col("is_off_hours").cast("string"),
    }
    return rows, {name: F.coalesce(expr, F.lit("<null>")) for name, expr in features.items()}


def feature_weights(train: DataFrame, features: list[str], smoothing: float = 1.0) -> dict[str, DataFrame]:
    """Per feature: value -> smoothed log-likelihood ratio of flagged against unflagged rows."""
    totals = train.agg(
        F.count_if(F.col("is_flagged") == 1).alias("_pos"), F.count_if(F.col("is_flagged") != 1).alias("_neg")
    )
    out = {}
    for name in features:
        counts = train.groupBy(name).agg(
            F.count_if(F.col("is_flagged") == 1).alias("_p"), F.count_if(F.col("is_flagged") != 1).alias("_q")
        )
        # One row per feature value, so the level count is a window over a small table.
        counts = counts.withColumns(
            {
                "_pos": totals.select("_pos").scalar(),
                "_neg": totals.select("_neg").scalar(),
                "_k": F.count(F.lit(1)).over(Window.partitionBy()),
            }
        )
        w = counts.select(
            F.col(name),
            (
                F.log((F.col("_p") + smoothing) / (F.col("_pos") + smoothing * F.col("_k")))
                - F.log((F.col("_q") + smoothing) / (F.col("_neg") + smoothing * F.col("_k")))
            ).alias(f"_w_{name}"),
        )
        out[name] = w
    return out


def flag_score_model(wh: Warehouse, cutoff: dt.date = SCORE_CUTOFF, smoothing: float = 1.0) -> DataFrame:
    """Score every row dated on or after `cutoff` from weights learned on earlier labelled rows."""
    rows, features = _features(wh)
    rows = rows.withColumns(features)
    train = rows.where((F.col("transaction_date") < F.lit(cutoff)) & F.col("is_flagged").isNotNull())
    scored = rows.where(F.col("transaction_date") >= F.lit(cutoff)).select("transaction_key", *features)
    prior = train.agg(
        F.log((F.count_if(F.col("is_flagged") == 1) + smoothing) / (F.count_if(F.col("is_flagged") != 1) + smoothing))
        .alias("_prior")
    )
    weights = feature_weights(train, list(features), smoothing)
    for name, w in weights.items():
        scored = scored.join(w, on=name, how="left")
    scored = scored.withColumn("_prior", prior.select("_prior").scalar())
    logit = F.col("_prior") + sum((F.coalesce(F.col(f"_w_{n}"), F.lit(0.0)) for n in features), F.lit(0.0))
    out = scored.select("transaction_key", (1 / (1 + F.exp(-logit))).alias("fraud_score"))
    return conform(out, FLAG_SCORE_MODEL)
