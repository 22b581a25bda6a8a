"""Sketch accuracy against exact answers, and the fraud score's held-out ranking quality."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.plans import model


def test_quantiles_are_amounts_within_rank_error(spark, wh):
    q = {r.channel: r for r in model.approx_amount_quantiles(wh).collect()}
    amounts = wh.fact.where(F.col("amount_usd").isNotNull())
    ranked = amounts.withColumn("r", F.row_number().over(Window.partitionBy("channel").orderBy("amount_usd")))
    for channel, row in q.items():
        n = row.amounts
        part = ranked.where(F.col("channel").eqNullSafe(F.lit(channel)))
        assert part.count() == n
        assert row.p50 <= row.p90 <= row.p99
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = part.where(F.col("amount_usd") == value).agg(F.min("r"), F.max("r")).first()
            assert ranks[0] is not None, "quantile must be an actual amount"
            best = min(abs(r - p * n) for r in (ranks[0], ranks[1], min(max(p * n, ranks[0]), ranks[1])))
            assert best <= 0.01 * n + 1


def test_reach_within_tolerance(spark, wh):
    est = model.approx_merchant_reach(wh)
    exact = wh.fact.groupBy("merchant_key").agg(F.count_distinct("customer_key").alias("exact"))
    j = est.join(exact, est.merchant_key.eqNullSafe(exact.merchant_key))
    assert j.count() == est.count()
    bad = j.where(
        (F.abs(F.col("approx_customers") - F.col("exact")) > F.greatest(F.lit(2), F.col("exact") * 0.05))
        | ((F.col("exact") == 0) & (F.col("approx_customers") != 0))
    )
    assert bad.count() == 0


def test_score_ranks_flagged_rows_first(spark, wh):
    scores = model.flag_score_model(wh)
    later = wh.fact.where(F.col("transaction_date") >= F.lit("2024-08-01").cast("date"))
    assert scores.count() == later.count()
    labelled = later.select("transaction_key", "is_flagged").where("is_flagged is not null").distinct()
    pdf = scores.distinct().join(labelled, "transaction_key").toPandas()
    assert pdf.fraud_score.between(0, 1).all()
    pdf["r"] = pdf.fraud_score.rank()
    pos = pdf[pdf.is_flagged == 1]
    npos, nneg = len(pos), len(pdf) - len(pos)
    auc = (pos.r.sum() - npos * (npos + 1) / 2) / (npos * nneg)
    assert auc >= 0.90


def test_detection_dates_agree_with_the_final_watchlist(spark, wh):
    from fraudlens.plans import scoring

    detected = scoring.detection_dates(wh)
    rows = detected.collect()
    assert rows and all(r.alert_tier in ("CRITICAL", "HIGH") and r.alert_score >= 50 for r in rows)
    final = scoring.customer_watchlist(wh).where("risk_tier in ('CRITICAL', 'HIGH')")
    undated = wh.fact.where("transaction_date is null").select(F.col("customer_key").alias("_undated")).distinct()
    complete = final.join(undated, F.col("customer_key").eqNullSafe(F.col("_undated")), "left_anti")
    assert complete.count() > 0
    assert complete.join(detected, "customer_key", "left_anti").count() == 0
