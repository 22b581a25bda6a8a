"""Risk that reaches accounts and merchants through the transactions between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse, shared_dir

RISK_PROPAGATION = "node_type string, node_key bigint, transactions bigint, flagged bigint, risk_score double"


def risk_propagation(wh: Warehouse, tolerance: float = 0.001) -> DataFrame:
    """Accounts and merchants scored by their own flags and by whom they deal with.

    A score is half of the node's own flagged share, and half of the mean score at the other ends of its rows.
    Both a lower and an upper bound of every score are passed back and forth, from 0 and 1, until they meet within
    `tolerance` of the score, so the result is as exact as asked for on any graph. A node that no chain of
    rows connects with a flagged one has score 0. Rows without an account or a merchant connect nothing.

    Rows are added up per account and merchant first, and each pass halves the distance twice, so the number of
    passes depends on how far risk has to travel, not on the number of rows.
    """
    shared_dir(wh.spark)
    links = (
        wh.fact.where("account_key is not null and merchant_key is not null").groupBy("account_key", "merchant_key")
        .agg(F.count("*").alias("n"), F.count_if(F.col("is_flagged") == 1).alias("hits")).checkpoint()
    )

    def passed_on(scores: DataFrame, origin: str, to: str) -> DataFrame:
        """The nodes `to`, with the bounds that follow from those of the nodes at their rows' other ends."""
        bound = lambda c: ((F.sum("hits") + F.sum(F.col("n") * F.col(c))) / F.sum("n") / 2).alias(c)
        return links.join(scores.select(origin, "low", "high"), origin).groupBy(to).agg(
            F.sum("n").alias("transactions"), F.sum("hits").alias("flagged"), bound("low"), bound("high")
        )

    merchants = links.select("merchant_key", F.lit(0.0).alias("low"), F.lit(1.0).alias("high")).distinct()
    reached, settled = 0, False
    while not settled:
        accounts = passed_on(merchants, "merchant_key", "account_key")
        merchants = passed_on(accounts, "account_key", "merchant_key").checkpoint()
        now = merchants.where("low > 0").agg(F.count("*").alias("reached"), F.max(F.col("high") / F.col("low")).alias("apart")).first()
        settled = now.reached == reached and (now.apart or 1) <= 1 + tolerance
        reached = now.reached

    accounts = passed_on(merchants, "merchant_key", "account_key")
    score = F.when(F.col("low") > 0, (F.col("low") + F.col("high")) / 2).otherwise(0.0)
    named = lambda nodes, kind, key: nodes.select(
        F.lit(kind).alias("node_type"), F.col(key).alias("node_key"), "transactions", "flagged", score.alias("risk_score")
    )
    return conform(named(accounts, "ACCOUNT", "account_key").union(named(merchants, "MERCHANT", "merchant_key")), RISK_PROPAGATION)
