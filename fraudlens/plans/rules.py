"""Rules for blocking and freezing: which to set up, and what the freeze rule would have done."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import ActionRules
from fraudlens.functions import pct2
from fraudlens.operators.enrich import enrich
from fraudlens.operators.labels import time_bands, yes_no
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse, shared_dir

TRAITS = ("channel", "transaction_type", "time_window", "is_shell_merchant", "is_high_risk_country")
DETECTION_RULES = ", ".join(f"{t} string" for t in TRAITS) + (
    ", transactions bigint, flagged bigint, flagged_pct decimal(22,2), caught_pct decimal(22,2), flagged_volume decimal(22,2)"
)


def detection_rules(wh: Warehouse, support_per_mille: int = 1, flagged_percent: int = 90) -> DataFrame:
    """The simplest combinations of transaction traits that are almost always flagged.

    A rule fixes some traits to values and leaves the others open (NULL). It is good if it matches at least `support_per_mille`
    of 1,000 rows and `flagged_percent` of 100 matches are flagged. A good rule is left out if a good one with fewer
    traits covers it. `caught_pct` is the part of all flagged rows that a rule finds.

    Rows are counted once per combination of all traits; every rule is added up from these few counts.
    """
    shared_dir(wh.spark)
    rows = enrich(
        wh.fact.withColumn("time_window", time_bands()), wh,
        merchant={"_shell": "is_shell_merchant"}, location={"_high_risk": "is_high_risk_country"},
    ).withColumns({"is_shell_merchant": yes_no("_shell"), "is_high_risk_country": yes_no("_high_risk")})
    hit = F.col("is_flagged") == 1
    cells = rows.groupBy(*TRAITS).agg(
        F.count("*").alias("transactions"), F.count_if(hit).alias("flagged"), F.sum(F.when(hit, F.col("amount_usd"))).alias("flagged_volume")
    ).checkpoint()
    total = cells.agg(F.sum("transactions").alias("rows"), F.sum("flagged").alias("flagged"))

    fixes = {trait: F.col("fixed").bitwiseAND(1 << i) != 0 for i, trait in enumerate(TRAITS)}
    opened = {trait: F.when(fixed, F.col(trait)) for trait, fixed in fixes.items()}
    choices = lambda last: F.explode(F.sequence(F.lit(1), last))
    known = reduce(lambda a, b: a & b, (~fixed | F.col(trait).isNotNull() for trait, fixed in fixes.items()))
    good = (
        cells.withColumn("fixed", choices(F.lit((1 << len(TRAITS)) - 1))).where(known).withColumns(opened)
        .groupBy("fixed", *TRAITS).agg(*(F.sum(c).alias(c) for c in ("transactions", "flagged", "flagged_volume")))
        .where(F.col("transactions") * 1000 >= total.select("rows").scalar() * support_per_mille)
        .where(F.col("flagged") * 100 >= F.col("transactions") * flagged_percent)
    ).checkpoint()

    # Each good rule with some of its traits opened, to be looked up among the good ones.
    whole = F.struct("fixed", *TRAITS)
    simpler = (
        good.select(whole.alias("rule"), *TRAITS, F.col("fixed").alias("all"), choices(F.col("fixed")).alias("fixed"))
        .where((F.col("fixed") < F.col("all")) & (F.col("fixed").bitwiseAND(F.col("all")) == F.col("fixed"))).withColumns(opened)
    )
    covered = simpler.join(good.select(whole.alias("known")), whole == F.col("known"), "left_semi").select("rule").distinct()
    found = good.join(covered, whole == F.col("rule"), "left_anti").withColumns(
        {"flagged_pct": pct2("flagged", "transactions"), "caught_pct": pct2(F.col("flagged"), total.select("flagged").scalar())}
    )
    return conform(found, DETECTION_RULES)


FREEZE_BACKTEST = (
    "account_key bigint, frozen_at timestamp_ntz, flagged_before bigint, flagged_volume_before decimal(22,2), "
    "flagged_stopped bigint, flagged_volume_stopped decimal(22,2), other_stopped bigint, other_volume_stopped decimal(22,2)"
)


def freeze_backtest(wh: Warehouse, rules: ActionRules = ActionRules()) -> DataFrame:
    """When the freeze rule would have frozen each account, and which later transactions that would have stopped.

    An account is frozen at the first moment up to which the flagged part of its rows and their value reach the rule's
    limits, and stays so. Rows at that very moment still pass. Accounts that are never frozen have no row.

    Running sums are taken within each day of an account and added to those of the days before, so the busiest
    account's history is spread over tasks by day.
    """
    hit = F.coalesce(F.col("is_flagged") == 1, F.lit(False))
    value = F.coalesce("amount_usd", F.lit(0))
    measures = {
        "flagged": F.count_if(hit), "flagged_volume": F.sum(F.when(hit, value).otherwise(0)),
        "other": F.count_if(~hit), "other_volume": F.sum(F.when(hit, 0).otherwise(value)),
    }
    rows = wh.fact.where("account_key is not null and transaction_datetime is not null").withColumn("day", F.to_date("transaction_datetime"))
    summed = lambda *by: rows.groupBy("account_key", *by).agg(*(m.alias(c) for c, m in measures.items()))

    account = Window.partitionBy("account_key")
    earlier = account.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = summed("day").select(
        "account_key", "day",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in measures),
        *(F.sum(c).over(account).alias(f"{c}_ever") for c in measures),
    )
    today = Window.partitionBy("account_key", "day").orderBy("transaction_datetime")
    moments = (
        summed("day", "transaction_datetime").withColumns({c: F.sum(c).over(today) for c in measures})
        .join(days, ["account_key", "day"]).withColumns({c: F.col(c) + F.col(f"{c}_earlier") for c in measures})
    )
    holds = (F.col("flagged") * 100 >= (F.col("flagged") + F.col("other")) * rules.freeze_rate) & (F.col("flagged_volume") >= rules.freeze_amount)
    kept = F.struct(F.col("transaction_datetime").alias("frozen_at"), *measures, *(f"{c}_ever" for c in measures))
    frozen = moments.where(holds).groupBy("account_key").agg(F.min(kept).alias("first")).select("account_key", "first.*")
    return conform(
        frozen.withColumns({f"{c}_stopped": F.col(f"{c}_ever") - F.col(c) for c in measures})
        .withColumnsRenamed({"flagged": "flagged_before", "flagged_volume": "flagged_volume_before"}),
        FREEZE_BACKTEST,
    )
