"""The date on which each customer's spending changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import mean2, ratio2, units
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

SPEND_CHANGE_POINTS = (
    "customer_key bigint, change_date date, early_txn bigint, late_txn bigint, early_avg_spend decimal(22,2), "
    "late_avg_spend decimal(22,2), spend_multiplier decimal(22,2), explained_pct decimal(22,2)"
)


def spend_change_points(wh: Warehouse, fewest: int = 3) -> DataFrame:
    """Each customer's own change date: the split of their history that best explains the amounts' logarithms.

    Every date with at least `fewest` rows before it, and as many from it on, is tried. The best split leaves the smallest squared
    error around the means of its two parts; among practically equal ones the earliest counts. `explained_pct` is the
    part of the error that the split removes. Customers without such a date, or with one amount only, have no row.

    Rows are added up per customer and day, so a window is never longer than the calendar. Deviations from the
    customer's mean are added, not squares of the amounts, which keeps small differences exact.
    """
    log = F.log(F.col("amount_usd").cast("double"))
    days = (
        wh.fact.where("customer_key is not null and transaction_date is not null and amount_usd > 0")
        .groupBy("customer_key", "transaction_date")
        .agg(
            F.count("*").alias("n"), F.sum("amount_usd").alias("spend"), F.avg(log).alias("mean"), F.var_pop(log).alias("spread"),
            F.min("amount_usd").alias("least"), F.max("amount_usd").alias("most"),
        )
    )
    customer = Window.partitionBy("customer_key")
    before = customer.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    away = F.col("mean") - F.col("centre")
    splits = (
        days.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(customer) / F.sum("n").over(customer))
        .withColumns({
            "error": F.sum(F.col("n") * (F.col("spread") + away * away)).over(customer),
            "shift": F.sum(F.col("n") * away).over(before),
            "early_txn": F.sum("n").over(before), "early_spend": F.sum("spend").over(before),
            "all_txn": F.sum("n").over(customer), "all_spend": F.sum("spend").over(customer),
            "differ": F.min("least").over(customer) < F.max("most").over(customer),
        })
        .withColumns({"late_txn": F.col("all_txn") - F.col("early_txn"), "late_spend": F.col("all_spend") - F.col("early_spend")})
        .where(F.col("differ") & (F.col("early_txn") >= fewest) & (F.col("late_txn") >= fewest))
        .withColumn("gain", F.col("shift") * F.col("shift") * (1 / F.col("early_txn") + 1 / F.col("late_txn")))
        .withColumn("best", F.max("gain").over(customer))
        .where(F.col("best") - F.col("gain") < F.col("error") * 1e-9)
    )
    kept = F.struct("transaction_date", "early_txn", "late_txn", "early_spend", "late_spend", "gain", "error")
    first = splits.groupBy("customer_key").agg(F.min(kept).alias("split")).select("customer_key", "split.*")
    found = first.withColumnRenamed("transaction_date", "change_date").withColumns({
        "early_avg_spend": mean2("early_spend", "early_txn"),
        "late_avg_spend": mean2("late_spend", "late_txn"),
        "spend_multiplier": ratio2(units("late_spend", 2) * F.col("early_txn"), units("early_spend", 2) * F.col("late_txn")),
        "explained_pct": F.round(100 * F.col("gain") / F.col("error"), 2),
    })
    return conform(found, SPEND_CHANGE_POINTS)
