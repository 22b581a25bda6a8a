"""Distinct customers per merchant over any span of months, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

REACH_BY_PERIOD = "merchant_key bigint, from_month date, to_month date, transactions bigint, approx_customers bigint"


def monthly_reach(wh: Warehouse, precision: int = 14) -> DataFrame:
    """One summary per merchant and month: its row count, and a sketch of its customers that merges with others.

    The sketch has at most 2 ** `precision` registers, which gives a standard error of 0.8% by default; it is much smaller
    for few customers, and exact for the fewest. Rows without a merchant or a date are left out.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    return wh.fact.where("merchant_key is not null and transaction_date is not null").groupBy("merchant_key", month).agg(
        F.count("*").alias("transactions"), F.hll_sketch_agg("customer_key", precision).alias("customers")
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Transactions and estimated customers of every span between two months in which a merchant has rows.

    Each month joins the spans that began in it or before, and the sketches of a span are merged as it grows, so the
    transactions aren't read again. A merchant has few rows here, one for each month.
    """
    so_far = Window.partitionBy("merchant_key").orderBy("month")
    span = Window.partitionBy("merchant_key", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = summaries.withColumn("months", F.collect_list("month").over(so_far)).withColumn("from_month", F.explode("months"))
    found = spans.select(
        "merchant_key", "from_month", F.col("month").alias("to_month"), F.sum("transactions").over(span).alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).alias("approx_customers"),
    )
    return conform(found, REACH_BY_PERIOD)
