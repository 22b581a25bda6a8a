"""Before-and-after features of each entity around a cutoff date, and z-score outliers.

`period_features` gives one row per entity and period (long form); `period_compare` one
row per entity with `early_` and `late_` columns (wide form). Both are a single
conditional aggregation, so the input is scanned and shuffled once, combined map-side,
instead of aggregating each period and joining the halves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_BANDS, HourBands
from fraudlens.functions.numeric import mean2, pct2, ratio2, stddev2
from fraudlens.operators.labels import in_band


def is_before(date: str, cutoff: dt.date) -> Column:
    """True for rows dated before the cutoff; undated rows count as after it."""
    return F.coalesce(F.col(date) < F.lit(cutoff), F.lit(False))


def period_features(
    df: DataFrame,
    entity: str,
    date: str,
    cutoff: dt.date,
    value: str = "amount_usd",
    hour: str = "transaction_hour",
    place: str = "country",
    bands: HourBands = DEFAULT_BANDS,
) -> DataFrame:
    """Per entity and period ('early' before the cutoff, else 'late'): rows, mean and sample
    deviation of `value`, off-hours, business and other band percentages, distinct places."""
    off = in_band(hour, bands.off_hours)
    business = in_band(hour, bands.business)
    other = ~F.coalesce(off | business, F.lit(False))
    v = F.col(value)
    rows = df.withColumn("period", F.when(is_before(date, cutoff), F.lit("early")).otherwise(F.lit("late")))
    g = rows.groupBy(entity, "period").agg(
        F.count(F.lit(1)).alias("total_txn"),
        mean2(F.sum(v), F.count(v)).alias("avg_spend"),
        stddev2(v).alias("stddev_spend"),
        F.count_if(off).alias("_off"),
        F.count_if(business).alias("_business"),
        F.count_if(other).alias("_other"),
        F.count_distinct(place).alias("country_count"),
    )
    return g.withColumns(
        {
            "off_hours_pct": pct2("_off", "total_txn"),
            "business_hours_pct": pct2("_business", "total_txn"),
            "other_hours_pct": pct2("_other", "total_txn"),
        }
    ).drop("_off", "_business", "_other")


def period_compare(
    df: DataFrame,
    entity: str,
    date: str,
    cutoff: dt.date,
    value: str = "amount_usd",
    hour: str = "transaction_hour",
    place: str = "country",
    bands: HourBands = DEFAULT_BANDS,
    min_rows: int = 0,
) -> DataFrame:
    """One row per entity with `early_`/`late_` rows, mean spend, off-hours percentage and
    distinct places, keeping entities with at least `min_rows` rows in each period."""
    early = is_before(date, cutoff)
    late = ~early
    off = in_band(hour, bands.off_hours)
    v = F.col(value)
    g = df.groupBy(entity).agg(
        F.count_if(early).alias("early_total_txn"),
        F.count_if(late).alias("late_total_txn"),
        mean2(F.sum(F.when(early, v)), F.count(F.when(early, v))).alias("early_avg_spend"),
        mean2(F.sum(F.when(late, v)), F.count(F.when(late, v))).alias("late_avg_spend"),
        F.count_if(early & off).alias("_early_off"),
        F.count_if(late & off).alias("_late_off"),
        F.count_distinct(F.when(early, F.col(place))).alias("early_country"),
        F.count_distinct(F.when(late, F.col(place))).alias("late_country"),
    )
    if min_rows:
        g = g.where((F.col("early_total_txn") >= min_rows) & (F.col("late_total_txn") >= min_rows))
    return g.withColumns(
        {
            "early_off_hours_pct": pct2("_early_off", "early_total_txn"),
            "late_off_hours_pct": pct2("_late_off", "late_total_txn"),
        }
    ).drop("_early_off", "_late_off")


def zscore_outliers(df: DataFrame, value: str, threshold: float, out: str = "z_score") -> DataFrame:
    """Rows whose z-score of `value` exceeds `threshold` (upper tail only).

    The mean and sample deviation over all non-NULL values are rounded to 2 places first
    and added as `avg_amount` and `std_dev_amount`; then z = (value - mean) / deviation is
    rounded to 2 places. A zero deviation gives a NULL z and no row. The two statistics
    are one-row aggregates, bound once as scalar subqueries.
    """
    stats = df.agg(
        mean2(F.sum(value), F.count(value)).alias("avg_amount"),
        stddev2(value).alias("std_dev_amount"),
    )
    with_stats = df.withColumns(
        {
            "avg_amount": stats.select("avg_amount").scalar(),
            "std_dev_amount": stats.select("std_dev_amount").scalar(),
        }
    )
    z = ratio2(F.col(value) - F.col("avg_amount"), F.col("std_dev_amount"), num_scale=2, den_scale=2)
    return with_stats.withColumn(out, z).where(F.col(out) > threshold)
