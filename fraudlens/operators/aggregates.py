"""Grouped measures shared by many analyses.

`share_of_total` adds each group's percentage of a column's total, for results that
are already aggregated to a bounded number of groups (channels, statuses, tiers,
countries). The total is a window over those grouped rows, so the upstream plan is
computed once; raw fact rows never pass through it.

`flag_profile` is the flagged count, rate, value and value share per group, in one
map-side-combined groupBy together with any other aggregates the caller adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import mean2, pct2


def zero_money() -> Column:
    """0.00 as a report money value, for groups whose flagged value is empty."""
    return F.lit(0).cast("decimal(22,2)")


def share_of_total(df: DataFrame, shares: dict[str, tuple[str, int]]) -> DataFrame:
    """Add `out = 100 * col / sum(col)` for each `out: (col, scale)`, rounded to 2 places.

    A zero or NULL total gives NULL.
    """
    everything = Window.partitionBy()
    totals = {f"_total_{out}": F.sum(col).over(everything) for out, (col, _) in shares.items()}
    cols = {
        out: pct2(F.col(col), F.col(f"_total_{out}"), part_scale=scale, whole_scale=scale)
        for out, (col, scale) in shares.items()
    }
    return df.withColumns(totals).withColumns(cols).drop(*totals)


def flagged_amount(flag: str = "is_flagged", amount: str = "amount_usd") -> Column:
    """Amount of a flagged row, NULL otherwise."""
    return F.when(F.col(flag) == 1, F.col(amount))


def flag_profile(
    df: DataFrame,
    by: Sequence[str] = (),
    flag: str = "is_flagged",
    amount: str = "amount_usd",
    zero_fill: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group of `by` (or one row for no keys): rows, flagged count and rate, total and
    flagged value, the flagged share of the group's value and the mean flagged amount.

    `flagged` is the sum of the flag, NULL when no flag value is present. With
    `zero_fill`, a group without flagged rows has a flagged value of 0.00, else NULL.
    `extra` aggregates are computed in the same pass.
    """
    fa = flagged_amount(flag, amount)
    fv = F.coalesce(F.sum(fa), zero_money()) if zero_fill else F.sum(fa)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(flag).cast("bigint").alias("flagged"),
        F.sum(amount).alias("total_volume"),
        fv.alias("flagged_volume"),
        mean2(F.sum(fa), F.count(fa)).alias("avg_flagged_amount"),
        *extra,
    )
    return g.withColumns(
        {
            "flagged_pct": pct2("flagged", "transactions"),
            "flagged_volume_pct": pct2("flagged_volume", "total_volume", part_scale=2, whole_scale=2),
        }
    )
