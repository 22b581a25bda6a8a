"""Operators over ordered rows: previous value, previous event, trailing windows, sessions.

Per-entity ordering is the one place where a single hot customer (a payroll client can
hold a large share of all rows) would otherwise put a large group into one task, since
a window partitioned by the customer alone sorts all of its rows in one task. The
operators here therefore split each entity's history into time slices:

1. rows are partitioned by (entity, slice) and ordered inside the slice;
2. each slice's last row is found by a map-side-combined aggregate;
3. a small window over the slice summaries (one row per entity and slice) hands each
   slice the last row of the slice before it, or the running offset of a prefix sum;
4. the summaries are joined back on (entity, slice), which the partitioning of step 1
   already satisfies, so the rows are shuffled only once.

The result equals the plain per-entity window, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import (
    REPORT,
    epoch_micros,
    mean2,
    pct2,
    ratio2,
)

WEEK = 7 * 86_400
_LAST_SLICE = 9_223_372_036_854_775_807  # slice of rows without a timestamp: after all others


def period_change(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    prev: str = "prev_value",
    change: str | None = "change",
    pct: str | None = "change_pct",
) -> DataFrame:
    """Previous row's value (only rows present count), the change and its percentage.

    Meant for aggregated rows (months, days per group). The percentage is NULL for a
    NULL or zero previous value.
    """
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    out = df.withColumn(prev, F.lag(value).over(w))
    diff = (F.col(value) - F.col(prev)).cast(REPORT)
    if change:
        out = out.withColumn(change, diff)
    if pct:
        out = out.withColumn(pct, pct2(diff, F.col(prev), part_scale=2, whole_scale=2))
    return out


def _whole_micros(ts: str) -> Column:
    """`epoch_micros` as a long, by which rows are cut, sorted and compared much faster than by a decimal."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def _slice_keys(df: DataFrame, entity: str, ts: str, slice_seconds: int) -> DataFrame:
    micros, width = _whole_micros(ts), F.lit(slice_seconds * 1_000_000).cast("long")
    slice_id = F.call_function("div", micros - F.pmod(micros, width), width)
    return df.withColumns(
        {
            "_ek": F.coalesce(F.col(entity), F.lit(0).cast(df.schema[entity].dataType)),
            "_en": F.col(entity).isNull(),
            "_sk": F.coalesce(slice_id, F.lit(_LAST_SLICE)),
        }
    )


def previous_rows(
    df: DataFrame,
    entity: str,
    ts: str,
    tiebreak: Sequence[str],
    carry: Sequence[str] = (),
    slice_seconds: int = WEEK,
    prefix: str = "prev_",
) -> DataFrame:
    """Each row with the previous row of the same entity in (ts, *tiebreak) order.

    NULL entity values form one entity. Rows without a timestamp come after all
    others, ordered by the tie-breakers. Adds `prefix + c` for `ts`, the tie-breakers
    and `carry`; they are NULL on an entity's first row.
    """
    order_cols = list(dict.fromkeys([ts, *tiebreak, *carry]))
    keyed = _slice_keys(df, entity, ts, slice_seconds)
    w = Window.partitionBy("_ek", "_en", "_sk").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    lagged = keyed.withColumns(
        {"_first": F.row_number().over(w) == 1}
        | {f"_lag_{c}": F.lag(c).over(w) for c in order_cols}
    )
    summary = lagged.groupBy("_ek", "_en", "_sk").agg(
        F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_last")
    )
    handed = summary.select(
        "_ek",
        "_en",
        "_sk",
        F.lag("_last").over(Window.partitionBy("_ek", "_en").orderBy("_sk")).alias("_before"),
    )
    joined = lagged.join(handed, on=["_ek", "_en", "_sk"], how="left")
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"_lag_{c}"))
            for c in order_cols
        }
    )
    return out.drop("_ek", "_en", "_sk", "_first", "_before", *[f"_lag_{c}" for c in order_cols])


def run_sessions(
    df: DataFrame,
    entity: str,
    ts: str,
    tiebreak: Sequence[str],
    max_gap_micros: int,
    slice_seconds: int = WEEK,
) -> DataFrame:
    """Number each row's session: a maximal run whose rows are each at most `max_gap_micros`
    after the previous row of the same entity. Rows need a timestamp.

    Adds `session_start` (the timestamp of the session's first row), computed with a
    two-level prefix: session starts are counted inside each time slice, and the
    slice totals are accumulated over the slice summaries.
    """
    prev = previous_rows(df, entity, ts, tiebreak, slice_seconds=slice_seconds, prefix="_p_")
    gap = epoch_micros(ts) - epoch_micros(f"_p_{ts}")
    starts = prev.withColumn(
        "_start", F.col(f"_p_{ts}").isNull() | (gap > F.lit(max_gap_micros))
    ).drop(*[c for c in prev.columns if c.startswith("_p_")])
    keyed = _slice_keys(starts, entity, ts, slice_seconds)
    order_cols = list(dict.fromkeys([ts, *tiebreak]))
    w = (
        Window.partitionBy("_ek", "_en", "_sk")
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Inside a slice, carry the start time of the latest session start seen so far.
    inside = keyed.withColumn(
        "_inside_start", F.max(F.when(F.col("_start"), F.col(ts))).over(w)
    )
    summary = inside.groupBy("_ek", "_en", "_sk").agg(
        F.max(F.when(F.col("_start"), F.col(ts))).alias("_slice_last_start")
    )
    sw = Window.partitionBy("_ek", "_en").orderBy("_sk").rowsBetween(Window.unboundedPreceding, -1)
    handed = summary.select(
        "_ek", "_en", "_sk", F.max("_slice_last_start").over(sw).alias("_carried_start")
    )
    joined = inside.join(handed, on=["_ek", "_en", "_sk"], how="left")
    out = joined.withColumn("session_start", F.coalesce(F.col("_inside_start"), F.col("_carried_start")))
    return out.drop("_ek", "_en", "_sk", "_start", "_inside_start", "_carried_start")


def trailing_ratio(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    rows: int = 7,
    mean_col: str = "rolling_avg",
    ratio_col: str = "spike_ratio",
) -> DataFrame:
    """Mean of `value` over this row and up to `rows - 1` rows before it, and value / mean.

    The mean is rounded for output; the ratio uses the unrounded mean and is NULL when
    that mean is 0 or NULL. NULL values are left out of the mean. Meant for aggregated
    rows (days per group), whose count per group is bounded by the calendar.
    """
    base = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    w = base.rowsBetween(-(rows - 1), 0)
    out = df.withColumns({"_rs": F.sum(value).over(w), "_rc": F.count(value).over(w)})
    return out.withColumns(
        {
            mean_col: mean2(F.col("_rs"), F.col("_rc")),
            ratio_col: ratio2(F.col(value) * F.col("_rc"), F.col("_rs"), num_scale=2, den_scale=2),
        }
    ).drop("_rs", "_rc")


def global_rank(
    df: DataFrame,
    value: str,
    out: str,
    kind: str = "rank_desc",
    nulls_high: bool = True,
) -> DataFrame:
    """Rank or percent rank of `value` over all rows, without a single-partition window.

    The distinct values are counted (a histogram whose size is bounded by the number
    of distinct values, not rows), cumulative counts are taken over the histogram and
    joined back on the value.

    - `rank_desc`: 1 + rows with a larger value (NULL largest when `nulls_high`).
    - `percent_rank_asc`: 100 * rows with a smaller value / (rows - 1), rounded to 2
      places; 0 for a single row.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if kind == "rank_desc":
        order = F.col(value).desc_nulls_first() if nulls_high else F.col(value).desc_nulls_last()
        w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ranks = hist.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    elif kind == "percent_rank_asc":
        w = Window.orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumns(
            {"_lower": F.coalesce(F.sum("_n").over(w), F.lit(0)), "_total": F.sum("_n").over(Window.partitionBy())}
        )
        total = F.col("_total")
        pr = F.when(total <= 1, F.lit(0).cast(REPORT)).otherwise(pct2(F.col("_lower"), total - 1))
        ranks = hist.select(value, pr.alias(out))
    else:
        raise ValueError(f"unknown rank kind {kind!r}")
    ranks = ranks.withColumnRenamed(value, "_rank_value")
    joined = df.join(ranks, on=F.col(value).eqNullSafe(F.col("_rank_value")), how="left")
    return joined.drop("_rank_value")


def _slices_with_context(df: DataFrame, entity: str, ts: str, reach_seconds: int, reaches_per_slice: int) -> DataFrame:
    """Cut histories into time slices in which each row finds all rows of its entity up to `reach_seconds` earlier.

    Slices are `reaches_per_slice` reaches wide; the rows of a slice's last reach are also copied to the next slice
    as context, with `_own` false. So no entity's history is gathered in one task, and nothing is joined.
    Rows need a timestamp. Adds `_ek`, `_en` and `_sk`, which name the slice.
    """
    width = reach_seconds * reaches_per_slice
    keyed = _slice_keys(df, entity, ts, width)
    reaches_next = F.pmod(_whole_micros(ts), F.lit(width * 1_000_000).cast("long")) >= (width - reach_seconds) * 1_000_000
    copy = lambda slice_id, own: F.struct(slice_id.alias("_sk"), F.lit(own).alias("_own"))
    here, after = copy(F.col("_sk"), True), copy(F.col("_sk") + 1, False)
    both = keyed.withColumn("_copies", F.when(reaches_next, F.array(here, after)).otherwise(F.array(here))).drop("_sk")
    return both.select("*", F.inline("_copies")).drop("_copies")


def trailing_window(
    df: DataFrame,
    entity: str,
    ts: str,
    window_seconds: int,
    aggregates: dict[str, Column],
    windows_per_slice: int = 24,
) -> DataFrame:
    """Aggregates over the same entity's rows in the `window_seconds` up to each row (inclusive).

    Rows need a timestamp. Rows at the same instant are inside each other's windows.
    """
    w = (
        Window.partitionBy("_ek", "_en", "_sk")
        .orderBy(_whole_micros(ts))
        .rangeBetween(-window_seconds * 1_000_000, 0)
    )
    both = _slices_with_context(df, entity, ts, window_seconds, windows_per_slice)
    out = both.withColumns({name: agg.over(w) for name, agg in aggregates.items()}).where(F.col("_own"))
    return out.drop("_ek", "_en", "_sk", "_own")


def recent_previous_rows(
    df: DataFrame,
    entity: str,
    ts: str,
    tiebreak: Sequence[str],
    within_seconds: int,
    reaches_per_slice: int = 24,
    prefix: str = "prev_",
) -> DataFrame:
    """Each row whose entity's previous row is at most `within_seconds` earlier, with that row's values.

    The order is by `ts` and then the tie-breakers, as in `previous_rows`, whose close pairs these are; looking no
    further back takes one pass and one shuffle. Rows without a timestamp have no place in it.
    """
    order_cols = list(dict.fromkeys([ts, *tiebreak]))
    w = Window.partitionBy("_ek", "_en", "_sk").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    sliced = _slices_with_context(df.where(F.col(ts).isNotNull()), entity, ts, within_seconds, reaches_per_slice)
    pairs = sliced.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in order_cols})
    close = epoch_micros(ts) - epoch_micros(f"{prefix}{ts}") <= within_seconds * 1_000_000
    return pairs.where(F.col("_own") & close).drop("_ek", "_en", "_sk", "_own")


def trailing_distinct(
    df: DataFrame, entity: str, ts: str, value: str, window_micros: int, out: str, windows_per_slice: int = 24
) -> DataFrame:
    """The number of different `value`s among the entity's rows in the `window_micros` up to each row (inclusive).

    Each value counts from one of its rows until the next one or until it falls out of the window, so a running sum of
    these beginnings and ends is the exact count: the work grows with the rows, however many share a window. Rows
    need a timestamp and a value; those at the same instant are inside each other's windows.
    """
    sliced = _slices_with_context(df, entity, ts, -(-window_micros // 1_000_000), windows_per_slice)
    same = Window.partitionBy("_ek", "_en", "_sk", value).orderBy("_at")
    ends = F.least(F.col("_at") + window_micros + 1, F.lead("_at").over(same))
    step = lambda at, change, own: F.struct(F.col(at).alias("_at"), F.lit(change).alias("_step"), own.alias("_own"))
    steps = F.array(step("_at", 1, F.col("_own")), step("_end", -1, F.lit(False)))
    upto = Window.partitionBy("_ek", "_en", "_sk").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumn("_at", epoch_micros(ts).cast("long"))
        .repartition("_ek", "_en", "_sk")  # serves both windows
        .withColumn("_end", ends).withColumn("_steps", steps).drop("_at", "_end", "_own")
        .select("*", F.inline("_steps")).drop("_steps")
        .withColumn(out, F.sum("_step").over(upto))
        .where(F.col("_own")).drop("_ek", "_en", "_sk", "_at", "_step", "_own")
    )
