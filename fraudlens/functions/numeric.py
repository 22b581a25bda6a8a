"""Exact decimal arithmetic for ratios, means and percentages.

Every reported mean, ratio and percentage is rounded to two places, half away from zero,
from the exact value. Spark's decimal division keeps as few as six fractional digits
for wide operands and then rounds a second time, and integer division gives a double,
so neither is used for reported figures. Instead both operands are scaled to whole
numbers (decimal(38,0)) and the quotient in hundredths is taken with integral division:

    round(a / b, 2) = sign(a) * sign(b) * ((2 * |a| * 100 + |b|) div (2 * |b|)) / 100

A zero or NULL divisor gives NULL. All of this stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
REPORT = "decimal(22,2)"


def _hundredth() -> Column:
    return F.expr("CAST(0.01 AS DECIMAL(3,2))")


def units(col: Column | str, scale: int = 0) -> Column:
    """A number with `scale` fractional digits as an exact whole number of its smallest unit."""
    c = F.col(col) if isinstance(col, str) else col
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(WHOLE)


def rounded_quotient(n: Column, d: Column) -> Column:
    """n / d rounded half away from zero to a whole number (bigint); NULL when d is 0 or NULL.

    Both operands must be whole numbers, typically from `units`.
    """
    dz = F.nullif(d, F.lit(0).cast(WHOLE))
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(dz), F.abs(dz) * 2)
    return F.when((n < 0) != (dz < 0), -magnitude).otherwise(magnitude)


def from_hundredths(h: Column) -> Column:
    """A whole number of hundredths as decimal(22,2)."""
    return (h.cast("decimal(20,0)") * _hundredth()).cast(REPORT)


def ratio2(
    num: Column | str,
    den: Column | str,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
) -> Column:
    """round(times * num / den, 2) exactly, as decimal(22,2); NULL for a zero or NULL divisor.

    `num_scale` and `den_scale` are the fractional digits of the operands: 2 for money,
    0 for counts and flags.
    """
    n = units(num, num_scale) * F.lit(100 * times * 10**den_scale)
    d = units(den, den_scale) * F.lit(10**num_scale)
    return from_hundredths(rounded_quotient(n, d))


def mean2(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded to 2 places."""
    return ratio2(total, count, num_scale=scale)


def pct2(part: Column | str, whole: Column | str, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """100 * part / whole rounded to 2 places."""
    return ratio2(part, whole, num_scale=part_scale, den_scale=whole_scale, times=100)


def stddev2(amount: Column | str) -> Column:
    """Aggregate: sample standard deviation rounded to 2 places (NULL below two values).

    The deviation itself is a double (Spark's mergeable stddev_samp); only its rounded
    value is reported or used downstream.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(F.stddev_samp(a), 2).cast(REPORT)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp_ntz, as decimal(38,0).

    Subtracting two timestamp_ntz values gives a day-time interval with no time-zone
    or daylight-saving shift; its seconds are cast exactly to a decimal.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = (t - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (seconds.cast("decimal(18,6)") * F.lit(1_000_000)).cast(WHOLE)


def gap_minutes2(later: Column | str, earlier: Column | str) -> Column:
    """Wall-clock minutes from `earlier` to `later`, rounded to 2 places; NULL if either is NULL."""
    micros = epoch_micros(later) - epoch_micros(earlier)
    return from_hundredths(rounded_quotient(micros, F.lit(600_000).cast(WHOLE)))


def hour_start(ts: Column | str) -> Column:
    """The start of the wall-clock hour of a timestamp_ntz, without any time-zone shift."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def whole_dollars_text(amount: Column | str) -> Column:
    """Money rounded half away from zero to whole dollars, with comma separators ('1,235')."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.format_number(F.round(a, 0), 0)
