"""Labelling operators: inclusive hour bands and first-match rule ladders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_BANDS, HourBands


def in_band(hour: Column | str, band: tuple[int, int]) -> Column:
    """True when the hour lies in the inclusive band; NULL hours are never in it."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return h.between(band[0], band[1])


def time_bands(hour: Column | str = "transaction_hour", bands: HourBands = DEFAULT_BANDS) -> Column:
    """Off-hours, business or other label of a stored hour; NULL hours are 'other'."""
    return classify(
        [(in_band(hour, bands.off_hours), bands.off_label), (in_band(hour, bands.business), bands.business_label)],
        bands.other_label,
    )


def classify(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """First rule whose condition is true gives the label; NULL conditions fail."""
    out = None
    for cond, label in rules:
        lab = label if isinstance(label, Column) else F.lit(label)
        out = F.when(cond, lab) if out is None else out.when(cond, lab)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def yes_no(flag: Column | str) -> Column:
    """'Yes' for a flag of 1, 'No' for anything else, NULL included."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == 1, F.lit("Yes")).otherwise(F.lit("No"))
