"""Scalar and aggregate expression helpers (exact rounding, time arithmetic, formatting)."""

from fraudlens.functions.numeric import (
    epoch_micros,
    from_hundredths,
    gap_minutes2,
    hour_start,
    mean2,
    pct2,
    ratio2,
    rounded_quotient,
    stddev2,
    units,
    whole_dollars_text,
)

__all__ = [
    "epoch_micros",
    "from_hundredths",
    "gap_minutes2",
    "hour_start",
    "mean2",
    "pct2",
    "ratio2",
    "rounded_quotient",
    "stddev2",
    "units",
    "whole_dollars_text",
]
