"""Thresholds and labels of the analyses, as frozen dataclasses.

The defaults are the investigation's fixed business rules. Every analysis takes its
configuration as an argument, so a team can re-run the same job with other bands.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Business cutoff splitting the early and late periods of the investigation.
CUTOFF = dt.date(2024, 5, 1)


@dataclass(frozen=True)
class HourBands:
    """Inclusive hour ranges of the stored transaction_hour and their labels."""

    off_hours: tuple[int, int] = (1, 4)
    business: tuple[int, int] = (8, 18)
    off_label: str = "Off_Hours [1AM-4AM]"
    business_label: str = "Business_Hours [8AM-6PM]"
    other_label: str = "Other Hours"


@dataclass(frozen=True)
class Band:
    """Points given when a signal is at least `at_least`."""

    at_least: float
    points: int


@dataclass(frozen=True)
class Signal:
    """A numeric signal banded into points; the first band met wins."""

    column: str
    score_column: str
    bands: tuple[Band, ...]
    otherwise: int
    # Points for a NULL signal; None means the NULL signal takes `otherwise`.
    when_null: int | None = None


@dataclass(frozen=True)
class Scorecard:
    """Five banded fraud signals, KYC points and the tiers of the total score."""

    signals: tuple[Signal, ...] = (
        Signal("off_hours_pct", "off_hours_score", (Band(40, 25), Band(25, 18), Band(10, 10)), 3),
        Signal(
            "spend_multiplier",
            "spend_multiplier_score",
            (Band(10, 25), Band(5, 18), Band(2, 10)),
            2,
            when_null=0,
        ),
        Signal("shell_rate_pct", "shell_merchant_score", (Band(50, 20), Band(25, 13), Band(10, 7)), 1),
        Signal(
            "high_risk_country_rate_pct",
            "high_risk_country_score",
            (Band(50, 20), Band(20, 13), Band(5, 6)),
            0,
        ),
    )
    # KYC status (exact, case-sensitive) -> points; any other status scores 0.
    kyc_points: tuple[tuple[str, int], ...] = (("Expired", 10), ("Pending", 5))
    kyc_score_column: str = "kyc_status_score"
    # Tier labels by minimum total score, most severe first; the last is the default.
    tiers: tuple[tuple[str, int], ...] = (("CRITICAL", 70), ("HIGH", 50), ("MEDIUM", 30), ("LOW", 0))
    # Rows a customer needs in each period for a spend multiplier.
    min_period_rows: int = 4
    cutoff: dt.date = CUTOFF


@dataclass(frozen=True)
class ActionRules:
    """Recommended account actions, first rule met on the rounded flag rate."""

    min_flagged: int = 10
    freeze_rate: int = 70
    freeze_amount: int = 50_000
    escalate_rate: int = 50
    escalate_amount: int = 25_000
    monitor_rate: int = 30
    freeze_label: str = "FREEZE IMMEDIATELY"
    escalate_label: str = "ESCALATE TO COMPLIANCE"
    monitor_label: str = "ENHANCED MONITORING"
    review_label: str = "FLAG FOR REVIEW"


@dataclass(frozen=True)
class ShiftRules:
    """Behaviour-shift labels on the spend multiplier m and off-hours shift s."""

    min_rows: int = 3
    high_multiplier: int = 5
    high_shift: int = 20
    medium_multiplier: int = 3
    medium_shift: int = 15
    high_label: str = "HIGH RISK - Likely Takeover"
    medium_label: str = "MEDIUM RISK - Investigate"
    normal_label: str = "Normal Behavior"
    cutoff: dt.date = CUTOFF


@dataclass(frozen=True)
class SpikeRules:
    """Trailing-window spike labels on the rounded spike ratio."""

    rows: int = 7
    spike: float = 2.0
    elevated: float = 1.5
    spike_label: str = "Spike Detected"
    elevated_label: str = "Elevated"
    normal_label: str = "Normal"


@dataclass(frozen=True)
class VelocityRules:
    """Back-to-back transaction pairs at most `max_gap_minutes` apart."""

    max_gap_minutes: int = 60
    min_pairs: int = 5
    top: int = 50
    # Width of the time slices a customer's history is split into for ordering work.
    slice_seconds: int = 7 * 86_400


@dataclass(frozen=True)
class KpiLabels:
    """Metric names of the executive report, in report order."""

    reviewed: str = "TOTAL TRANSACTIONS REVIEWED"
    exposure: str = "TOTAL FRAUD EXPOSURE (USD)"
    rate: str = "FRAUD RATE (%)"
    channel: str = "HIGHEST RISK CHANNEL"
    fraud_type: str = "HIGHEST RISK FRAUD TYPE"
    freeze: str = "ACCOUNTS RECOMMENDED FOR FREEZE"
    freeze_rate: int = 70
    freeze_amount: int = 50_000


DEFAULT_SCORECARD = Scorecard()
DEFAULT_ACTIONS = ActionRules()
DEFAULT_SHIFT = ShiftRules()
DEFAULT_SPIKES = SpikeRules()
DEFAULT_VELOCITY = VelocityRules()
DEFAULT_BANDS = HourBands()
DEFAULT_KPIS = KpiLabels()


@dataclass(frozen=True)
class Thresholds:
    """All rule sets together, for running the full investigation."""

    bands: HourBands = field(default_factory=HourBands)
    scorecard: Scorecard = field(default_factory=Scorecard)
    actions: ActionRules = field(default_factory=ActionRules)
    shift: ShiftRules = field(default_factory=ShiftRules)
    spikes: SpikeRules = field(default_factory=SpikeRules)
    velocity: VelocityRules = field(default_factory=VelocityRules)
    kpis: KpiLabels = field(default_factory=KpiLabels)
