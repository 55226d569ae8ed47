"""Tunable parameters of the monitoring jobs.

Every threshold the rules, states, verdicts, SPC and data-quality checks use is
a field of a frozen dataclass, so a job can be re-run with other limits without
touching the logic.  The defaults are the limits of the cell KPI workload.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column names of a measurement row, in table order.
MEASUREMENT_COLUMNS = (
    "timestamp",
    "measurement_time",
    "measurement_hour",
    "region_id",
    "cell_id",
    "sector_id",
    "measurement_type",
    "cell_priority",
    "neighbor_cell_id",
    "scenario_id",
    "latency_ms",
    "jitter_ms",
    "packet_loss_pct",
    "alarm_code",
    "interference_flag",
)

KPI_COLUMNS = ("latency_ms", "jitter_ms", "packet_loss_pct")

# Anomaly rule labels, in rule order; reasons are joined in this order.
RULE_LABELS = (
    "latency_high",
    "latency_spike",
    "packet_loss_high",
    "packet_loss_jump",
    "alarm_detected",
    "measurement_loss",
    "interference_event",
    "peak_hour_congestion",
    "priority_cell_degradation",
)

# Health states.
GREEN, YELLOW, RED, RECOVERING, BLACKOUT = "GREEN", "YELLOW", "RED", "RECOVERING", "BLACKOUT"
WARNING_STATES = (YELLOW, RED, BLACKOUT)

# Verdicts.
PASS, PASS_WITH_WARNING, FAIL = "PASS", "PASS_WITH_WARNING", "FAIL"

# Recommended actions, in rank order 0..6 (the rank is used for action gaps).
ACTIONS = (
    "NO_ACTION",
    "ENHANCED_MONITORING",
    "PARAMETER_OPTIMIZATION",
    "FIELD_INSPECTION",
    "NOC_ESCALATION",
    "CELL_SHUTDOWN",
    "EMERGENCY_HALT",
)

# Release gates, from most to least severe.
GATES = ("BLOCKED", "REVIEW_REQUIRED", "MONITORING_REQUIRED", "READY")

VALID_MEASUREMENT_TYPES = ("VOICE", "DATA", "VIDEO", "IOT")


@dataclass(frozen=True)
class SeriesLayout:
    """How measurements form series: the key columns and the order column.

    ``order_chunk`` and ``window_chunk`` bound the work of one task.  Rows are
    numbered per series in slices of ``order_chunk`` order values and windows
    run over slices of ``window_chunk`` consecutive rows, so one very long
    series is spread over many tasks instead of landing in one.
    """

    keys: tuple[str, ...] = ("scenario_id",)
    order: str = "timestamp"
    order_chunk: int = 1 << 20
    window_chunk: int = 1 << 16


@dataclass(frozen=True)
class RuleThresholds:
    """Inclusive limits of the nine anomaly rules."""

    latency_high: float = 18.0
    latency_spike: float = 5.0
    packet_loss_high: float = 3.0
    packet_loss_jump: float = 1.0
    measurement_loss_jitter: float = 0.1
    peak_hour_from: int = 18
    peak_hour_to: int = 22
    peak_hour_latency: float = 15.0
    priority_min: int = 4
    priority_type: str = "DATA"
    priority_latency: float = 14.0


@dataclass(frozen=True)
class FeatureSettings:
    """Trailing window length of the rolling baselines."""

    window_rows: int = 20


@dataclass(frozen=True)
class StateSettings:
    """Severe rows in a row that escalate to BLACKOUT."""

    blackout_run: int = 30


@dataclass(frozen=True)
class VerdictSettings:
    """Ratio limits of the verdict and action policy."""

    fail_warning_ratio: float = 0.40
    fail_critical_ratio: float = 0.02
    halt_fail_ratio: float = 0.05
    halt_critical_ratio: float = 0.10
    monitor_warning_ratio: float = 0.03


@dataclass(frozen=True)
class EscalationSettings:
    min_anomalies: int = 3
    fail_points: int = 50
    rule_spread: int = 3
    rule_points: int = 30
    cell_spread: int = 3
    cell_points: int = 20
    anomaly_cap: int = 50
    urgent: int = 80
    high: int = 50
    medium: int = 30
    deadline: str = "T+2h"


@dataclass(frozen=True)
class SlaSettings:
    latency_limit: float = 20.0
    loss_limit: float = 3.0
    cumulative_limit: float = 1000.0
    reconcile_tolerance: float = 1.0


@dataclass(frozen=True)
class SpecLimit:
    param: str
    lsl: float
    usl: float


DEFAULT_SPEC_LIMITS = (
    SpecLimit("latency_ms", 3.0, 20.0),
    SpecLimit("jitter_ms", 0.5, 8.0),
    SpecLimit("packet_loss_pct", 0.0, 3.0),
)


@dataclass(frozen=True)
class QualitySettings:
    """Data-quality checks and weights."""

    required: tuple[str, ...] = (
        "timestamp",
        "region_id",
        "cell_id",
        "sector_id",
        "scenario_id",
        "latency_ms",
        "jitter_ms",
        "packet_loss_pct",
        "alarm_code",
        "interference_flag",
    )
    latency_delay_ms: int = 50
    jitter_delay_ms: int = 10
    ranges: tuple[tuple[str, float, float], ...] = (
        ("latency_ms", 0.0, 10000.0),
        ("jitter_ms", 0.0, 1000.0),
        ("packet_loss_pct", 0.0, 100.0),
        ("alarm_code", 0.0, 999.0),
    )
    flag_column: str = "interference_flag"
    flag_values: tuple[int, ...] = (0, 1)
    weights: tuple[float, float, float, float] = (0.30, 0.25, 0.20, 0.25)
    grades: tuple[tuple[float, str], ...] = ((95.0, "A"), (85.0, "B"), (70.0, "C"))


@dataclass(frozen=True)
class Settings:
    """All settings of one monitoring run."""

    layout: SeriesLayout = field(default_factory=SeriesLayout)
    rules: RuleThresholds = field(default_factory=RuleThresholds)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    states: StateSettings = field(default_factory=StateSettings)
    verdicts: VerdictSettings = field(default_factory=VerdictSettings)
    escalation: EscalationSettings = field(default_factory=EscalationSettings)
    sla: SlaSettings = field(default_factory=SlaSettings)
    quality: QualitySettings = field(default_factory=QualitySettings)


DEFAULT = Settings()
