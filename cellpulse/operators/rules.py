"""The nine anomaly rules, the anomaly flag and the reason text.

Each rule is a boolean column named ``r_<label>``.  A rule with a missing
input is false, except ``alarm_detected``, where a missing code fires.  Rules
whose optional input columns are absent are constant false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import RULE_LABELS, RuleThresholds
from ..functions.exprs import holds

RULE_VALUE_COLUMN = {
    "latency_high": "latency_ms",
    "latency_spike": "latency_diff",
    "packet_loss_high": "packet_loss_pct",
    "packet_loss_jump": "packet_loss_diff",
    "alarm_detected": "alarm_code",
    "measurement_loss": "jitter_ms",
    "interference_event": "interference_flag",
    "peak_hour_congestion": "latency_ms",
    "priority_cell_degradation": "latency_ms",
}


def rule_column(label: str) -> str:
    return f"r_{label}"


def rule_predicates(columns: list[str], t: RuleThresholds = RuleThresholds()) -> dict[str, Column]:
    """Boolean expression of each rule, keyed by label."""
    has = set(columns).__contains__
    c = F.col
    preds = {
        "latency_high": holds(c("latency_ms") >= t.latency_high),
        "latency_spike": holds(F.abs(c("latency_diff")) >= t.latency_spike),
        "packet_loss_high": holds(c("packet_loss_pct") >= t.packet_loss_high),
        "packet_loss_jump": holds(c("packet_loss_diff") >= t.packet_loss_jump),
        "alarm_detected": ~c("alarm_code").eqNullSafe(0),
        "measurement_loss": holds(c("jitter_ms") <= t.measurement_loss_jitter),
        "interference_event": c("interference_flag").eqNullSafe(1),
    }
    if has("measurement_hour"):
        preds["peak_hour_congestion"] = holds(
            c("measurement_hour").between(t.peak_hour_from, t.peak_hour_to)
            & (c("latency_ms") >= t.peak_hour_latency)
        )
    else:
        preds["peak_hour_congestion"] = F.lit(False)
    if has("cell_priority") and has("measurement_type"):
        preds["priority_cell_degradation"] = holds(
            (c("cell_priority") >= t.priority_min)
            & (c("measurement_type") == t.priority_type)
            & (c("latency_ms") >= t.priority_latency)
        )
    else:
        preds["priority_cell_degradation"] = F.lit(False)
    return preds


def add_rules(df: DataFrame, t: RuleThresholds = RuleThresholds()) -> DataFrame:
    """Add ``r_<label>`` booleans, ``anomaly_flag`` (0/1) and ``anomaly_reason``."""
    preds = rule_predicates(df.columns, t)
    out = df.select("*", *[preds[label].alias(rule_column(label)) for label in RULE_LABELS])
    labels = F.array_compact(
        F.array(*[F.when(F.col(rule_column(label)), F.lit(label)) for label in RULE_LABELS])
    )
    any_rule = F.greatest(*[F.col(rule_column(label)) for label in RULE_LABELS])
    return out.withColumns(
        {
            "anomaly_flag": F.when(any_rule, F.lit(1)).otherwise(F.lit(0)),
            "anomaly_reason": F.when(any_rule, F.array_join(labels, "|")).otherwise(F.lit("normal")),
        }
    )
