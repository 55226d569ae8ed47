"""Series profiles, verdicts and recommended actions.

A profile is one aggregate pass over the analyzed rows of each series: state
counts and which rules ever fired.  Verdicts and actions are ordered ``when``
chains over the profile, so they apply to every series at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    ACTIONS,
    BLACKOUT,
    FAIL,
    PASS,
    PASS_WITH_WARNING,
    RED,
    RULE_LABELS,
    YELLOW,
    SeriesLayout,
    VerdictSettings,
)
from ..functions.exprs import count_where, round_half_even, safe_ratio
from .rules import rule_column

PROFILE_COLUMNS = (
    "scenario_id",
    "total_count",
    "fail_count",
    "critical_count",
    "warning_count",
    "fail_ratio",
    "critical_ratio",
    "warning_ratio",
    "has_latency",
    "has_loss",
    "has_alarm",
    "has_measurement_loss",
    "has_interference",
)

VERDICT_COLUMNS = (
    "scenario_id",
    "total_count",
    "fail_count",
    "critical_count",
    "warning_count",
    "fail_ratio",
    "critical_ratio",
    "warning_ratio",
    "final_result",
    "final_reason",
    "recommended_action_actual",
    "all_reasons",
)


def fired(label: str) -> str:
    return f"fired_{label}"


ESCALATION_COUNTS = ("anomaly_count", "affected_cells")


def profile_series(
    analyzed: DataFrame, layout: SeriesLayout = SeriesLayout(), escalation: bool = False
) -> DataFrame:
    """Per series: state counts, exact ratios, rule families that fired.

    Needs ``state`` and the ``r_<label>`` rule booleans.  Also keeps one
    ``fired_<label>`` boolean per rule for the reason list and root cause.
    With ``escalation`` the same pass also counts anomalous rows and the
    distinct cells they touch (``ESCALATION_COUNTS``).
    """
    keys = list(layout.keys)
    extra = []
    if escalation:
        anomalous = F.col("anomaly_flag") == 1
        extra = [
            count_where(anomalous).alias("anomaly_count"),
            F.count_distinct(F.when(anomalous, F.col("cell_id"))).cast("long").alias("affected_cells"),
        ]
    agg = analyzed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_count"),
        count_where(F.col("state") == BLACKOUT).alias("fail_count"),
        count_where(F.col("state") == RED).alias("critical_count"),
        count_where(F.col("state") == YELLOW).alias("warning_count"),
        *[F.bool_or(F.col(rule_column(label))).alias(fired(label)) for label in RULE_LABELS],
        *extra,
    )

    def f(label: str) -> Column:
        return F.col(fired(label))

    return agg.select(
        *keys,
        "total_count",
        "fail_count",
        "critical_count",
        "warning_count",
        safe_ratio(F.col("fail_count"), F.col("total_count")).alias("fail_ratio"),
        safe_ratio(F.col("critical_count"), F.col("total_count")).alias("critical_ratio"),
        safe_ratio(F.col("warning_count"), F.col("total_count")).alias("warning_ratio"),
        (f("latency_high") | f("latency_spike")).alias("has_latency"),
        (f("packet_loss_high") | f("packet_loss_jump")).alias("has_loss"),
        f("alarm_detected").alias("has_alarm"),
        f("measurement_loss").alias("has_measurement_loss"),
        f("interference_event").alias("has_interference"),
        *[fired(label) for label in RULE_LABELS],
        *[c for c in ESCALATION_COUNTS if c in agg.columns],
    )


def profile_from_counts(counts: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """The profile of ``profile_series`` from kept counts per series.

    ``counts`` has ``total_count``, ``fail_count``, ``critical_count``,
    ``warning_count`` and ``hits_<label>`` per rule, as maintained by an
    incremental (streaming) run.
    """
    keys = list(layout.keys)

    def f(label: str) -> Column:
        return F.col(f"hits_{label}") > 0

    return counts.select(
        *keys,
        *[F.col(c).cast("long").alias(c) for c in ("total_count", "fail_count", "critical_count", "warning_count")],
        safe_ratio(F.col("fail_count"), F.col("total_count")).alias("fail_ratio"),
        safe_ratio(F.col("critical_count"), F.col("total_count")).alias("critical_ratio"),
        safe_ratio(F.col("warning_count"), F.col("total_count")).alias("warning_ratio"),
        (f("latency_high") | f("latency_spike")).alias("has_latency"),
        (f("packet_loss_high") | f("packet_loss_jump")).alias("has_loss"),
        f("alarm_detected").alias("has_alarm"),
        f("measurement_loss").alias("has_measurement_loss"),
        f("interference_event").alias("has_interference"),
        *[f(label).alias(fired(label)) for label in RULE_LABELS],
    )


def _verdict_and_reason(s: VerdictSettings) -> tuple[Column, Column]:
    lat, loss, alarm = F.col("has_latency"), F.col("has_loss"), F.col("has_alarm")
    mloss, intf = F.col("has_measurement_loss"), F.col("has_interference")
    blackout = F.col("fail_count") > 0
    warn_heavy = F.col("warning_ratio") >= s.fail_warning_ratio
    crit_heavy = F.col("critical_ratio") >= s.fail_critical_ratio
    compound = (lat & loss & alarm) | (lat & intf)
    any_warning = (F.col("critical_count") > 0) | (F.col("warning_count") > 0)

    verdict = (
        F.when(blackout | warn_heavy | crit_heavy | compound, F.lit(FAIL))
        .when(any_warning, F.lit(PASS_WITH_WARNING))
        .otherwise(F.lit(PASS))
    )
    pct_w = f"{s.fail_warning_ratio:.0%}"
    pct_c = f"{s.fail_critical_ratio:.0%}"
    reason = (
        F.when(blackout & mloss, F.lit("Blackout: probe measurements lost (signal loss)"))
        .when(blackout & alarm & intf, F.lit("Blackout: repeated alarms under interference"))
        .when(blackout & loss, F.lit("Blackout: sustained packet-loss degradation"))
        .when(blackout & lat, F.lit("Blackout: sustained latency degradation"))
        .when(blackout, F.lit("Blackout: 30 or more severe measurements in a row"))
        .when(warn_heavy & lat & loss, F.lit(f"Warning share at or above {pct_w} from latency and packet loss"))
        .when(warn_heavy & lat, F.lit(f"Warning share at or above {pct_w} from latency"))
        .when(warn_heavy & loss, F.lit(f"Warning share at or above {pct_w} from packet loss"))
        .when(warn_heavy, F.lit(f"Warning share at or above {pct_w}"))
        .when(crit_heavy & alarm & intf, F.lit(f"Critical share at or above {pct_c} with alarms under interference"))
        .when(crit_heavy, F.lit(f"Critical share at or above {pct_c}"))
        .when(compound, F.lit("Compound violation: latency with loss and alarms, or latency with interference"))
        .when(F.col("critical_count") > 0, F.lit("Critical measurements present, below the failure limits"))
        .when(F.col("warning_count") > 0, F.lit("Only warning-level measurements present"))
        .otherwise(F.lit("All measurements within normal limits"))
    )
    return verdict, reason


def _action(verdict: Column, s: VerdictSettings) -> Column:
    lat, loss, alarm = F.col("has_latency"), F.col("has_loss"), F.col("has_alarm")
    mloss, intf = F.col("has_measurement_loss"), F.col("has_interference")
    is_fail = verdict == FAIL
    is_warn = verdict == PASS_WITH_WARNING
    halt = (alarm & intf) | ((F.col("fail_ratio") >= s.halt_fail_ratio) & loss) | (
        F.col("critical_ratio") >= s.halt_critical_ratio
    )
    return (
        F.when(mloss, F.lit("CELL_SHUTDOWN"))
        .when(is_fail & halt, F.lit("EMERGENCY_HALT"))
        .when(is_fail & loss & ~lat, F.lit("FIELD_INSPECTION"))
        .when(is_fail, F.lit("NOC_ESCALATION"))
        .when(is_warn & (F.col("critical_ratio") > 0), F.lit("PARAMETER_OPTIMIZATION"))
        .when(is_warn & (F.col("warning_ratio") >= s.monitor_warning_ratio), F.lit("ENHANCED_MONITORING"))
        .otherwise(F.lit("NO_ACTION"))
    )


def judge(
    profile: DataFrame,
    settings: VerdictSettings = VerdictSettings(),
    keep_profile: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Verdict, reason and action per series from its profile.

    Decisions use exact ratios; the output ratios are rounded to 3 decimals.
    With ``keep_profile`` the exact ratios and rule flags are kept as
    ``exact_*`` and ``fired_*`` columns for later decisions; ``carry`` names
    other columns of the profile to keep.
    """
    verdict, reason = _verdict_and_reason(settings)
    labels = F.array_compact(F.array(*[F.when(F.col(fired(label)), F.lit(label)) for label in RULE_LABELS]))
    out = profile.withColumn("final_result", verdict)
    out = out.withColumn("final_reason", reason).withColumn(
        "recommended_action_actual", _action(F.col("final_result"), settings)
    )
    out = out.withColumn("all_reasons", labels)
    rounded = [round_half_even(F.col(c), 3).alias(c) for c in ("fail_ratio", "critical_ratio", "warning_ratio")]
    base = [
        "scenario_id",
        "total_count",
        "fail_count",
        "critical_count",
        "warning_count",
        *rounded,
        "final_result",
        "final_reason",
        "recommended_action_actual",
        "all_reasons",
        *carry,
    ]
    if keep_profile:
        extra = [F.col(c).alias(f"exact_{c}") for c in ("fail_ratio", "critical_ratio", "warning_ratio")]
        extra += [c for c in PROFILE_COLUMNS if c.startswith("has_")]
        extra += [fired(label) for label in RULE_LABELS]
        extra += [c for c in ESCALATION_COUNTS if c in profile.columns]
        return out.select(*base, *extra)
    return out.select(*base)


def action_rank(action: Column) -> Column:
    """Rank 0..6 of an action; unknown or NULL actions rank 0."""
    pairs = []
    for i, a in enumerate(ACTIONS):
        pairs += [F.lit(a), F.lit(i)]
    ranks = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(ranks, F.coalesce(action, F.lit(""))), F.lit(0)).cast("long")
