"""Batch health checks: cell summary, SLA check, escalation, reconciliation.

All are grouped aggregates with map-side partial aggregation plus joins of
per-series tables; nothing loops over series on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FAIL, RULE_LABELS, VALID_MEASUREMENT_TYPES, EscalationSettings, SlaSettings
from ..functions.exprs import count_where, round_half_even
from .rules import rule_column

CELL_SUMMARY_INPUT = ["cell_id", "measurement_type", "measurement_time", "latency_ms", "packet_loss_pct"]


def cell_kpi_summary(series_rows: DataFrame, sla: SlaSettings = SlaSettings()) -> DataFrame:
    """Per (series, cell) over canonical rows with a cell id."""
    rows = series_rows.where(F.col("cell_id").isNotNull())
    per_type = []
    for t in VALID_MEASUREMENT_TYPES:
        is_t = F.col("measurement_type") == t
        per_type += [
            count_where(is_t).alias(f"{t.lower()}_count"),
            F.avg(F.when(is_t, F.col("latency_ms"))).alias(f"_{t.lower()}_avg"),
        ]
    agg = rows.groupBy("scenario_id", "cell_id").agg(
        F.min_by("measurement_time", "timestamp").alias("_first_time"),
        F.count(F.lit(1)).alias("total_measurement_count"),
        *per_type,
        F.avg("latency_ms").alias("_avg_latency"),
        F.avg("packet_loss_pct").alias("_avg_loss"),
        F.max("latency_ms").alias("max_latency"),
        F.min("latency_ms").alias("min_latency"),
        count_where(F.col("latency_ms") > sla.latency_limit).alias("sla_violation_count"),
    )
    typed = []
    for t in VALID_MEASUREMENT_TYPES:
        n = t.lower()
        typed += [
            F.col(f"{n}_count"),
            F.coalesce(round_half_even(F.col(f"_{n}_avg"), 2), F.lit(0.0)).alias(f"{n}_avg_latency"),
        ]
    return agg.select(
        "scenario_id",
        "cell_id",
        F.to_date("_first_time").alias("summary_date"),
        "total_measurement_count",
        *typed,
        round_half_even(F.col("_avg_latency"), 2).alias("total_avg_latency"),
        round_half_even(F.col("_avg_loss"), 2).alias("avg_packet_loss"),
        "max_latency",
        "min_latency",
        "sla_violation_count",
    )


def sla_violations(summary: DataFrame, sla: SlaSettings = SlaSettings()) -> DataFrame:
    latency = F.coalesce(F.col("max_latency") > sla.latency_limit, F.lit(False))
    loss = F.coalesce(F.col("avg_packet_loss") > sla.loss_limit, F.lit(False))
    cumulative = F.coalesce(
        F.col("total_avg_latency") * F.col("total_measurement_count") > sla.cumulative_limit, F.lit(False)
    )
    return (
        summary.select(
            "scenario_id",
            "cell_id",
            "max_latency",
            "avg_packet_loss",
            F.lit(float(sla.latency_limit)).alias("sla_latency_limit"),
            latency.alias("latency_exceeded"),
            loss.alias("loss_exceeded"),
            cumulative.alias("noc_report_target"),
        )
        .where(F.col("latency_exceeded") | F.col("loss_exceeded") | F.col("noc_report_target"))
        .withColumn("check_status", F.when(F.col("latency_exceeded"), F.lit("ALERT")).otherwise(F.lit("SLA_REVIEW")))
    )


def escalation_candidates(
    analyzed: DataFrame, verdicts: DataFrame, s: EscalationSettings = EscalationSettings()
) -> DataFrame:
    """Needs the analyzed table with ``r_<label>`` rule booleans."""
    anomalous = analyzed.where(F.col("anomaly_flag") == 1)
    rule_spread = sum(
        (F.when(F.bool_or(F.col(rule_column(label))), 1).otherwise(0) for label in RULE_LABELS), F.lit(0)
    )
    per_series = anomalous.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        rule_spread.cast("long").alias("unique_rule_violations"),
        F.count_distinct("cell_id").alias("affected_cells"),
    )
    return _rank_candidates(per_series, verdicts, s)


def escalation_from_judged(judged: DataFrame, s: EscalationSettings = EscalationSettings()) -> DataFrame:
    """Candidates from verdicts judged with ``profile_series(escalation=True)``
    and ``keep_profile``: the counts come from the same aggregate pass as the
    verdicts, so the analyzed rows are read once."""
    return _candidates_with_reason(judged, s).drop("final_reason")


def escalation_status_from_judged(judged: DataFrame, s: EscalationSettings = EscalationSettings()) -> DataFrame:
    """``escalation_status`` in the same single pass (no join back to verdicts)."""
    return _candidates_with_reason(judged, s).select(
        "scenario_id",
        "priority_score",
        "priority",
        "anomaly_count",
        "affected_cells",
        "escalation_status",
        "final_result",
        "final_reason",
        F.col("recommended_action").alias("recommended_action_actual"),
    )


def _candidates_with_reason(judged: DataFrame, s: EscalationSettings) -> DataFrame:
    rule_spread = sum((F.when(F.col(f"fired_{label}"), 1).otherwise(0) for label in RULE_LABELS), F.lit(0))
    per_series = judged.where(F.col("anomaly_count") > 0).select(
        "scenario_id",
        "anomaly_count",
        rule_spread.cast("long").alias("unique_rule_violations"),
        "affected_cells",
        F.col("final_result").alias("_verdict"),
        F.col("recommended_action_actual").alias("_action"),
        "final_reason",
    )
    return _scored(per_series, s)


def _rank_candidates(per_series: DataFrame, verdicts: DataFrame, s: EscalationSettings) -> DataFrame:
    v = verdicts.select(
        "scenario_id",
        F.col("final_result").alias("_verdict"),
        F.col("recommended_action_actual").alias("_action"),
    )
    return _scored(per_series.join(v, "scenario_id", "left"), s).drop("final_reason")


def _scored(per_series: DataFrame, s: EscalationSettings) -> DataFrame:
    carried = ["final_reason"] if "final_reason" in per_series.columns else []
    joined = per_series.select(
        "scenario_id",
        "anomaly_count",
        "unique_rule_violations",
        F.col("affected_cells").cast("long").alias("affected_cells"),
        F.coalesce(F.col("_verdict"), F.lit("UNKNOWN")).alias("final_result"),
        F.coalesce(F.col("_action"), F.lit("UNKNOWN")).alias("recommended_action"),
        *carried,
    )
    kept = joined.where((F.col("anomaly_count") >= s.min_anomalies) | (F.col("final_result") == FAIL))
    score = (
        F.when(F.col("final_result") == FAIL, s.fail_points).otherwise(0)
        + F.when(F.col("unique_rule_violations") >= s.rule_spread, s.rule_points).otherwise(0)
        + F.when(F.col("affected_cells") >= s.cell_spread, s.cell_points).otherwise(0)
        + F.least(F.col("anomaly_count"), F.lit(s.anomaly_cap))
    ).cast("long")
    return (
        kept.withColumn("priority_score", score)
        .withColumn(
            "priority",
            F.when(F.col("priority_score") >= s.urgent, "URGENT")
            .when(F.col("priority_score") >= s.high, "HIGH")
            .when(F.col("priority_score") >= s.medium, "MEDIUM")
            .otherwise("LOW"),
        )
        .withColumn("escalation_status", F.lit("PENDING_REVIEW"))
        .withColumn("response_deadline", F.lit(s.deadline))
    )


def escalation_status(candidates: DataFrame, verdicts: DataFrame) -> DataFrame:
    v = verdicts.select("scenario_id", "final_result", "final_reason", "recommended_action_actual")
    return candidates.drop("final_result", "recommended_action").join(v, "scenario_id", "inner").select(
        "scenario_id",
        "priority_score",
        "priority",
        "anomaly_count",
        "affected_cells",
        "escalation_status",
        "final_result",
        "final_reason",
        "recommended_action_actual",
    )


def reconciliation(series_rows: DataFrame, summary: DataFrame, sla: SlaSettings = SlaSettings()) -> DataFrame:
    raw = series_rows.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("raw_measurement_count"),
        F.coalesce(F.sum("latency_ms"), F.lit(0.0)).alias("_raw_sum"),
    )
    rebuilt = summary.groupBy("scenario_id").agg(
        F.sum("total_measurement_count").alias("_summary_count"),
        F.sum(F.col("total_avg_latency") * F.col("total_measurement_count")).alias("_summary_sum"),
    )
    joined = raw.join(rebuilt, "scenario_id", "left")
    out = joined.select(
        "scenario_id",
        "raw_measurement_count",
        F.coalesce(F.col("_summary_count"), F.lit(0)).cast("long").alias("summary_measurement_count"),
        round_half_even(F.col("_raw_sum"), 2).alias("raw_total_latency"),
        round_half_even(F.coalesce(F.col("_summary_sum"), F.lit(0.0)), 2).alias("summary_total_latency"),
    )
    out = out.withColumn("count_match", F.col("raw_measurement_count") == F.col("summary_measurement_count"))
    out = out.withColumn(
        "latency_difference",
        round_half_even(F.abs(F.col("raw_total_latency") - F.col("summary_total_latency")), 4),
    )
    out = out.withColumn("latency_match", F.col("latency_difference") < sla.reconcile_tolerance)
    out = out.withColumn(
        "recon_status",
        F.when(F.col("count_match") & F.col("latency_match"), F.lit("PASS")).otherwise(F.lit("MISMATCH")),
    )
    return out.select(
        "scenario_id",
        "raw_measurement_count",
        "summary_measurement_count",
        "count_match",
        "raw_total_latency",
        "summary_total_latency",
        "latency_difference",
        "latency_match",
        "recon_status",
    )


def batch_summary(
    run_time, summary: DataFrame, violations: DataFrame, candidates: DataFrame, recon: DataFrame
) -> DataFrame:
    """One row of counts from the four batch results.

    Each result is reduced to (metric, value) rows, the four are stacked and
    folded into one row, so no join of the one-row aggregates is needed.
    """
    parts = [
        summary.agg(F.count(F.lit(1)).alias("kpi_summary_cells")),
        violations.agg(
            count_where(F.col("latency_exceeded")).alias("sla_latency_alerts"),
            count_where(F.col("loss_exceeded")).alias("sla_loss_alerts"),
        ),
        candidates.agg(
            F.count(F.lit(1)).alias("escalation_candidates"),
            count_where(F.col("priority") == "URGENT").alias("escalation_urgent"),
        ),
        recon.agg(
            count_where(F.col("recon_status") == "PASS").alias("recon_pass"),
            count_where(F.col("recon_status") == "MISMATCH").alias("recon_mismatch"),
        ),
    ]
    metrics = [c for p in parts for c in p.columns]
    stacked = None
    for p in parts:
        long_form = p.select(*[F.col(c).cast("long").alias(c) for c in p.columns]).unpivot(
            [], p.columns, "metric", "value"
        )
        stacked = long_form if stacked is None else stacked.unionByName(long_form)
    folded = stacked.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m) for m in metrics]
    )
    return folded.select(F.lit(run_time).cast("timestamp_ntz").alias("batch_run_time"), *metrics)
