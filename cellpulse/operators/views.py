"""Aggregates and look-ups over the analyzed table.

Each function takes the analyzed table (with the ``r_<label>`` rule booleans
where it needs them) and returns one report table.  Grouped aggregates run
with map-side partial aggregation, so a hot series costs one task per input
split, not one task for the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RULE_LABELS
from ..functions.exprs import count_where, round_half_even, safe_ratio
from .rules import RULE_VALUE_COLUMN, rule_column


def anomaly_counts(analyzed: DataFrame) -> DataFrame:
    return analyzed.groupBy("scenario_id").agg(count_where(F.col("anomaly_flag") == 1).alias("anomaly_count"))


def rule_distribution(analyzed: DataFrame) -> DataFrame:
    """Nine rows, one per rule label, with its hit count (0 included)."""
    hits = analyzed.agg(*[count_where(F.col(rule_column(label))).alias(label) for label in RULE_LABELS])
    stacked = hits.unpivot([], list(RULE_LABELS), "rule", "hit_count")
    return stacked.select("rule", F.col("hit_count").cast("long"))


def rule_hits(analyzed: DataFrame, label: str) -> DataFrame:
    """Rows where one rule fires, with the value the rule tested."""
    value = RULE_VALUE_COLUMN[label]
    return analyzed.where(F.col(rule_column(label))).select("scenario_id", "timestamp", value)


def anomaly_ratio_by_series(analyzed: DataFrame) -> DataFrame:
    agg = analyzed.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("total_count"), count_where(F.col("anomaly_flag") == 1).alias("anomaly_count")
    )
    return agg.withColumn(
        "anomaly_ratio", round_half_even(safe_ratio(F.col("anomaly_count"), F.col("total_count")), 4)
    )


def anomaly_by_cell(analyzed: DataFrame) -> DataFrame:
    agg = (
        analyzed.where(F.col("cell_id").isNotNull())
        .groupBy("scenario_id", "cell_id")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            count_where(F.col("anomaly_flag") == 1).alias("anomaly_count"),
            F.avg("latency_ms").alias("avg_latency"),
            F.max("latency_ms").alias("max_latency"),
        )
    )
    return agg.select(
        "scenario_id",
        "cell_id",
        "total_count",
        "anomaly_count",
        round_half_even(safe_ratio(F.col("anomaly_count"), F.col("total_count")), 4).alias("anomaly_ratio"),
        round_half_even(F.col("avg_latency"), 2).alias("avg_latency"),
        "max_latency",
    )


def sector_health(analyzed: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("anomaly_reason"), F.lit(""))
    agg = (
        analyzed.where(F.col("sector_id").isNotNull())
        .groupBy("scenario_id", "sector_id")
        .agg(
            count_where(reason.contains("measurement_loss")).alias("loss_count"),
            count_where(reason.contains("alarm_detected")).alias("alarm_count"),
            count_where(reason.contains("interference_event")).alias("interference_count"),
            F.avg("jitter_ms").alias("avg_jitter"),
            F.avg("latency_ms").alias("avg_latency"),
        )
    )
    return agg.select(
        "scenario_id",
        "sector_id",
        "loss_count",
        "alarm_count",
        "interference_count",
        round_half_even(F.col("avg_jitter"), 2).alias("avg_jitter"),
        round_half_even(F.col("avg_latency"), 2).alias("avg_latency"),
    )


def anomaly_by_type(analyzed: DataFrame) -> DataFrame:
    agg = (
        analyzed.where(F.col("measurement_type").isNotNull())
        .groupBy("scenario_id", "measurement_type")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            count_where(F.col("anomaly_flag") == 1).alias("anomaly_count"),
            F.avg("latency_ms").alias("avg_latency"),
            F.avg(F.when(F.col("anomaly_flag") == 1, F.col("latency_ms"))).alias("anomaly_avg_latency"),
        )
    )
    return agg.select(
        "scenario_id",
        "measurement_type",
        "total_count",
        "anomaly_count",
        round_half_even(F.col("avg_latency"), 2).alias("avg_latency"),
        round_half_even(F.col("anomaly_avg_latency"), 2).alias("anomaly_avg_latency"),
    )


def priority_cell_activity(analyzed: DataFrame, min_priority: int = 4) -> DataFrame:
    agg = (
        analyzed.where((F.col("cell_priority") >= min_priority) & F.col("cell_id").isNotNull())
        .groupBy("scenario_id", "cell_id", "cell_priority")
        .agg(
            F.count(F.lit(1)).alias("measurement_count"),
            F.avg("latency_ms").alias("avg_latency"),
            F.max("latency_ms").alias("max_latency"),
            count_where(F.col("anomaly_flag") == 1).alias("anomaly_count"),
        )
    )
    return agg.select(
        "scenario_id",
        "cell_id",
        "cell_priority",
        "measurement_count",
        round_half_even(F.col("avg_latency"), 2).alias("avg_latency"),
        "max_latency",
        "anomaly_count",
    )


def cell_hotspots(analyzed: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Cells over the chosen series (all when ``series`` is None)."""
    rows = analyzed.where(F.col("cell_id").isNotNull())
    if series is not None:
        rows = rows.where(F.col("scenario_id").isin(list(series)))
    agg = rows.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        count_where(F.col("anomaly_flag") == 1).alias("anomaly_count"),
        F.avg("latency_ms").alias("avg_latency"),
        F.max("latency_ms").alias("max_latency"),
        F.avg("packet_loss_pct").alias("avg_packet_loss"),
    )
    return agg.select(
        "cell_id",
        "total_count",
        "anomaly_count",
        round_half_even(safe_ratio(F.col("anomaly_count"), F.col("total_count")), 4).alias("anomaly_ratio"),
        round_half_even(F.col("avg_latency"), 2).alias("avg_latency"),
        "max_latency",
        round_half_even(F.col("avg_packet_loss"), 2).alias("avg_packet_loss"),
    )


def kpi_timeline(analyzed: DataFrame, series: Sequence[str]) -> DataFrame:
    return analyzed.where(F.col("scenario_id").isin(list(series))).select(
        "scenario_id", "timestamp", "measurement_time", "latency_ms", "jitter_ms", "packet_loss_pct", "state"
    )
