"""Loading results into the relational results database over JDBC.

Each of the eight stored tables gets a projection that follows its stored
schema, plus ``created_at`` (the load time).  A load empties the table and
writes the new rows (``truncate`` keeps the table definition), even when the
result is empty.  When no database is configured or reachable the load is
skipped and reported as such.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

URL_SETTING = "spark.cellpulse.jdbc.url"

# Stored columns of each results table, in table order (``created_at`` is added on load).
TABLE_COLUMNS = {
    "measurement_events": (
        "timestamp", "measurement_time", "measurement_hour", "region_id", "cell_id", "sector_id",
        "scenario_id", "measurement_type", "cell_priority", "neighbor_cell_id", "latency_ms", "jitter_ms",
        "packet_loss_pct", "alarm_code", "interference_flag", "latency_roll_mean", "latency_roll_std",
        "latency_diff", "packet_loss_diff", "anomaly_flag", "anomaly_reason", "state",
    ),
    "scenario_judgements": (
        "scenario_id", "total_count", "fail_count", "critical_count", "warning_count", "fail_ratio",
        "critical_ratio", "warning_ratio", "final_result", "final_reason", "recommended_action",
    ),
    "validation_results": (
        "scenario_id", "description", "expected_final_result", "actual_final_result", "expected_action",
        "actual_action", "action_gap", "result_match", "action_match", "keyword_match", "ratio_match",
        "validation_score", "overall_match", "release_gate",
    ),
    "spc_analysis": (
        "scenario_id", "param", "cpk", "ppk", "mean", "sigma", "ucl", "lcl", "rule1_count", "ooc_count",
    ),
    "root_cause_analysis": ("scenario_id", "primary_cause", "secondary_signal", "confidence", "evidence"),
    "batch_kpi_summary": (
        "scenario_id", "cell_id", "summary_date", "total_measurement_count", "voice_count",
        "voice_avg_latency", "data_count", "data_avg_latency", "video_count", "video_avg_latency",
        "iot_count", "iot_avg_latency", "total_avg_latency", "avg_packet_loss", "max_latency",
        "min_latency", "sla_violation_count",
    ),
    "batch_escalation_candidates": (
        "scenario_id", "anomaly_count", "unique_rule_violations", "affected_cells", "final_result",
        "recommended_action", "priority_score", "priority", "escalation_status", "response_deadline",
    ),
    "dq_assessment": ("dimension", "score", "grade"),
}

# Renames from result columns to stored columns.
_RENAMES = {"scenario_judgements": {"recommended_action_actual": "recommended_action"}}


def project(table: str, result: DataFrame) -> DataFrame:
    """The stored projection of a result, with ``created_at``."""
    renamed = result
    for old, new in _RENAMES.get(table, {}).items():
        if old in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    return renamed.select(*TABLE_COLUMNS[table], F.current_timestamp().alias("created_at"))


def database_url(spark: SparkSession, url: str | None = None) -> str | None:
    return url or spark.conf.get(URL_SETTING, None)


def reachable(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> bool:
    """Whether a JDBC connection to ``url`` can be opened from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    try:
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        conn.close()
        return True
    except Exception as exc:  # any driver or network failure means "not reachable"
        log.warning("results database not reachable: %s", str(exc).splitlines()[0][:200])
        return False


def reload_tables(
    spark: SparkSession,
    results: dict[str, DataFrame],
    url: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    connections: int = 16,
) -> tuple[bool, dict[str, DataFrame]]:
    """Truncate and reload each table from its result, over at most ``connections`` connections at a time.

    Returns whether the load ran, and the stored projections (loaded or not).
    """
    projections = {name: project(name, df) for name, df in results.items()}
    url = database_url(spark, url)
    if not url or not reachable(spark, url, properties):
        log.warning("results database load skipped: no reachable database configured (%s)", URL_SETTING)
        return False, projections
    for name, df in projections.items():
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .option("numPartitions", str(connections))
            .options(**(properties or {}))
            .mode("overwrite")
            .save()
        )
    return True, projections
