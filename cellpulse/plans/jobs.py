"""Jobs: one function per result, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as Parquet (``kpi_measurements``,
``scenario_specs``, ``spec_limits``, ``fault_plan``, ``model_responses``,
``kpi_csv_lines``).  Each job builds one lazy plan from the raw tables and
returns it as a DataFrame; jobs whose result must be kept also publish it
to the shared work folder (see ``cellpulse.sources.store``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators import backtest as bt
from ..operators import diagnosis, health_checks, incidents, quality, recovery, reports, spc, states, validation, verdicts, views
from ..operators import drift, level_shifts as shifts
from ..operators import fault_spread as spread
from ..operators import gaps, network_report, precursors, seasonal
from ..operators import rule_impact as impact
from ..operators import verdict_history as history
from ..operators.analysis import ANALYZED_COLUMNS, analyzed_view, flag_rows, resolved_rows, warned_rows
from ..operators.features import FEATURE_COLUMNS
from ..operators.series import POS, canonical_rows
from ..session import work_dir
from ..sources import measurements, store, tables
from ..sources.csv_lines import parse_lines, read_export_folder

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- helpers


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the results of one input folder, inside the work folder."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(absolute.encode()).hexdigest()[:10]
    name = os.path.basename(absolute.rstrip("/")) or "input"
    return f"{work_dir(spark)}/cellpulse/{name}-{tag}"


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_measurements(spark, data_dir)


def _analyzed(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Analyzed rows with rule booleans and ``pos``, from flagged rows written once."""
    flagged = flag_rows(canonical_rows(_delivered(spark, data_dir), settings.layout), settings)
    stored = store.publish_and_read(flagged, f"{output_dir(spark, data_dir)}/flagged")
    return resolved_rows(stored, settings, keep_rules=True)


def _states(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """As ``_analyzed``, but only the key, position, anomaly flag and state of each row are written and returned."""
    flagged = flag_rows(canonical_rows(_delivered(spark, data_dir), settings.layout), settings).select(*states.RESOLVED_FROM)
    stored = store.publish_and_read(flagged, f"{output_dir(spark, data_dir)}/warning_states")
    return resolved_rows(stored, settings)


def _warned(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """As ``_analyzed``, but rows in no warning state have a NULL state: one pass over the rows."""
    return warned_rows(canonical_rows(_delivered(spark, data_dir), settings.layout), settings)


def _judged(analyzed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return verdicts.judge(verdicts.profile_series(analyzed, settings.layout), settings.verdicts, keep_profile=True)


def _stored_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts with their profile columns, written once (one small row per
    series) for jobs that read them more than once, so the analysis under
    them runs once instead of once per reader."""
    judged = _judged(_warned(spark, data_dir))
    return store.publish_and_read(judged, f"{output_dir(spark, data_dir)}/verdicts")


def _keeper(spark: SparkSession, data_dir: str, job: str):
    """Writes an intermediate table of a job below the work folder and reads it back."""

    def keep(table: DataFrame, name: str) -> DataFrame:
        return store.publish_and_read(table, f"{output_dir(spark, data_dir)}/{job}/{name}")

    return keep


def _public_verdicts(judged: DataFrame) -> DataFrame:
    return judged.select(*verdicts.VERDICT_COLUMNS)


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.load_specs(tables.read_raw_specs(spark, data_dir))


def _limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_spec_limits(spark, data_dir)


def _positioned_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return canonical_rows(_delivered(spark, data_dir), settings.layout)


# ---------------------------------------------------------------- measurements


def upsert_measurements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the delivered rows into the canonical measurement table (see
    ``cellpulse.sources.measurements.merge_measurements``); returns the table."""
    target = target or f"{output_dir(spark, data_dir)}/canonical_measurements"
    return measurements.merge_measurements(_delivered(spark, data_dir), target)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warned(spark, data_dir).select("scenario_id", "timestamp", *FEATURE_COLUMNS)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warned(spark, data_dir).select("scenario_id", "timestamp", "anomaly_flag", "anomaly_reason")


def health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _states(spark, data_dir).select("scenario_id", "timestamp", "state")


def final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.final_states(_states(spark, data_dir))


def warning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.warning_streaks(_warned(spark, data_dir))


def analyze_measurements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the analyzed table (replacing the previous one whole)."""
    target = target or f"{output_dir(spark, data_dir)}/analyzed"
    return analyzed_view(store.publish_and_read(_analyzed(spark, data_dir).select(*ANALYZED_COLUMNS, POS), target))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_counts(_warned(spark, data_dir))


def rule_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rule_distribution(_warned(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_distribution(_states(spark, data_dir))


def _rule_job(label: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return views.rule_hits(_warned(spark, data_dir), label)

    job.__name__ = f"rule_{label}"
    job.__doc__ = f"Measurements where the {label} rule fires, with the value it tested."
    return job


rule_latency_high = _rule_job("latency_high")
rule_latency_spike = _rule_job("latency_spike")
rule_packet_loss_high = _rule_job("packet_loss_high")
rule_packet_loss_jump = _rule_job("packet_loss_jump")
rule_alarm_detected = _rule_job("alarm_detected")
rule_measurement_loss = _rule_job("measurement_loss")
rule_interference_event = _rule_job("interference_event")
rule_peak_hour_congestion = _rule_job("peak_hour_congestion")
rule_priority_cell_degradation = _rule_job("priority_cell_degradation")


# ---------------------------------------------------------------- verdicts


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.profile_series(_warned(spark, data_dir)).select(*verdicts.PROFILE_COLUMNS)


def judge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _public_verdicts(_judged(_warned(spark, data_dir)))


def root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.root_causes(_judged(_warned(spark, data_dir)))


def load_scenario_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed expectations.  Rows whose keyword text is not a JSON array are
    counted (one aggregate over the specs) and reported: they require no
    keywords, which engineers usually did not mean."""
    unparsed = validation.count_unparsed_keywords(tables.read_raw_specs(spark, data_dir)).first()[0]
    if unparsed:
        log.warning("%d expectation rows have keyword text that is not a JSON array; they require no keywords", unparsed)
    return _specs(spark, data_dir)


def unparsed_keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many spec rows have keyword text that is not a JSON array."""
    return validation.count_unparsed_keywords(tables.read_raw_specs(spark, data_dir))


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules cause wrong verdicts: all series judged with each rule switched off."""
    judged = impact.verdicts_without_rules(_positioned_rows(spark, data_dir))
    return impact.rule_impact(judged, _specs(spark, data_dir))


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What operations knew when: each change of a series' verdict or action, by the day that brought it."""
    return history.verdict_history(_delivered(spark, data_dir), _keeper(spark, data_dir, "verdict_history"))


def _validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(_specs(spark, data_dir), _judged(_warned(spark, data_dir)))


def validate_expectations(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or f"{output_dir(spark, data_dir)}/validation"
    return store.publish_and_read(_validation(spark, data_dir), target)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.quality_summary(_validation(spark, data_dir))


def release_gate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = _stored_verdicts(spark, data_dir)
    return validation.release_gate_board(validation.validate(_specs(spark, data_dir), judged), judged)


def _judged_for_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts plus escalation counts from one aggregate pass."""
    profile = verdicts.profile_series(_warned(spark, data_dir), DEFAULT.layout, escalation=True)
    return verdicts.judge(profile, DEFAULT.verdicts, keep_profile=True)


def escalation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_checks.escalation_from_judged(_judged_for_escalation(spark, data_dir))


def escalation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_checks.escalation_status_from_judged(_judged_for_escalation(spark, data_dir))


# ---------------------------------------------------------------- views


def anomaly_ratio_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_ratio_by_series(_warned(spark, data_dir))


def anomaly_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_by_cell(_warned(spark, data_dir))


def sector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.sector_health(_warned(spark, data_dir))


def anomaly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_by_type(_warned(spark, data_dir))


def priority_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.priority_cell_activity(_warned(spark, data_dir))


def cell_hotspots(spark: SparkSession, data_dir: str, series: list[str] | None = None) -> DataFrame:
    return views.cell_hotspots(_warned(spark, data_dir), series)


def cell_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = incidents.GAP_MINUTES) -> DataFrame:
    """Severe measurements of all series in a cell, grouped into incidents."""
    intervals = incidents.severe_intervals(_warned(spark, data_dir), gap_minutes)
    stored = store.publish_and_read(intervals, f"{output_dir(spark, data_dir)}/severe_intervals")
    return incidents.cell_incidents(stored, gap_minutes)


def fault_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident from which each cell incident spread, through cells that share a neighbour."""
    return spread.fault_spread(_warned(spark, data_dir), _keeper(spark, data_dir, "fault_spread"))


def incident_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last normal measurement before each cell incident and the first one after it."""
    keep = _keeper(spark, data_dir, "incident_recovery")
    analyzed = _warned(spark, data_dir)
    columns = [c for c in analyzed.columns if c.startswith("r_")]
    rows = keep(
        analyzed.select("cell_id", "measurement_time", "scenario_id", "timestamp", "latency_ms", "anomaly_flag", "state", *columns), "rows"
    )
    found = incidents.cell_incidents(keep(incidents.severe_intervals(rows), "severe_intervals"))
    return recovery.incident_recovery(keep(found, "incidents"), rows.where("anomaly_flag = 0"))


def measurement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where probes fell silent: measurements missing from a series."""
    return gaps.measurement_gaps(canonical_rows(_delivered(spark, data_dir), columns=["measurement_time", "cell_id"]))


def network_quality_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily volumes, anomalies and latency percentiles at every level of the network; the report is published."""
    target = target or f"{output_dir(spark, data_dir)}/network_quality_report"
    rows = _keeper(spark, data_dir, "network_report")(_warned(spark, data_dir).select(*network_report.REPORT_INPUT), "rows")
    return store.publish_and_read(network_report.network_quality_report(rows), target)


def seasonal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency spikes that ordinary load of the hour explains, and those that it doesn't."""
    return seasonal.seasonal_spikes(_warned(spark, data_dir), _keeper(spark, data_dir, "seasonal_spikes"))


def blackout_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of anomalies that come before a BLACKOUT, and how common they are without one."""
    keep = _keeper(spark, data_dir, "blackout_precursors")
    rows = _warned(spark, data_dir)
    columns = [c for c in rows.columns if c.startswith("r_")]
    return precursors.blackout_precursors(keep(rows.select("scenario_id", POS, "anomaly_flag", "state", *columns), "rows"), keep)


def kpi_timeline(spark: SparkSession, data_dir: str, series: list[str] | None = None) -> DataFrame:
    """KPIs and state of the chosen series; with no choice, of every series."""
    analyzed = _analyzed(spark, data_dir)
    if series is None:
        return analyzed.select(
            "scenario_id", "timestamp", "measurement_time", "latency_ms", "jitter_ms", "packet_loss_pct", "state"
        )
    return views.kpi_timeline(analyzed, series)


# ---------------------------------------------------------------- SPC


def _points(spark: SparkSession, data_dir: str, limits: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    limits = limits if limits is not None else _limits(spark, data_dir)
    rows = canonical_rows(_delivered(spark, data_dir), columns=[])
    return spc.kpi_points(rows, limits), limits


def spc_cpk(spark: SparkSession, data_dir: str) -> DataFrame:
    points, limits = _points(spark, data_dir)
    return spc.capability(points, limits).select("scenario_id", "param", "cpk")


def spc_ppk(spark: SparkSession, data_dir: str) -> DataFrame:
    points, limits = _points(spark, data_dir)
    return spc.capability(points, limits).select("scenario_id", "param", "ppk")


def spc_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = _points(spark, data_dir)
    return spc.control_limits(points)


def _run_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = _points(spark, data_dir)
    return spc.run_rules(points, spc.control_limits(points))


def spc_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_rule_flags(spark, data_dir).select(
        "scenario_id", "param", "timestamp", "value", *spc.RUN_RULES, "ooc_any"
    )


def _spc_rule_job(rule: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return spc.rule_points(_run_rule_flags(spark, data_dir), rule)

    job.__name__ = f"spc_{rule}"
    job.__doc__ = f"Control-chart points breaking run rule {rule}."
    return job


spc_rule1_beyond_3sigma = _spc_rule_job("rule1_beyond_3sigma")
spc_rule2_nine_same_side = _spc_rule_job("rule2_nine_same_side")
spc_rule3_six_monotone = _spc_rule_job("rule3_six_monotone")
spc_rule4_fourteen_alternating = _spc_rule_job("rule4_fourteen_alternating")
spc_rule5_two_of_three_beyond_2sigma = _spc_rule_job("rule5_two_of_three_beyond_2sigma")
spc_rule6_four_of_five_beyond_1sigma = _spc_rule_job("rule6_four_of_five_beyond_1sigma")
spc_rule7_fifteen_within_1sigma = _spc_rule_job("rule7_fifteen_within_1sigma")
spc_rule8_eight_beyond_1sigma_both = _spc_rule_job("rule8_eight_beyond_1sigma_both")


def _spc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    points, limits = _points(spark, data_dir)
    return spc.spc_analysis(points, limits)


def spc_analysis(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or f"{output_dir(spark, data_dir)}/spc_analysis"
    return store.publish_and_read(_spc_analysis(spark, data_dir), target)


def spc_summary(
    spark: SparkSession, data_dir: str, param: str = "latency_ms", lsl: float = 3.0, usl: float = 20.0
) -> DataFrame:
    """SPC of one KPI with the given limits, one row per series."""
    limits = spark.createDataFrame([(param, float(lsl), float(usl))], "param string, lsl double, usl double")
    points, _ = _points(spark, data_dir, limits)
    return spc.spc_analysis(points, limits).drop("param")


def spc_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.risk_summary(_spc_analysis(spark, data_dir))


def spc_multi_kpi_limits(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """SPC of every KPI against the limits agreed for each series; the result is published."""
    target = target or f"{output_dir(spark, data_dir)}/spc_multi_kpi_limits"
    points = spc.kpi_points(canonical_rows(_delivered(spark, data_dir), columns=[]))
    return store.publish_and_read(spc.spc_by_series_limits(points, tables.read_series_limits(spark, data_dir)), target)


def control_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    points, limits = _points(spark, data_dir)
    return spc.control_chart_series(points, limits)


def drift_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sums and smoothed means of each KPI per series, for drifts too slow for the run rules."""
    rows = canonical_rows(_delivered(spark, data_dir), columns=[])
    return drift.drift_charts(rows, _keeper(spark, data_dir, "drift_charts"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each KPI of a series moved to a new level."""
    keep = _keeper(spark, data_dir, "level_shifts")
    rows = keep(canonical_rows(_delivered(spark, data_dir), columns=["measurement_time"]), "series_rows")
    return shifts.level_shifts(rows, keep)


# ---------------------------------------------------------------- data quality


def _dq_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_counts(_delivered(spark, data_dir))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness(_dq_counts(spark, data_dir))


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.consistency(_dq_counts(spark, data_dir))


def dq_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.timeliness(_dq_counts(spark, data_dir))


def dq_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accuracy(_dq_counts(spark, data_dir))


def dq_assessment(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Scorecard; the four detail tables and the scorecard are published.

    The one-row counts are computed once and stored with the results, so
    the five tables cost one scan of the input.
    """
    target = target or f"{output_dir(spark, data_dir)}/dq"
    counts = _publish_and_read(_dq_counts(spark, data_dir), f"{target}/counts")
    for name, table in (
        ("completeness", quality.completeness(counts)),
        ("consistency", quality.consistency(counts)),
        ("timeliness", quality.timeliness(counts)),
        ("accuracy", quality.accuracy(counts)),
    ):
        store.publish(table, f"{target}/{name}")
    return store.publish_and_read(quality.scorecard(counts), f"{target}/scorecard")


# ---------------------------------------------------------------- batch checks


def _cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = canonical_rows(_delivered(spark, data_dir), DEFAULT.layout, health_checks.CELL_SUMMARY_INPUT, positions=False)
    return health_checks.cell_kpi_summary(rows)


def cell_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell_summary(spark, data_dir)


def sla_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_checks.sla_violations(_cell_summary(spark, data_dir))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = canonical_rows(_delivered(spark, data_dir), DEFAULT.layout, health_checks.CELL_SUMMARY_INPUT, positions=False)
    return health_checks.reconciliation(rows, health_checks.cell_kpi_summary(rows))


def batch_health_checks(
    spark: SparkSession, data_dir: str, run_time: _dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Run the four batch jobs, publish their tables, return one row of counts."""
    run_time = run_time or _dt.datetime.now().replace(microsecond=0)
    target = target or f"{output_dir(spark, data_dir)}/batch"
    rows = canonical_rows(_delivered(spark, data_dir), DEFAULT.layout, health_checks.CELL_SUMMARY_INPUT, positions=False)
    summary = _publish_and_read(health_checks.cell_kpi_summary(rows), f"{target}/cell_kpi_summary")
    violations = _publish_and_read(health_checks.sla_violations(summary), f"{target}/sla_violations")
    candidates = _publish_and_read(
        health_checks.escalation_from_judged(_judged_for_escalation(spark, data_dir)), f"{target}/escalation_candidates"
    )
    recon = _publish_and_read(health_checks.reconciliation(rows, summary), f"{target}/reconciliation")
    return health_checks.batch_summary(run_time, summary, violations, candidates, recon)


def _publish_and_read(df: DataFrame, table_dir: str) -> DataFrame:
    return store.publish_and_read(df, table_dir)


# ---------------------------------------------------------------- reports


def _report_inputs(spark: SparkSession, data_dir: str):
    judged = _stored_verdicts(spark, data_dir)
    causes = diagnosis.root_causes(judged)
    val = validation.validate(_specs(spark, data_dir), judged)
    return judged, causes, val


def _operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    judged, causes, val = _report_inputs(spark, data_dir)
    return reports.operator_report(_public_verdicts(judged), causes, val)


def operator_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Operator records, also written as UTF-8 JSON lines."""
    target = target or f"{output_dir(spark, data_dir)}/operator_report"
    report = _operator_report(spark, data_dir)
    path = store.publish(report, target, fmt="json", encoding="UTF-8")
    return spark.read.schema(report.schema).json(path)


def report_prompts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Prompt rows; each prompt is also written after a rule of 80 '='."""
    target = target or f"{output_dir(spark, data_dir)}/prompts"
    prompts = reports.report_prompts(_operator_report(spark, data_dir))
    store.publish(reports.prompt_file_text(prompts), target, fmt="text")
    return prompts


def rule_based_report(spark: SparkSession, data_dir: str, max_reports: int | None = None) -> DataFrame:
    judged = _stored_verdicts(spark, data_dir)
    return reports.rule_based_report(judged, diagnosis.root_causes(judged), max_reports)


def merge_model_reports(
    spark: SparkSession, data_dir: str, max_reports: int | None = None, target: str | None = None
) -> DataFrame:
    """Narrative reports from stored responses, falling back to rules."""
    target = target or f"{output_dir(spark, data_dir)}/narrative_reports"
    fallback = rule_based_report(spark, data_dir, max_reports)
    merged = reports.merge_model_reports(tables.read_model_responses(spark, data_dir), fallback)
    path = store.publish(merged, target, fmt="json", encoding="UTF-8")
    return spark.read.schema(merged.schema).json(path)


# ---------------------------------------------------------------- ingest


def ingested(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """``measurements``, ``quarantine`` or ``files`` of all complete ingests, or None before the first."""
    versions = store.versions(spark, target)
    return spark.read.parquet(*[f"{target}/v={v}/{table}" for v in versions]) if versions else None


def ingest_kpi_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse CSV export lines; append accepted rows of files not yet ingested.

    Each call adds one version that holds the rows, the rejected lines and the
    names of the files read; it counts only once it is complete.  So a rerun,
    also one after a stop, adds no file twice, even one with only bad lines.
    Returns the parsed rows of the input.
    """
    target = target or f"{output_dir(spark, data_dir)}/ingest"
    lines = tables.read_csv_lines(spark, data_dir)
    ingest_lines(lines, target)
    return parse_lines(lines)[0]


def ingest_lines(lines: DataFrame, target: str) -> None:
    """Add the files of ``lines`` (file_name, line_no, line) that the tables at ``target`` lack."""
    spark = lines.sparkSession
    done = ingested(spark, target, "files")
    new_lines = lines if done is None else lines.join(done, "file_name", "left_anti")
    new_rows, new_bad = parse_lines(new_lines)
    version, folder = store.begin_run(target)
    new_rows.write.parquet(f"{folder}/measurements")
    new_bad.write.parquet(f"{folder}/quarantine")
    new_lines.select("file_name").distinct().write.parquet(f"{folder}/files")
    store.finish_run(spark, target, version)


def monitor_export_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From a folder of raw CSV exports to a verdict and action per series.

    Files not yet ingested are added to the measurement and quarantine tables
    at ``target``; the verdicts cover all files ingested there.  The exports do
    not say when a row was received, so of rows with the same series and
    timestamp the one with the greatest KPI values counts, and a file delivered
    twice, or moved, changes nothing.
    """
    target = target or f"{output_dir(spark, folder)}/ingest"
    ingest_lines(read_export_folder(spark, folder), target)
    rows = ingested(spark, target, "measurements").drop("file_name", "line_no")
    judged = _judged(warned_rows(canonical_rows(rows, DEFAULT.layout)))
    return _public_verdicts(judged).drop("final_reason", "all_reasons")


# ---------------------------------------------------------------- back-tests


def fault_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series row after the plan's faults.  The rows are written once, since
    choosing a fault's rows and changing them both read them."""
    columns = ["scenario_id", "timestamp", "cell_id", "sector_id", *bt.OVERLAY_TARGETS, POS]
    rows = store.publish_and_read(
        _positioned_rows(spark, data_dir).select(*columns), f"{output_dir(spark, data_dir)}/fault_overlay/rows"
    )
    out = bt.fault_overlay(rows, tables.read_fault_plan(spark, data_dir))
    return out.select("scenario_id", "timestamp", *bt.OVERLAY_TARGETS, "faults_applied")


def backtest_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and action before and after the plan's faults, per faulted series.

    The faulted series' rows and their overlaid copy are each written once,
    since both analyses and the affected-row count read them.
    """
    work = f"{output_dir(spark, data_dir)}/backtest"
    plan = tables.read_fault_plan(spark, data_dir)
    targeted = plan.select("scenario_id").distinct()
    rows = store.publish_and_read(
        canonical_rows(_delivered(spark, data_dir).join(targeted, "scenario_id", "left_semi")), f"{work}/rows"
    )
    overlaid = store.publish_and_read(bt.fault_overlay(rows, plan), f"{work}/overlaid")
    before = _judged(warned_rows(rows)).select(
        "scenario_id", F.col("final_result").alias("final_result_before"), F.col("recommended_action_actual").alias("action_before")
    )
    after_rows = overlaid.drop("faults_applied")
    after = _judged(warned_rows(after_rows)).select(
        "scenario_id", F.col("final_result").alias("final_result_after"), F.col("recommended_action_actual").alias("action_after")
    )
    affected = overlaid.groupBy("scenario_id").agg(F.count_if(F.col("faults_applied") > 0).cast("long").alias("rows_affected"))
    return (
        affected.join(before, "scenario_id")
        .join(after, "scenario_id")
        .select(
            "scenario_id",
            "rows_affected",
            "final_result_before",
            "action_before",
            "final_result_after",
            "action_after",
            (F.col("final_result_before") != F.col("final_result_after")).alias("changed"),
        )
    )

