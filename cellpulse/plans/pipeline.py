"""The whole monitoring run, the results-database reload and saved-run loading.

A run writes every result into one run folder and marks the run complete
only at the end, so readers see either all results of a run or those of the
previous one; a run that stops part-way changes nothing and a rerun starts
afresh.  The analyzed table is written first and every later result reads
it back, which also cuts the lineage: a lost executor recomputes from the
written table, not from the raw deliveries.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, GREEN, RECOVERING, Settings
from ..operators import diagnosis, health_checks, quality, reports, spc, states, validation, verdicts, views
from ..operators.analysis import ANALYZED_COLUMNS, RULE_COLUMNS, flag_rows
from ..operators.series import POS, canonical_rows
from ..sources import files, jdbc, store, tables
from . import jobs

log = logging.getLogger(__name__)

OPERATOR_REPORT_SCHEMA = (
    "scenario_id string, final_result string, final_reason string, recommended_action string, "
    "primary_cause string, secondary_signal string, confidence string, evidence string, "
    "validation struct<expected_final_result: string, actual_final_result: string, expected_action: string, "
    "actual_action: string, overall_match: boolean, mismatch_detail: string>, "
    "metrics struct<warning_ratio: double, critical_ratio: double, fail_ratio: double>"
)
NARRATIVE_SCHEMA = (
    "scenario_id string, summary string, judgement_basis array<string>, root_cause_hypothesis string, "
    "recommended_actions array<string>, field_dispatch_needed boolean, noc_review_needed boolean, "
    "operator_note string, source string"
)

# Result name -> (storage format, schema for formats that do not carry one).
RESULT_FORMATS = {
    "analyze_measurements": ("parquet", None),
    "judge_series": ("parquet", None),
    "validate_expectations": ("parquet", None),
    "quality_summary": ("parquet", None),
    "spc_analysis": ("parquet", None),
    "root_cause": ("parquet", None),
    "dq_assessment": ("parquet", None),
    "dq_completeness": ("parquet", None),
    "dq_consistency": ("parquet", None),
    "dq_timeliness": ("parquet", None),
    "dq_accuracy": ("parquet", None),
    "cell_kpi_summary": ("parquet", None),
    "sla_violations": ("parquet", None),
    "escalation_candidates": ("parquet", None),
    "reconciliation": ("parquet", None),
    "batch_health_checks": ("parquet", None),
    "operator_report": ("json", OPERATOR_REPORT_SCHEMA),
    "report_prompts": ("parquet", None),
    "report_prompts_text": ("text", None),
    "merge_model_reports": ("json", NARRATIVE_SCHEMA),
}

# Stored results that the views over a saved run read.
VIEW_SOURCES = ("analyze_measurements", "_judged_profile", "validate_expectations", "spc_analysis")

# Results a run reports in its summary, in run order.
RUN_RESULTS = (
    "analyze_measurements",
    "judge_series",
    "validate_expectations",
    "quality_summary",
    "spc_analysis",
    "root_cause",
    "dq_assessment",
    "batch_health_checks",
    "operator_report",
    "report_prompts",
    "merge_model_reports",
)


def _write(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a result and return it read back from storage."""
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "json":
        writer = writer.option("encoding", "UTF-8")
    writer.save(path)
    schema = RESULT_FORMATS.get(path.rsplit("/", 1)[-1], (fmt, None))[1]
    if schema is None and fmt == "parquet":
        schema = df.schema
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def runs_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{jobs.output_dir(spark, data_dir)}/runs"


def _save_analyzed(spark: SparkSession, data_dir: str, run: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the analyzed table and return it read back.

    Most rows are written once, in their final form.  Only rows in the later
    slices of a long series may have to wait for its first anomaly; they are
    set aside and join the table once their state is known.
    """
    path, waiting = f"{run}/analyze_measurements", f"{run}/_waiting_rows"
    flagged = flag_rows(canonical_rows(jobs._delivered(spark, data_dir), settings.layout), settings)
    rows = flagged.withColumn("state", states.state_within_slice()).select(*ANALYZED_COLUMNS, *RULE_COLUMNS, POS)
    part = F.when(F.col("state").isNull(), F.lit("waiting")).otherwise(F.lit("settled"))
    rows.withColumn("part", part).write.option("compression", "zstd").partitionBy("part").parquet(path)

    reader = spark.read.schema(rows.schema)
    late = spark.createDataFrame([], rows.schema)
    if store.exists(spark, f"{path}/part=waiting"):
        store.move(spark, f"{path}/part=waiting", waiting)
        late = reader.parquet(waiting)
    # Waiting rows are no anomalies, so the settled ones hold the first of each series.
    anomalies = reader.parquet(path).where("anomaly_flag = 1").join(F.broadcast(late.select("scenario_id").distinct()), "scenario_id", "left_semi")
    first = anomalies.groupBy("scenario_id").agg(F.min(POS).alias("_first"))
    state = F.when(F.col(POS) > F.col("_first"), F.lit(RECOVERING)).otherwise(F.lit(GREEN))
    known = late.join(F.broadcast(first), "scenario_id", "left").withColumn("state", state).select(*rows.columns)
    known.write.option("compression", "zstd").parquet(f"{path}/part=resolved")
    return reader.parquet(path).select(*rows.columns)


def _save_base(spark: SparkSession, data_dir: str, run: str) -> list[DataFrame]:
    """Write the four results that the result views read (``VIEW_SOURCES``)."""
    analyzed = _save_analyzed(spark, data_dir, run)
    profile = verdicts.profile_series(analyzed, escalation=True)
    judged = _write(verdicts.judge(profile, keep_profile=True), f"{run}/_judged_profile")
    val = _write(validation.validate(jobs._specs(spark, data_dir), judged), f"{run}/validate_expectations")
    limits = tables.read_spec_limits(spark, data_dir)
    points = spc.kpi_points(analyzed, limits)
    return [analyzed, judged, val, _write(spc.spc_analysis(points, limits), f"{run}/spc_analysis")]


def execute_run(
    spark: SparkSession,
    data_dir: str,
    run_time: _dt.datetime | None = None,
    target: str | None = None,
    max_reports: int | None = None,
    database_url: str | None = None,
    csv_dir: str | None = None,
) -> tuple[str, dict[str, DataFrame]]:
    """Compute and write every result of one run; return the run folder and results.

    With ``csv_dir`` each result is also written there as CSV with a header
    row (one folder per result), for tools that read only CSV.
    """
    run_time = run_time or _dt.datetime.now().replace(microsecond=0)
    base = target or runs_dir(spark, data_dir)
    version, run = store.begin_run(base)
    out: dict[str, DataFrame] = {}

    analyzed, judged, val, capability = _save_base(spark, data_dir, run)
    out["analyze_measurements"] = analyzed.select(*ANALYZED_COLUMNS)
    out["judge_series"] = _write(judged.select(*verdicts.VERDICT_COLUMNS), f"{run}/judge_series")
    out["validate_expectations"] = val
    out["quality_summary"] = _write(validation.quality_summary(val), f"{run}/quality_summary")
    out["spc_analysis"] = capability

    causes = _write(diagnosis.root_causes(judged), f"{run}/root_cause")
    out["root_cause"] = causes

    # One aggregate pass over the raw deliveries, stored, then read by the five tables.
    counts = _write(quality.quality_counts(jobs._delivered(spark, data_dir)), f"{run}/_dq_counts")
    for name, table in (
        ("dq_completeness", quality.completeness(counts)),
        ("dq_consistency", quality.consistency(counts)),
        ("dq_timeliness", quality.timeliness(counts)),
        ("dq_accuracy", quality.accuracy(counts)),
    ):
        out[name] = _write(table, f"{run}/{name}")
    out["dq_assessment"] = _write(quality.scorecard(counts), f"{run}/dq_assessment")

    summary = _write(health_checks.cell_kpi_summary(analyzed), f"{run}/cell_kpi_summary")
    violations = _write(health_checks.sla_violations(summary), f"{run}/sla_violations")
    candidates = _write(health_checks.escalation_from_judged(judged), f"{run}/escalation_candidates")
    recon = _write(health_checks.reconciliation(analyzed, summary), f"{run}/reconciliation")
    out.update(cell_kpi_summary=summary, sla_violations=violations, escalation_candidates=candidates, reconciliation=recon)
    out["batch_health_checks"] = _write(
        health_checks.batch_summary(run_time, summary, violations, candidates, recon), f"{run}/batch_health_checks"
    )

    public = judged.select(*verdicts.VERDICT_COLUMNS)
    records = _write(reports.operator_report(public, causes, val), f"{run}/operator_report", "json")
    out["operator_report"] = records
    prompts = _write(reports.report_prompts(records), f"{run}/report_prompts")
    out["report_prompts"] = prompts
    _write(reports.prompt_file_text(prompts), f"{run}/report_prompts_text", "text")
    fallback = reports.rule_based_report(judged, causes, max_reports)
    merged = reports.merge_model_reports(tables.read_model_responses(spark, data_dir), fallback)
    out["merge_model_reports"] = _write(merged, f"{run}/merge_model_reports", "json")

    store.finish_run(spark, base, version)
    if csv_dir:
        for name, df in out.items():
            files.write_csv(df, f"{csv_dir}/{name}")
    if database_url:
        jdbc.reload_tables(spark, _database_results(out), database_url)
    return run, out


def _database_results(out: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "measurement_events": out["analyze_measurements"],
        "scenario_judgements": out["judge_series"],
        "validation_results": out["validate_expectations"],
        "spc_analysis": out["spc_analysis"],
        "root_cause_analysis": out["root_cause"],
        "batch_kpi_summary": out["cell_kpi_summary"],
        "batch_escalation_candidates": out["escalation_candidates"],
        "dq_assessment": out["dq_assessment"],
    }


def _count_table(spark: SparkSession, counts: list[tuple[str, int]], first: str) -> DataFrame:
    schema = T.StructType([T.StructField(first, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def monitoring_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run everything; one row per result with its row count."""
    _, out = execute_run(spark, data_dir, **options)
    counts = [(name, out[name].count()) for name in RUN_RESULTS]
    return _count_table(spark, counts, "result_name")


def reload_result_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Truncate and reload the eight results tables; one row per table.

    ``row_count`` is the number of rows of each stored projection; the load
    itself is skipped (with a warning) when no database is reachable.
    """
    staging = f"{jobs.output_dir(spark, data_dir)}/reload/v={store.new_version()}"
    analyzed = _write(jobs._analyzed(spark, data_dir), f"{staging}/analyzed")
    profile = verdicts.profile_series(analyzed, escalation=True)
    judged = _write(verdicts.judge(profile, keep_profile=True), f"{staging}/judged")
    val = validation.validate(jobs._specs(spark, data_dir), judged)
    limits = tables.read_spec_limits(spark, data_dir)
    summary = health_checks.cell_kpi_summary(analyzed)
    results = {
        "measurement_events": analyzed,
        "scenario_judgements": judged.select(*verdicts.VERDICT_COLUMNS),
        "validation_results": val,
        "spc_analysis": spc.spc_analysis(spc.kpi_points(analyzed, limits), limits),
        "root_cause_analysis": diagnosis.root_causes(judged),
        "batch_kpi_summary": summary,
        "batch_escalation_candidates": health_checks.escalation_from_judged(judged),
        "dq_assessment": quality.scorecard(quality.quality_counts(jobs._delivered(spark, data_dir))),
    }
    loaded, projections = jdbc.reload_tables(spark, results, url)
    if not loaded:
        log.warning("reload_result_database: database load skipped; counts are of the prepared projections")
    counts = [(name, df.count()) for name, df in projections.items()]
    return _count_table(spark, counts, "table_name")


def load_run(spark: SparkSession, run: str, register_views: bool = True) -> dict[str, DataFrame]:
    """Every saved result of a run folder that exists, read with its schema."""
    loaded = {}
    for name, (fmt, schema) in RESULT_FORMATS.items():
        path = f"{run}/{name}"
        if not store.exists(spark, path):
            continue
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
        if name == "analyze_measurements":
            df = df.select(*ANALYZED_COLUMNS)
        loaded[name] = df
        if register_views:
            df.createOrReplaceTempView(name)
    if register_views:
        for name, df in saved_views(spark, run).items():
            df.createOrReplaceTempView(name)
    return loaded


def saved_views(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The nine report views by name, over the stored results of a run folder."""
    analyzed, judged, val, capability = (spark.read.parquet(f"{run}/{name}") for name in VIEW_SOURCES)
    return {
        "anomaly_ratio_by_series": views.anomaly_ratio_by_series(analyzed),
        "anomaly_by_cell": views.anomaly_by_cell(analyzed),
        "sector_health": views.sector_health(analyzed),
        "warning_streaks": states.warning_streaks(analyzed),
        "spc_risk_summary": spc.risk_summary(capability),
        "release_gate_board": validation.release_gate_board(val, judged),
        "anomaly_by_type": views.anomaly_by_type(analyzed),
        "priority_cell_activity": views.priority_cell_activity(analyzed),
        "escalation_status": health_checks.escalation_status_from_judged(judged),
    }


def result_views(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save the results that the report views read, load them, and count each view's rows and series in SQL."""
    base = target or f"{jobs.output_dir(spark, data_dir)}/view_runs"
    version, run = store.begin_run(base)
    _save_base(spark, data_dir, run)
    store.finish_run(spark, base, version)
    load_run(spark, run)
    counts = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count, count(DISTINCT scenario_id) AS series_count FROM {name}"
        for name in saved_views(spark, run)
    ]
    return spark.sql(" UNION ALL ".join(counts))


def load_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete run for ``data_dir`` as temp views.

    When no run has been saved yet, one is run first.  Returns one row per
    loaded result: its name, folder, row count and column names.
    """
    base = runs_dir(spark, data_dir)
    run = store.latest_path(spark, base)
    if run is None:
        run, _ = execute_run(spark, data_dir)
    loaded = load_run(spark, run)
    rows = [(name, f"{run}/{name}", df.count(), list(df.columns)) for name, df in loaded.items()]
    schema = "result_name string, path string, row_count long, columns array<string>"
    return spark.createDataFrame(rows, schema)
