"""The whole run: every result written once, equal to the single jobs."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

from cellpulse.config import DEFAULT
from cellpulse.operators.analysis import analyze
from cellpulse.plans import jobs, pipeline
from cellpulse.sources import tables

from .frames import diff


def test_run_writes_every_result(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-test-")
    run, out = pipeline.execute_run(spark, data, target=f"{base}/runs", csv_dir=f"{base}/csv")
    for name in pipeline.RUN_RESULTS:
        assert name in out
        assert os.path.isdir(os.path.join(base, "csv", name))
    for name in ("judge_series", "root_cause", "escalation_candidates", "cell_kpi_summary", "reconciliation"):
        bad = diff(out[name].toPandas(), getattr(jobs, name)(spark, data).toPandas())
        assert not bad, (name, bad[:3])
    loaded = pipeline.load_run(spark, run, register_views=True)
    assert set(pipeline.RUN_RESULTS) <= set(loaded)
    assert spark.sql("SELECT count(*) FROM judge_series").first()[0] == out["judge_series"].count()
    for name in pipeline.saved_views(spark, run):
        bad = diff(spark.sql(f"SELECT * FROM {name}").toPandas(), getattr(jobs, name)(spark, data).toPandas())
        assert not bad, (name, bad[:3])


def test_result_views_are_counted_in_sql(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    counts = {r.view_name: r for r in pipeline.result_views(spark, data, str(tmp_path / "views")).collect()}
    assert len(counts) == 9
    series = jobs.judge_series(spark, data).count()
    assert (counts["anomaly_ratio_by_series"].row_count, counts["anomaly_ratio_by_series"].series_count) == (series, series)


def test_saved_states_equal_those_of_one_analysis_also_in_long_series(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    short_slices = replace(DEFAULT, layout=replace(DEFAULT.layout, window_chunk=64))
    saved = pipeline._save_analyzed(spark, data, str(tmp_path / "run"), short_slices)
    columns = ["scenario_id", "timestamp", "pos", "anomaly_reason", "state"]
    expected = analyze(tables.read_measurements(spark, data)).select(*columns)
    assert sorted(saved.select(*columns).collect()) == sorted(expected.collect())
    # Rows are written a second time only if their state depends on an earlier slice.
    again = spark.read.parquet(str(tmp_path / "run" / "_waiting_rows"))
    assert 0 < again.count() < saved.count() and again.where("pos < 64 OR anomaly_flag = 1").isEmpty()
