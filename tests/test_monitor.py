"""The streaming monitor's batches against one analysis of all rows together."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import verdicts
from cellpulse.operators.analysis import analyze
from cellpulse.sources import store
from cellpulse.streaming import monitor

from .frames import diff
from .generated import frame, measurement_rows

SHOWN = ["scenario_id", "timestamp", "latency_ms", "anomaly_reason", "state", "pos"]


@pytest.fixture
def short_periods(monkeypatch):
    """The look-back of a row then reaches over several periods."""
    monkeypatch.setattr(monitor, "PERIOD", 16)
    monkeypatch.setattr(monitor, "BUCKETS", 2)


def _folders(spark, state: str) -> dict[int, set[str]]:
    found: dict[int, set[str]] = {}
    for folder in store.newest_of_parts(spark, f"{state}/rows", store.versions(spark, state)):
        period = int(folder.rsplit("part=", 1)[1].split("_")[0])
        found.setdefault(period, set()).add(folder)
    return found


def test_batches_equal_one_analysis_and_leave_earlier_periods_alone(spark, short_periods):
    rows = measurement_rows(seed=3, n_series=6)
    late = [r for r in rows if r["timestamp"] % 50 == 33]
    on_time = [r for r in rows if r["timestamp"] % 50 != 33]
    early = [r for r in on_time if r["timestamp"] < 110]
    later = [r for r in on_time if r["timestamp"] >= 110]
    state = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "state")

    monitor.process_batch(frame(spark, early), 0, state, stream="one")
    before = _folders(spark, state)
    # Another stream also counts its batches from 0.
    monitor.process_batch(frame(spark, later), 0, state, stream="two")
    after = _folders(spark, state)
    assert max(after) > max(before)
    assert all(after[period] == before[period] for period in before if period < 110 // 16)

    monitor.process_batch(frame(spark, late), 1, state, stream="two")
    monitor.process_batch(frame(spark, early), 1, state, stream="two")  # replayed, so skipped
    expected = analyze(frame(spark, rows)).select(*SHOWN).toPandas()
    bad = diff(monitor.current_rows(spark, state).select(*SHOWN).toPandas(), expected)
    assert not bad, bad[:3]


def test_a_batch_that_stopped_early_is_invisible(spark, short_periods, monkeypatch):
    rows = [r for r in measurement_rows(seed=4, n_series=3) if r["timestamp"] < 40]
    state = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "state")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "finish_run", stop)
        with pytest.raises(RuntimeError):
            monitor.process_batch(frame(spark, rows), 0, state)
    assert monitor.health_states(spark, state).isEmpty()
    assert monitor.series_verdicts(spark, state).isEmpty()
    monitor.process_batch(frame(spark, rows), 0, state)
    assert monitor.health_states(spark, state).count() == analyze(frame(spark, rows)).count()


def test_sparse_timestamps_make_no_more_parts_and_rewrite_only_late_rows(spark, short_periods):
    rows = [r | {"timestamp": r["timestamp"] * 1000} for r in measurement_rows(seed=5, n_series=4) if r["scenario_id"] and r["timestamp"] is not None]
    early = [r for r in rows if r["timestamp"] < 110_000]
    later = [r for r in rows if r["timestamp"] >= 110_000]
    state = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "state")
    monitor.process_batch(frame(spark, early), 0, state)
    monitor.process_batch(frame(spark, later), 1, state)

    folders = store.newest_of_parts(spark, f"{state}/rows", store.versions(spark, state))
    assert len(folders) <= 2 * monitor.BUCKETS
    rewritten = spark.read.parquet(*[f for f in folders if "part=1_" in f])
    assert rewritten.agg({"timestamp": "min"}).first()[0] >= 110_000
    analyzed = analyze(frame(spark, rows), keep_rules=True)
    bad = diff(monitor.current_rows(spark, state).select(*SHOWN).toPandas(), analyzed.select(*SHOWN).toPandas())
    assert not bad, bad[:3]
    states = analyzed.select("scenario_id", "timestamp", "state").toPandas()
    assert not diff(monitor.health_states(spark, state).toPandas(), states)
    judged = verdicts.judge(verdicts.profile_series(analyzed)).select("scenario_id", "final_result", "recommended_action_actual")
    assert not diff(monitor.series_verdicts(spark, state).toPandas(), judged.toPandas())
    newest = monitor.state_changes(spark, state).groupBy("scenario_id", "timestamp").agg(F.max_by("state", "epoch").alias("state"))
    assert not diff(newest.toPandas(), states)


def test_a_batch_brings_its_rows_together_once_and_keeps_none_of_them(spark, short_periods, monkeypatch):
    rows = measurement_rows(seed=6, n_series=4)
    state = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "state")
    monitor.process_batch(frame(spark, [r for r in rows if (r["timestamp"] or 0) < 110]), 0, state)

    plans, write = {}, monitor._write

    def noted(df, state_dir, name, *rest):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, state_dir, name, *rest)

    monkeypatch.setattr(monitor, "_write", noted)
    monitor.process_batch(frame(spark, [r for r in rows if (r["timestamp"] or 0) >= 110]), 1, state)
    # Writing to a table drops what was kept of its older rows, so whatever used that again would read them again.
    assert "InMemoryRelation" not in plans["state_changes"]
    kept = [line for line in plans["rows"].splitlines() if "InMemoryRelation" in line]
    assert kept and not any("latency_ms" in line for line in kept)


def test_an_earlier_first_anomaly_turns_later_rows_to_recovering(spark, short_periods):
    calm = {"latency_ms": 10.0, "jitter_ms": 2.0, "packet_loss_pct": 0.1, "alarm_code": 0, "interference_flag": 0}
    template = next(r for r in measurement_rows(seed=7, n_series=1) if r["scenario_id"] and r["timestamp"] is not None) | calm
    rows = [template | {"timestamp": t} for t in range(60)]
    state = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "state")
    monitor.process_batch(frame(spark, [r for r in rows if r["timestamp"] != 5]), 0, state)
    assert {r.state for r in monitor.health_states(spark, state).collect()} == {"GREEN"}

    monitor.process_batch(frame(spark, [rows[5] | {"alarm_code": 7}]), 1, state)
    changes = {r.timestamp: (r.previous_state, r.state) for r in monitor.state_changes(spark, state).where("epoch = 1").collect()}
    assert changes == {5: (None, "YELLOW")} | {t: ("GREEN", "RECOVERING") for t in range(6, 60)}
