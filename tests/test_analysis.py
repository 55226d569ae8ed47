"""Baselines, rules, reasons, states and streaks against sequential models."""

from __future__ import annotations

import dataclasses
import math

import pytest

from cellpulse.config import DEFAULT, SeriesLayout
from cellpulse.operators import states
from cellpulse.operators.analysis import analyze, flag_rows, resolved_rows
from cellpulse.operators.rules import rule_column
from cellpulse.operators.series import canonical_rows
from cellpulse.plans import jobs

from . import generated, sequential

SMALL = dataclasses.replace(DEFAULT, layout=SeriesLayout(order_chunk=41, window_chunk=57))


@pytest.fixture(scope="module")
def rows():
    return generated.measurement_rows()


@pytest.fixture(scope="module")
def expected(rows):
    return {(r["scenario_id"], r["timestamp"]): r for r in sequential.analyze(rows)}


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("settings", [DEFAULT, SMALL], ids=["whole", "sliced"])
def test_rows_match_sequential_model(spark, rows, expected, settings):
    got = analyze(generated.frame(spark, rows), settings, keep_rules=True).collect()
    assert len(got) == len(expected)
    states_seen = set()
    for g in got:
        e = expected[(g["scenario_id"], g["timestamp"])]
        for c in ("latency_roll_mean", "latency_roll_std", "jitter_roll_mean", "packet_loss_roll_mean",
                  "latency_diff", "packet_loss_diff"):
            assert _close(g[c], e[c]), (c, g, e)
        assert g["anomaly_flag"] == e["anomaly_flag"]
        assert g["anomaly_reason"] == e["anomaly_reason"]
        for label, fired in e["rules"].items():
            assert g[rule_column(label)] == fired, label
        assert g["state"] == e["state"], (g["scenario_id"], g["timestamp"])
        assert g["pos"] >= 0
        states_seen.add(g["state"])
    assert states_seen == {"GREEN", "YELLOW", "RED", "RECOVERING", "BLACKOUT"}


def test_series_ids_are_exact_text(spark, rows):
    got = {r["scenario_id"] for r in analyze(generated.frame(spark, rows)).select("scenario_id").distinct().collect()}
    assert "s1 " in got and None not in got


@pytest.mark.parametrize("settings", [DEFAULT, SMALL], ids=["whole", "sliced"])
def test_warning_streaks_match_sequential_model(spark, rows, settings):
    analyzed = analyze(generated.frame(spark, rows), settings)
    got = sorted(
        (tuple(r) for r in states.warning_streaks(analyzed, settings.layout).collect()),
        key=lambda t: (t[0], t[2]),
    )
    want = sequential.streaks(sequential.analyze(rows))
    assert got == want
    assert {t[1] for t in want} >= {"YELLOW", "RED", "BLACKOUT"}


def test_thirty_severe_rows_escalate(spark):
    """A series of 40 severe rows: RED for 29 rows, then BLACKOUT."""
    import datetime as dt

    base = dt.datetime(2025, 1, 6)
    rows = []
    for t in range(40):
        rows.append({
            "timestamp": t, "measurement_time": base, "measurement_hour": 3, "region_id": "R", "cell_id": "CELL1",
            "sector_id": "SEC1", "measurement_type": "VOICE", "cell_priority": 1, "neighbor_cell_id": "",
            "scenario_id": "S", "latency_ms": 30.0, "jitter_ms": 3.0, "packet_loss_pct": 5.0, "alarm_code": 0,
            "interference_flag": 0, "received_at": base,
        })
    got = {r["timestamp"]: r["state"] for r in analyze(generated.frame(spark, rows)).collect()}
    assert [got[t] for t in range(29)] == ["RED"] * 29
    assert [got[t] for t in range(29, 40)] == ["BLACKOUT"] * 11


def test_every_projection_takes_the_same_row_of_a_tie(spark):
    rows = [dict(timestamp=1, scenario_id="S", region_id=region, cell_id=cell) for region, cell in (("R2", "CELL1"), ("R1", "CELL2"))]
    delivered = spark.createDataFrame(rows, "timestamp long, region_id string, cell_id string, scenario_id string").selectExpr(
        "*", "timestamp'2025-01-06' received_at", "10D latency_ms", "3D jitter_ms", "1D packet_loss_pct"
    )
    whole = canonical_rows(delivered, positions=False).first()
    projected = canonical_rows(delivered, columns=["cell_id"], positions=False).first()
    assert whole["cell_id"] == projected["cell_id"] == "CELL2"


def test_verdict_rows_are_read_in_one_pass(spark, sf001):
    plan = jobs.judge_series(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    full_reads = [line for line in plan.splitlines() if "Relation" in line]
    assert len(full_reads) <= 2  # the rows, and the key and order columns for positions


def test_severe_runs_are_found_without_going_back_over_each_row(spark):
    rows = canonical_rows(generated.frame(spark, generated.measurement_rows(seed=8, n_series=2)))
    plan = flag_rows(rows)._jdf.queryExecution().optimizedPlan().toString()
    run = DEFAULT.states.blackout_run
    assert f"RowFrame, -{DEFAULT.features.window_rows - 1}" in plan
    assert f"RowFrame, -{run - 1}" not in plan


def test_flagged_rows_stay_in_place_while_their_states_are_told(spark, tmp_path):
    flag_rows(canonical_rows(generated.frame(spark, generated.measurement_rows(seed=8, n_series=2)))).write.parquet(f"{tmp_path}/flagged")
    resolved = resolved_rows(spark.read.parquet(f"{tmp_path}/flagged"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
