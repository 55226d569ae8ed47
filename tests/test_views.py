"""Report tables over a few made-up measurements, with every expected value written out."""

from __future__ import annotations

import datetime as dt

import pytest

from cellpulse.config import RULE_LABELS
from cellpulse.operators import health_checks, spc, states, views
from cellpulse.operators.rules import rule_column

DAY = dt.datetime(2025, 1, 6, 10, 0)
SCHEMA = (
    "scenario_id string, timestamp long, pos long, measurement_time timestamp_ntz, cell_id string, sector_id string, measurement_type string, "
    "cell_priority int, latency_ms double, jitter_ms double, packet_loss_pct double, state string, anomaly_flag int, anomaly_reason string, "
    + ", ".join(f"{rule_column(label)} boolean" for label in RULE_LABELS)
)
MEASURED = [
    ("A", 0, DAY, "c1", "SEC1", "VOICE", 5, 10.0, 3.0, 1.0, "GREEN", []),
    ("A", 1, DAY, "c1", "SEC1", "DATA", 5, 20.0, 2.0, 2.0, "RED", ["latency_high", "alarm_detected"]),
    ("A", 2, DAY, "c2", "SEC2", "DATA", 2, None, 0.0, None, "BLACKOUT", ["measurement_loss"]),
    ("A", 3, None, None, None, None, None, 60.0, 4.0, 9.0, "YELLOW", ["latency_high"]),
    ("B", 0, DAY, "c1", "SEC1", "FAX", 4, 12.0, 1.0, 0.5, "GREEN", []),
]


@pytest.fixture(scope="module")
def analyzed(spark):
    rows = [
        (name, at, at, *rest, int(bool(fired)), "|".join(fired) or "normal", *[label in fired for label in RULE_LABELS])
        for name, at, *rest, fired in MEASURED
    ]
    return spark.createDataFrame(rows, SCHEMA).persist()


def rows_of(table) -> set[tuple]:
    found = [tuple(r) for r in table.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_counts(analyzed):
    assert rows_of(views.anomaly_counts(analyzed)) == {("A", 3), ("B", 0)}
    hits = {"latency_high": 2, "alarm_detected": 1, "measurement_loss": 1}
    assert rows_of(views.rule_distribution(analyzed)) == {(label, hits.get(label, 0)) for label in RULE_LABELS}
    assert rows_of(states.state_distribution(analyzed)) == {("A", "GREEN", 1), ("A", "RED", 1), ("A", "BLACKOUT", 1), ("A", "YELLOW", 1), ("B", "GREEN", 1)}
    assert rows_of(states.final_states(analyzed)) == {("A", "YELLOW"), ("B", "GREEN")}
    assert rows_of(views.anomaly_ratio_by_series(analyzed)) == {("A", 4, 3, 0.75), ("B", 1, 0, 0.0)}


def test_groups_leave_out_rows_without_their_id(analyzed):
    assert rows_of(views.anomaly_by_cell(analyzed)) == {
        ("A", "c1", 2, 1, 0.5, 15.0, 20.0),
        ("A", "c2", 1, 1, 1.0, None, None),
        ("B", "c1", 1, 0, 0.0, 12.0, 12.0),
    }
    assert rows_of(views.sector_health(analyzed)) == {
        ("A", "SEC1", 0, 1, 0, 2.5, 15.0),
        ("A", "SEC2", 1, 0, 0, 0.0, None),
        ("B", "SEC1", 0, 0, 0, 1.0, 12.0),
    }
    assert rows_of(views.anomaly_by_type(analyzed)) == {
        ("A", "VOICE", 1, 0, 10.0, None),
        ("A", "DATA", 2, 2, 20.0, 20.0),
        ("B", "FAX", 1, 0, 12.0, None),
    }
    assert rows_of(views.priority_cell_activity(analyzed)) == {("A", "c1", 5, 2, 15.0, 20.0, 1), ("B", "c1", 4, 1, 12.0, 12.0, 0)}


def test_hotspots_and_timeline_of_chosen_series(analyzed):
    assert rows_of(views.cell_hotspots(analyzed)) == {("c1", 3, 1, 0.3333, 14.0, 20.0, 1.17), ("c2", 1, 1, 1.0, None, None, None)}
    assert rows_of(views.cell_hotspots(analyzed, ["B"])) == {("c1", 1, 0, 0.0, 12.0, 12.0, 0.5)}
    assert rows_of(views.kpi_timeline(analyzed, ["B", "none"])) == {("B", 0, DAY, 12.0, 1.0, 0.5, "GREEN")}


def test_batch_checks(spark, analyzed):
    summary = health_checks.cell_kpi_summary(analyzed)
    per_type = {"A c1": (1, 10.0, 1, 20.0, 0, 0.0, 0, 0.0), "A c2": (0, 0.0, 1, 0.0, 0, 0.0, 0, 0.0), "B c1": (0, 0.0) * 4}
    assert rows_of(summary) == {
        ("A", "c1", DAY.date(), 2, *per_type["A c1"], 15.0, 1.5, 20.0, 10.0, 0),
        ("A", "c2", DAY.date(), 1, *per_type["A c2"], None, None, None, None, 0),
        ("B", "c1", DAY.date(), 1, *per_type["B c1"], 12.0, 0.5, 12.0, 12.0, 0),
    }
    # The row without a cell is in no summary, so series A does not add up.
    checked = health_checks.reconciliation(analyzed, summary)
    assert rows_of(checked) == {
        ("A", 4, 3, False, 90.0, 30.0, 60.0, False, "MISMATCH"),
        ("B", 1, 1, True, 12.0, 12.0, 0.0, True, "PASS"),
    }
    busy = spark.createDataFrame(
        [("A", "at limits", 20.0, 3.0, 20.0, 50), ("A", "slow", 20.1, 1.0, 9.0, 2), ("A", "lossy", 9.0, 3.1, 9.0, 2), ("A", "many", 20.0, 3.0, 20.0, 51),
         ("A", "silent", None, None, None, 3)],
        "scenario_id string, cell_id string, max_latency double, avg_packet_loss double, total_avg_latency double, total_measurement_count long",
    )
    violations = health_checks.sla_violations(busy)
    assert rows_of(violations) == {
        ("A", "slow", 20.1, 1.0, 20.0, True, False, False, "ALERT"),
        ("A", "lossy", 9.0, 3.1, 20.0, False, True, False, "SLA_REVIEW"),
        ("A", "many", 20.0, 3.0, 20.0, False, False, True, "SLA_REVIEW"),
    }
    candidates = spark.createDataFrame([("URGENT",), ("LOW",)], "priority string")
    assert rows_of(health_checks.batch_summary(DAY, summary, violations, candidates, checked)) == {(DAY, 3, 1, 1, 2, 1, 1, 1)}


def test_control_chart_has_a_point_per_value(spark, analyzed):
    limits = spark.createDataFrame([("latency_ms", 3.0, 20.0)], "param string, lsl double, usl double")
    # Series A: 10, 20 and 60 have mean 30 and a sample deviation of 26.4575.
    line = (30.0, 109.3725, -49.3725, 20.0, 3.0)
    assert rows_of(spc.control_chart_series(spc.kpi_points(analyzed, limits), limits)) == {
        ("A", "latency_ms", 0, 10.0, *line),
        ("A", "latency_ms", 1, 20.0, *line),
        ("A", "latency_ms", 2, None, *line),
        ("A", "latency_ms", 3, 60.0, *line),
        ("B", "latency_ms", 0, 12.0, 12.0, 12.0, 12.0, 20.0, 3.0),
    }
