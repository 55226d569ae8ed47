"""Verdicts, actions, validation, gates, root causes and escalation on
hand-built per-series profiles, one branch per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellpulse.config import RULE_LABELS
from cellpulse.operators import health_checks, verdicts

PROFILE_SCHEMA = (
    "scenario_id string, total_count long, fail_count long, critical_count long, warning_count long, "
    + ", ".join(f"hits_{x} long" for x in RULE_LABELS)
)


def _profiles(spark, specs: dict[str, dict]):
    rows = []
    for sid, s in specs.items():
        hits = {x: 0 for x in RULE_LABELS}
        for label in s.get("rules", ()):
            hits[label] = 1
        rows.append(
            (sid, s.get("total", 100), s.get("fail", 0), s.get("critical", 0), s.get("warning", 0),
             *[hits[x] for x in RULE_LABELS])
        )
    return verdicts.profile_from_counts(spark.createDataFrame(rows, PROFILE_SCHEMA))


CASES = {
    # name: (profile, verdict, action)
    "signal_loss": ({"fail": 1, "rules": ["measurement_loss"]}, "FAIL", "CELL_SHUTDOWN"),
    "blackout_alarm_intf": ({"fail": 1, "rules": ["alarm_detected", "interference_event"]}, "FAIL", "EMERGENCY_HALT"),
    "blackout_loss": ({"fail": 6, "rules": ["packet_loss_high"]}, "FAIL", "EMERGENCY_HALT"),
    "blackout_loss_small": ({"fail": 4, "rules": ["packet_loss_jump"]}, "FAIL", "FIELD_INSPECTION"),
    "blackout_latency": ({"fail": 1, "rules": ["latency_high"]}, "FAIL", "NOC_ESCALATION"),
    "warning_heavy": ({"warning": 40, "rules": ["latency_spike"]}, "FAIL", "NOC_ESCALATION"),
    "warning_below": ({"warning": 39, "rules": ["latency_spike"]}, "PASS_WITH_WARNING", "ENHANCED_MONITORING"),
    "critical_heavy": ({"critical": 2, "rules": ["latency_high", "alarm_detected"]}, "FAIL", "NOC_ESCALATION"),
    "critical_halt": ({"critical": 10, "rules": ["latency_high", "packet_loss_high"]}, "FAIL", "EMERGENCY_HALT"),
    "compound": ({"warning": 1, "rules": ["latency_spike", "interference_event"]}, "FAIL", "NOC_ESCALATION"),
    "some_red": ({"critical": 1, "rules": ["latency_high", "packet_loss_jump"]}, "PASS_WITH_WARNING", "PARAMETER_OPTIMIZATION"),
    "few_yellow": ({"warning": 2, "rules": ["peak_hour_congestion"]}, "PASS_WITH_WARNING", "NO_ACTION"),
    "monitor_yellow": ({"warning": 3, "rules": ["priority_cell_degradation"]}, "PASS_WITH_WARNING", "ENHANCED_MONITORING"),
    "clean": ({}, "PASS", "NO_ACTION"),
}


def test_verdict_and_action_branches(spark):
    judged = verdicts.judge(_profiles(spark, {k: v[0] for k, v in CASES.items()}))
    got = {r["scenario_id"]: r for r in judged.collect()}
    for name, (_, verdict, action) in CASES.items():
        assert (got[name]["final_result"], got[name]["recommended_action_actual"]) == (verdict, action), name
    # Every verdict branch has its own reason text.
    assert len({r["final_reason"] for r in got.values()}) >= 9
    assert got["blackout_loss"]["fail_ratio"] == 0.06
    assert got["some_red"]["all_reasons"] == ["latency_high", "packet_loss_jump"]


def test_escalation_scoring(spark):
    def rows(sid, n, cells, rules):
        out = []
        for i in range(n):
            flags = {f"r_{x}": (x == rules[i % len(rules)]) for x in RULE_LABELS}
            out.append({"scenario_id": sid, "anomaly_flag": 1, "cell_id": f"CELL{i % cells}", **flags})
        return out

    data = rows("A", 60, 3, ["latency_high", "alarm_detected", "interference_event"]) + rows("B", 2, 1, ["latency_spike"])
    data += rows("C", 3, 1, ["latency_spike"])
    schema = "scenario_id string, anomaly_flag int, cell_id string, " + ", ".join(f"r_{x} boolean" for x in RULE_LABELS)
    analyzed = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in data], schema)
    judged = spark.createDataFrame(
        [("A", "FAIL", "NOC_ESCALATION"), ("B", "FAIL", "EMERGENCY_HALT")],
        "scenario_id string, final_result string, recommended_action_actual string",
    )
    got = {r["scenario_id"]: r for r in health_checks.escalation_candidates(analyzed, judged).collect()}
    assert got["A"]["priority_score"] == 50 + 30 + 20 + 50 and got["A"]["priority"] == "URGENT"
    assert got["B"]["priority_score"] == 52 and got["B"]["priority"] == "HIGH"
    assert got["C"]["final_result"] == "UNKNOWN" and got["C"]["priority_score"] == 3 and got["C"]["priority"] == "LOW"
    assert got["A"]["response_deadline"] == "T+2h" and got["A"]["escalation_status"] == "PENDING_REVIEW"
