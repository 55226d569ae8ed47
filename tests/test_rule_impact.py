"""Judging with a rule off equals judging with limits or inputs that never let it fire."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cellpulse.config import Settings
from cellpulse.operators.analysis import warned_rows
from cellpulse.operators.rule_impact import COUNTS, JUDGINGS, rule_impact, verdicts_without_rules
from cellpulse.operators.series import canonical_rows
from cellpulse.operators.verdicts import judge, profile_series

from . import generated

NEVER = {
    "none": {},
    "latency_high": {"latency_high": float("inf")},
    "latency_spike": {"latency_spike": float("inf")},
    "packet_loss_high": {"packet_loss_high": float("inf")},
    "measurement_loss": {"measurement_loss_jitter": float("-inf")},
    "peak_hour_congestion": {"peak_hour_latency": float("inf")},
}


@pytest.fixture(scope="module")
def rows(spark):
    return canonical_rows(generated.frame(spark, generated.measurement_rows(seed=11, n_series=16))).cache()


@pytest.fixture(scope="module")
def without(rows):
    return {(r.rule_off, r.scenario_id): (r.final_result, r.recommended_action_actual) for r in verdicts_without_rules(rows).collect()}


def _judged(rows, settings=Settings()):
    found = judge(profile_series(warned_rows(rows, settings)))
    return {r.scenario_id: (r.final_result, r.recommended_action_actual) for r in found.collect()}


@pytest.mark.parametrize("off", NEVER)
def test_rule_that_cannot_reach_its_limit(rows, without, off):
    settings = Settings()
    expected = _judged(rows, replace(settings, rules=replace(settings.rules, **NEVER[off])))
    assert {series: found for (rule, series), found in without.items() if rule == off} == expected


def test_alarms_off(rows, without):
    expected = _judged(rows.withColumn("alarm_code", F.lit(0)))
    assert {series: found for (rule, series), found in without.items() if rule == "alarm_detected"} == expected


def test_counts_of_changes_and_expectations(spark):
    judged = [("a", off, "FAIL", "NOC_ESCALATION") for off in JUDGINGS if off != "latency_high"]
    judged += [("a", "latency_high", "PASS", "NO_ACTION")]
    judged += [("b", off, "PASS", "NO_ACTION") for off in JUDGINGS]
    judged = spark.createDataFrame(judged, "scenario_id string, rule_off string, final_result string, recommended_action_actual string")
    specs = [("a", "FAIL"), ("a", "FAIL"), ("a", "PASS"), ("b", "FAIL"), ("b", "fail"), ("b", None), ("A", "PASS")]
    specs = spark.createDataFrame(specs, "scenario_id string, expected_final_result string")
    got = {r.rule_off: tuple(r)[1:] for r in rule_impact(judged, specs).collect()}
    assert got["none"] == (2, 0, 0, 4, 2, 1, 1)
    assert got["latency_high"] == (2, 1, 1, 4, 1, 0, 3)
    assert len(got) == len(JUDGINGS)

    empty = rule_impact(judged.limit(0), specs).collect()
    assert sorted(r.rule_off for r in empty) == sorted(JUDGINGS)
    assert all(r[c] == 0 for r in empty for c in COUNTS)
