"""Data-quality checks on hand-built rows (made up for the test)."""

from __future__ import annotations

from pyspark.sql import types as T

from cellpulse.operators import quality

NAN = float("nan")
SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("sector_id", T.StringType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("measurement_type", T.StringType()),
        T.StructField("cell_priority", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("jitter_ms", T.DoubleType()),
        T.StructField("packet_loss_pct", T.DoubleType()),
        T.StructField("alarm_code", T.IntegerType()),
        T.StructField("interference_flag", T.IntegerType()),
    ]
)
ROWS = [
    (1, "R", "CELL1", "SEC1", "S1", "VOICE", 1, 10.0, 3.0, 1.0, 0, 0),
    (2, "R", "CELL1", "SEC1", "S1", "DATA", 5, -1.0, 12.0, 1.0, 0, 1),
    (3, None, "CELL1", "SEC1", None, "FAX", 0, 99999.0, NAN, 101.0, 1000, 2),
    (4, "R", None, "SEC1", "S1", None, None, NAN, 3.0, None, None, None),
    (5, "R", "CELL1", "SEC1", "S1", " VIDEO", 9, 60.0, 0.0, 0.5, 21, 0),
]


def _counts(spark, rows=ROWS, schema=SCHEMA):
    return quality.quality_counts(spark.createDataFrame(rows, schema))


def test_completeness(spark):
    got = {r["column"]: r for r in quality.completeness(_counts(spark)).collect()}
    assert got["timestamp"]["missing"] == 0 and got["timestamp"]["status"] == "PASS"
    assert got["latency_ms"]["missing"] == 1 and got["latency_ms"]["missing_rate"] == 0.2
    assert got["region_id"]["status"] == "FAIL" and got["interference_flag"]["missing"] == 1
    assert all(r["total"] == 5 for r in got.values()) and len(got) == 10


def test_absent_column_is_reported(spark):
    schema = T.StructType([f for f in SCHEMA.fields if f.name != "alarm_code"])
    rows = [tuple(v for v, f in zip(r, SCHEMA.fields) if f.name != "alarm_code") for r in ROWS]
    counts = _counts(spark, rows, schema)
    got = {r["column"]: r for r in quality.completeness(counts).collect()}
    assert (got["alarm_code"]["missing"], got["alarm_code"]["missing_rate"], got["alarm_code"]["status"]) == (
        5, 1.0, "COLUMN_MISSING",
    )
    assert "alarm_code" not in {r["column"] for r in quality.accuracy(counts).collect()}


def test_consistency_lists_broken_rules_only(spark):
    got = {r["rule"]: r["violation_count"] for r in quality.consistency(_counts(spark)).collect()}
    assert got == {"C1_no_negative_latency": 1, "C3_valid_measurement_type": 3, "C4_valid_cell_priority": 3}


def test_timeliness(spark):
    got = {r["metric"]: r for r in quality.timeliness(_counts(spark)).collect()}
    assert (got["latency_delay"]["threshold_ms"], got["latency_delay"]["delayed_count"]) == (50, 2)
    assert got["jitter_delay"]["delayed_count"] == 1 and got["jitter_delay"]["delayed_rate"] == 0.2


def test_accuracy(spark):
    got = {r["column"]: (r["rule"], r["violation_count"]) for r in quality.accuracy(_counts(spark)).collect()}
    assert got == {
        "latency_ms": ("range", 2),
        "packet_loss_pct": ("range", 1),
        "alarm_code": ("range", 1),
        "interference_flag": ("allowed_values", 2),
    }


def test_scorecard(spark):
    got = {r["dimension"]: (r["score"], r["grade"]) for r in quality.scorecard(_counts(spark)).collect()}
    completeness = round(100 * (50 - 8) / 50, 2)
    consistency = round(100 * (20 - 7) / 20, 2)
    timeliness = round(100 * (5 - 2) / 5, 2)
    accuracy = round(100 * (25 - 6) / 25, 2)
    assert got["completeness"] == (completeness, "C")
    assert got["consistency"] == (consistency, "D")
    assert got["timeliness"] == (timeliness, "D")
    assert got["accuracy"] == (accuracy, "C")
    overall = 0.30 * completeness + 0.25 * consistency + 0.20 * timeliness + 0.25 * accuracy
    assert abs(got["overall"][0] - round(overall, 2)) < 1e-9 and got["overall"][1] == "C"


def test_empty_input(spark):
    got = {r["dimension"]: r["score"] for r in quality.scorecard(_counts(spark, [])).collect()}
    assert got == {"completeness": 0.0, "consistency": 100.0, "timeliness": 100.0, "accuracy": 100.0, "overall": 70.0}
