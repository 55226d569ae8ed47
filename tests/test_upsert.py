"""Merging deliveries into the canonical measurement table."""

from __future__ import annotations

import math
import tempfile

import pytest

from cellpulse.sources import measurements, store, tables

from . import generated, sequential


def _rows_of(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(tuple((k, None if isinstance(v, float) and math.isnan(v) else v) for k, v in sorted(d.items())))
    return sorted(out, key=repr)


def test_merge_in_parts_equals_merge_at_once(spark):
    rows = generated.measurement_rows(seed=5)
    want = sorted(
        (tuple(sorted(r.items())) for r in sequential.canonical(rows)), key=repr
    )
    whole_dir = tempfile.mkdtemp(prefix="canon-whole-") + "/table"
    whole = _rows_of(measurements.merge_measurements(generated.frame(spark, rows), whole_dir, period=64, buckets=7))
    assert whole == want

    parts_dir = tempfile.mkdtemp(prefix="canon-parts-") + "/table"
    thirds = [rows[i::3] for i in range(3)]
    for part in thirds:
        merged = measurements.merge_measurements(generated.frame(spark, part), parts_dir, period=64, buckets=7)
    assert _rows_of(merged) == want
    # Merging rows already merged changes nothing.
    again = measurements.merge_measurements(generated.frame(spark, thirds[1]), parts_dir, period=64, buckets=7)
    assert _rows_of(again) == want


def _row(series: str, timestamp: int, latency: float) -> dict:
    row = {f.name: None for f in tables.DELIVERY_SCHEMA.fields}
    return row | {"scenario_id": series, "timestamp": timestamp, "latency_ms": latency}


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], tables.DELIVERY_SCHEMA)


def test_new_measurements_leave_older_periods_untouched(spark):
    target = tempfile.mkdtemp(prefix="canon-periods-") + "/table"
    history = [_row(s, t, 5.0) for s in ("a", "b", "c") for t in range(30)]
    measurements.merge_measurements(_frame(spark, history), target, period=10, buckets=4)
    before = store.newest_parts(spark, target, measurements.PART)
    newest = [_row(s, 29, 6.0) for s in ("a", "b", "c")]
    merged = measurements.merge_measurements(_frame(spark, newest), target, period=10, buckets=4)
    after = store.newest_parts(spark, target, measurements.PART)
    assert before.keys() == after.keys()
    assert {p for p in after if after[p] != before[p]} == {p for p in after if p.startswith("2_")}
    assert merged.count() == 90
    assert merged.where("timestamp = 29 and latency_ms = 6.0").count() == 3


def test_merge_stopped_before_its_end_loses_nothing(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="canon-stop-") + "/table"
    measurements.merge_measurements(_frame(spark, [_row("a", t, 5.0) for t in range(5)]), target)
    delivery = _frame(spark, [_row("a", 5, 5.0)])

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(store, "_mark", stop)
        with pytest.raises(InterruptedError):
            measurements.merge_measurements(delivery, target)
    assert measurements.read_table(spark, target).count() == 5
    assert measurements.merge_measurements(delivery, target).count() == 6


def test_table_without_rows(spark):
    target = tempfile.mkdtemp(prefix="canon-empty-") + "/table"
    assert measurements.merge_measurements(_frame(spark, []), target).count() == 0
