"""Drift charts, level shifts and percentiles against plain loops. All measurements are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from cellpulse.operators.drift import drift_charts

START = dt.datetime(2025, 1, 6)
SCHEMA = "scenario_id string, timestamp long, pos long, measurement_time timestamp_ntz, latency_ms double, jitter_ms double, packet_loss_pct double"


def _keep(spark, folder):
    names = iter(range(1_000))

    def keep(table, name):
        path = f"{folder}/{name}-{next(names)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    return keep


def _series(seed: int) -> dict[str, list[tuple]]:
    """Latency moves between levels, jitter is mostly one value, loss never changes in one series."""
    pick = random.Random(seed)
    found = {}
    for name, length in (("a", 400), ("b", 137), ("c", 45), ("d", 1), ("e", 300)):
        level, rows = 10.0, []
        for k in range(length):
            if pick.random() < 0.015:
                level = pick.choice([-9.0, 4.0, 10.0, 12.0, 30.0])
            latency = None if pick.random() < 0.05 else round(level + pick.gauss(0, 1), 3)
            jitter = 3.0 if pick.random() < 0.8 else pick.choice([2.0, 40.0])
            rows.append((3 * k + 5, latency, jitter, 0.0 if name == "b" else abs(pick.gauss(1, 0.3)) + 0.002 * k))
        found[name] = rows
    return found


def _frame(spark, series):
    rows = [(name, t, k, START + dt.timedelta(minutes=t), *kpis) for name, rows in series.items() for k, (t, *kpis) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _standardised(series):
    for name, rows in series.items():
        for k, param in enumerate(("latency_ms", "jitter_ms", "packet_loss_pct")):
            points = [(t, kpis[k]) for t, *kpis in rows if kpis[k] is not None]
            if not points:
                continue
            x = np.array([v for _, v in points])
            low, middle, high = np.percentile(x, [25, 50, 75])
            spread = (high - low) / 1.349 or (x.std(ddof=1) if len(x) > 1 else 0)
            if spread:
                yield name, param, [t for t, _ in points], x, np.clip((x - middle) / spread, -4, 4)


@pytest.mark.parametrize("slice_rows", [7, 1024])
def test_drift_matches_loop(spark, tmp_path, slice_rows):
    series = _series(1)
    want = {}
    for name, param, times, x, z in _standardised(series):
        high = low = mean = 0.0
        for t, value, step in zip(times, x, z):
            high, low, mean = max(0, high + step - 0.5), max(0, low - step - 0.5), 0.2 * step + 0.8 * mean
            want[name, param, t] = (value, high, low, mean, int(high > 5 or mean > 1), int(low > 5 or mean < -1))
    found = {tuple(r[:3]): tuple(r[3:]) for r in drift_charts(_frame(spark, series), _keep(spark, tmp_path), slice_rows).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, abs=1e-9)
    assert {v[4] for v in want.values()} == {v[5] for v in want.values()} == {0, 1}


def test_drift_charts_store_each_value_once(spark, tmp_path):
    keep, sizes = _keep(spark, tmp_path), {}

    def noted(table, name):
        stored = keep(table, name)
        sizes[name] = stored.count()
        return stored

    assert drift_charts(_frame(spark, _series(1)), noted, 64).count() > 1000
    assert [name for name, size in sizes.items() if size > 1000] == ["kpi_values"]


def _splits(z: np.ndarray, first: int, end: int) -> list[int]:
    best = (30.0, 0)
    for at in range(first + 20, end - 19):
        a, b = at - first, end - at
        gain = a * b / (a + b) * (z[first:at].mean() - z[at:end].mean()) ** 2
        if gain > best[0] + 1e-9:
            best = (gain, at)
    return [*_splits(z, first, best[1]), best[1], *_splits(z, best[1], end)] if best[1] else []
