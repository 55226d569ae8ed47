"""Gaps, daily reports, seasonal spikes and BLACKOUT precursors against plain loops. All measurements are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from cellpulse.config import RULE_LABELS, SeriesLayout, Settings
from cellpulse.operators.analysis import warned_rows
from cellpulse.operators.gaps import measurement_gaps
from cellpulse.operators.network_report import LEVELS, MEMBER_COLUMNS, network_quality_report
from cellpulse.operators.precursors import blackout_precursors
from cellpulse.operators.seasonal import seasonal_spikes
from cellpulse.operators.series import canonical_rows

from . import generated, sequential

TINY = Settings(layout=SeriesLayout(order_chunk=64, window_chunk=64))


@pytest.fixture(scope="module")
def rows():
    """Several weeks, two regions and a null one, with measurements missing here and there."""
    pick = random.Random(5)
    found = []
    for r in generated.measurement_rows(seed=21, n_series=30):
        if pick.random() < 0.04:
            continue
        if r["measurement_time"]:
            r["measurement_time"] += dt.timedelta(weeks=int((r["scenario_id"] or "S0").strip()[1:]) % 3)
        place = random.Random(f"{r['scenario_id']} {r['timestamp']}")  # the same for all deliveries of a measurement
        r["region_id"] = place.choice(["REGION_001", "REGION_001", "REGION_002", None])
        r["sector_id"] = place.choice(["SEC1", "SEC2"])
        found.append(r)
    return found


@pytest.fixture(scope="module")
def analyzed(spark, rows):
    return warned_rows(canonical_rows(generated.frame(spark, rows), TINY.layout), TINY).persist()


@pytest.fixture
def keep(spark, tmp_path):
    names = itertools.count()

    def store(table, name):
        path = f"{tmp_path}/{name}-{next(names)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    return store


def by_series(rows: list[dict]) -> dict[str, list[dict]]:
    found = defaultdict(list)
    for r in rows:
        found[r["scenario_id"]].append(r)
    return found


def test_gaps_are_the_missing_numbers(analyzed, rows):
    want = set()
    for name, series in by_series(sequential.canonical(rows)).items():
        for a, b in zip(series, series[1:]):
            missing = range(a["timestamp"] + 1, b["timestamp"])
            if missing:
                want.add((name, missing[0], missing[-1], len(missing), a["measurement_time"], b["measurement_time"], a["cell_id"], b["cell_id"]))
    found = measurement_gaps(analyzed, TINY.layout).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 20


def test_report_counts_every_level(analyzed, rows):
    groups = defaultdict(list)
    for r in sequential.analyze(rows):
        for level, ids in LEVELS.items():
            if r["measurement_time"] and all(r[c] is not None for c in ids):
                groups[(r["measurement_time"].date(), level, *[r[c] if c in ids else None for c in MEMBER_COLUMNS])].append(r)
    found = {tuple(r)[:6]: r for r in network_quality_report(analyzed).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        r = found[key]
        assert r["measurement_count"] == len(members)
        assert r["anomaly_count"] == sum(m["anomaly_flag"] for m in members)
        assert r["blackout_count"] == sum(m["state"] == "BLACKOUT" for m in members)
        assert r["series_count"] == len({m["scenario_id"] for m in members})
        values = sorted(m["latency_ms"] for m in members if m["latency_ms"] is not None)
        for share, name in ((0.5, "latency_p50"), (0.95, "latency_p95"), (0.99, "latency_p99")):
            assert r[name] == (values[math.ceil(share * len(values)) - 1] if values else None)


def test_report_keeps_no_sketch_per_group(analyzed, capsys):
    """Sketches can't be spilled, and a day's cells are many."""
    network_quality_report(analyzed).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan


def test_spikes_are_judged_by_other_weeks(analyzed, rows, keep):
    def slot(r):
        when = r["measurement_time"]
        return (r["region_id"], when.weekday(), when.hour), when.isocalendar()[:2]

    all_rows = [r for r in sequential.analyze(rows) if r["latency_ms"] is not None]
    placed = defaultdict(list)
    for r in all_rows:
        if r["region_id"] and r["measurement_time"]:
            placed[slot(r)[0]].append((slot(r)[1], r["latency_ms"]))
    want = {}
    for r in all_rows:
        others = []
        if r["region_id"] and r["measurement_time"]:
            key, week = slot(r)
            others = [value for other, value in placed[key] if other != week]
        norm = statistics.median(others) if len(others) >= 4 else None
        seasonal = None if norm is None else int(abs(r["latency_ms"] - norm) >= 5)
        rolling = int(r["rules"]["latency_spike"])
        if seasonal or rolling:
            want[r["scenario_id"], r["timestamp"]] = (norm, seasonal, rolling)
    found = seasonal_spikes(analyzed, keep, least_values=4).collect()
    assert len(found) == len(want)
    assert {(r["scenario_id"], r["timestamp"]): (r["seasonal_norm"], r["seasonal_spike"], r["rolling_spike"]) for r in found} == want
    assert len(Counter(want[k][1:] for k in want)) >= 4


def test_precursors_are_sequences_in_later_and_later_rows(analyzed, rows, keep):
    windows = []
    for series in by_series(sequential.analyze(rows)).values():
        black = [r["state"] == "BLACKOUT" for r in series]
        ends = [k for k, b in enumerate(black) if b and not (k and black[k - 1])] or [len(series)]
        windows += [(any(black), series[max(0, end - 60) : end]) for end in ends]

    def holds(window, pattern):
        wanted = iter(pattern)
        label = next(wanted)
        for r in window:
            if r["rules"][label]:
                label = next(wanted, None)
                if label is None:
                    return True
        return False

    kinds = Counter(onset for onset, _ in windows)
    want = {}
    for length in (1, 2, 3):
        for pattern in itertools.product(RULE_LABELS, repeat=length):
            n = Counter(onset for onset, window in windows if holds(window, pattern))
            if n[True] / kinds[True] >= 0.05:
                want[pattern] = (n[True], n[True] / kinds[True], n[False], n[False] / kinds[False])
    found = blackout_precursors(analyzed, keep, layout=TINY.layout).collect()
    assert {tuple(r["pattern"]): tuple(r)[1:] for r in found} == want and len(found) == len(want) > 50


def test_no_rows_give_no_results(analyzed, keep):
    none = analyzed.limit(0)
    for result in (measurement_gaps(none), network_quality_report(none), seasonal_spikes(none, keep), blackout_precursors(none, keep)):
        assert result.count() == 0
