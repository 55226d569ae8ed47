"""Fault sources and recovery times against plain searches. All measurements are made up."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest

from cellpulse.config import RULE_LABELS
from cellpulse.operators.fault_spread import _follow, fault_spread
from cellpulse.operators.incidents import cell_incidents, severe_intervals
from cellpulse.operators.recovery import incident_recovery
from cellpulse.operators.rules import rule_column

GAP = dt.timedelta(minutes=30)
SCHEMA = (
    "cell_id string, measurement_time timestamp_ntz, neighbor_cell_id string, state string, scenario_id string, timestamp long, latency_ms double, "
    + ", ".join(f"{rule_column(label)} boolean" for label in RULE_LABELS)
)


def _keep(spark, folder):
    names = iter(range(1_000))

    def keep(table, name):
        path = f"{folder}/{name}-{next(names)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    return keep


def _rows(seed: int, hours: int, n: int, cells: int, neighbours: int) -> list[tuple]:
    pick = random.Random(seed)
    start = dt.datetime(2025, 3, 30, 0, 0)  # the clocks change in this night in many places
    rows = []
    for k in range(n):
        cell = None if pick.random() < 0.02 else f"c{pick.randrange(cells)}"
        when = None if pick.random() < 0.02 else start + dt.timedelta(minutes=pick.randrange(hours * 12) * 5)
        near = pick.choice([None, "", *(f"n{i}" for i in range(neighbours))])
        rows.append((cell, when, near, pick.choice(["RED", "BLACKOUT", None]), f"s{pick.randrange(4)}", k, pick.choice([None, float(k)])))
    return rows


def _incidents(rows: list[tuple]) -> list[dict]:
    found: list[dict] = []
    for cell, when, near, state, *_ in sorted((r for r in rows if r[0] and r[1] and r[3]), key=lambda r: r[:2]):
        if not found or found[-1]["cell"] != cell or when - found[-1]["end"] > GAP:
            found.append({"cell": cell, "start": when, "near": set()})
        found[-1]["end"] = when
        found[-1]["near"] |= {near} - {None, ""}
    return found


def _sources(found: list[dict]) -> set[tuple]:
    out = set()
    for target in found:
        steps, reached = {id(target): (0, target)}, [target]
        for b in reached:  # grows while it is gone through: a search by steps
            for a in found:
                leads = a["cell"] != b["cell"] and a["start"] < b["start"] <= a["end"] + GAP and a["near"] & b["near"]
                if leads and id(a) not in steps:
                    steps[id(a)] = (steps[id(b)][0] + 1, a)
                    reached.append(a)
        n, source = min(steps.values(), key=lambda x: (x[1]["start"], x[1]["cell"]))
        out.add((target["cell"], target["start"], source["cell"], source["start"], n))
    return out


def _frame(spark, rows):
    return spark.createDataFrame([(*r, *[False] * len(RULE_LABELS)) for r in rows], SCHEMA)


@pytest.mark.parametrize(("seed", "hours", "n", "cells", "neighbours"), [(1, 60, 260, 12, 9), (2, 80, 500, 25, 3), (3, 20, 220, 30, 20)])
def test_sources_match_search(spark, tmp_path, seed, hours, n, cells, neighbours):
    rows = _rows(seed, hours, n, cells, neighbours)
    found = fault_spread(_frame(spark, rows), _keep(spark, tmp_path)).collect()
    want = _sources(_incidents(rows))
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert max(r["step_count"] for r in found) > 1


def test_a_long_chain_leads_back_to_its_start(spark, tmp_path):
    start = dt.datetime(2025, 1, 31, 20)
    rows = [(f"c{k:02}", start + dt.timedelta(minutes=20 * k), f"n{(k + side) // 4}", "RED", "s", k, 1.0) for k in range(60) for side in (0, 1)]
    found = fault_spread(_frame(spark, rows), _keep(spark, tmp_path)).collect()
    assert {tuple(r) for r in found} == _sources(_incidents(rows))
    assert {r["source_cell_id"] for r in found} == {"c00"}


def test_no_incidents(spark, tmp_path):
    assert fault_spread(_frame(spark, []), _keep(spark, tmp_path)).count() == 0


def test_recovery_matches_loop(spark, tmp_path):
    rows = _rows(5, 90, 700, 9, 2)
    keep = _keep(spark, tmp_path)
    frame = keep(_frame(spark, rows), "rows")
    incidents = keep(cell_incidents(severe_intervals(frame)), "incidents")
    want = set()
    for x in _incidents(rows):
        normal = [r for r in rows if r[3] is None and r[0] == x["cell"] and r[1]]
        before = sorted((r for r in normal if r[1] < x["start"]), key=lambda r: (-r[1].timestamp(), r[4], -r[5]))
        after = min((r[1] for r in normal if r[1] > x["end"]), default=None)
        last = before[0] if before else (None,) * 7
        minutes = (after - last[1]) / dt.timedelta(minutes=1) if after and last[1] else None
        want.add((x["cell"], x["start"], x["end"], last[1], last[4], last[6], after, minutes))
    found = incident_recovery(incidents, frame.where("state is null")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(r["last_normal_at"] is None for r in found) and any(r["outage_minutes"] for r in found)


def test_incidents_at_a_neighbour_may_come_in_several_batches():
    start = dt.datetime(2025, 1, 31)
    rows = [
        {"neighbor_cell_id": near, "stretch": start, "cell_id": f"{near}{k}", "started_at": at, "open_until": at + GAP}
        | {"source_started_at": at, "source_cell_id": f"{near}{k}", "step_count": 0}
        for near in "ab"
        for k in range(6)
        for at in [start + dt.timedelta(minutes=20 * (k // 2))]
    ]
    found = [r for batch in _follow(pa.RecordBatch.from_pylist([row]) for row in rows) for r in batch.to_pylist()]
    # Incidents begin in pairs; those of a pair don't lead to each other.
    assert [(r["cell_id"], r["source_cell_id"], r["step_count"]) for r in found] == [
        (f"{near}{k}", f"{near}0", k // 2) for near in "ab" for k in range(2, 6)
    ]
