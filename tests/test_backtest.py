"""Fault overlay against a plain Python loop over the same rows and plan."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cellpulse.config import DEFAULT
from cellpulse.operators import backtest as bt
from cellpulse.operators.series import canonical_rows
from cellpulse.sources import tables

TARGETS = bt.OVERLAY_TARGETS


def _selected(f, row) -> bool:
    has_rows = f["row_from"] is not None or f["row_to"] is not None
    has_cells = f["cell_from"] is not None or f["cell_to"] is not None
    has_sectors = f["sectors"] is not None
    if not (has_rows or has_cells or has_sectors):
        return False
    if has_rows:
        if f["row_from"] is not None and row["pos"] < f["row_from"]:
            return False
        if f["row_to"] is not None and row["pos"] > f["row_to"]:
            return False
    if has_cells:
        m = re.fullmatch(r"CELL(\d+)", row["cell_id"] or "")
        if not m:
            return False
        n = int(m.group(1))
        if f["cell_from"] is not None and n < f["cell_from"]:
            return False
        if f["cell_to"] is not None and n > f["cell_to"]:
            return False
    if has_sectors:
        m = re.fullmatch(r"SEC(\d+)", row["sector_id"] or "")
        if not m or int(m.group(1)) not in list(f["sectors"]):
            return False
    return True


def _loop(rows, faults, noise):
    """Apply faults one by one in (seq, fault_id) order, row by row."""
    out = {(r["scenario_id"], r["timestamp"]): dict(r) for r in rows}
    applied = {k: 0 for k in out}
    by_series = {}
    for r in rows:
        by_series.setdefault(r["scenario_id"], []).append(r)
    for f in sorted(faults, key=lambda f: (f["seq"], f["fault_id"])):
        if f["kind"] not in bt.FAULT_KINDS or f["target"] not in TARGETS or f["amount"] is None:
            continue
        chosen = [r for r in sorted(by_series.get(f["scenario_id"], []), key=lambda r: r["pos"]) if _selected(f, r)]
        for k, r in enumerate(chosen):
            key = (r["scenario_id"], r["timestamp"])
            applied[key] += 1
            v = out[key][f["target"]]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                continue
            v = float(v)
            if f["kind"] == "offset":
                v += f["amount"]
            elif f["kind"] == "drift":
                v += f["amount"] * k * (bt.LATENCY_DRIFT_SCALE if f["target"] == "latency_ms" else 1.0)
            elif f["kind"] == "set":
                v = f["amount"]
            else:
                v += f["amount"] * noise[(f["fault_id"], r["scenario_id"], r["timestamp"])]
            out[key][f["target"]] = v
    for key, r in out.items():
        for t in ("alarm_code", "interference_flag"):
            if r[t] is not None:
                r[t] = int(round(r[t]))
        r["faults_applied"] = applied[key]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlay_matches_loop(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip("no such data folder")
    rows_df = canonical_rows(tables.read_measurements(spark, data), DEFAULT.layout)
    plan_df = tables.read_fault_plan(spark, data)
    # Small buckets, so series and row ranges span many of them.
    got_df = bt.fault_overlay(rows_df, plan_df, bucket_rows=16)
    got = {(r["scenario_id"], r["timestamp"]): r.asDict() for r in got_df.collect()}

    rows = [r.asDict() for r in rows_df.select("scenario_id", "timestamp", "pos", "cell_id", "sector_id", *TARGETS).collect()]
    faults = [r.asDict() for r in bt.usable_faults(plan_df).collect()]
    pairs = spark.createDataFrame(
        [(f["fault_id"], r["scenario_id"], r["timestamp"]) for f in faults for r in rows if r["scenario_id"] == f["scenario_id"] and f["kind"] == "noise"],
        "fault_id long, scenario_id string, timestamp long",
    )
    noise = {
        (r[0], r[1], r[2]): r[3]
        for r in pairs.select("fault_id", "scenario_id", "timestamp", bt.gaussian(F.col("fault_id"), F.col("scenario_id"), F.col("timestamp"))).collect()
    }
    want = _loop(rows, faults, noise)
    assert set(got) == set(want)
    bad = []
    for key, w in want.items():
        g = got[key]
        for c in (*TARGETS, "faults_applied"):
            a, b = g[c], w[c]
            if a is None or b is None:
                ok = a is None and b is None
            else:
                ok = abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))
            if not ok:
                bad.append((key, c, a, b))
    assert not bad, bad[:5]
    assert sum(w["faults_applied"] > 0 for w in want.values()) > 0
