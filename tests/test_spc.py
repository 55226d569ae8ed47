"""Run rules, control limits and capability against plain Python."""

from __future__ import annotations

import dataclasses
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cellpulse.config import DEFAULT, SeriesLayout
from cellpulse.operators import spc
from cellpulse.operators.series import canonical_rows

from . import generated, sequential

SMALL = SeriesLayout(order_chunk=29, window_chunk=33)


def _limits(spark):
    return spark.createDataFrame(
        [("latency_ms", 3.0, 20.0), ("jitter_ms", 0.5, 8.0), ("packet_loss_pct", 0.0, 3.0)],
        "param string, lsl double, usl double",
    )


def _rows():
    rows = generated.measurement_rows(seed=11)
    rnd = random.Random(3)
    # Made-up ties and alternating stretches, so rules 3 and 4 meet equal values.
    for r in rows:
        if r["latency_ms"] is not None and not math.isnan(r["latency_ms"]) and rnd.random() < 0.2:
            r["latency_ms"] = float(round(r["latency_ms"]))
        if r["scenario_id"] == "S2" and r["timestamp"] is not None:
            r["jitter_ms"] = 3.0 + (0.5 if r["timestamp"] % 2 else -0.5)
    return rows


@pytest.mark.parametrize("layout", [DEFAULT.layout, SMALL], ids=["whole", "sliced"])
def test_run_rules_match_loop(spark, layout):
    rows = _rows()
    series_rows = canonical_rows(generated.frame(spark, rows), layout)
    points = spc.kpi_points(series_rows, _limits(spark))
    flags = spc.run_rules(points, spc.control_limits(points), layout).collect()
    got = {(r["scenario_id"], r["param"], r["timestamp"]): r for r in flags}

    canon = sequential.canonical(rows)
    fired = {name: 0 for name in spc.RUN_RULES}
    for sid in sorted({r["scenario_id"] for r in canon}):
        rs = [r for r in canon if r["scenario_id"] == sid]
        for param in ("latency_ms", "jitter_ms", "packet_loss_pct"):
            values = [r[param] for r in rs]
            want = sequential.run_rules(values)
            for r, w in zip(rs, want):
                g = got[(sid, param, r["timestamp"])]
                for name in spc.RUN_RULES:
                    assert g[name] == w[name], (sid, param, r["timestamp"], name)
                    fired[name] += w[name]
                assert g["ooc_any"] == max(w.values())
    assert all(fired.values()), fired


def test_limits_and_capability(spark):
    rows = _rows()
    series_rows = canonical_rows(generated.frame(spark, rows), DEFAULT.layout)
    points = spc.kpi_points(series_rows, _limits(spark))
    cl = {(r["scenario_id"], r["param"]): r for r in spc.control_limits(points).collect()}
    cap = {(r["scenario_id"], r["param"]): r for r in spc.capability(points, _limits(spark)).collect()}
    limits = {"latency_ms": (3.0, 20.0), "jitter_ms": (0.5, 8.0), "packet_loss_pct": (0.0, 3.0)}
    canon = sequential.canonical(rows)
    for sid in {r["scenario_id"] for r in canon}:
        for param, (lsl, usl) in limits.items():
            vals = [r[param] for r in canon if r["scenario_id"] == sid and r[param] is not None]
            if not vals:
                assert (sid, param) not in cl
                continue
            mean = sum(vals) / len(vals)
            s = statistics.stdev(vals) if len(vals) > 1 else 0.0
            c = cl[(sid, param)]
            assert c["mean"] == sequential.round_even(mean, 4)
            assert c["sigma"] == sequential.round_even(s, 4)
            assert c["ucl"] == sequential.round_even(mean + 3 * s, 4)
            assert c["lcl_1sigma"] == sequential.round_even(mean - s, 4)
            p = statistics.pstdev(vals)
            for key, dev in (("cpk", s), ("ppk", p)):
                want = None
                if len(vals) > (1 if key == "cpk" else 0) and dev > 0 and usl > lsl:
                    want = sequential.round_even(min(usl - mean, mean - lsl) / (3 * dev), 4)
                got = cap[(sid, param)][key]
                assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-4), (sid, param, key, got, want)


def test_risk_classes(spark):
    df = spark.createDataFrame(
        [("A", "latency_ms", 1.5, 1.4, 0), ("B", "latency_ms", 1.33, 1.0, 2), ("C", "latency_ms", 1.0, 0.9, 1),
         ("D", "latency_ms", 0.99, 0.9, 1), ("E", "latency_ms", None, None, 0)],
        "scenario_id string, param string, cpk double, ppk double, ooc_count long",
    )
    got = {r["scenario_id"]: r["capability"] for r in spc.risk_summary(df).collect()}
    assert got == {"A": "CAPABLE", "B": "CAPABLE", "C": "MARGINAL", "D": "INCAPABLE", "E": "INCAPABLE"}


@pytest.mark.parametrize("layout", [DEFAULT.layout, SMALL], ids=["whole", "sliced"])
def test_analysis_equals_its_parts(spark, layout):
    """The fused per-series summary equals limits, capability and rule counts
    computed separately."""
    series_rows = canonical_rows(generated.frame(spark, _rows()), layout)
    limits = _limits(spark)
    points = spc.kpi_points(series_rows, limits)
    cl = spc.control_limits(points)
    cap = {(r["scenario_id"], r["param"]): r for r in spc.capability(points, limits).collect()}
    flags = spc.run_rules(points, cl, layout).collect()
    counts = {}
    for f in flags:
        c = counts.setdefault((f["scenario_id"], f["param"]), {r: 0 for r in (*spc.RUN_RULES, "ooc_any")})
        for r in (*spc.RUN_RULES, "ooc_any"):
            c[r] += f[r]
    limits_by = {(r["scenario_id"], r["param"]): r for r in cl.collect()}
    got = {(r["scenario_id"], r["param"]): r for r in spc.spc_analysis(points, limits, layout).collect()}
    assert set(got) == set(limits_by)
    for key, g in got.items():
        assert (g["cpk"], g["ppk"]) == (cap[key]["cpk"], cap[key]["ppk"])
        assert (g["mean"], g["sigma"], g["ucl"], g["lcl"]) == tuple(limits_by[key][c] for c in ("mean", "sigma", "ucl", "lcl"))
        assert g["ooc_count"] == counts[key]["ooc_any"] and g["rule1_count"] == counts[key]["rule1_beyond_3sigma"]
        assert all(g[r] == counts[key][r] for r in spc.RUN_RULES)


def test_limits_of_a_series_change_only_its_capability(spark):
    points = spc.kpi_points(canonical_rows(generated.frame(spark, _rows())))
    common = _limits(spark)
    series = points.select("scenario_id").distinct()
    shared = {(r.scenario_id, r.param): r.asDict() for r in spc.spc_analysis(points, common).collect()}
    own = {(r.scenario_id, r.param): r.asDict() for r in spc.spc_by_series_limits(points, series.crossJoin(common)).collect()}
    assert {k: {c: v for c, v in r.items() if c not in ("lsl", "usl")} for k, r in own.items()} == shared

    # One series keeps a limit that is no number; the other limits are of a series without measurements.
    odd = spark.createDataFrame(
        [("S1", "latency_ms", float("nan"), 20.0), ("S99", "latency_ms", 3.0, 20.0)],
        "scenario_id string, param string, lsl double, usl double",
    )
    found = {(r.scenario_id, r.param): r for r in spc.spc_by_series_limits(points, odd).collect()}
    assert found.keys() == shared.keys()
    assert all(r.lsl is None and r.cpk is None and r.ppk is None for r in found.values())
    assert all(found[k].ooc_count == shared[k]["ooc_count"] for k in shared)


def test_long_runs_are_found_without_going_back_over_them(spark):
    points = spark.range(40).selectExpr("'s' scenario_id", "'latency_ms' param", "id timestamp", "id pos", "double(if(id < 20, id, 19)) value")
    flags = spc.run_rules(points, spc.control_limits(points))
    found = {r.timestamp: r for r in flags.collect()}
    # The values rise up to the 20th point: five rises in a row from the sixth on.
    assert [t for t, r in sorted(found.items()) if r.rule3_six_monotone] == list(range(5, 20))
    plan = flags._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f"-{rows - 1}, currentrow" in plan for rows in (8, 9, 12, 15))
