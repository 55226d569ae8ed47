"""Plain-Python sequential models of the per-series computations.

They follow the written rules row by row, so the Spark plans (windows,
slices, joins) can be checked against them on generated series.
"""

from __future__ import annotations

import math
import statistics

LABELS = (
    "latency_high",
    "latency_spike",
    "packet_loss_high",
    "packet_loss_jump",
    "alarm_detected",
    "measurement_loss",
    "interference_event",
    "peak_hour_congestion",
    "priority_cell_degradation",
)


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def canonical(rows: list[dict]) -> list[dict]:
    """One row per (series, timestamp): latest received_at, then greatest
    latency, jitter, loss (missing lowest); NULL series ids dropped."""
    best: dict = {}

    def rank(r):
        def k(v):
            return (0, 0.0) if _num(v) is None else (1, v)

        return (r["received_at"], k(r["latency_ms"]), k(r["jitter_ms"]), k(r["packet_loss_pct"]))

    for r in rows:
        if r["scenario_id"] is None or r["timestamp"] is None:
            continue
        r = dict(r, **{c: _num(r[c]) for c in ("latency_ms", "jitter_ms", "packet_loss_pct")})
        key = (r["scenario_id"], r["timestamp"])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return sorted(best.values(), key=lambda r: (r["scenario_id"], r["timestamp"]))


def analyze(rows: list[dict]) -> list[dict]:
    """Features, rules, flag, reason and state of canonical rows."""
    out = []
    series: dict = {}
    for r in canonical(rows):
        series.setdefault(r["scenario_id"], []).append(r)
    for sid, rs in series.items():
        severe_run = 0
        seen_anomaly = False
        for i, r in enumerate(rs):
            win = rs[max(0, i - 19) : i + 1]

            def mean(c):
                vals = [x[c] for x in win if x[c] is not None]
                return sum(vals) / len(vals) if vals else None

            lat = [x["latency_ms"] for x in win if x["latency_ms"] is not None]
            o = dict(r)
            o["latency_roll_mean"] = mean("latency_ms")
            o["latency_roll_std"] = statistics.stdev(lat) if len(lat) >= 2 else 0.0
            o["jitter_roll_mean"] = mean("jitter_ms")
            o["packet_loss_roll_mean"] = mean("packet_loss_pct")
            o["latency_diff"] = None if r["latency_ms"] is None else r["latency_ms"] - o["latency_roll_mean"]
            pl = r["packet_loss_pct"]
            o["packet_loss_diff"] = None if pl is None else pl - o["packet_loss_roll_mean"]

            def ge(v, t):
                return v is not None and v >= t

            hour, prio = r.get("measurement_hour"), r.get("cell_priority")
            fired = {
                "latency_high": ge(r["latency_ms"], 18),
                "latency_spike": o["latency_diff"] is not None and abs(o["latency_diff"]) >= 5,
                "packet_loss_high": ge(pl, 3),
                "packet_loss_jump": ge(o["packet_loss_diff"], 1),
                "alarm_detected": r["alarm_code"] != 0,
                "measurement_loss": r["jitter_ms"] is not None and r["jitter_ms"] <= 0.1,
                "interference_event": r["interference_flag"] == 1,
                "peak_hour_congestion": hour is not None and 18 <= hour <= 22 and ge(r["latency_ms"], 15),
                "priority_cell_degradation": prio is not None
                and prio >= 4
                and r.get("measurement_type") == "DATA"
                and ge(r["latency_ms"], 14),
            }
            labels = [x for x in LABELS if fired[x]]
            o["anomaly_flag"] = 1 if labels else 0
            o["anomaly_reason"] = "|".join(labels) if labels else "normal"
            lat_f = fired["latency_high"] or fired["latency_spike"]
            loss_f = fired["packet_loss_high"] or fired["packet_loss_jump"]
            alarm, mloss, intf = fired["alarm_detected"], fired["measurement_loss"], fired["interference_event"]
            severe = mloss or (alarm and (loss_f or lat_f or intf)) or (loss_f and lat_f)
            severe_run = severe_run + 1 if severe else 0
            if mloss or severe_run >= 30:
                state = "BLACKOUT"
            elif severe:
                state = "RED"
            elif labels:
                state = "YELLOW"
            elif seen_anomaly:
                state = "RECOVERING"
            else:
                state = "GREEN"
            seen_anomaly = seen_anomaly or bool(labels)
            o["state"] = state
            o["rules"] = fired
            out.append(o)
    return out


def streaks(analyzed: list[dict], min_length: int = 3) -> list[tuple]:
    """(series, state, start timestamp, length, first cell) of warning runs."""
    res = []
    by: dict = {}
    for r in analyzed:
        by.setdefault(r["scenario_id"], []).append(r)
    for sid, rs in by.items():
        i = 0
        while i < len(rs):
            j = i
            while j + 1 < len(rs) and rs[j + 1]["state"] == rs[i]["state"]:
                j += 1
            if rs[i]["state"] in ("YELLOW", "RED", "BLACKOUT") and j - i + 1 >= min_length:
                res.append((sid, rs[i]["state"], rs[i]["timestamp"], j - i + 1, rs[i]["cell_id"]))
            i = j + 1
    return sorted(res, key=lambda t: (t[0], t[2]))


RUN_RULE_NAMES = (
    "rule1_beyond_3sigma",
    "rule2_nine_same_side",
    "rule3_six_monotone",
    "rule4_fourteen_alternating",
    "rule5_two_of_three_beyond_2sigma",
    "rule6_four_of_five_beyond_1sigma",
    "rule7_fifteen_within_1sigma",
    "rule8_eight_beyond_1sigma_both",
)


def round_even(x: float, digits: int) -> float:
    """Ties-to-even rounding of the binary value, as numpy does."""
    import numpy as np

    return float(np.round(x, digits))


def run_rules(values: list) -> list[dict]:
    """The eight run-rule flags of one series' points (None keeps its slot)."""
    present = [v for v in values if v is not None]
    if not present:
        return [{k: 0 for k in RUN_RULE_NAMES} for _ in values]
    mean = sum(present) / len(present)
    sigma = statistics.stdev(present) if len(present) > 1 else 0.0
    m, s = round_even(mean, 4), round_even(sigma, 4)
    s = s if s != 0 else 1e-9
    z = [None if v is None else (v - m) / s for v in values]
    up = [False] + [values[i] is not None and values[i - 1] is not None and values[i] > values[i - 1] for i in range(1, len(values))]
    down = [False] + [values[i] is not None and values[i - 1] is not None and values[i] < values[i - 1] for i in range(1, len(values))]
    flip = [False] + [up[i] != up[i - 1] for i in range(1, len(values))]

    def last(i, k, pred):
        if i + 1 < k:
            return []
        return [pred(j) for j in range(i - k + 1, i + 1)]

    def zt(j, f):
        return z[j] is not None and f(z[j])

    out = []
    for i in range(len(values)):
        n = i + 1
        w9p, w9n = last(i, 9, lambda j: zt(j, lambda x: x > 0)), last(i, 9, lambda j: zt(j, lambda x: x < 0))
        r = {
            "rule1_beyond_3sigma": zt(i, lambda x: abs(x) > 3),
            "rule2_nine_same_side": (bool(w9p) and all(w9p)) or (bool(w9n) and all(w9n)),
            "rule3_six_monotone": (lambda a, b: (bool(a) and all(a)) or (bool(b) and all(b)))(
                last(i, 5, lambda j: up[j]), last(i, 5, lambda j: down[j])
            ),
            "rule4_fourteen_alternating": n >= 14 and all(last(i, 12, lambda j: flip[j])),
            "rule5_two_of_three_beyond_2sigma": n >= 3
            and (sum(last(i, 3, lambda j: zt(j, lambda x: x > 2))) >= 2 or sum(last(i, 3, lambda j: zt(j, lambda x: x < -2))) >= 2),
            "rule6_four_of_five_beyond_1sigma": n >= 5
            and (sum(last(i, 5, lambda j: zt(j, lambda x: x > 1))) >= 4 or sum(last(i, 5, lambda j: zt(j, lambda x: x < -1))) >= 4),
            "rule7_fifteen_within_1sigma": (lambda a: bool(a) and all(a))(last(i, 15, lambda j: zt(j, lambda x: abs(x) < 1))),
            "rule8_eight_beyond_1sigma_both": (lambda a: bool(a) and all(a))(last(i, 8, lambda j: zt(j, lambda x: abs(x) > 1))),
        }
        out.append({k: int(v) for k, v in r.items()})
    return out
