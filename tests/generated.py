"""Generated measurement rows for the sequential-model tests.

Made up for the tests: a few series of random length with spikes, loss
drift, alarm bursts, signal loss, long severe stretches, missing and NaN
values, exact duplicates, corrected re-sends and rows without a series id.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from cellpulse.sources.tables import DELIVERY_SCHEMA

START = dt.datetime(2025, 1, 6)


def measurement_rows(seed: int = 7, n_series: int = 12) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for s in range(n_series):
        sid = f"S{s + 1}"
        length = rnd.choice([3, 25, 60, 140, 333])
        severe_from = rnd.randrange(length) if rnd.random() < 0.5 else None
        for t in range(length):
            when = START + dt.timedelta(minutes=15 * t + 7 * s)
            lat = rnd.gauss(10, 1.5)
            loss = abs(rnd.gauss(1, 0.3))
            jit = abs(rnd.gauss(3, 0.5)) + 0.2
            alarm, intf = 0, 0
            if rnd.random() < 0.05:
                lat += rnd.choice([6, 9, 15])
            if severe_from is not None and severe_from <= t < severe_from + 45:
                lat, loss = 22.0 + rnd.random(), 4.0 + rnd.random()
            if rnd.random() < 0.03:
                alarm = rnd.choice([21, 1234])
            if rnd.random() < 0.02:
                jit = 0.0
            if rnd.random() < 0.03:
                intf = rnd.choice([1, 2])
            row = {
                "timestamp": t,
                "measurement_time": when if rnd.random() > 0.02 else None,
                "measurement_hour": when.hour if rnd.random() > 0.05 else None,
                "region_id": "REGION_001",
                "cell_id": f"CELL{100 + t // 30}" if rnd.random() > 0.02 else None,
                "sector_id": f"SEC{1 + (t // 25) % 8}",
                "measurement_type": rnd.choice(["VOICE", "DATA", "VIDEO", "IOT", "DATA", "data", None]),
                "cell_priority": rnd.choice([1, 2, 3, 4, 5, 4, None, 0, 9]),
                "neighbor_cell_id": "",
                "scenario_id": sid,
                "latency_ms": lat if rnd.random() > 0.02 else rnd.choice([None, float("nan")]),
                "jitter_ms": jit if rnd.random() > 0.02 else rnd.choice([None, float("nan")]),
                "packet_loss_pct": loss if rnd.random() > 0.02 else rnd.choice([None, float("nan")]),
                "alarm_code": alarm if rnd.random() > 0.01 else None,
                "interference_flag": intf if rnd.random() > 0.01 else None,
                "received_at": when + dt.timedelta(seconds=5),
            }
            rows.append(row)
            if rnd.random() < 0.02:
                rows.append(dict(row))
            if rnd.random() < 0.02:
                resend = dict(row, latency_ms=rnd.gauss(10, 1.5), received_at=row["received_at"] + dt.timedelta(hours=2))
                rows.append(resend)
    rows.append(dict(rows[0], scenario_id=None))
    rows.append(dict(rows[1], scenario_id="s1 "))
    rnd.shuffle(rows)
    return rows


def frame(spark, rows: list[dict], partitions: int = 4):
    schema = T.StructType(DELIVERY_SCHEMA.fields)
    data = [tuple(r[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema).repartition(partitions)
