"""Verdicts by day against judging every day from scratch."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import verdict_history as history
from cellpulse.operators.analysis import warned_rows
from cellpulse.operators.series import canonical_rows
from cellpulse.operators.verdicts import judge, profile_series
from cellpulse.plans import jobs

from . import generated


def _from_scratch(delivered) -> set[tuple]:
    days = [r[0] for r in delivered.select(F.to_date("received_at")).distinct().sort(F.to_date("received_at")).collect()]
    latest: dict[str, tuple] = {}
    changes = set()
    for day in days:
        known = delivered.where(F.to_date("received_at") <= F.lit(day))
        for r in judge(profile_series(warned_rows(canonical_rows(known)))).collect():
            now, before = (r["final_result"], r["recommended_action_actual"]), latest.get(r["scenario_id"], (None, None))
            if now != before:
                changes.add((r["scenario_id"], day, *now, *before))
                latest[r["scenario_id"]] = now
    return changes


def _keep(spark, folder):
    names = iter(range(1_000))

    def keep(table, name):
        path = f"{folder}/{name}-{next(names)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    return keep


@pytest.mark.parametrize(("late_share", "block_rows", "slice_blocks"), [(0.05, 64, 4), (0.8, 5, 2)])
def test_history_equals_judging_every_day(spark, tmp_path, late_share, block_rows, slice_blocks):
    """Made-up deliveries; in the second case most rows come days late, in any order, and slices are tiny."""
    pick = random.Random(3)
    rows = generated.measurement_rows(seed=11, n_series=16)
    for r in rows:
        if r["timestamp"] < 60:  # a calm start, so that verdicts change later
            r |= {"latency_ms": 10.0, "jitter_ms": 3.0, "packet_loss_pct": 1.0, "alarm_code": 0, "interference_flag": 0}
        if pick.random() < late_share:
            r["received_at"] += dt.timedelta(hours=pick.randint(1, 72))
    delivered = generated.frame(spark, rows).persist()
    found = history.verdict_history(delivered, _keep(spark, tmp_path), block_rows=block_rows, slice_blocks=slice_blocks)
    want = _from_scratch(delivered)
    assert {tuple(r) for r in found.collect()} == want
    assert len(want) > 20


def test_latest_rows_hold_the_verdicts_of_the_whole_table(spark, sf001):
    found = jobs.verdict_history(spark, sf001)
    latest = found.groupBy("scenario_id").agg(F.max_by(F.struct("final_result", "recommended_action_actual"), "as_of_date").alias("v"))
    got = {(r["scenario_id"], *r["v"]) for r in latest.collect()}
    verdicts = jobs.judge_series(spark, sf001).select("scenario_id", "final_result", "recommended_action_actual")
    assert got == {tuple(r) for r in verdicts.collect()}
