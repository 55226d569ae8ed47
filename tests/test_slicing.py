"""Slicing long series must not change any result.

Windows over a series run per position slice with look-back context rows;
small slices force every series across many slices, so the sliced plans
must give exactly the rows of one window over each whole series.
"""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.config import DEFAULT, SeriesLayout
from cellpulse.operators import states, verdicts
from cellpulse.operators.analysis import analyze
from cellpulse.operators.series import POS, SLICE, with_context
from cellpulse.sources import tables

from .frames import diff

SMALL = dataclasses.replace(DEFAULT, layout=SeriesLayout(order_chunk=37, window_chunk=64))


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    return tables.read_measurements(spark, os.path.join(data_root, "sf0.01"))


def _pd(df):
    return df.toPandas()


def test_analyzed_rows_do_not_depend_on_slicing(delivered):
    whole = analyze(delivered, DEFAULT, keep_rules=True).drop("pos")
    sliced = analyze(delivered, SMALL, keep_rules=True).drop("pos")
    bad = diff(_pd(sliced), _pd(whole))
    assert not bad, bad[:3]


def test_positions_are_dense_per_series(delivered):
    sliced = analyze(delivered, SMALL).groupBy("scenario_id").agg({"pos": "max", "*": "count"}).toPandas()
    assert (sliced["max(pos)"] + 1 == sliced["count(1)"]).all()


def test_warning_streaks_do_not_depend_on_slicing(delivered):
    whole = states.warning_streaks(analyze(delivered, DEFAULT), DEFAULT.layout)
    sliced = states.warning_streaks(analyze(delivered, SMALL), SMALL.layout)
    bad = diff(_pd(sliced), _pd(whole))
    assert not bad, bad[:3]


def test_verdicts_do_not_depend_on_slicing(delivered):
    def judged(settings):
        prof = verdicts.profile_series(analyze(delivered, settings, keep_rules=True), settings.layout)
        return verdicts.judge(prof, settings.verdicts)

    bad = diff(_pd(judged(SMALL)), _pd(judged(DEFAULT)))
    assert not bad, bad[:3]


def test_escalation_from_one_pass_equals_two_passes(delivered):
    from cellpulse.operators import health_checks

    analyzed = analyze(delivered, DEFAULT, keep_rules=True)
    two = health_checks.escalation_candidates(analyzed, verdicts.judge(verdicts.profile_series(analyzed)))
    one = health_checks.escalation_from_judged(
        verdicts.judge(verdicts.profile_series(analyzed, escalation=True), keep_profile=True)
    )
    bad = diff(_pd(one), _pd(two))
    assert not bad, bad[:3]
    assert one.count() > 0


def test_a_long_series_is_dealt_to_several_tasks(spark):
    rows = spark.range(200_000).select(F.lit("S").alias("scenario_id"), F.col("id").alias(POS))
    sizes = [r["count"] for r in with_context(rows, 49).groupBy(SLICE).count().collect()]
    assert len(sizes) > 2 and max(sizes) < 100_000
