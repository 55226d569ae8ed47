"""Cell incidents against a plain loop over the cells' severe rows."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from cellpulse.config import RULE_LABELS
from cellpulse.operators.analysis import warned_rows
from cellpulse.operators.incidents import cell_incidents, severe_intervals
from cellpulse.operators.rules import rule_column
from cellpulse.operators.series import canonical_rows

from . import generated

SCHEMA = "cell_id string, measurement_time timestamp_ntz, scenario_id string, state string, " + ", ".join(
    f"{rule_column(label)} boolean" for label in RULE_LABELS
)


def _incidents(rows: list, gap_minutes: int) -> list[tuple]:
    severe = [r for r in rows if r["state"] in ("RED", "BLACKOUT") and r["cell_id"] and r["measurement_time"]]
    found = []
    for cell, members in groupby(sorted(severe, key=lambda r: (r["cell_id"], r["measurement_time"])), lambda r: r["cell_id"]):
        incidents = []
        for r in members:
            if not incidents or r["measurement_time"] - incidents[-1][-1]["measurement_time"] > dt.timedelta(minutes=gap_minutes):
                incidents.append([])
            incidents[-1].append(r)
        for i in incidents:
            found.append(
                (
                    cell,
                    i[0]["measurement_time"],
                    i[-1]["measurement_time"],
                    len(i),
                    sum(r["state"] == "BLACKOUT" for r in i),
                    len({r["scenario_id"] for r in i}),
                    [label for label in RULE_LABELS if any(r[rule_column(label)] for r in i)],
                )
            )
    return sorted(found)


def _found(rows, gap_minutes: int) -> list[tuple]:
    return sorted(tuple(r) for r in cell_incidents(severe_intervals(rows, gap_minutes), gap_minutes).collect())


def test_incidents_match_loop(spark):
    rows = warned_rows(canonical_rows(generated.frame(spark, generated.measurement_rows(seed=3))))
    for gap_minutes in (30, 120):
        assert _found(rows, gap_minutes) == _incidents(rows.collect(), gap_minutes)


def test_gap_of_exactly_the_limit_does_not_part_an_incident(spark):
    def row(cell, minute, second=0, state="RED"):
        return (cell, dt.datetime(2025, 3, 9, 2) + dt.timedelta(minutes=minute, seconds=second), "a", state, *[False] * len(RULE_LABELS))

    rows = [row("c", 10), row("c", 40), row("c", 70, 1), row("c", 85, 0, "YELLOW"), row("d", 41), row(None, 5)]
    got = _found(spark.createDataFrame(rows, SCHEMA), 30)
    assert [(r[0], r[3]) for r in got] == [("c", 2), ("c", 1), ("d", 1)]


def test_no_severe_rows(spark):
    assert _found(spark.createDataFrame([], SCHEMA), 30) == []
