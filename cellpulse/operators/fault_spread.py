"""Where a cell fault began: incidents traced back through cells that share a neighbour.

An incident can have spread from any that began earlier, had ended no longer
than the gap before, and shares a neighbouring cell.  Its source is the
earliest incident that leads to it in any number of such steps.

Links are never listed, as one common neighbour may join thousands of
incidents.  Instead the incidents at a neighbour are gone through in order of
time, each taking over the best source among those still open.  One pass
follows a fault through any number of cells at the same neighbour; passes are
repeated while sources still change, so they number the changes of neighbour
on a fault's way.  Busy neighbours are cut by time, and an incident stands in
every stretch in which it is open.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .incidents import GAP_MINUTES, numbered_intervals, severe_intervals, severe_rows

#: Incidents at one neighbour are gone through in stretches of this length.
STRETCH_HOURS = 12

LABEL = ["source_started_at", "source_cell_id", "step_count"]


def incident_neighbours(severe: DataFrame, intervals: DataFrame, gap_minutes: int = GAP_MINUTES) -> tuple[DataFrame, DataFrame]:
    """The incidents (``cell_id``, ``started_at``, ``open_until``), and each with every ``neighbor_cell_id`` of its rows.

    ``severe`` holds the severe rows and ``intervals`` their counts (see
    ``severe_intervals``).  Empty and missing neighbours are left out.
    """
    numbered = numbered_intervals(intervals, gap_minutes)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    spans = (
        intervals.join(numbered, ["cell_id", "interval_start"])
        .groupBy("cell_id", "incident")
        .agg(F.min("first_time").alias("started_at"), (F.max("last_time") + gap).alias("open_until"))
    )
    seen = (
        severe.where(F.col("neighbor_cell_id") != "")
        .select("cell_id", F.window("measurement_time", f"{gap_minutes} minutes")["start"].alias("interval_start"), "neighbor_cell_id")
        .distinct()
        .join(numbered, ["cell_id", "interval_start"])
        .select("cell_id", "incident", "neighbor_cell_id")
        .distinct()
    )
    near = seen.join(spans, ["cell_id", "incident"]).select("neighbor_cell_id", "cell_id", "started_at", "open_until")
    return spans.drop("incident"), near


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The incidents that get a better label from open earlier ones at the same neighbour, one step on.

    Rows come by neighbour and stretch, then in order of time; only the incidents still open are held.
    """
    place = started_at = None
    still_open: list[tuple] = []  # (label, open until), the best label first
    opened: list[tuple] = []
    for batch in batches:
        changed = []
        for row in batch.to_pylist():
            if place != (row["neighbor_cell_id"], row["stretch"]):
                place, started_at, still_open, opened = (row["neighbor_cell_id"], row["stretch"]), None, [], []
            if row["started_at"] != started_at:
                started_at = row["started_at"]
                for entry in opened:  # incidents that begin together don't lead to each other
                    heapq.heappush(still_open, entry)
                opened = []
                while still_open and still_open[0][1] < started_at:
                    heapq.heappop(still_open)
            label = tuple(row[name] for name in LABEL)
            if still_open:
                best = still_open[0][0]
                if (best[0], best[1], best[2] + 1) < label:
                    label = (best[0], best[1], best[2] + 1)
                    changed.append({"cell_id": row["cell_id"], "started_at": started_at, **dict(zip(LABEL, label))})
            opened.append((label, row["open_until"]))
        yield pa.RecordBatch.from_pylist(changed, pa.schema([batch.schema.field(name) for name in ("cell_id", "started_at", *LABEL)]))


def trace_sources(incidents: DataFrame, near: DataFrame, store, stretch_hours: int = STRETCH_HOURS) -> DataFrame:
    """(``cell_id``, ``started_at``, ``source_cell_id``, ``source_started_at``, ``step_count``) for every incident.

    Of equally early sources the one with the smallest cell id counts.
    ``store`` writes a table under a name and reads it back.
    """
    key, place = ["cell_id", "started_at"], ["neighbor_cell_id", "stretch"]
    stretch = F.make_dt_interval(hours=F.lit(stretch_hours))
    day = F.date_trunc("day", "started_at").cast("timestamp_ntz")
    stretches = F.sequence(day, F.col("open_until"), stretch)
    placed = near.withColumn("stretch", F.explode(F.filter(stretches, lambda at: at + stretch > F.col("started_at"))))
    alone = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    placed = store(placed.join(alone, place), "open_incidents")
    own = [F.col("started_at").alias(LABEL[0]), F.col("cell_id").alias(LABEL[1]), F.lit(0).cast("long").alias(LABEL[2])]
    labels = store(incidents.select(*key, *own), "fault_sources")
    schema = "cell_id string, started_at timestamp_ntz, source_started_at timestamp_ntz, source_cell_id string, step_count long"
    while True:
        at_neighbours = placed.join(labels, key).repartition(*place).sortWithinPartitions(*place, "started_at")
        better = store(at_neighbours.mapInArrow(_follow, schema), "better_sources")
        if better.isEmpty():
            return labels.select(*key, "source_cell_id", "source_started_at", "step_count")
        best = better.groupBy(*key).agg(F.min(F.struct(*LABEL)).alias("best"))
        taken = F.coalesce("best", F.struct(*LABEL))
        labels = store(labels.join(best, key, "left").select(*key, taken.alias("label")).select(*key, "label.*"), "fault_sources")


def fault_spread(analyzed: DataFrame, store, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The source of every cell incident, from analysed rows with states and rule booleans."""
    severe = store(severe_rows(analyzed), "severe_rows")
    intervals = store(severe_intervals(severe, gap_minutes), "severe_intervals")
    incidents, near = incident_neighbours(severe, intervals, gap_minutes)
    return trace_sources(incidents, near, store)
