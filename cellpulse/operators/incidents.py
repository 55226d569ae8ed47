"""Incidents of a cell: severe measurements close together in time.

A cell fault shows in many series at once.  Severe rows of one cell, whatever
their series, belong to one incident as long as no gap between neighbours in
time exceeds the limit.

Rows of a cell within one interval as long as the limit always share an
incident.  So rows are first counted per cell, interval and series, which
map-side aggregation does for a busy cell too, and only the intervals of a cell
(one row each) are put in order to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BLACKOUT, RED, RULE_LABELS
from ..functions.exprs import count_where
from .rules import rule_column

GAP_MINUTES = 30


def severe_rows(analyzed: DataFrame) -> DataFrame:
    """The RED and BLACKOUT rows that have a cell and a time."""
    return analyzed.where(
        F.col("state").isin(RED, BLACKOUT) & F.col("cell_id").isNotNull() & F.col("measurement_time").isNotNull()
    )


def severe_intervals(analyzed: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Counts of RED and BLACKOUT rows per (cell, interval, series).

    Needs ``state`` and the ``r_<label>`` rule booleans.  Rows without a cell or
    a time are left out.
    """
    severe = severe_rows(analyzed)
    interval = F.window("measurement_time", f"{gap_minutes} minutes")
    counts = severe.groupBy("cell_id", interval, "scenario_id").agg(
        F.min("measurement_time").alias("first_time"),
        F.max("measurement_time").alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("state") == BLACKOUT).alias("blackouts"),
        *[F.bool_or(rule_column(label)).alias(rule_column(label)) for label in RULE_LABELS],
    )
    return counts.withColumn("interval_start", F.col("window.start")).drop("window")


def numbered_intervals(intervals: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """(cell, interval, ``incident``): which of the cell's incidents each interval with severe rows belongs to."""
    spans = intervals.groupBy("cell_id", "interval_start").agg(
        F.min("first_time").alias("_first"), F.max("last_time").alias("_last")
    )
    in_time = Window.partitionBy("cell_id").orderBy("interval_start")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    opens = F.coalesce(F.col("_first") > F.lag("_last").over(in_time) + gap, F.lit(True))
    return spans.withColumn("_opens", opens.cast("long")).select(
        "cell_id", "interval_start", F.sum("_opens").over(in_time).alias("incident")
    )


def cell_incidents(intervals: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per incident from ``severe_intervals`` with the same gap.

    ``intervals`` is read twice, so it should be stored first.
    """
    numbered = numbered_intervals(intervals, gap_minutes)

    def fired(label: str) -> Column:
        return F.when(F.bool_or(rule_column(label)), F.lit(label))

    return (
        intervals.join(numbered, ["cell_id", "interval_start"])
        .groupBy("cell_id", "incident")
        .agg(
            F.min("first_time").alias("started_at"),
            F.max("last_time").alias("ended_at"),
            F.sum("rows").alias("measurement_count"),
            F.sum("blackouts").alias("blackout_count"),
            F.count_distinct("scenario_id").alias("series_count"),
            F.array_compact(F.array(*[fired(label) for label in RULE_LABELS])).alias("rules"),
        )
        .drop("incident")
    )
