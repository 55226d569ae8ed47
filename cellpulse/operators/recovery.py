"""How long a cell incident lasted for users: the normal measurements around it.

Normal rows are first reduced to the latest and the earliest of each cell and
half hour, which map-side aggregation does for a busy cell too.  Only the half
hour in which an incident begins or ends needs its single rows, and a cell has
at most one beginning and one end in it.  All other half hours are looked up in
order, one row each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .incidents import GAP_MINUTES

#: Later than any measurement; the time left until then orders the latest first.
_FAR = dt.datetime(9000, 1, 1)


def _half_hour(time: Column | str, gap_minutes: int) -> Column:
    return F.window(time, f"{gap_minutes} minutes")["start"]


def _latest_first() -> Column:
    """The least of these is the latest row; of equally late ones that of the first series, and its last row."""
    left = F.lit(_FAR).cast("timestamp_ntz") - F.col("measurement_time")
    return F.struct(left.alias("left"), "scenario_id", (-F.col("timestamp")).alias("back"), "measurement_time", "latency_ms")


def incident_recovery(incidents: DataFrame, normal: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each incident with the last normal row of its cell before it and the time of the first one after it.

    ``normal`` holds the rows without an anomaly; those without a cell or a time
    don't count.  It is read three times, so it should be stored first.
    ``gap_minutes`` must be that of the incidents.
    """
    normal = normal.where(F.col("cell_id").isNotNull() & F.col("measurement_time").isNotNull()).withColumn(
        "half_hour", _half_hour("measurement_time", gap_minutes)
    )
    spans = incidents.select("cell_id", "started_at", "ended_at")
    begins = spans.select("cell_id", "started_at", _half_hour("started_at", gap_minutes).alias("half_hour"))
    ends = spans.select("cell_id", "ended_at", _half_hour("ended_at", gap_minutes).alias("half_hour"))
    where = ["cell_id", "half_hour"]

    just_before = normal.join(begins, where).where("measurement_time < started_at").groupBy(*where).agg(F.min(_latest_first()).alias("near"))
    just_after = normal.join(ends, where).where("measurement_time > ended_at").groupBy(*where).agg(F.min("measurement_time").alias("near"))

    summary = normal.groupBy(*where).agg(F.min(_latest_first()).alias("last"), F.min("measurement_time").alias("first"))
    in_time = Window.partitionBy("cell_id").orderBy("half_hour")
    earlier = F.last("last", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("first", ignorenulls=True).over(in_time.rowsBetween(1, Window.unboundedFollowing))
    asked = begins.select(*where).union(ends.select(*where)).distinct()
    around = asked.join(summary, where, "full").select(*where, earlier.alias("earlier"), later.alias("later"))

    before = begins.join(around, where).join(just_before, where, "left").select("cell_id", "started_at", F.coalesce("near", "earlier").alias("before"))
    after = ends.join(around, where).join(just_after, where, "left").select("cell_id", "ended_at", F.coalesce("near", "later").alias("next_normal_at"))
    out = F.col("next_normal_at") - F.col("last_normal_at")
    minutes = (
        F.extract(F.lit("DAY"), out) * 1440 + F.extract(F.lit("HOUR"), out) * 60 + F.extract(F.lit("MINUTE"), out)
    ).cast("double") + F.extract(F.lit("SECOND"), out).cast("double") / 60
    return (
        spans.join(before, ["cell_id", "started_at"])
        .join(after, ["cell_id", "ended_at"])
        .select(
            "cell_id",
            "started_at",
            "ended_at",
            F.col("before.measurement_time").alias("last_normal_at"),
            F.col("before.scenario_id").alias("last_normal_scenario_id"),
            F.col("before.latency_ms").alias("last_normal_latency_ms"),
            "next_normal_at",
        )
        .withColumn("outage_minutes", minutes)
    )
