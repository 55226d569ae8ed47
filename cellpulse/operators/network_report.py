"""Daily quality of the whole network, at every level in one pass.

A row counts for the network, its region, cell, sector and measurement type.
Rows are counted per series first and latencies per narrow bucket, so a group of
any size is combined from small partial results.  These are plain counts, which
Spark can spill; a sketch for each of a busy day's cells would have to stay in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BLACKOUT
from ..functions.exprs import count_where
from ..functions.percentiles import exact_percentiles

#: The id columns that name a member of each level.
LEVELS = {
    "network": (),
    "region": ("region_id",),
    "cell": ("cell_id",),
    "sector": ("cell_id", "sector_id"),
    "type": ("measurement_type",),
}
MEMBER_COLUMNS = ("region_id", "cell_id", "sector_id", "measurement_type")

#: The columns of analysed rows that the report needs.
REPORT_INPUT = ("measurement_time", *MEMBER_COLUMNS, "scenario_id", "latency_ms", "anomaly_flag", "state")

SHARES = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}


def network_quality_report(analyzed: DataFrame) -> DataFrame:
    """One row per date, level and member.

    Rows without a time are left out; a row without an id is left out only at
    the levels which that id names.  ``analyzed`` is read three times, so it
    should be stored first.
    """

    def member(level: str, ids: tuple[str, ...]):
        fields = [F.when(F.lit(c in ids), F.col(c)).alias(c) for c in MEMBER_COLUMNS]
        named = F.lit(True)
        for c in ids:
            named = named & F.col(c).isNotNull()
        return F.when(named, F.struct(F.lit(level).alias("level"), *fields))

    members = F.array_compact(F.array(*[member(level, ids) for level, ids in LEVELS.items()]))
    counted = analyzed.where(F.col("measurement_time").isNotNull()).select(
        F.to_date("measurement_time").alias("report_date"),
        F.explode(members).alias("member"),
        "scenario_id",
        "latency_ms",
        "anomaly_flag",
        "state",
    )
    keys = ["report_date", "member"]
    by_series = counted.groupBy(*keys, "scenario_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        count_where(F.col("anomaly_flag") == 1).alias("anomalies"),
        count_where(F.col("state") == BLACKOUT).alias("blackouts"),
    )
    volumes = by_series.groupBy(*keys).agg(
        F.sum("measurements").alias("measurement_count"),
        F.sum("anomalies").alias("anomaly_count"),
        F.sum("blackouts").alias("blackout_count"),
        F.count("scenario_id").alias("series_count"),
    )
    latencies = exact_percentiles(counted, keys, "latency_ms", SHARES, interpolated=False)
    return volumes.join(latencies, keys, "left").select(
        "report_date", "member.*", "measurement_count", "anomaly_count", "blackout_count", "series_count", *SHARES
    )
