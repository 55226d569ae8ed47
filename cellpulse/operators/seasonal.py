"""Latency spikes against the same hour of other weeks in the region.

Busy hours raise latency every week, which a trailing baseline takes for a
spike.  Here a row is compared with the median of its region, weekday and hour
over all weeks but its own, so that a bad week can't hide itself.

The medians are exact.  Latencies are counted in narrow buckets per week; the
counts of all weeks less those of one week tell in which bucket that week's
median lies, and only the values of such buckets are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import flag
from ..functions.percentiles import value_bucket
from .rules import rule_column

SLOT = ["region_id", "weekday", "hour"]

#: Buckets for each doubling of a latency.
FINENESS = 128

#: Fewest values of other weeks that make a norm, and the deviation from it that is a spike.
LEAST_VALUES, SPIKE_MS = 20, 5.0


def with_slot(rows: DataFrame) -> DataFrame:
    """Add ``week`` (Monday to Sunday, numbered), ``weekday`` and ``hour`` of ``measurement_time``."""
    days = F.datediff(F.to_date("measurement_time"), F.lit("1970-01-05").cast("date"))
    return rows.withColumns({"week": F.floor(days / 7).cast("int"), "weekday": F.pmod(days, F.lit(7)), "hour": F.hour("measurement_time")})


def _holds_middle(before: Column, up_to: Column, size: Column) -> tuple[Column, Column]:
    """Whether ranks from ``before`` to below ``up_to`` hold the lower and the upper middle of ``size`` values."""
    lower, upper = F.floor((size - 1) / 2), F.floor(size / 2)
    return (before <= lower) & (lower < up_to), (before <= upper) & (upper < up_to)


def medians_of_other_weeks(latencies: DataFrame, store, least_values: int = LEAST_VALUES) -> DataFrame:
    """(slot, ``week``, ``seasonal_norm``) from rows with a slot, a week and a latency.

    A week gets no row if other weeks have fewer than ``least_values`` values.
    ``latencies`` is read twice.
    """
    placed = latencies.select(*SLOT, "week", "latency_ms", value_bucket(F.col("latency_ms"), FINENESS).alias("bucket"))
    counts = store(placed.groupBy(*SLOT, "week", "bucket").agg(F.count(F.lit(1)).alias("own")), "bucket_counts")
    totals = counts.groupBy(*SLOT, "bucket").agg(F.sum("own").alias("n"))
    others = (
        counts.select(*SLOT, "week").distinct().join(totals, SLOT).join(counts, [*SLOT, "week", "bucket"], "left")
        .withColumn("n", F.col("n") - F.coalesce("own", F.lit(0)))
        .where("n > 0")
    )
    slot_week = Window.partitionBy(*SLOT, "week")
    up_to = F.sum("n").over(slot_week.orderBy("bucket"))
    ranked = others.withColumns({"up_to": up_to, "size": F.sum("n").over(slot_week)}).withColumn("before", F.col("up_to") - F.col("n"))
    lower, upper = _holds_middle(F.col("before"), F.col("up_to"), F.col("size"))
    wanted = ranked.where((F.col("size") >= least_values) & (lower | upper))

    held = (
        placed.withColumnRenamed("week", "from_week")
        .join(wanted.select(*SLOT, "week", "bucket", "before", "size"), [*SLOT, "bucket"])
        .where("from_week != week")
        .groupBy(*SLOT, "week", "bucket", "before", "size", "latency_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_bucket = Window.partitionBy(*SLOT, "week", "bucket").orderBy("latency_ms")
    last = F.col("before") + F.sum("n").over(in_bucket)
    ordered = held.withColumn("last", last)
    lower, upper = _holds_middle(F.col("last") - F.col("n"), F.col("last"), F.col("size"))
    middle = (F.max(F.when(lower, F.col("latency_ms"))) + F.max(F.when(upper, F.col("latency_ms")))) / 2
    return ordered.groupBy(*SLOT, "week").agg(middle.alias("seasonal_norm"))


def seasonal_spikes(analyzed: DataFrame, store, least_values: int = LEAST_VALUES) -> DataFrame:
    """Measurements that deviate from the seasonal norm, from the trailing baseline, or from both.

    ``store`` writes a table under a name and reads it back.  The norm is null
    where a row lacks a region or time, or other weeks hold too few values.
    """
    columns = ["scenario_id", "timestamp", "region_id", "measurement_time", "latency_ms", rule_column("latency_spike")]
    rows = store(with_slot(analyzed.where(F.col("latency_ms").isNotNull()).select(*columns)), "latencies")
    norms = medians_of_other_weeks(rows.where(F.col("region_id").isNotNull() & F.col("week").isNotNull()), store, least_values)
    deviation = F.col("latency_ms") - F.col("seasonal_norm")
    judged = rows.join(norms, [*SLOT, "week"], "left").select(
        "scenario_id",
        "timestamp",
        "region_id",
        "latency_ms",
        "seasonal_norm",
        deviation.alias("deviation"),
        F.when(deviation.isNotNull(), flag(F.abs(deviation) >= SPIKE_MS)).alias("seasonal_spike"),
        flag(F.col(rule_column("latency_spike"))).alias("rolling_spike"),
    )
    return judged.where("seasonal_spike = 1 OR rolling_spike = 1")
