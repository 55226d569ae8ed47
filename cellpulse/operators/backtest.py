"""Fault overlays on existing telemetry, and back-tests of the rules.

A fault plan row targets one series and one column, selects rows by
position range, cell-number range and sector list, and applies one kind:
``offset`` adds the amount, ``drift`` adds amount x k (x 40 more for
latency), ``set`` writes the amount, ``noise`` adds zero-mean normal noise
of deviation ``amount``.  k is the 0-based rank of a row among the rows
the fault selects.  Faults apply in ``seq`` order, then ``fault_id``.

Rows meet faults by an equi-join on the series key and a position bucket
(a fault is listed once per bucket its row range reaches), followed by the
selection filter; only selected (row, fault) pairs survive.  Each row's
faults are gathered into a short sorted list and folded with ``aggregate``.
Noise comes from a hash of (fault_id, series, order value), so it does not
depend on partitioning or reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .series import POS, number_within

OVERLAY_TARGETS = ("latency_ms", "jitter_ms", "packet_loss_pct", "alarm_code", "interference_flag")
FAULT_KINDS = ("offset", "drift", "set", "noise")
LATENCY_DRIFT_SCALE = 40.0
_INTEGER_TARGETS = ("alarm_code", "interference_flag")


def _uniform(seed: int, *cols: Column) -> Column:
    """A value in (0, 1) from a 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def gaussian(*cols: Column) -> Column:
    """A standard normal value fixed by ``cols`` (Box-Muller on two hashes)."""
    u1, u2 = _uniform(1, *cols), _uniform(2, *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def usable_faults(plan: DataFrame) -> DataFrame:
    """Fault rows with a known kind and target and an amount."""
    return plan.where(
        F.col("kind").isin(*FAULT_KINDS) & F.col("target").isin(*OVERLAY_TARGETS) & F.col("amount").isNotNull()
    ).select(
        "fault_id",
        "scenario_id",
        F.col("seq").cast("int").alias("seq"),
        "kind",
        "target",
        F.col("row_from").cast("long").alias("row_from"),
        F.col("row_to").cast("long").alias("row_to"),
        F.col("cell_from").cast("int").alias("cell_from"),
        F.col("cell_to").cast("int").alias("cell_to"),
        F.col("sectors").cast("array<int>").alias("sectors"),
        F.col("amount").cast("double").alias("amount"),
    )


def _selects() -> Column:
    has_rows = F.col("row_from").isNotNull() | F.col("row_to").isNotNull()
    has_cells = F.col("cell_from").isNotNull() | F.col("cell_to").isNotNull()
    has_sectors = F.col("sectors").isNotNull()
    cell_no = F.regexp_extract(F.col("cell_id"), r"^CELL(\d+)$", 1).try_cast("int")
    sector_no = F.regexp_extract(F.col("sector_id"), r"^SEC(\d+)$", 1).try_cast("int")
    in_rows = F.coalesce(F.col(POS) >= F.col("row_from"), F.lit(True)) & F.coalesce(
        F.col(POS) <= F.col("row_to"), F.lit(True)
    )
    in_cells = (
        cell_no.isNotNull()
        & F.coalesce(cell_no >= F.col("cell_from"), F.lit(True))
        & F.coalesce(cell_no <= F.col("cell_to"), F.lit(True))
    )
    in_sectors = F.coalesce(F.array_contains(F.col("sectors"), sector_no), F.lit(False))
    any_selector = has_rows | has_cells | has_sectors
    return (
        any_selector
        & (~has_rows | in_rows)
        & (~has_cells | in_cells)
        & (~has_sectors | in_sectors)
    )


def _apply(acc: Column, f: Column, target: str) -> Column:
    amount = f.getField("amount")
    kind = f.getField("kind")
    scale = F.lit(LATENCY_DRIFT_SCALE if target == "latency_ms" else 1.0)
    delta = (
        F.when(kind == "offset", amount)
        .when(kind == "drift", amount * f.getField("k").cast("double") * scale)
        .when(kind == "noise", amount * f.getField("noise"))
        .otherwise(F.lit(0.0))
    )
    changed = F.when(kind == "set", amount).otherwise(acc + delta)
    return F.when((f.getField("target") == target) & acc.isNotNull(), changed).otherwise(acc)


def _folder(target: str):
    def step(acc: Column, f: Column) -> Column:
        return _apply(acc, f, target)

    return step


def series_sizes(series_rows: DataFrame) -> DataFrame:
    """Rows per series (``_rows``), from rows carrying ``pos``."""
    return series_rows.groupBy("scenario_id").agg((F.max(POS) + 1).alias("_rows"))


def _fault_buckets(faults: DataFrame, sizes: DataFrame, bucket_rows: int) -> DataFrame:
    """Each fault once per position bucket its row range can touch.

    A fault without a row range spans its whole series.  Buckets hold
    ``bucket_rows`` consecutive positions, so rows meet only the faults
    whose range reaches their bucket, and one long series is spread over
    many join tasks instead of one.
    """
    last = F.col("_rows") - 1
    lo = F.greatest(F.coalesce(F.col("row_from"), F.lit(0)), F.lit(0))
    hi = F.least(F.coalesce(F.col("row_to"), last), last)
    b = F.lit(bucket_rows)
    spans = faults.join(sizes, "scenario_id", "inner").where(lo <= hi)
    return spans.withColumn("_bucket", F.explode(F.sequence(F.floor(lo / b), F.floor(hi / b)))).drop("_rows")


def fault_overlay(
    series_rows: DataFrame, plan: DataFrame, sizes: DataFrame | None = None, bucket_rows: int = 1 << 12
) -> DataFrame:
    """Series rows (with ``pos``) after the plan's faults; ``faults_applied``
    counts the faults that selected each row.  ``sizes`` (``scenario_id``,
    ``_rows``) may come from a cheaper plan than ``series_rows``."""
    faults = usable_faults(plan)
    sizes = sizes if sizes is not None else series_sizes(series_rows)
    rows = series_rows.select(
        "scenario_id", "timestamp", POS, "cell_id", "sector_id", F.floor(F.col(POS) / bucket_rows).alias("_bucket")
    )
    buckets = _fault_buckets(faults, sizes, bucket_rows)
    hits = rows.join(buckets, ["scenario_id", "_bucket"], "inner").where(_selects()).drop("_bucket")
    ranked = number_within(hits, ["fault_id"], POS, "k")
    ranked = ranked.withColumn(
        "noise", gaussian(F.col("fault_id"), F.col("scenario_id"), F.col("timestamp"))
    )
    per_row = ranked.groupBy("scenario_id", "timestamp").agg(
        F.sort_array(
            F.collect_list(F.struct("seq", "fault_id", "kind", "target", "amount", "k", "noise"))
        ).alias("_faults")
    )
    joined = series_rows.join(per_row, ["scenario_id", "timestamp"], "left")
    faults_list = F.coalesce(F.col("_faults"), F.array())
    out = joined
    for target in OVERLAY_TARGETS:
        start = F.col(target).cast("double")
        folded = F.aggregate(faults_list, start, _folder(target))
        if target in _INTEGER_TARGETS:
            folded = F.rint(folded).cast("int")
        out = out.withColumn(target, folded)
    return out.withColumn("faults_applied", F.size(faults_list).cast("int")).drop("_faults")
