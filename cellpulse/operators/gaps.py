"""Where probes fell silent: sequence numbers missing from a series.

Sequence numbers have no holes at the source, so a missing number is a
measurement that never arrived.  No anomaly rule sees it, as there is no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SeriesLayout
from .series import CONTEXT, slice_window, with_context


def measurement_gaps(series_rows: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """One row per gap between neighbouring rows of a series, with the time and cell on both sides.

    Needs canonical rows with ``pos``.  Nothing is missing before a series'
    first row or after its last.
    """
    order = F.col(layout.order)
    rows = series_rows.select(*layout.keys, "pos", layout.order, "measurement_time", "cell_id")
    before = F.lag(F.struct(layout.order, "measurement_time", "cell_id")).over(slice_window(layout))
    paired = with_context(rows, 1, layout).withColumn("before", before)
    last_seen = F.col(f"before.{layout.order}")
    return paired.where(~F.col(CONTEXT) & (order > last_seen + 1)).select(
        *layout.keys,
        (last_seen + 1).alias("gap_start"),
        (order - 1).alias("gap_end"),
        (order - last_seen - 1).alias("missing_count"),
        F.col("before.measurement_time").alias("last_seen_at"),
        F.col("measurement_time").alias("next_seen_at"),
        F.col("before.cell_id").alias("cell_id"),
        F.col("cell_id").alias("next_cell_id"),
    )
