"""Control charts for slow drift: cumulative sums and exponentially weighted means.

Both look back over the whole series.  Each slice of a series is first charted
as if it were alone.  What it hands on is its total and where its own sums end,
which is enough to find the sums that every slice starts from, so a series is
never charted in one task however long it is.  The slices are then charted again
with these sums: that moves and writes less than keeping the first charts, which are
several times as large as the values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .standardised import KEYS, SLICE_ROWS, kpi_values, standardised, usual_levels

#: Deviation that a cumulative sum forgives at each step, and the sum that signals a drift.
SLACK, SUM_LIMIT = 0.5, 5.0

#: Weight of the newest value in the smoothed mean, and the mean that signals a drift.
NEWEST, MEAN_LIMIT = 0.2, 1.0

#: Earlier values no longer matter once their weight is below this.
FORGOTTEN = 1e-20

SIDES = {"high": 1, "low": -1}


def _slice_charts(values: DataFrame, step: Column) -> DataFrame:
    """Totals, sums and smoothed mean of every slice as if it were alone; ``step`` numbers its values from 0."""
    here = Window.partitionBy(*KEYS, "slice").orderBy("place")
    kept = F.lit(1 - NEWEST)
    totals = {f"total_{side}": F.sum(sign * F.col("z") - SLACK).over(here) for side, sign in SIDES.items()}
    mean = NEWEST * F.pow(kept, step) * F.sum(F.col("z") * F.pow(kept, -step)).over(here)
    sums = {f"sum_{side}": F.col(f"total_{side}") - F.least(F.lit(0.0), F.min(f"total_{side}").over(here)) for side in SIDES}
    return values.withColumns(totals | {"mean": mean}).withColumns(sums)


def drift_charts(series_rows: DataFrame, store, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per KPI value the running sums of upward and downward deviations, the smoothed mean, and whether they signal a drift.

    Series without any spread in a KPI have no rows for it.  ``slice_rows`` must
    be at most 3000, or weights leave the range of a double.
    """
    values = kpi_values(series_rows, store, slice_rows)
    levels = store(usual_levels(values), "levels")
    # Brought together while they are narrow: the charts need several columns more.
    values = values.repartition(*KEYS, "slice")
    kept = 1 - NEWEST
    step = (F.col("place") % slice_rows).cast("double")
    charted = _slice_charts(standardised(values, levels), step)

    handed_on = ["mean", *[f"{kind}_{side}" for side in SIDES for kind in ("total", "sum")]]
    ends = charted.groupBy(*KEYS, "slice").agg(*[F.max_by(c, "place").alias(c) for c in handed_on])
    slices = Window.partitionBy(*KEYS).orderBy("slice")

    def exact(column: str) -> Column:
        """As a decimal: over a long series the totals grow far beyond the sums that remain of them."""
        return F.col(column).cast("decimal(28,16)")

    totals = ends.withColumns({f"all_{side}": F.sum(exact(f"total_{side}")).over(slices) for side in SIDES}).withColumns(
        {f"rise_{side}": exact(f"sum_{side}") - F.col(f"all_{side}") for side in SIDES}
    )
    reach = math.ceil(math.log(FORGOTTEN) / (slice_rows * math.log(kept)))
    remembered = [F.coalesce(F.lag("mean", k).over(slices), F.lit(0.0)) * kept ** (slice_rows * (k - 1)) for k in range(1, reach + 2)]
    reached = totals.withColumns(
        {f"end_{side}": (F.col(f"all_{side}") + F.max(f"rise_{side}").over(slices)).cast("double") for side in SIDES}
    )
    starts = reached.select(
        *KEYS,
        "slice",
        sum(remembered).alias("mean_before"),
        *[F.coalesce(F.lag(f"end_{side}").over(slices), F.lit(0.0)).alias(f"before_{side}") for side in SIDES],
    )
    sums = {f"cusum_{side}": F.greatest(F.col(f"sum_{side}"), F.col(f"before_{side}") + F.col(f"total_{side}")) for side in SIDES}
    ewma = F.col("mean") + F.pow(F.lit(kept), step + 1) * F.col("mean_before")
    drifts = [
        F.when((F.col(f"cusum_{side}") > SUM_LIMIT) | (sign * F.col("ewma") > MEAN_LIMIT), 1).otherwise(0).alias(f"drift_{side}")
        for side, sign in SIDES.items()
    ]
    begun = store(levels.join(starts, [*KEYS, "slice"]), "slice_starts")
    return (
        _slice_charts(standardised(values, begun), step)
        .withColumns(sums | {"ewma": ewma})
        .select(*KEYS, "timestamp", "value", *sums, "ewma", *drifts)
    )
