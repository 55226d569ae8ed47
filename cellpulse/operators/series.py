"""Canonical series rows, their positions, and windows over long series.

A series is all rows sharing the series key, ordered by the order column.
Deliveries hold exact duplicates and corrected re-sends, so the canonical row
of a (series, order) pair is the latest received one, then the one with the
greatest KPI values.

Row windows ("this row and the 19 before it") normally put a whole series in
one task.  One series may hold a third of all rows, so instead every row gets
its 0-based position in its series from per-slice counts, and windows run over
slices of consecutive positions.  Each slice also carries the last rows of the
slice before it as read-only context, enough for the longest look-back, so
results equal those of one window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import KPI_COLUMNS, MEASUREMENT_COLUMNS, SeriesLayout
from ..functions.exprs import nan_to_null

POS = "pos"
SLICE = "_slice"
CONTEXT = "_context"
_ORDER_SLICE = "_oslice"


def canonical_rows(
    delivered: DataFrame,
    layout: SeriesLayout = SeriesLayout(),
    columns: list[str] | None = None,
    positions: bool = True,
) -> DataFrame:
    """One row per (series, order value) with NaN KPIs as NULL.

    Rows with a NULL key are left out.  Among rows of one (series, order)
    pair the latest ``received_at`` wins, then the greatest latency, jitter
    and loss (NULL lowest), then the smallest in the remaining columns, one by
    one in table order.  ``columns`` limits what is read to the key, the KPIs
    and the columns up to the last one asked for: those before it can decide
    a tie, so every projection takes the same row.  With ``positions`` the
    result also carries each row's 0-based position in its series in ``pos``.
    """
    keys = list(layout.keys)
    order = layout.order
    df = usable_rows(delivered, layout, columns)
    preference = best_first(df, layout)

    df = df.withColumn(_ORDER_SLICE, floor_div(F.col(order), layout.order_chunk))
    part = [*keys, _ORDER_SLICE]
    w_pick = Window.partitionBy(*part).orderBy(F.col(order), *preference)
    # The first row of each order value in the slice is its canonical row.
    picked = (
        df.withColumn("_prev_order", F.lag(order).over(w_pick))
        .where(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
        .drop("_prev_order")
    )
    if not positions:
        return picked.drop(_ORDER_SLICE)
    # Slice sizes come from a two-column branch (distinct order values per
    # slice), so the offsets never re-run the full-row sort above.
    sizes = df.select(*part, order).groupBy(*part).agg(F.count_distinct(order).alias("_n"))
    return _attach_positions(picked, keys, order, part, sizes=sizes)


def usable_rows(delivered: DataFrame, layout: SeriesLayout = SeriesLayout(), columns: list[str] | None = None) -> DataFrame:
    """Delivered rows with a series key and an order value, and NaN KPIs as NULL; ``columns`` as in ``canonical_rows``."""
    keys = list(layout.keys)
    order = layout.order
    df = delivered
    if columns is not None:
        deciding = [*keys, order, "received_at", *KPI_COLUMNS]
        others = [c for c in columns if c not in deciding]
        last = max((_table_place(c) for c in others), default=-1)
        before = [c for c in df.columns if _table_place(c) <= last]
        df = df.select(*[c for c in dict.fromkeys([*deciding, *before, *others]) if c in df.columns])
    df = df.withColumns({c: nan_to_null(c) for c in KPI_COLUMNS if c in df.columns})
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.where(F.col(order).isNotNull())


def best_first(df: DataFrame, layout: SeriesLayout = SeriesLayout()) -> list[Column]:
    """Order of the rows of one (series, order) pair, the canonical one first."""
    preference = []
    if "received_at" in df.columns:
        preference.append(F.col("received_at").desc_nulls_last())
    for c in KPI_COLUMNS:
        if c in df.columns:
            preference.append(F.col(c).desc_nulls_last())
    deciding = (*layout.keys, layout.order, *KPI_COLUMNS, "received_at")
    return preference + [F.col(c).asc_nulls_first() for c in sorted(df.columns, key=_table_place) if c not in deciding]


def _table_place(column: str) -> int:
    """Place of a column in the measurement table; columns it lacks come last."""
    return MEASUREMENT_COLUMNS.index(column) if column in MEASUREMENT_COLUMNS else len(MEASUREMENT_COLUMNS)


def floor_div(c: Column, n: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def _attach_positions(
    df: DataFrame, keys: list[str], order: str, part: list[str], out: str = POS, sizes: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` from per-slice row counts and in-slice row numbers.

    ``part`` is ``keys`` plus a slice column; the counts table has one row
    per slice, so the running offsets are a small window per key.  ``sizes``
    (``part`` plus ``_n``) may supply the counts from a cheaper plan.
    """
    slice_col = part[-1]
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(order)) - 1)
    counts = sizes if sizes is not None else numbered.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, part)
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_offset", "_rn", slice_col)
    )


def number_within(df: DataFrame, keys: list[str], order: str, out: str, chunk: int = 1 << 20) -> DataFrame:
    """0-based rank of ``order`` within ``keys`` (order values unique per key),
    computed per slice of ``chunk`` order values so no key needs one task."""
    sliced = df.withColumn("_nslice", floor_div(F.col(order), chunk))
    return _attach_positions(sliced, keys, order, [*keys, "_nslice"], out)


def with_context(df: DataFrame, lookback: int, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Assign rows to position slices, copying the last ``lookback`` rows of
    each slice into the next one with ``_context`` set."""
    size = layout.window_chunk
    if lookback >= size:
        raise ValueError(f"window_chunk {size} must exceed the look-back {lookback}")
    own = floor_div(F.col(POS), size)
    tail = (F.col(POS) % F.lit(size)) >= F.lit(size - lookback)
    slices = F.when(tail, F.array(own, own + F.lit(1))).otherwise(F.array(own))
    return (
        df.withColumn(SLICE, F.explode(slices))
        .withColumn(CONTEXT, F.col(SLICE) != own)
    )


def slice_window(layout: SeriesLayout = SeriesLayout(), extra_keys: tuple[str, ...] = ()) -> Window:
    """Window over one position slice of a series, in position order."""
    return Window.partitionBy(*layout.keys, *extra_keys, SLICE).orderBy(POS)


def trailing(w: Window, rows: int) -> Window:
    """The row and the ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), 0)


def count_true(pred: Column, w: Window) -> Column:
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).over(w)


def drop_context(df: DataFrame) -> DataFrame:
    return df.where(~F.col(CONTEXT)).drop(SLICE, CONTEXT)
