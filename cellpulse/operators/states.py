"""Health states per measurement, the final state and warning streaks.

First match wins: BLACKOUT when the row is a signal loss or closes a run of
30 severe rows; RED when severe; YELLOW for any other anomaly; RECOVERING
once the series has had an anomaly; otherwise GREEN.  RECOVERING never turns
back to GREEN.

The state needs two kinds of history.  The severe run is bounded (29 rows
back) and is computed in the position-slice window.  "Any earlier anomaly"
is unbounded; it is the first anomalous position per series, an aggregate
joined back on the series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BLACKOUT, GREEN, RECOVERING, RED, RULE_LABELS, WARNING_STATES, YELLOW, SeriesLayout, StateSettings
from .rules import rule_column
from .series import CONTEXT, POS, SLICE, floor_div, slice_window, with_context

_OTHER = "_"
EARLIER_IN_SLICE = "_earlier_in_slice"
FIRST_ANOMALY = "_first_anomaly"

#: All that ``resolve_states`` needs of a flagged row.
RESOLVED_FROM = ("scenario_id", "timestamp", POS, SLICE, "anomaly_flag", "warning_state", EARLIER_IN_SLICE)


def _fires(label: str, off: str | None) -> Column:
    return F.lit(False) if label == off else F.col(rule_column(label))


def severe_expr(off: str | None = None) -> Column:
    """Whether a row is severe; rule ``off`` is taken as never firing."""

    def r(label: str) -> Column:
        return _fires(label, off)

    lat = r("latency_high") | r("latency_spike")
    loss = r("packet_loss_high") | r("packet_loss_jump")
    alarm = r("alarm_detected")
    intf = r("interference_event")
    return r("measurement_loss") | (alarm & (loss | lat | intf)) | (loss & lat)


def warning_state_expr(severe: Column, full_run: Column, off: str | None = None) -> Column:
    """BLACKOUT, RED or YELLOW, else NULL; rule ``off`` is taken as never firing."""
    anomalous = F.greatest(*[_fires(label, off) for label in RULE_LABELS])
    return (
        F.when(_fires("measurement_loss", off) | full_run, F.lit(BLACKOUT))
        .when(severe, F.lit(RED))
        .when(anomalous, F.lit(YELLOW))
    )


def add_warning_state(df: DataFrame, w: Window, settings: StateSettings = StateSettings()) -> DataFrame:
    """Add ``warning_state``: BLACKOUT, RED or YELLOW, else NULL.

    Needs the rule columns and ``anomaly_flag``; ``w`` orders rows per series.
    """
    df = df.withColumns({"_severe": severe_expr(), "_row": F.row_number().over(w)})
    # A run is as long as the way back to the last row that isn't severe; a running maximum finds that row.
    last_mild = F.max(F.when(~F.col("_severe"), F.col("_row"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    full_run = F.col("_row") - F.coalesce(last_mild, F.lit(0)) >= settings.blackout_run
    earlier = F.max(F.col("anomaly_flag")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumns(
        {
            "warning_state": warning_state_expr(F.col("_severe"), full_run),
            EARLIER_IN_SLICE: F.coalesce(earlier == 1, F.lit(False)),
        }
    ).drop("_severe", "_row")


def state_within_slice() -> Column:
    """The state, or NULL where it depends on rows before the position slice."""
    pending = F.when(F.col(SLICE) == 0, F.when(F.col(EARLIER_IN_SLICE), F.lit(RECOVERING)).otherwise(F.lit(GREEN)))
    return F.coalesce(F.col("warning_state"), pending)


def first_anomalies(flagged: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Per (series, position slice after the first): the series' first
    anomalous position.

    ``flagged`` holds the flagged rows of the series that span more than one
    slice (usually a small share of series); the result has one row per
    such slice.
    """
    keys = list(layout.keys)
    size = layout.window_chunk
    per_series = flagged.groupBy(*keys).agg(
        F.min(F.when(F.col("anomaly_flag") == 1, F.col(POS))).alias(FIRST_ANOMALY),
        F.max(POS).alias("_last_pos"),
    )
    slices = F.sequence(F.lit(1).cast("long"), floor_div(F.col("_last_pos"), size))
    return per_series.where(F.col(FIRST_ANOMALY).isNotNull() & (F.col("_last_pos") >= size)).select(
        *keys, F.explode(slices).alias(SLICE), FIRST_ANOMALY
    )


def resolve_states(
    df: DataFrame, first: DataFrame | None = None, layout: SeriesLayout = SeriesLayout()
) -> DataFrame:
    """Turn ``warning_state`` into ``state``.

    A row without a warning state is RECOVERING when an earlier row of the
    series was anomalous, else GREEN.  The first slice holds no context
    rows, so a running maximum over it decides; later slices consult
    ``first`` (see ``first_anomalies``).  That has one row for a whole slice of
    rows, so it is broadcast and the rows stay where they are.
    """
    keys = list(layout.keys)
    if first is not None:
        df = df.join(F.broadcast(first), [*keys, SLICE], "left")
        later = F.when(F.col(POS) > F.col(FIRST_ANOMALY), F.lit(RECOVERING)).otherwise(F.lit(GREEN))
        drop = [FIRST_ANOMALY]
    else:
        later = F.lit(GREEN)
        drop = []
    state = F.coalesce(state_within_slice(), later)
    return df.withColumn("state", state).drop("warning_state", EARLIER_IN_SLICE, SLICE, *drop)


def final_states(states: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """State at the largest order value of each series."""
    keys = list(layout.keys)
    return states.groupBy(*keys).agg(F.max_by("state", layout.order).alias("final_state"))


def state_distribution(states: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    keys = list(layout.keys)
    return states.groupBy(*keys, "state").agg(F.count(F.lit(1)).alias("row_count"))


def warning_streaks(
    states: DataFrame, layout: SeriesLayout = SeriesLayout(), min_length: int = 3
) -> DataFrame:
    """Maximal runs of one warning state with at least ``min_length`` rows.

    Needs ``pos``, ``state``, the order column and ``cell_id``.  Runs are found
    per position slice: a slice yields pieces of runs, complete pieces are
    kept directly and the pieces touching a slice edge (at most two per
    slice) are stitched with a small window per series.
    """
    keys = list(layout.keys)
    order = layout.order
    w = slice_window(layout)
    labelled = F.coalesce(F.col("state"), F.lit(_OTHER))
    warning_only = F.when(F.col("state").isin(*WARNING_STATES), F.col("state")).alias("state")
    ctx = with_context(states.select(*keys, order, POS, "cell_id", warning_only), 1, layout)
    marked = (
        ctx.withColumn("_label", labelled)
        .withColumn("_starts", F.lag("_label").over(w).isNull() | (F.lag("_label").over(w) != F.col("_label")))
        .withColumn("_slice_last", F.lead(POS).over(w).isNull())
        .withColumn(
            "_start_pos",
            F.max(F.when(~F.col(CONTEXT) & F.col("_starts"), F.col(POS))).over(
                w.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where(~F.col(CONTEXT) & F.col("state").isNotNull())
    )
    pieces = marked.groupBy(*keys, SLICE, F.coalesce(F.col("_start_pos"), F.lit(-1)).alias("_piece")).agg(
        F.min("state").alias("state"),
        F.min(POS).alias("_first_pos"),
        F.min_by(order, POS).alias("streak_start"),
        F.count(F.lit(1)).alias("streak_length"),
        F.min_by("cell_id", POS).alias("cell_id"),
        F.max(F.col("_start_pos").isNull()).alias("_continues"),
        F.max("_slice_last").alias("_open"),
    )
    # Pieces touching a slice edge (at most two per slice) share one window
    # partition per series and are numbered into runs there; every other
    # piece is a whole run and stays in its own slice's partition.  One pass,
    # so the analysis under the pieces is computed once.
    edge = F.col("_continues") | F.col("_open")
    group = F.when(edge, F.lit(-1)).otherwise(F.col(SLICE)).cast("long")
    staged = pieces.withColumn("_group", group)
    in_group = Window.partitionBy(*keys, "_group").orderBy("_first_pos")
    run = F.when(edge, F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(in_group)).otherwise(F.col("_first_pos"))
    return (
        staged.withColumn("_run", run)
        .groupBy(*keys, "_group", "_run")
        .agg(
            F.min_by("state", "_first_pos").alias("state"),
            F.min_by("streak_start", "_first_pos").alias("streak_start"),
            F.sum("streak_length").alias("streak_length"),
            F.min_by("cell_id", "_first_pos").alias("cell_id"),
        )
        .where(F.col("streak_length") >= min_length)
        .select(*keys, "state", "streak_start", F.col("streak_length").cast("long"), "cell_id")
    )
