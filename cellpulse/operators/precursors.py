"""Sequences of anomalies that come before a BLACKOUT.

The rows before each onset of a BLACKOUT are searched for rule labels that fire
one after another, and so are the last rows of series that never had one.
Sequences grow label by label: one that is rare before onsets can't become
common by growing, so only common ones are continued.  For every window and
sequence it is enough to know the earliest row by which the sequence has fired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BLACKOUT, RULE_LABELS, SeriesLayout
from ..functions.exprs import safe_ratio
from .rules import rule_column
from .series import CONTEXT, POS, floor_div, slice_window, with_context

#: Rows searched before an onset, longest sequence, and the share of onsets that makes a sequence common.
WINDOW_ROWS, LONGEST, LEAST_SHARE = 60, 3, 0.05


def search_windows(analyzed: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """(series, ``end``, ``onset``): windows end before position ``end``; ``onset`` is false for series without a BLACKOUT."""
    keys = list(layout.keys)
    black = F.coalesce(F.col("state") == BLACKOUT, F.lit(False))
    states = with_context(analyzed.select(*keys, POS, black.alias("black")), 1, layout)
    earlier = F.coalesce(F.lag("black").over(slice_window(layout)), F.lit(False))
    onsets = states.withColumn("earlier", earlier).where(~F.col(CONTEXT) & F.col("black") & ~F.col("earlier"))
    controls = analyzed.groupBy(*keys).agg(F.max(POS).alias("last"), F.max(black).alias("black")).where("NOT black")
    return onsets.select(*keys, F.col(POS).alias("end"), F.lit(True).alias("onset")).union(
        controls.select(*keys, (F.col("last") + 1).alias("end"), F.lit(False).alias("onset"))
    )


def fired_in_windows(analyzed: DataFrame, windows: DataFrame, window_rows: int = WINDOW_ROWS, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Per window with any anomaly: ``fired``, the position and label of each rule that fired in it."""
    keys = list(layout.keys)
    labels = F.array_compact(F.array(*[F.when(F.col(rule_column(label)), F.lit(label)) for label in RULE_LABELS]))
    anomalies = analyzed.where("anomaly_flag = 1").select(*keys, POS, labels.alias("labels"), floor_div(F.col(POS), window_rows).alias("block"))
    # A window touches at most two blocks of positions, so a long series is joined by many tasks.
    blocks = F.sequence(floor_div(F.col("end") - window_rows, window_rows), floor_div(F.col("end") - 1, window_rows))
    return (
        windows.withColumn("block", F.explode(blocks))
        .join(anomalies, [*keys, "block"])
        .where((F.col(POS) < F.col("end")) & (F.col(POS) >= F.col("end") - window_rows))
        .select(*keys, "end", "onset", POS, F.explode("labels").alias("label"))
        .groupBy(*keys, "end", "onset")
        .agg(F.collect_list(F.struct(F.col(POS).alias("at"), "label")).alias("fired"))
    )


def _first_row(fired: str, label: str) -> Column:
    """The first position where ``label`` fired, or null."""
    return F.array_min(F.transform(F.filter(fired, lambda f: f["label"] == label), lambda f: f["at"]))


def blackout_precursors(
    analyzed: DataFrame,
    store,
    window_rows: int = WINDOW_ROWS,
    longest: int = LONGEST,
    least_share: float = LEAST_SHARE,
    layout: SeriesLayout = SeriesLayout(),
) -> DataFrame:
    """Sequences of up to ``longest`` labels in at least ``least_share`` of the windows before onsets, with both shares.

    Each label fires in a later row than the one before it; other rows may lie
    between.  ``analyzed`` is read several times, so it should be stored first.
    ``store`` writes a table under a name and reads it back.
    """
    windows = store(search_windows(analyzed, layout), "windows")
    n_onsets, n_controls = windows.agg(F.count_if("onset"), F.count_if(~F.col("onset"))).first()
    fired = store(fired_in_windows(analyzed, windows, window_rows, layout), "fired")

    def continued(begun: DataFrame) -> DataFrame:
        """Each window's sequences with every label that fires after them, up to its first row there."""
        later = F.filter("fired", lambda f: f["at"] > F.col("reached"))
        firsts = [F.struct(F.lit(label).alias("label"), _first_row("later", label).alias("at")) for label in RULE_LABELS]
        grown = begun.withColumn("later", later).withColumn("next", F.explode(F.filter(F.array(*firsts), lambda f: f["at"].isNotNull())))
        return grown.select("onset", "fired", F.concat("pattern", F.array("next.label")).alias("pattern"), F.col("next.at").alias("reached"))

    begun = fired.select("onset", "fired", F.array().cast("array<string>").alias("pattern"), F.lit(-1).cast("long").alias("reached"))
    found = None
    for length in range(1, longest + 1):
        grown = continued(begun)
        counts = grown.groupBy("pattern").agg(
            F.count_if("onset").alias("onset_count"), F.count_if(~F.col("onset")).alias("control_count")
        )
        common = store(counts.where(safe_ratio(F.col("onset_count"), F.lit(n_onsets)) >= least_share), f"sequences_{length}")
        found = common if found is None else found.union(common)
        # At most (number of labels) ** length sequences, whatever the data.
        begun = grown.join(F.broadcast(common.select("pattern")), "pattern", "left_semi")
    return found.select(
        "pattern",
        "onset_count",
        safe_ratio(F.col("onset_count"), F.lit(n_onsets)).alias("onset_share"),
        "control_count",
        safe_ratio(F.col("control_count"), F.lit(n_controls)).alias("control_share"),
    )
