"""The verdict of every series as of each day, from rows that arrive late or are corrected.

A series is cut into slices of consecutive rows.  A slice's share of the
series' counts can only change on days when a row arrived in it or among the
few rows before it that its look-back reaches.  So a slice is analysed once for
each such day, with the rows as they stood then; its earlier counts are taken
off the series' totals and the new ones added.  Days and slices that an arrival
does not touch are not analysed again, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BLACKOUT, RED, RULE_LABELS, YELLOW, SeriesLayout, Settings
from ..functions.exprs import count_where
from .analysis import lookback_rows
from .features import add_features
from .rules import add_rules, rule_column
from .series import best_first, floor_div, usable_rows
from .states import add_warning_state
from .verdicts import judge, profile_from_counts

#: Rows of a series are read in blocks, and analysed in slices of several blocks.
BLOCK_ROWS, SLICE_BLOCKS = 64, 4

RULE_INPUTS = (
    "latency_ms",
    "jitter_ms",
    "packet_loss_pct",
    "alarm_code",
    "interference_flag",
    "measurement_hour",
    "cell_priority",
    "measurement_type",
)


def row_versions(delivered: DataFrame, layout: SeriesLayout = SeriesLayout(), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every canonical row a series ever had, with the days it was in force.

    Per (series, order value) there is one version for each day on which it was
    received: valid from ``since`` until ``until`` (the day the next one came;
    null for the last).  ``first`` marks the first, and ``block`` numbers the
    blocks of ``block_rows`` rows in the finished series.
    """
    keys, order = list(layout.keys), layout.order
    rows = usable_rows(delivered, layout, list(RULE_INPUTS)).withColumns(
        {"since": F.to_date("received_at"), "_part": floor_div(F.col(order), layout.order_chunk)}
    )
    part = Window.partitionBy(*keys, "_part")
    in_order = part.orderBy(order, "since", *best_first(rows.drop("since", "_part"), layout))
    version = F.struct(order, "since")
    picked = rows.withColumn("_before", F.lag(version).over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != version)
    )
    by_day = part.orderBy(order, "since")
    following = F.lead(version).over(by_day)
    numbered = picked.withColumns(
        {
            "first": F.coalesce(F.lag(order).over(by_day) != F.col(order), F.lit(True)),
            "until": F.when(following[order] == F.col(order), following["since"]),
            "_place": F.dense_rank().over(part.orderBy(order)) - 1,
        }
    )
    sizes = rows.groupBy(*keys, "_part").agg(F.count_distinct(order).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    block = floor_div(F.col("_offset") + F.col("_place"), block_rows)
    return numbered.join(offsets, [*keys, "_part"]).select(
        *keys, order, "since", "until", "first", block.alias("block"), *[c for c in RULE_INPUTS if c in rows.columns]
    )


def arrivals(versions: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Per block and day on which a version came: ``n``, the rows that were new then."""
    return versions.groupBy(*layout.keys, "block", "since").agg(count_where(F.col("first")).alias("n"))


def slices_to_judge(arrived: DataFrame, lookback: int, store, layout: SeriesLayout = SeriesLayout(), slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """(series, ``slice``, ``block``, ``days``): the blocks each slice needs, and the days on which to analyse it.

    Besides its own blocks a slice needs so many earlier ones that they held
    ``lookback`` rows on the day its first row came; rows only ever come to
    that.  One block is enough unless many rows came late, so the search
    widens only for the slices that still lack rows.  ``store`` writes a table
    and reads it back.
    """
    keys = list(layout.keys)
    slices = arrived.groupBy(*keys, floor_div(F.col("block"), slice_blocks).alias("slice")).agg(F.min("since").alias("opened"))
    slices = slices.withColumn("start", F.col("slice") * slice_blocks)
    open_ones, done, reach = slices, [], 1
    while True:
        from_block = F.greatest(F.col("start") - reach, F.lit(0))
        asked = open_ones.where("start > 0").select(
            *keys, "slice", "opened", F.explode(F.sequence(from_block, F.col("start") - 1)).alias("block")
        )
        there = asked.join(arrived, [*keys, "block"]).where("since <= opened").groupBy(*keys, "slice").agg(F.sum("n").alias("held"))
        measured = store(
            open_ones.join(there, [*keys, "slice"], "left").select(
                *keys, "slice", "opened", "start", from_block.alias("from_block"), (F.coalesce("held", F.lit(0)) >= lookback).alias("enough")
            ),
            "slice_reach",
        )
        found = F.col("enough") | (F.col("from_block") == 0)
        done.append(measured.where(found))
        open_ones = measured.where(~found).select(*keys, "slice", "opened", "start")
        if open_ones.isEmpty():
            break
        reach *= 4
    reached = done[0]
    for more in done[1:]:
        reached = reached.union(more)
    blocks = reached.select(
        *keys, "slice", "opened", F.explode(F.sequence("from_block", F.col("start") + slice_blocks - 1)).alias("block")
    )
    days = (
        blocks.join(arrived, [*keys, "block"])
        .where("since >= opened")
        .groupBy(*keys, "slice")
        .agg(F.collect_set("since").alias("days"))
    )
    return blocks.drop("opened").join(days, [*keys, "slice"])


def daily_counts(versions: DataFrame, needed: DataFrame, settings: Settings = Settings(), slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """Counts of each slice's own rows on each of its days: states and rule hits."""
    keys = [*settings.layout.keys, "slice", "as_of_date"]
    in_force = F.filter("days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    standing = versions.join(needed, [*settings.layout.keys, "block"]).withColumn("as_of_date", F.explode(in_force)).drop("days")
    w = Window.partitionBy(*keys).orderBy(settings.layout.order)
    judged = add_warning_state(add_rules(add_features(standing, w, settings.features), settings.rules), w, settings.states)
    state = F.col("warning_state")
    return (
        judged.where(floor_div(F.col("block"), slice_blocks) == F.col("slice"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            count_where(state == BLACKOUT).alias("fail_count"),
            count_where(state == RED).alias("critical_count"),
            count_where(state == YELLOW).alias("warning_count"),
            *[count_where(F.col(rule_column(label))).alias(f"hits_{label}") for label in RULE_LABELS],
        )
    )


def verdict_changes(counts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The days on which a series' verdict or action differs from the day before, its first verdict included."""
    keys = list(settings.layout.keys)
    counted = [c for c in counts.columns if c not in (*keys, "slice", "as_of_date")]
    earlier = Window.partitionBy(*keys, "slice").orderBy("as_of_date")
    moved = counts.select(*keys, "as_of_date", *[(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in counted])
    by_day = moved.groupBy(*keys, "as_of_date").agg(*[F.sum(c).alias(c) for c in counted])
    days = Window.partitionBy(*keys).orderBy("as_of_date")
    totals = by_day.select(*keys, "as_of_date", *[F.sum(c).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in counted])
    profile = profile_from_counts(totals, SeriesLayout(keys=(*keys, "as_of_date")))
    judged = judge(profile, settings.verdicts, carry=("as_of_date",))
    before = {"previous_final_result": "final_result", "previous_action": "recommended_action_actual"}
    followed = judged.withColumns({name: F.lag(c).over(days) for name, c in before.items()})
    changed = [~F.col(name).eqNullSafe(F.col(c)) for name, c in before.items()]
    return followed.where(changed[0] | changed[1]).select(*keys, "as_of_date", *before.values(), *before)


def verdict_history(
    delivered: DataFrame, store, settings: Settings = Settings(), block_rows: int = BLOCK_ROWS, slice_blocks: int = SLICE_BLOCKS
) -> DataFrame:
    """Each series' verdict and action at the end of the days on which they changed.

    A day's verdict counts only the rows received up to its end.  ``store``
    writes a table under a name and reads it back.
    """
    versions = store(row_versions(delivered, settings.layout, block_rows), "row_versions")
    arrived = store(arrivals(versions, settings.layout), "arrivals")
    needed = slices_to_judge(arrived, lookback_rows(settings), store, settings.layout, slice_blocks)
    return verdict_changes(daily_counts(versions, needed, settings, slice_blocks), settings)
