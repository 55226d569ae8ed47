"""Statistical process control per series and KPI.

Points are the canonical series rows, one per KPI named by the limits
table, in position order; a missing value keeps its slot.  Capability
(Cpk, Ppk) and control limits are grouped aggregates.  The eight run rules
compare each point with its series baseline and look back at most 14 rows,
so they run over position slices with 14 context rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import KPI_COLUMNS, SeriesLayout
from ..functions.exprs import nan_to_null, round_half_even
from .series import POS, SLICE, count_true, drop_context, floor_div, slice_window, trailing, with_context

RUN_RULES = (
    "rule1_beyond_3sigma",
    "rule2_nine_same_side",
    "rule3_six_monotone",
    "rule4_fourteen_alternating",
    "rule5_two_of_three_beyond_2sigma",
    "rule6_four_of_five_beyond_1sigma",
    "rule7_fifteen_within_1sigma",
    "rule8_eight_beyond_1sigma_both",
)
RUN_RULE_LOOKBACK = 14
ZERO_SIGMA = 1e-9

LIMIT_COLUMNS = ("mean", "sigma", "ucl", "lcl", "ucl_2sigma", "lcl_2sigma", "ucl_1sigma", "lcl_1sigma")


def kpi_points(series_rows: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """(scenario_id, param, timestamp, pos, value) for each KPI the limits name; without limits, for every KPI.

    ``limits`` is the specification table (param, lsl, usl); it has one row
    per KPI, so it is broadcast.
    """
    present = [c for c in KPI_COLUMNS if c in series_rows.columns]
    long_form = series_rows.select("scenario_id", "timestamp", POS, *present).unpivot(
        ["scenario_id", "timestamp", POS], present, "param", "value"
    )
    if limits is None:
        return long_form.select("scenario_id", "param", "timestamp", POS, "value")
    named = F.broadcast(limits.select("param").distinct())
    return long_form.join(named, "param", "inner").select("scenario_id", "param", "timestamp", POS, "value")


def _moments(points: DataFrame) -> DataFrame:
    return points.groupBy("scenario_id", "param").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("_mean"),
        F.stddev_samp("value").alias("_s"),
        F.stddev_pop("value").alias("_p"),
        F.max(POS).alias("_last"),
    )


def _limit_columns() -> list[Column]:
    mean = F.col("_mean")
    sigma = F.coalesce(F.col("_s"), F.lit(0.0))
    return [
        round_half_even(mean, 4).alias("mean"),
        round_half_even(sigma, 4).alias("sigma"),
        round_half_even(mean + 3 * sigma, 4).alias("ucl"),
        round_half_even(mean - 3 * sigma, 4).alias("lcl"),
        round_half_even(mean + 2 * sigma, 4).alias("ucl_2sigma"),
        round_half_even(mean - 2 * sigma, 4).alias("lcl_2sigma"),
        round_half_even(mean + sigma, 4).alias("ucl_1sigma"),
        round_half_even(mean - sigma, 4).alias("lcl_1sigma"),
    ]


def _index(mean: Column, s: Column, lsl: Column, usl: Column, n: Column) -> Column:
    ok = (n > 0) & s.isNotNull() & (s != 0) & (usl > lsl)
    value = F.least(usl - mean, mean - lsl) / (F.lit(3.0) * s)
    return F.when(F.coalesce(ok, F.lit(False)), round_half_even(value, 4))


def capability(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Cpk (sample deviation) and Ppk (population deviation) per series and KPI."""
    m = _moments(points).join(F.broadcast(limits), "param", "inner")
    mean, lsl, usl, n = F.col("_mean"), F.col("lsl"), F.col("usl"), F.col("n")
    return m.select(
        "scenario_id",
        "param",
        _index(mean, F.col("_s"), lsl, usl, n).alias("cpk"),
        _index(mean, F.col("_p"), lsl, usl, n).alias("ppk"),
    )


def control_limits(points: DataFrame) -> DataFrame:
    """Centre line and 1, 2, 3 sigma bands, each rounded to 4 decimals."""
    m = _moments(points).where(F.col("n") > 0)
    return m.select("scenario_id", "param", *_limit_columns())


def run_rules(points: DataFrame, limits_table: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """The eight run-rule flags (0/1), ``ooc_any`` and ``z`` per point.

    ``limits_table`` is the control-limits table; its rounded mean and sigma
    are the baseline (sigma 0 becomes 1e-9).
    """
    keys = ["scenario_id", "param"]
    # The baseline is listed once per position slice of its series, so the
    # join key includes the slice: a long series meets its baseline in many
    # tasks, and the join's partitioning is the one the windows need.
    base = per_slice(limits_table, points, keys, layout.window_chunk).select(
        *keys, SLICE, F.col("mean").alias("_m"), F.col("sigma").alias("_sigma")
    )
    flags = _flag_points(points, base, layout)
    return flags.select("scenario_id", "param", "timestamp", POS, "value", "z", *RUN_RULES, "ooc_any")


def _flag_points(points: DataFrame, base: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Points joined to ``base`` (keys, slice, ``_m``, ``_sigma``, anything
    else to carry) and flagged by the eight rules over position slices."""
    keys = ["scenario_id", "param"]
    sd = F.when(F.col("_sigma") == 0, F.lit(ZERO_SIGMA)).otherwise(F.col("_sigma"))
    z = (F.col("value") - F.col("_m")) / sd
    ctx = with_context(points, RUN_RULE_LOOKBACK, layout)
    ctx = ctx.join(base, [*keys, SLICE], "left").withColumn("z", z).drop("_m", "_sigma")
    w = slice_window(layout, extra_keys=("param",))
    prev = F.lag("value").over(w)
    df = ctx.withColumn("_up", F.coalesce(F.col("value") > prev, F.lit(False))).withColumn(
        "_down", F.coalesce(F.col("value") < prev, F.lit(False))
    )
    df = df.withColumn("_flip", F.coalesce(F.col("_up") != F.lag("_up").over(w), F.lit(False)))
    zc = F.col("z")

    # A run is as long as the way back to the last point outside it; a running maximum finds that point.
    df = df.withColumn("_row", F.row_number().over(w))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)

    def all_of(pred: Column, rows: int) -> Column:
        last_outside = F.max(F.when(~F.coalesce(pred, F.lit(False)), F.col("_row"))).over(so_far)
        return F.col("_row") - F.coalesce(last_outside, F.lit(0)) >= rows

    def at_least(pred: Column, rows: int, k: int) -> Column:
        return count_true(F.coalesce(pred, F.lit(False)), trailing(w, rows)) >= k

    n = F.col(POS) + 1
    rules = {
        "rule1_beyond_3sigma": F.coalesce(F.abs(zc) > 3, F.lit(False)),
        "rule2_nine_same_side": all_of(zc > 0, 9) | all_of(zc < 0, 9),
        "rule3_six_monotone": all_of(F.col("_up"), 5) | all_of(F.col("_down"), 5),
        "rule4_fourteen_alternating": (n >= 14) & all_of(F.col("_flip"), 12),
        "rule5_two_of_three_beyond_2sigma": (n >= 3) & (at_least(zc > 2, 3, 2) | at_least(zc < -2, 3, 2)),
        "rule6_four_of_five_beyond_1sigma": (n >= 5) & (at_least(zc > 1, 5, 4) | at_least(zc < -1, 5, 4)),
        "rule7_fifteen_within_1sigma": all_of(F.abs(zc) < 1, 15),
        "rule8_eight_beyond_1sigma_both": all_of(F.abs(zc) > 1, 8),
    }
    df = df.withColumns({name: F.when(pred, F.lit(1)).otherwise(F.lit(0)) for name, pred in rules.items()})
    df = df.withColumn("ooc_any", F.greatest(*[F.col(r) for r in RUN_RULES]))
    return drop_context(df)


def rule_points(flags: DataFrame, rule: str) -> DataFrame:
    return flags.where(F.col(rule) == 1).select("scenario_id", "param", "timestamp", "value", "z")


def spc_analysis(points: DataFrame, limits: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Per series and KPI: Cpk, Ppk, limits and run-rule counts.

    ``limits`` holds one specification per KPI."""
    moments = _moments(points).where(F.col("n") > 0).join(F.broadcast(limits), "param", "inner")
    return _analysis(points, moments, layout)


def spc_by_series_limits(points: DataFrame, limits: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """As ``spc_analysis``, with the specification agreed for each series and KPI.

    ``limits`` has (scenario_id, param, lsl, usl).  Without both limits there
    is no Cpk or Ppk; all else does not depend on them.
    """
    keys = ["scenario_id", "param"]
    own = limits.select(*keys, nan_to_null("lsl").alias("lsl"), nan_to_null("usl").alias("usl"))
    moments = _moments(points).where(F.col("n") > 0).join(own, keys, "left")
    return _analysis(points, moments, layout, carry=("lsl", "usl"))


def _analysis(points: DataFrame, moments: DataFrame, layout: SeriesLayout, carry: tuple[str, ...] = ()) -> DataFrame:
    """Capability, limits and run-rule counts from the points and their moments with ``lsl`` and ``usl``.

    One chain: moments per (series, KPI), the baseline with limits and
    capability listed per position slice, the flagged points carrying it,
    then one aggregate of the flags.  The points are read twice (moments
    and flags), not once per output column group.
    """
    keys = ["scenario_id", "param"]
    mean, lsl, usl, n = F.col("_mean"), F.col("lsl"), F.col("usl"), F.col("n")
    summary = [
        *carry,
        _index(mean, F.col("_s"), lsl, usl, n).alias("cpk"),
        _index(mean, F.col("_p"), lsl, usl, n).alias("ppk"),
        *_limit_columns(),
    ]
    names = [*carry, "cpk", "ppk", *LIMIT_COLUMNS]
    slices = F.sequence(F.lit(0).cast("long"), floor_div(F.col("_last"), layout.window_chunk))
    base = moments.select(*keys, F.explode(slices).alias(SLICE), *summary).select(
        *keys,
        SLICE,
        *[F.col(c).alias(f"_b_{c}") for c in names],
        F.col("mean").alias("_m"),
        F.col("sigma").alias("_sigma"),
    )
    flags = _flag_points(points, base, layout)
    # The carried values are constant per key; max of a double keeps the
    # aggregate hash-based (no sort).
    counts = flags.groupBy(*keys).agg(
        F.max(F.col("_b_mean").isNotNull()).alias("_has_base"),
        *[F.max(f"_b_{c}").alias(c) for c in names],
        F.sum("ooc_any").cast("long").alias("ooc_count"),
        *[F.sum(r).cast("long").alias(r) for r in RUN_RULES],
    )
    return counts.where(F.col("_has_base")).select(
        *keys,
        *carry,
        "cpk",
        "ppk",
        "ooc_count",
        F.col("rule1_beyond_3sigma").alias("rule1_count"),
        "ucl",
        "lcl",
        "mean",
        "sigma",
        *RUN_RULES,
    )


def risk_summary(analysis: DataFrame) -> DataFrame:
    cpk = F.col("cpk")
    capability_class = (
        F.when(cpk >= 1.33, F.lit("CAPABLE")).when(cpk >= 1.0, F.lit("MARGINAL")).otherwise(F.lit("INCAPABLE"))
    )
    return analysis.select("scenario_id", "param", "cpk", "ppk", "ooc_count", capability_class.alias("capability"))


def per_slice(per_series: DataFrame, points: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``per_series`` rows repeated for each position slice of their series
    (``SLICE``), so a join with points can key on the slice as well."""
    spans = points.groupBy(*keys).agg(F.max(POS).alias("_last"))
    slices = F.sequence(F.lit(0).cast("long"), floor_div(F.col("_last"), size))
    return per_series.join(spans, keys, "inner").withColumn(SLICE, F.explode(slices)).drop("_last")


def control_chart_series(points: DataFrame, limits: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Every point with its series' centre line and limits.  The limits join
    on the series and the point's position slice, so no task receives a
    whole long series."""
    keys = ["scenario_id", "param"]
    cl = control_limits(points).select(*keys, "mean", "ucl", "lcl")
    sliced = points.withColumn(SLICE, floor_div(F.col(POS), layout.window_chunk))
    return (
        sliced.join(per_slice(cl, points, keys, layout.window_chunk), [*keys, SLICE], "left")
        .join(F.broadcast(limits.select("param", "usl", "lsl")), "param", "inner")
        .select("scenario_id", "param", "timestamp", "value", "mean", "ucl", "lcl", "usl", "lsl")
    )
