"""What each anomaly rule does to the verdicts: every series judged with one rule off.

The rules' inputs do not depend on which rules are on, so the rows are read,
ordered and given their baselines once; the ten judgings (all rules, and each
of the nine switched off) differ only in a few columns next to each other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BLACKOUT, FAIL, PASS, PASS_WITH_WARNING, RED, RULE_LABELS, YELLOW, Settings
from ..functions.exprs import count_where
from .analysis import lookback_rows
from .features import add_features
from .rules import add_rules, rule_column
from .series import CONTEXT, count_true, slice_window, trailing, with_context
from .states import severe_expr, warning_state_expr
from .verdicts import judge, profile_from_counts

ALL_RULES = "none"
JUDGINGS = (ALL_RULES, *RULE_LABELS)
EXPECTED = (PASS, PASS_WITH_WARNING, FAIL)

COUNTS = (
    "series_count",
    "verdict_changed_count",
    "action_changed_count",
    "expectation_count",
    "match_count",
    "false_fail_count",
    "missed_fail_count",
)


def verdicts_without_rules(series_rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(``scenario_id``, ``rule_off``, ``final_result``, ``recommended_action_actual``), ten rows per series.

    ``series_rows`` are canonical rows with ``pos``.
    """
    layout = settings.layout
    w = slice_window(layout)
    run = settings.states.blackout_run
    rows = with_context(series_rows, lookback_rows(settings), layout)
    rows = add_rules(add_features(rows, w, settings.features), settings.rules)
    rows = rows.withColumns({f"_severe_{off}": severe_expr(off) for off in JUDGINGS})
    rows = rows.withColumns({f"_run_{off}": count_true(F.col(f"_severe_{off}"), trailing(w, run)) == run for off in JUDGINGS})
    rows = rows.where(~F.col(CONTEXT)).withColumns(
        {f"_state_{off}": warning_state_expr(F.col(f"_severe_{off}"), F.col(f"_run_{off}"), off) for off in JUDGINGS}
    )
    kinds = {"fail_count": BLACKOUT, "critical_count": RED, "warning_count": YELLOW}
    per_series = rows.groupBy(*layout.keys).agg(
        F.count(F.lit(1)).alias("total_count"),
        *[count_where(F.col(rule_column(label))).alias(f"hits_{label}") for label in RULE_LABELS],
        *[count_where(F.col(f"_state_{off}") == state).alias(f"{name}_{off}") for off in JUDGINGS for name, state in kinds.items()],
    )
    judgings = F.array(
        *[F.struct(F.lit(off).alias("rule_off"), *[F.col(f"{name}_{off}").alias(name) for name in kinds]) for off in JUDGINGS]
    )
    hits = [f"hits_{label}" for label in RULE_LABELS]
    counts = per_series.select(*layout.keys, "total_count", *hits, F.inline(judgings)).withColumns(
        {f"hits_{label}": F.when(F.col("rule_off") == label, 0).otherwise(F.col(f"hits_{label}")) for label in RULE_LABELS}
    )
    profile = profile_from_counts(counts, replace(layout, keys=(*layout.keys, "rule_off")))
    return judge(profile, settings.verdicts, carry=("rule_off",)).select(
        "scenario_id", "rule_off", "final_result", "recommended_action_actual"
    )


def rule_impact(judged: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per judging: changed verdicts and actions, and how well verdicts meet the expectations.

    ``judged`` comes from ``verdicts_without_rules``.  Expectations other than
    the three verdicts, or of series without a verdict, are not counted.
    """
    series = Window.partitionBy("scenario_id")

    def changed(column: str):
        with_all = F.max(F.when(F.col("rule_off") == ALL_RULES, F.col(column))).over(series)
        return F.col(column) != with_all

    compared = judged.withColumns(
        {"_verdict_changed": changed("final_result"), "_action_changed": changed("recommended_action_actual")}
    )
    # Repeated expectations of a series are counted before they meet its verdicts.
    expected = specs.groupBy("scenario_id").agg(
        *[count_where(F.col("expected_final_result") == verdict).alias(f"_expects_{verdict}") for verdict in EXPECTED]
    )
    total = sum((F.col(f"_expects_{verdict}") for verdict in EXPECTED), F.lit(0))
    as_expected = F.coalesce(*[F.when(F.col("final_result") == v, F.col(f"_expects_{v}")) for v in EXPECTED])
    expects_fail = F.col(f"_expects_{FAIL}")
    failed = F.col("final_result") == FAIL
    found = (
        compared.join(expected, "scenario_id", "left")
        .groupBy("rule_off")
        .agg(
            F.count(F.lit(1)).alias("series_count"),
            count_where(F.col("_verdict_changed")).alias("verdict_changed_count"),
            count_where(F.col("_action_changed")).alias("action_changed_count"),
            F.sum(total).alias("expectation_count"),
            F.sum(as_expected).alias("match_count"),
            F.sum(F.when(failed, total - expects_fail)).alias("false_fail_count"),
            F.sum(F.when(~failed, expects_fail)).alias("missed_fail_count"),
        )
    )
    every = judged.sparkSession.range(1).select(F.explode(F.array(*[F.lit(off) for off in JUDGINGS])).alias("rule_off"))
    return every.join(found, "rule_off", "left").select(
        "rule_off", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    )
