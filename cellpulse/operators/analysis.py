"""The analyzed measurement table: canonical rows, baselines, rules and state.

Features, rules and the severe-run count share one window specification
(series key and position slice, in position order), so the plan needs one
exchange and one sort for all of them.  Slices carry 49 context rows: 19 for
the baselines of the 30-row severe run, 29 for the run, one for the row
before the slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MEASUREMENT_COLUMNS, RULE_LABELS, Settings
from .features import FEATURE_COLUMNS, add_features
from .rules import add_rules, rule_column
from .series import CONTEXT, POS, canonical_rows, slice_window, with_context
from .states import add_warning_state, first_anomalies, resolve_states

ANALYZED_COLUMNS = (
    *MEASUREMENT_COLUMNS,
    *FEATURE_COLUMNS,
    "anomaly_flag",
    "anomaly_reason",
    "state",
)

RULE_COLUMNS = tuple(rule_column(label) for label in RULE_LABELS)


def lookback_rows(settings: Settings) -> int:
    return (settings.features.window_rows - 1) + (settings.states.blackout_run - 1) + 1


def flag_rows(series_rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Baselines, rule booleans, ``anomaly_flag``, ``anomaly_reason`` and
    ``warning_state`` for canonical rows that carry ``pos``; the position
    slice column stays, as the rows are partitioned by it."""
    layout = settings.layout
    w = slice_window(layout)
    ctx = with_context(series_rows, lookback_rows(settings), layout)
    feats = add_features(ctx, w, settings.features)
    flagged = add_rules(feats, settings.rules)
    staged = add_warning_state(flagged, w, settings.states)
    return staged.where(~F.col(CONTEXT)).drop(CONTEXT)


def warned_rows(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Flagged rows whose ``state`` is only a warning state (BLACKOUT, RED, YELLOW), else NULL.

    For results that do not tell GREEN from RECOVERING, which needs the whole
    history of a series; this reads and orders the rows once.
    """
    flagged = flag_rows(rows, settings).withColumnRenamed("warning_state", "state")
    present = [c for c in ANALYZED_COLUMNS if c in flagged.columns]
    return flagged.select(*present, *RULE_COLUMNS, F.col(POS))


def resolved_rows(flagged: DataFrame, settings: Settings = Settings(), keep_rules: bool = False) -> DataFrame:
    """The analyzed table from the rows of ``flag_rows``.

    ``flagged`` is read twice, the second time for each series' first
    anomalous position, so large tables should be stored first.
    """
    states = resolve_states(flagged, first_anomalies(flagged, settings.layout), settings.layout)
    present = [c for c in ANALYZED_COLUMNS if c in states.columns]
    extra = list(RULE_COLUMNS) if keep_rules else []
    return states.select(*present, *extra, F.col(POS))


def analyze(delivered: DataFrame, settings: Settings = Settings(), keep_rules: bool = False) -> DataFrame:
    """Delivered rows to the analyzed table, with ``pos`` kept as last column.

    With ``keep_rules`` the nine ``r_<label>`` booleans are kept too, for
    aggregates that need per-rule hits without parsing the reason text.
    """
    return resolved_rows(flag_rows(canonical_rows(delivered, settings.layout), settings), settings, keep_rules)


def analyzed_view(analyzed: DataFrame) -> DataFrame:
    """The published analyzed columns, without internal ones."""
    return analyzed.select(*[c for c in ANALYZED_COLUMNS if c in analyzed.columns])


def rules_from_reason(analyzed: DataFrame) -> DataFrame:
    """Rebuild the rule booleans from ``anomaly_reason`` of a stored table."""
    if all(c in analyzed.columns for c in RULE_COLUMNS):
        return analyzed
    labels = F.split(F.col("anomaly_reason"), r"\|")
    return analyzed.select(
        "*", *[F.array_contains(labels, label).alias(rule_column(label)) for label in RULE_LABELS]
    )
