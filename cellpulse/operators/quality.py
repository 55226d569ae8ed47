"""Data-quality checks over delivered measurement rows.

Completeness, consistency, timeliness and accuracy all come from one global
aggregate (every count is a ``count_if``), so the raw table is scanned once
however many checks there are.  Detail tables and the scorecard reshape
that one-row aggregate.  A check on an absent column is skipped; its
dimension keeps its full number of checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import VALID_MEASUREMENT_TYPES, QualitySettings
from ..functions.exprs import count_where, nan_to_null, round_half_even

_DOUBLE_COLUMNS = ("latency_ms", "jitter_ms", "packet_loss_pct")

CONSISTENCY_RULES = (
    ("C1_no_negative_latency", "Latency below zero"),
    ("C2_measurement_loss_consistency", "Signal-loss row flagged without the measurement_loss reason"),
    ("C3_valid_measurement_type", "Measurement type outside VOICE, DATA, VIDEO, IOT"),
    ("C4_valid_cell_priority", "Cell priority outside 1..5"),
)


def _value(c: str) -> Column:
    return nan_to_null(c) if c in _DOUBLE_COLUMNS else F.col(c)


def _consistency_predicates(columns: list[str]) -> dict[str, Column]:
    has = set(columns).__contains__
    preds = {}
    if has("latency_ms"):
        preds["C1_no_negative_latency"] = _value("latency_ms") < 0
    if has("anomaly_flag") and has("anomaly_reason") and has("jitter_ms"):
        preds["C2_measurement_loss_consistency"] = (
            (F.col("anomaly_flag") == 1)
            & (_value("jitter_ms") <= 0.1)
            & ~F.coalesce(F.col("anomaly_reason").contains("measurement_loss"), F.lit(False))
        )
    if has("measurement_type"):
        preds["C3_valid_measurement_type"] = ~F.coalesce(
            F.col("measurement_type").isin(*VALID_MEASUREMENT_TYPES), F.lit(False)
        )
    if has("cell_priority"):
        preds["C4_valid_cell_priority"] = ~F.coalesce(F.col("cell_priority").between(1, 5), F.lit(False))
    return preds


def quality_counts(rows: DataFrame, q: QualitySettings = QualitySettings()) -> DataFrame:
    """One row with the row count and every violation count."""
    cols = rows.columns
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in q.required:
        if c in cols:
            missing = _value(c).isNull()
            aggs.append(count_where(missing).alias(f"missing__{c}"))
    for name, pred in _consistency_predicates(cols).items():
        aggs.append(count_where(pred).alias(f"consistency__{name}"))
    if "latency_ms" in cols:
        aggs.append(count_where(_value("latency_ms") > q.latency_delay_ms).alias("late__latency_delay"))
    if "jitter_ms" in cols:
        aggs.append(count_where(_value("jitter_ms") > q.jitter_delay_ms).alias("late__jitter_delay"))
    for c, lo, hi in q.ranges:
        if c in cols:
            aggs.append(count_where(~_value(c).between(lo, hi)).alias(f"accuracy__{c}"))
    if q.flag_column in cols:
        allowed = F.coalesce(F.col(q.flag_column).isin(*q.flag_values), F.lit(False))
        aggs.append(count_where(~allowed).alias(f"accuracy__{q.flag_column}"))
    return rows.agg(*aggs)


def _rate(count: Column, n: Column) -> Column:
    return F.coalesce(round_half_even(F.try_divide(count.cast("double"), n), 6), F.lit(0.0))


def _stack(counts: DataFrame, prefix: str, key: str) -> DataFrame:
    names = [c for c in counts.columns if c.startswith(prefix)]
    if not names:
        return counts.select(F.col("n"), F.lit(None).cast("string").alias(key), F.lit(0).cast("long").alias("count")).where(F.lit(False))
    renamed = counts.select("n", *[F.col(c).alias(c[len(prefix):]) for c in names])
    return renamed.unpivot(["n"], [c[len(prefix):] for c in names], key, "count")


def completeness(counts: DataFrame, q: QualitySettings = QualitySettings()) -> DataFrame:
    present = {c[len("missing__"):] for c in counts.columns if c.startswith("missing__")}
    rows = []
    for c in q.required:
        if c in present:
            missing = F.col(f"missing__{c}")
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    missing.alias("missing"),
                    _rate(missing, F.col("n")).alias("missing_rate"),
                    F.when(missing == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                )
            )
        else:
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("n").alias("missing"),
                    F.lit(1.0).alias("missing_rate"),
                    F.lit("COLUMN_MISSING").alias("status"),
                )
            )
    return counts.select(F.col("n").alias("total"), F.inline(F.array(*rows))).select(
        "column", "total", "missing", "missing_rate", "status"
    )


def consistency(counts: DataFrame) -> DataFrame:
    text = F.create_map(*[x for name, desc in CONSISTENCY_RULES for x in (F.lit(name), F.lit(desc))])
    stacked = _stack(counts, "consistency__", "rule")
    return stacked.where(F.col("count") > 0).select(
        "rule", F.col("count").cast("long").alias("violation_count"), F.try_element_at(text, F.col("rule")).alias("description")
    )


def timeliness(counts: DataFrame, q: QualitySettings = QualitySettings()) -> DataFrame:
    rows = []
    for metric, limit in (("latency_delay", q.latency_delay_ms), ("jitter_delay", q.jitter_delay_ms)):
        col = f"late__{metric}"
        count = F.col(col) if col in counts.columns else F.lit(0).cast("long")
        rows.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(limit).cast("long").alias("threshold_ms"),
                count.alias("delayed_count"),
                _rate(count, F.col("n")).alias("delayed_rate"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def accuracy(counts: DataFrame, q: QualitySettings = QualitySettings()) -> DataFrame:
    rule = {c: "range" for c, _, _ in q.ranges}
    rule[q.flag_column] = "allowed_values"
    desc = {c: f"{c} outside {lo:g}..{hi:g}" for c, lo, hi in q.ranges}
    desc[q.flag_column] = f"{q.flag_column} not in {', '.join(str(v) for v in q.flag_values)}"
    rule_map = F.create_map(*[x for k, v in rule.items() for x in (F.lit(k), F.lit(v))])
    desc_map = F.create_map(*[x for k, v in desc.items() for x in (F.lit(k), F.lit(v))])
    stacked = _stack(counts, "accuracy__", "column")
    return stacked.where(F.col("count") > 0).select(
        "column",
        F.try_element_at(rule_map, F.col("column")).alias("rule"),
        F.col("count").cast("long").alias("violation_count"),
        F.try_element_at(desc_map, F.col("column")).alias("description"),
    )


def _sum_prefix(counts: DataFrame, prefix: str) -> Column:
    total = F.lit(0).cast("long")
    for c in counts.columns:
        if c.startswith(prefix):
            total = total + F.col(c)
    return total


def scorecard(counts: DataFrame, q: QualitySettings = QualitySettings()) -> DataFrame:
    """Five rows: the four dimension scores, then the weighted overall."""
    n = F.col("n")
    present = {c[len("missing__"):] for c in counts.columns if c.startswith("missing__")}
    absent = len([c for c in q.required if c not in present])
    missing = _sum_prefix(counts, "missing__") + n * absent

    def score(checks: Column, violations: Column, empty: float) -> Column:
        raw = F.lit(100.0) * (checks - violations) / checks
        return F.when(n == 0, F.lit(empty)).otherwise(round_half_even(raw, 2))

    late = F.col("late__latency_delay") if "late__latency_delay" in counts.columns else F.lit(0)
    scores = counts.select(
        score(n * len(q.required), missing, 0.0).alias("completeness"),
        score(n * 4, _sum_prefix(counts, "consistency__"), 100.0).alias("consistency"),
        score(n * 1, late, 100.0).alias("timeliness"),
        score(n * (len(q.ranges) + 1), _sum_prefix(counts, "accuracy__"), 100.0).alias("accuracy"),
    )
    w = q.weights
    overall = round_half_even(
        F.lit(w[0]) * F.col("completeness")
        + F.lit(w[1]) * F.col("consistency")
        + F.lit(w[2]) * F.col("timeliness")
        + F.lit(w[3]) * F.col("accuracy"),
        2,
    )
    dims = ["completeness", "consistency", "timeliness", "accuracy", "overall"]
    stacked = scores.withColumn("overall", overall).unpivot([], dims, "dimension", "score")
    grade = None
    for limit, letter in q.grades:
        cond = F.col("score") >= limit
        grade = F.when(cond, F.lit(letter)) if grade is None else grade.when(cond, F.lit(letter))
    return stacked.select("dimension", "score", grade.otherwise(F.lit("D")).alias("grade"))
