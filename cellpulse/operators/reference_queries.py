"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a plain whole-table SQL statement over the input tables,
registered as views under their table names.  Statements that start from
the analyzed table read a relation named ``analyzed``; ``reference_sql``
puts the analyzed-table statement (``analyzed_measurements.sql``) in front
of them.  The test suite compares the Spark jobs with these statements.
Ratios and means use ``round_even(x * 10^n, 0) / 10^n``, the same
ties-to-even rounding on binary values the jobs use.
"""

from __future__ import annotations

from pathlib import Path

from ..config import KPI_COLUMNS, MEASUREMENT_COLUMNS, RULE_LABELS

_HERE = Path(__file__).parent


def _r(expr: str, digits: int) -> str:
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


ANALYZED_MEASUREMENTS_SQL = (_HERE / "analyzed_measurements.sql").read_text()

DETECT_ANOMALIES_SQL = """
SELECT scenario_id, "timestamp", anomaly_flag, anomaly_reason FROM analyzed
"""

HEALTH_STATES_SQL = """
SELECT scenario_id, "timestamp", state FROM analyzed
"""

ROLLING_FEATURES_SQL = """
SELECT scenario_id, "timestamp", latency_roll_mean, latency_roll_std, jitter_roll_mean,
       packet_loss_roll_mean, latency_diff, packet_loss_diff
FROM analyzed
"""

FINAL_STATE_SQL = """
SELECT scenario_id, arg_max(state, "timestamp") AS final_state FROM analyzed GROUP BY scenario_id
"""

ANOMALY_COUNTS_SQL = """
SELECT scenario_id, count_if(anomaly_flag = 1)::BIGINT AS anomaly_count FROM analyzed GROUP BY scenario_id
"""

STATE_DISTRIBUTION_SQL = """
SELECT scenario_id, state, count(*)::BIGINT AS row_count FROM analyzed GROUP BY scenario_id, state
"""

RULE_DISTRIBUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS rule, count_if(list_contains(string_split(anomaly_reason, '|'), '{label}'))::BIGINT AS hit_count FROM analyzed"
    for label in RULE_LABELS
)

_RULE_VALUE = {
    "latency_high": "latency_ms",
    "latency_spike": "latency_diff",
    "packet_loss_high": "packet_loss_pct",
    "packet_loss_jump": "packet_loss_diff",
    "alarm_detected": "alarm_code",
    "measurement_loss": "jitter_ms",
    "interference_event": "interference_flag",
    "peak_hour_congestion": "latency_ms",
    "priority_cell_degradation": "latency_ms",
}

RULE_HITS_SQL = {
    label: f"""
SELECT scenario_id, "timestamp", {value} FROM analyzed
WHERE list_contains(string_split(anomaly_reason, '|'), '{label}')
"""
    for label, value in _RULE_VALUE.items()
}

WARNING_STREAKS_SQL = """
WITH runs AS (
  SELECT scenario_id, "timestamp", cell_id, state,
    row_number() OVER (PARTITION BY scenario_id ORDER BY "timestamp")
      - row_number() OVER (PARTITION BY scenario_id, state ORDER BY "timestamp") AS grp
  FROM analyzed
)
SELECT scenario_id, state, min("timestamp") AS streak_start, count(*)::BIGINT AS streak_length,
       first(cell_id ORDER BY "timestamp") AS cell_id
FROM runs WHERE state IN ('YELLOW', 'RED', 'BLACKOUT')
GROUP BY scenario_id, state, grp HAVING count(*) >= 3
"""

SERIES_PROFILE_SQL = """
SELECT scenario_id, count(*)::BIGINT AS total_count,
  count_if(state = 'BLACKOUT')::BIGINT AS fail_count,
  count_if(state = 'RED')::BIGINT AS critical_count,
  count_if(state = 'YELLOW')::BIGINT AS warning_count,
  count_if(state = 'BLACKOUT') / count(*) AS fail_ratio,
  count_if(state = 'RED') / count(*) AS critical_ratio,
  count_if(state = 'YELLOW') / count(*) AS warning_ratio,
  bool_or(anomaly_reason LIKE '%latency_high%' OR anomaly_reason LIKE '%latency_spike%') AS has_latency,
  bool_or(anomaly_reason LIKE '%packet_loss_high%' OR anomaly_reason LIKE '%packet_loss_jump%') AS has_loss,
  bool_or(anomaly_reason LIKE '%alarm_detected%') AS has_alarm,
  bool_or(anomaly_reason LIKE '%measurement_loss%') AS has_measurement_loss,
  bool_or(anomaly_reason LIKE '%interference_event%') AS has_interference
FROM analyzed GROUP BY scenario_id
"""

ANOMALY_RATIO_BY_SERIES_SQL = f"""
SELECT scenario_id, count(*)::BIGINT AS total_count, count_if(anomaly_flag = 1)::BIGINT AS anomaly_count,
  {_r("count_if(anomaly_flag = 1) / count(*)", 4)} AS anomaly_ratio
FROM analyzed GROUP BY scenario_id
"""

ANOMALY_BY_CELL_SQL = f"""
SELECT scenario_id, cell_id, count(*)::BIGINT AS total_count, count_if(anomaly_flag = 1)::BIGINT AS anomaly_count,
  {_r("count_if(anomaly_flag = 1) / count(*)", 4)} AS anomaly_ratio,
  {_r("avg(latency_ms)", 2)} AS avg_latency, max(latency_ms) AS max_latency
FROM analyzed WHERE cell_id IS NOT NULL GROUP BY scenario_id, cell_id
"""

SECTOR_HEALTH_SQL = f"""
SELECT scenario_id, sector_id,
  count_if(anomaly_reason LIKE '%measurement_loss%')::BIGINT AS loss_count,
  count_if(anomaly_reason LIKE '%alarm_detected%')::BIGINT AS alarm_count,
  count_if(anomaly_reason LIKE '%interference_event%')::BIGINT AS interference_count,
  {_r("avg(jitter_ms)", 2)} AS avg_jitter, {_r("avg(latency_ms)", 2)} AS avg_latency
FROM analyzed WHERE sector_id IS NOT NULL GROUP BY scenario_id, sector_id
"""

ANOMALY_BY_TYPE_SQL = f"""
SELECT scenario_id, measurement_type, count(*)::BIGINT AS total_count,
  count_if(anomaly_flag = 1)::BIGINT AS anomaly_count,
  {_r("avg(latency_ms)", 2)} AS avg_latency,
  {_r("avg(CASE WHEN anomaly_flag = 1 THEN latency_ms END)", 2)} AS anomaly_avg_latency
FROM analyzed WHERE measurement_type IS NOT NULL GROUP BY scenario_id, measurement_type
"""

PRIORITY_CELL_ACTIVITY_SQL = f"""
SELECT scenario_id, cell_id, cell_priority, count(*)::BIGINT AS measurement_count,
  {_r("avg(latency_ms)", 2)} AS avg_latency, max(latency_ms) AS max_latency,
  count_if(anomaly_flag = 1)::BIGINT AS anomaly_count
FROM analyzed WHERE cell_priority >= 4 AND cell_id IS NOT NULL
GROUP BY scenario_id, cell_id, cell_priority
"""

CELL_HOTSPOTS_SQL = f"""
SELECT cell_id, count(*)::BIGINT AS total_count, count_if(anomaly_flag = 1)::BIGINT AS anomaly_count,
  {_r("count_if(anomaly_flag = 1) / count(*)", 4)} AS anomaly_ratio,
  {_r("avg(latency_ms)", 2)} AS avg_latency, max(latency_ms) AS max_latency,
  {_r("avg(packet_loss_pct)", 2)} AS avg_packet_loss
FROM analyzed WHERE cell_id IS NOT NULL GROUP BY cell_id
"""

KPI_TIMELINE_SQL = """
SELECT scenario_id, "timestamp", measurement_time, latency_ms, jitter_ms, packet_loss_pct, state FROM analyzed
"""

_TYPE_COLUMNS = ",\n  ".join(
    f"count_if(measurement_type = '{t}')::BIGINT AS {t.lower()}_count, "
    f"coalesce({_r(f'avg(CASE WHEN measurement_type = {chr(39)}{t}{chr(39)} THEN latency_ms END)', 2)}, 0.0) AS {t.lower()}_avg_latency"
    for t in ("VOICE", "DATA", "VIDEO", "IOT")
)

CELL_KPI_SUMMARY_SQL = f"""
SELECT scenario_id, cell_id, CAST(first(measurement_time ORDER BY "timestamp") AS DATE) AS summary_date,
  count(*)::BIGINT AS total_measurement_count,
  {_TYPE_COLUMNS},
  {_r("avg(latency_ms)", 2)} AS total_avg_latency, {_r("avg(packet_loss_pct)", 2)} AS avg_packet_loss,
  max(latency_ms) AS max_latency, min(latency_ms) AS min_latency,
  count_if(latency_ms > 20)::BIGINT AS sla_violation_count
FROM analyzed WHERE cell_id IS NOT NULL GROUP BY scenario_id, cell_id
"""

SLA_VIOLATIONS_SQL = f"""
WITH summary AS ({CELL_KPI_SUMMARY_SQL})
SELECT scenario_id, cell_id, max_latency, avg_packet_loss, 20.0 AS sla_latency_limit,
  coalesce(max_latency > 20, false) AS latency_exceeded,
  coalesce(avg_packet_loss > 3, false) AS loss_exceeded,
  coalesce(total_avg_latency * total_measurement_count > 1000, false) AS noc_report_target,
  CASE WHEN coalesce(max_latency > 20, false) THEN 'ALERT' ELSE 'SLA_REVIEW' END AS check_status
FROM summary
WHERE coalesce(max_latency > 20, false) OR coalesce(avg_packet_loss > 3, false)
   OR coalesce(total_avg_latency * total_measurement_count > 1000, false)
"""

RECONCILIATION_SQL = f"""
WITH summary AS ({CELL_KPI_SUMMARY_SQL}),
raw AS (
  SELECT scenario_id, count(*)::BIGINT AS raw_measurement_count,
    {_r("coalesce(sum(latency_ms), 0.0)", 2)} AS raw_total_latency
  FROM analyzed GROUP BY scenario_id
),
rebuilt AS (
  SELECT scenario_id, sum(total_measurement_count)::BIGINT AS n,
    sum(total_avg_latency * total_measurement_count) AS s
  FROM summary GROUP BY scenario_id
),
joined AS (
  SELECT raw.scenario_id, raw_measurement_count, coalesce(n, 0)::BIGINT AS summary_measurement_count,
    raw_total_latency, {_r("coalesce(s, 0.0)", 2)} AS summary_total_latency
  FROM raw LEFT JOIN rebuilt USING (scenario_id)
)
SELECT scenario_id, raw_measurement_count, summary_measurement_count,
  raw_measurement_count = summary_measurement_count AS count_match,
  raw_total_latency, summary_total_latency,
  {_r("abs(raw_total_latency - summary_total_latency)", 4)} AS latency_difference,
  {_r("abs(raw_total_latency - summary_total_latency)", 4)} < 1 AS latency_match,
  CASE WHEN raw_measurement_count = summary_measurement_count
        AND {_r("abs(raw_total_latency - summary_total_latency)", 4)} < 1 THEN 'PASS' ELSE 'MISMATCH' END AS recon_status
FROM joined
"""

_POINTS = "\nUNION ALL\n".join(
    f"SELECT scenario_id, '{c}' AS param, {c} AS value FROM analyzed" for c in KPI_COLUMNS
)

SPC_CONTROL_LIMITS_SQL = f"""
WITH points AS ({_POINTS}),
m AS (
  SELECT scenario_id, param, avg(value) AS mu, coalesce(stddev_samp(value), 0.0) AS s
  FROM points JOIN spec_limits USING (param)
  GROUP BY scenario_id, param HAVING count(value) > 0
)
SELECT scenario_id, param, {_r("mu", 4)} AS mean, {_r("s", 4)} AS sigma,
  {_r("mu + 3 * s", 4)} AS ucl, {_r("mu - 3 * s", 4)} AS lcl,
  {_r("mu + 2 * s", 4)} AS ucl_2sigma, {_r("mu - 2 * s", 4)} AS lcl_2sigma,
  {_r("mu + s", 4)} AS ucl_1sigma, {_r("mu - s", 4)} AS lcl_1sigma
FROM m
"""


def _capability(name: str, dev: str) -> str:
    return f"""
WITH points AS ({_POINTS})
SELECT scenario_id, param,
  CASE WHEN count(value) > 0 AND {dev}(value) IS NOT NULL AND {dev}(value) <> 0 AND max(usl) > max(lsl)
       THEN {_r(f"least(max(usl) - avg(value), avg(value) - max(lsl)) / (3 * {dev}(value))", 4)} END AS {name}
FROM points JOIN spec_limits USING (param)
GROUP BY scenario_id, param
"""


SPC_CPK_SQL = _capability("cpk", "stddev_samp")
SPC_PPK_SQL = _capability("ppk", "stddev_pop")

_RUN_RULE_NAMES = (
    "rule1_beyond_3sigma",
    "rule2_nine_same_side",
    "rule3_six_monotone",
    "rule4_fourteen_alternating",
    "rule5_two_of_three_beyond_2sigma",
    "rule6_four_of_five_beyond_1sigma",
    "rule7_fifteen_within_1sigma",
    "rule8_eight_beyond_1sigma_both",
)


def _cnt(pred: str, rows: int) -> str:
    """Rows among this one and the ``rows - 1`` before it where ``pred`` holds."""
    return (
        f"sum(CASE WHEN coalesce({pred}, false) THEN 1 ELSE 0 END) OVER "
        f"(PARTITION BY scenario_id, param ORDER BY \"timestamp\" ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"
    )


def _run_rules_sql(limits: str) -> str:
    """Every point of each (series, KPI named in ``limits``) with z and the
    eight run-rule flags, written as whole-series windows."""
    points = "\nUNION ALL\n".join(
        f"SELECT scenario_id, \"timestamp\", '{c}' AS param, {c} AS value FROM analyzed" for c in KPI_COLUMNS
    )
    return f"""
WITH points AS (SELECT p.* FROM ({points}) p JOIN (SELECT DISTINCT param FROM {limits}) l USING (param)),
base AS (
  SELECT scenario_id, param, {_r("avg(value)", 4)} AS m, {_r("coalesce(stddev_samp(value), 0.0)", 4)} AS s
  FROM points GROUP BY scenario_id, param HAVING count(value) > 0
),
scored AS (
  SELECT p.*, (p.value - b.m) / (CASE WHEN b.s = 0 THEN 1e-9 ELSE b.s END) AS z,
    row_number() OVER (PARTITION BY p.scenario_id, p.param ORDER BY p."timestamp") AS n,
    coalesce(p.value > lag(p.value) OVER (PARTITION BY p.scenario_id, p.param ORDER BY p."timestamp"), false) AS up,
    coalesce(p.value < lag(p.value) OVER (PARTITION BY p.scenario_id, p.param ORDER BY p."timestamp"), false) AS down
  FROM points p LEFT JOIN base b USING (scenario_id, param)
),
flips AS (
  SELECT *, coalesce(up <> lag(up) OVER (PARTITION BY scenario_id, param ORDER BY "timestamp"), false) AS flip
  FROM scored
),
flagged AS (
  SELECT scenario_id, param, "timestamp", value, z,
    CASE WHEN coalesce(abs(z) > 3, false) THEN 1 ELSE 0 END AS rule1_beyond_3sigma,
    CASE WHEN {_cnt("z > 0", 9)} = 9 OR {_cnt("z < 0", 9)} = 9 THEN 1 ELSE 0 END AS rule2_nine_same_side,
    CASE WHEN {_cnt("up", 5)} = 5 OR {_cnt("down", 5)} = 5 THEN 1 ELSE 0 END AS rule3_six_monotone,
    CASE WHEN n >= 14 AND {_cnt("flip", 12)} = 12 THEN 1 ELSE 0 END AS rule4_fourteen_alternating,
    CASE WHEN n >= 3 AND ({_cnt("z > 2", 3)} >= 2 OR {_cnt("z < -2", 3)} >= 2) THEN 1 ELSE 0 END
      AS rule5_two_of_three_beyond_2sigma,
    CASE WHEN n >= 5 AND ({_cnt("z > 1", 5)} >= 4 OR {_cnt("z < -1", 5)} >= 4) THEN 1 ELSE 0 END
      AS rule6_four_of_five_beyond_1sigma,
    CASE WHEN {_cnt("abs(z) < 1", 15)} = 15 THEN 1 ELSE 0 END AS rule7_fifteen_within_1sigma,
    CASE WHEN {_cnt("abs(z) > 1", 8)} = 8 THEN 1 ELSE 0 END AS rule8_eight_beyond_1sigma_both
  FROM flips
)
SELECT *, greatest({", ".join(_RUN_RULE_NAMES)}) AS ooc_any FROM flagged
"""


_SPC_FLAGS_SQL = _run_rules_sql("spec_limits")

SPC_RUN_RULES_SQL = f"SELECT * EXCLUDE (z) FROM ({_SPC_FLAGS_SQL})"

SPC_RULE_SQL = {
    name: f"SELECT scenario_id, param, \"timestamp\", value, z FROM ({_SPC_FLAGS_SQL}) WHERE {name} = 1"
    for name in _RUN_RULE_NAMES
}


def _spc_analysis_sql(limits: str) -> str:
    return f"""
WITH flags AS ({_run_rules_sql(limits)}),
counts AS (
  SELECT scenario_id, param, sum(ooc_any)::BIGINT AS ooc_count,
    {", ".join(f"sum({r})::BIGINT AS {r}" for r in _RUN_RULE_NAMES)}
  FROM flags GROUP BY scenario_id, param
),
m AS (
  SELECT p.scenario_id, p.param, avg(p.value) AS mu, coalesce(stddev_samp(p.value), 0.0) AS s,
    stddev_samp(p.value) AS s_raw, stddev_pop(p.value) AS s_pop, count(p.value) AS n, max(l.lsl) AS lsl, max(l.usl) AS usl
  FROM flags p JOIN {limits} l USING (param)
  GROUP BY p.scenario_id, p.param HAVING count(p.value) > 0
)
SELECT m.scenario_id, m.param,
  CASE WHEN s_raw IS NOT NULL AND s_raw <> 0 AND usl > lsl THEN {_r("least(usl - mu, mu - lsl) / (3 * s_raw)", 4)} END AS cpk,
  CASE WHEN s_pop IS NOT NULL AND s_pop <> 0 AND usl > lsl THEN {_r("least(usl - mu, mu - lsl) / (3 * s_pop)", 4)} END AS ppk,
  c.ooc_count, c.rule1_beyond_3sigma AS rule1_count,
  {_r("mu + 3 * s", 4)} AS ucl, {_r("mu - 3 * s", 4)} AS lcl, {_r("mu", 4)} AS mean, {_r("s", 4)} AS sigma,
  {", ".join(f"c.{r}" for r in _RUN_RULE_NAMES)}
FROM m JOIN counts c USING (scenario_id, param)
"""


SPC_ANALYSIS_SQL = _spc_analysis_sql("spec_limits")

SPC_SUMMARY_SQL = f"""
WITH a AS ({_spc_analysis_sql("(SELECT 'latency_ms' AS param, 3.0::DOUBLE AS lsl, 20.0::DOUBLE AS usl)")})
SELECT * EXCLUDE (param) FROM a
"""

SPC_RISK_SUMMARY_SQL = f"""
SELECT scenario_id, param, cpk, ppk, ooc_count,
  CASE WHEN cpk >= 1.33 THEN 'CAPABLE' WHEN cpk >= 1.0 THEN 'MARGINAL' ELSE 'INCAPABLE' END AS capability
FROM ({SPC_ANALYSIS_SQL})
"""

CONTROL_CHART_SERIES_SQL = f"""
WITH points AS ({_POINTS.replace("scenario_id, '", "scenario_id, \"timestamp\", '")}),
cl AS ({SPC_CONTROL_LIMITS_SQL})
SELECT p.scenario_id, p.param, p."timestamp", p.value, cl.mean, cl.ucl, cl.lcl, l.usl, l.lsl
FROM points p JOIN spec_limits l USING (param) LEFT JOIN cl USING (scenario_id, param)
"""

_REQUIRED = (
    "timestamp", "region_id", "cell_id", "sector_id", "scenario_id",
    "latency_ms", "jitter_ms", "packet_loss_pct", "alarm_code", "interference_flag",
)


def _missing(c: str) -> str:
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in KPI_COLUMNS else f'"{c}" IS NULL'


_RAW = "kpi_measurements"

DQ_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*)::BIGINT AS total, count_if({_missing(c)})::BIGINT AS missing,
  coalesce({_r(f"count_if({_missing(c)}) / nullif(count(*), 0)", 6)}, 0.0) AS missing_rate,
  CASE WHEN count_if({_missing(c)}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM {_RAW}"""
    for c in _REQUIRED
)

_LAT = "CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END"
_JIT = "CASE WHEN isnan(jitter_ms) THEN NULL ELSE jitter_ms END"
_LOSS = "CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END"

_CONSISTENCY = (
    ("C1_no_negative_latency", f"{_LAT} < 0"),
    ("C3_valid_measurement_type", "measurement_type IS NULL OR measurement_type NOT IN ('VOICE', 'DATA', 'VIDEO', 'IOT')"),
    ("C4_valid_cell_priority", "cell_priority IS NULL OR cell_priority NOT BETWEEN 1 AND 5"),
)

DQ_CONSISTENCY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count_if({pred})::BIGINT AS violation_count FROM {_RAW}" for name, pred in _CONSISTENCY
)

DQ_TIMELINESS_SQL = f"""
SELECT 'latency_delay' AS metric, 50::BIGINT AS threshold_ms, count_if({_LAT} > 50)::BIGINT AS delayed_count,
  coalesce({_r(f"count_if({_LAT} > 50) / nullif(count(*), 0)", 6)}, 0.0) AS delayed_rate FROM {_RAW}
UNION ALL
SELECT 'jitter_delay', 10::BIGINT, count_if({_JIT} > 10)::BIGINT,
  coalesce({_r(f"count_if({_JIT} > 10) / nullif(count(*), 0)", 6)}, 0.0) FROM {_RAW}
"""

_ACCURACY = (
    ("latency_ms", "range", f"NOT ({_LAT} BETWEEN 0 AND 10000)"),
    ("jitter_ms", "range", f"NOT ({_JIT} BETWEEN 0 AND 1000)"),
    ("packet_loss_pct", "range", f"NOT ({_LOSS} BETWEEN 0 AND 100)"),
    ("alarm_code", "range", "NOT (alarm_code BETWEEN 0 AND 999)"),
    ("interference_flag", "allowed_values", "interference_flag IS NULL OR interference_flag NOT IN (0, 1)"),
)

DQ_ACCURACY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{rule}' AS rule, count_if({pred})::BIGINT AS violation_count FROM {_RAW}"
    for c, rule, pred in _ACCURACY
)

DQ_ASSESSMENT_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM {_RAW}),
v AS (
  SELECT
    (SELECT sum(missing) FROM ({DQ_COMPLETENESS_SQL})) AS completeness,
    (SELECT sum(violation_count) FROM ({DQ_CONSISTENCY_COUNTS_SQL})) AS consistency,
    (SELECT count_if({_LAT} > 50) FROM {_RAW}) AS timeliness,
    (SELECT sum(violation_count) FROM ({DQ_ACCURACY_COUNTS_SQL})) AS accuracy
),
s AS (
  SELECT
    CASE WHEN n = 0 THEN 0.0 ELSE {_r("100.0 * (10 * n - completeness) / (10 * n)", 2)} END AS completeness,
    CASE WHEN n = 0 THEN 100.0 ELSE {_r("100.0 * (4 * n - consistency) / (4 * n)", 2)} END AS consistency,
    CASE WHEN n = 0 THEN 100.0 ELSE {_r("100.0 * (n - timeliness) / n", 2)} END AS timeliness,
    CASE WHEN n = 0 THEN 100.0 ELSE {_r("100.0 * (5 * n - accuracy) / (5 * n)", 2)} END AS accuracy
  FROM n, v
),
scores AS (
  SELECT 'completeness' AS dimension, completeness AS score FROM s
  UNION ALL SELECT 'consistency', consistency FROM s
  UNION ALL SELECT 'timeliness', timeliness FROM s
  UNION ALL SELECT 'accuracy', accuracy FROM s
  UNION ALL SELECT 'overall',
    {_r("0.30 * completeness + 0.25 * consistency + 0.20 * timeliness + 0.25 * accuracy", 2)} FROM s
)
SELECT dimension, score,
  CASE WHEN score >= 95 THEN 'A' WHEN score >= 85 THEN 'B' WHEN score >= 70 THEN 'C' ELSE 'D' END AS grade
FROM scores
"""

# Verdict and action per series, from the series profile (exact ratios).
VERDICT_ACTION_SQL = f"""
WITH p AS ({SERIES_PROFILE_SQL}),
v AS (
  SELECT *,
    CASE WHEN fail_count > 0 OR warning_ratio >= 0.40 OR critical_ratio >= 0.02
              OR (has_latency AND has_loss AND has_alarm) OR (has_latency AND has_interference) THEN 'FAIL'
         WHEN critical_count > 0 OR warning_count > 0 THEN 'PASS_WITH_WARNING'
         ELSE 'PASS' END AS final_result
  FROM p
)
SELECT *,
  CASE WHEN has_measurement_loss THEN 'CELL_SHUTDOWN'
       WHEN final_result = 'FAIL' AND ((has_alarm AND has_interference) OR (fail_ratio >= 0.05 AND has_loss)
            OR critical_ratio >= 0.10) THEN 'EMERGENCY_HALT'
       WHEN final_result = 'FAIL' AND has_loss AND NOT has_latency THEN 'FIELD_INSPECTION'
       WHEN final_result = 'FAIL' THEN 'NOC_ESCALATION'
       WHEN final_result = 'PASS_WITH_WARNING' AND critical_ratio > 0 THEN 'PARAMETER_OPTIMIZATION'
       WHEN final_result = 'PASS_WITH_WARNING' AND warning_ratio >= 0.03 THEN 'ENHANCED_MONITORING'
       ELSE 'NO_ACTION' END AS recommended_action_actual
FROM v
"""

ESCALATION_CANDIDATES_SQL = f"""
WITH verdicts AS ({VERDICT_ACTION_SQL}),
per_series AS (
  SELECT scenario_id, count(*)::BIGINT AS anomaly_count,
    (SELECT count(DISTINCT label) FROM (
       SELECT unnest(string_split(a2.anomaly_reason, '|')) AS label FROM analyzed a2
       WHERE a2.scenario_id = a.scenario_id AND a2.anomaly_flag = 1))::BIGINT AS unique_rule_violations,
    count(DISTINCT cell_id)::BIGINT AS affected_cells
  FROM analyzed a WHERE anomaly_flag = 1 GROUP BY scenario_id
),
joined AS (
  SELECT s.scenario_id, s.anomaly_count, s.unique_rule_violations, s.affected_cells,
    coalesce(v.final_result, 'UNKNOWN') AS final_result,
    coalesce(v.recommended_action_actual, 'UNKNOWN') AS recommended_action
  FROM per_series s LEFT JOIN verdicts v USING (scenario_id)
  WHERE s.anomaly_count >= 3 OR v.final_result = 'FAIL'
),
scored AS (
  SELECT *, ((CASE WHEN final_result = 'FAIL' THEN 50 ELSE 0 END)
    + (CASE WHEN unique_rule_violations >= 3 THEN 30 ELSE 0 END)
    + (CASE WHEN affected_cells >= 3 THEN 20 ELSE 0 END)
    + least(anomaly_count, 50))::BIGINT AS priority_score
  FROM joined
)
SELECT *,
  CASE WHEN priority_score >= 80 THEN 'URGENT' WHEN priority_score >= 50 THEN 'HIGH'
       WHEN priority_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS priority,
  'PENDING_REVIEW' AS escalation_status, 'T+2h' AS response_deadline
FROM scored
"""

_ACTION_RANK = (
    "CASE {0} WHEN 'NO_ACTION' THEN 0 WHEN 'ENHANCED_MONITORING' THEN 1 WHEN 'PARAMETER_OPTIMIZATION' THEN 2 "
    "WHEN 'FIELD_INSPECTION' THEN 3 WHEN 'NOC_ESCALATION' THEN 4 WHEN 'CELL_SHUTDOWN' THEN 5 "
    "WHEN 'EMERGENCY_HALT' THEN 6 ELSE 0 END"
)

# Keywords: the string elements of a JSON array, else none.
_KEYWORDS = (
    "CASE WHEN json_valid(required_reason_keywords) AND json_type(required_reason_keywords) = 'ARRAY' "
    "THEN list_transform(list_filter(json_extract(required_reason_keywords, '$[*]'), "
    "lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')) ELSE []::VARCHAR[] END"
)

# Each expectation scored against its series verdict (all columns but the free-text detail).
VALIDATION_CORE_SQL = f"""
WITH verdicts AS ({VERDICT_ACTION_SQL}),
labels AS (
  SELECT scenario_id, list(DISTINCT label) AS all_reasons
  FROM (SELECT scenario_id, unnest(string_split(anomaly_reason, '|')) AS label FROM analyzed WHERE anomaly_flag = 1)
  GROUP BY scenario_id
),
v AS (
  SELECT verdicts.scenario_id, final_result, recommended_action_actual,
    {_r("warning_ratio", 3)} AS warning_ratio, {_r("critical_ratio", 3)} AS critical_ratio,
    {_r("fail_ratio", 3)} AS fail_ratio, coalesce(labels.all_reasons, []::VARCHAR[]) AS all_reasons
  FROM verdicts LEFT JOIN labels USING (scenario_id)
),
specs AS (
  SELECT scenario_id, description, expected_final_result, allowed_warning_ratio, allowed_critical_ratio,
    {_KEYWORDS} AS keywords, recommended_action AS expected_action
  FROM scenario_specs
),
scored AS (
  SELECT s.scenario_id, s.description, s.expected_final_result, v.final_result AS actual_final_result,
    s.expected_action, v.recommended_action_actual AS actual_action,
    ({_ACTION_RANK.format("v.recommended_action_actual")}) - ({_ACTION_RANK.format("s.expected_action")}) AS action_gap,
    coalesce(s.expected_final_result = v.final_result, false) AS result_match,
    coalesce(s.expected_action = v.recommended_action_actual, false) AS action_match,
    len(list_filter(s.keywords, lambda k: NOT coalesce(list_bool_or(
      list_transform(coalesce(v.all_reasons, []::VARCHAR[]), lambda l: contains(l, k))), false))) = 0 AS keyword_match,
    coalesce(v.warning_ratio <= s.allowed_warning_ratio + 1e-9 AND v.critical_ratio <= s.allowed_critical_ratio + 1e-9,
      false) AS ratio_match,
    v.warning_ratio, v.critical_ratio, v.fail_ratio
  FROM specs s LEFT JOIN v USING (scenario_id)
),
totals AS (
  SELECT *, ((CASE WHEN result_match THEN 40 ELSE 0 END) + (CASE WHEN action_match THEN 25 ELSE 0 END)
    + (CASE WHEN keyword_match THEN 20 ELSE 0 END) + (CASE WHEN ratio_match THEN 15 ELSE 0 END))::BIGINT
    AS validation_score
  FROM scored
),
matched AS (
  SELECT *, result_match AND action_match AND keyword_match AND validation_score >= 85 AS overall_match FROM totals
)
SELECT *,
  CASE WHEN actual_final_result = 'FAIL' THEN 'BLOCKED'
       WHEN NOT overall_match OR actual_final_result IS NULL OR coalesce(critical_ratio > 0, false)
            OR coalesce(fail_ratio > 0, false) THEN 'REVIEW_REQUIRED'
       WHEN coalesce(warning_ratio >= 0.03, false) THEN 'MONITORING_REQUIRED'
       ELSE 'READY' END AS release_gate
FROM matched
"""

QUALITY_SUMMARY_SQL = f"""
WITH val AS ({VALIDATION_CORE_SQL})
SELECT count(*)::BIGINT AS scenario_total, count_if(overall_match)::BIGINT AS match_count,
  (count(*) - count_if(overall_match))::BIGINT AS mismatch_count,
  coalesce({_r("count_if(overall_match) / nullif(count(*), 0)", 3)}, 0.0) AS match_rate,
  count_if(release_gate = 'READY')::BIGINT AS ready_count,
  count_if(release_gate = 'MONITORING_REQUIRED')::BIGINT AS monitoring_required_count,
  count_if(release_gate = 'REVIEW_REQUIRED')::BIGINT AS review_required_count,
  count_if(release_gate = 'BLOCKED')::BIGINT AS blocked_count
FROM val
"""

RELEASE_GATE_BOARD_SQL = f"""
WITH val AS ({VALIDATION_CORE_SQL})
SELECT scenario_id, release_gate, validation_score, overall_match, expected_final_result, actual_final_result,
  actual_action AS recommended_action_actual, warning_ratio, critical_ratio, fail_ratio
FROM val WHERE actual_final_result IS NOT NULL
"""

# Canonical rows: the chosen row of each (series, timestamp), received_at included;
# rows tied on received_at and the KPIs are ordered by the other columns, smallest first.
UPSERT_MEASUREMENTS_SQL = """
SELECT "timestamp", measurement_time, measurement_hour, region_id, cell_id, sector_id, measurement_type,
  cell_priority, neighbor_cell_id, scenario_id,
  CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms,
  CASE WHEN isnan(jitter_ms) THEN NULL ELSE jitter_ms END AS jitter_ms,
  CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END AS packet_loss_pct,
  alarm_code, interference_flag, received_at
FROM kpi_measurements
WHERE scenario_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY scenario_id, "timestamp"
  ORDER BY received_at DESC NULLS LAST,
    CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END DESC NULLS LAST,
    CASE WHEN isnan(jitter_ms) THEN NULL ELSE jitter_ms END DESC NULLS LAST,
    CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END DESC NULLS LAST,
    measurement_time NULLS FIRST, measurement_hour NULLS FIRST, region_id NULLS FIRST, cell_id NULLS FIRST,
    sector_id NULLS FIRST, measurement_type NULLS FIRST, cell_priority NULLS FIRST, neighbor_cell_id NULLS FIRST,
    alarm_code NULLS FIRST, interference_flag NULLS FIRST) = 1
"""

ANALYZE_MEASUREMENTS_SQL = """
SELECT "timestamp", measurement_time, measurement_hour, region_id, cell_id, sector_id, measurement_type,
  cell_priority, neighbor_cell_id, scenario_id, latency_ms, jitter_ms, packet_loss_pct, alarm_code,
  interference_flag, latency_roll_mean, latency_roll_std, jitter_roll_mean, packet_loss_roll_mean,
  latency_diff, packet_loss_diff, anomaly_flag, anomaly_reason, state
FROM analyzed
"""

LOAD_SCENARIO_SPECS_SQL = f"""
SELECT scenario_id, description, expected_final_result, allowed_warning_ratio, allowed_critical_ratio,
  {_KEYWORDS} AS required_reason_keywords, recommended_action
FROM scenario_specs
"""

def _csv_int(i: int, kind: str) -> str:
    v = f"v[{i}]"
    return (
        f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+([.]0*)?$') "
        f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS {kind}) END"
    )


_CSV_HEADER = ", ".join(f"'{c}'" for c in MEASUREMENT_COLUMNS)

# Accepted collector CSV lines as typed rows.
INGEST_KPI_CSV_SQL = f"""
WITH l AS (
  SELECT file_name, line_no::BIGINT AS line_no, regexp_replace(line, '[\r ]+$', '') AS stripped
  FROM kpi_csv_lines
),
f AS (
  SELECT *, list_transform(string_split(stripped, ','), lambda p: regexp_replace(trim(p), '^"(.*)"$', '\\1')) AS fields
  FROM l
),
kept AS (
  SELECT file_name, line_no,
    list_transform(fields, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE x END) AS v
  FROM f
  WHERE trim(stripped) <> '' AND fields <> [{_CSV_HEADER}] AND len(fields) = {len(MEASUREMENT_COLUMNS)}
)
SELECT file_name, line_no,
  {_csv_int(1, "BIGINT")} AS "timestamp",
  CASE WHEN regexp_matches(v[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
       THEN TRY_STRPTIME(v[2], '%Y-%m-%d %H:%M:%S') END AS measurement_time,
  {_csv_int(3, "INTEGER")} AS measurement_hour, v[4] AS region_id, v[5] AS cell_id, v[6] AS sector_id,
  v[7] AS measurement_type, {_csv_int(8, "INTEGER")} AS cell_priority, v[9] AS neighbor_cell_id, v[10] AS scenario_id,
  TRY_CAST(v[11] AS DOUBLE) AS latency_ms, TRY_CAST(v[12] AS DOUBLE) AS jitter_ms,
  TRY_CAST(v[13] AS DOUBLE) AS packet_loss_pct, {_csv_int(14, "INTEGER")} AS alarm_code,
  {_csv_int(15, "INTEGER")} AS interference_flag
FROM kept
"""

# Statements over the analyzed table, by query name.
OVER_ANALYZED = {
    "detect_anomalies": DETECT_ANOMALIES_SQL,
    "health_states": HEALTH_STATES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "final_state": FINAL_STATE_SQL,
    "warning_streaks": WARNING_STREAKS_SQL,
    "anomaly_counts": ANOMALY_COUNTS_SQL,
    "rule_distribution": RULE_DISTRIBUTION_SQL,
    "state_distribution": STATE_DISTRIBUTION_SQL,
    "series_profile": SERIES_PROFILE_SQL,
    "anomaly_ratio_by_series": ANOMALY_RATIO_BY_SERIES_SQL,
    "anomaly_by_cell": ANOMALY_BY_CELL_SQL,
    "sector_health": SECTOR_HEALTH_SQL,
    "anomaly_by_type": ANOMALY_BY_TYPE_SQL,
    "priority_cell_activity": PRIORITY_CELL_ACTIVITY_SQL,
    "cell_hotspots": CELL_HOTSPOTS_SQL,
    "kpi_timeline": KPI_TIMELINE_SQL,
    "cell_kpi_summary": CELL_KPI_SUMMARY_SQL,
    "sla_violations": SLA_VIOLATIONS_SQL,
    "reconciliation": RECONCILIATION_SQL,
    "spc_control_limits": SPC_CONTROL_LIMITS_SQL,
    "spc_cpk": SPC_CPK_SQL,
    "spc_ppk": SPC_PPK_SQL,
    "analyze_measurements": ANALYZE_MEASUREMENTS_SQL,
    "escalation_candidates": ESCALATION_CANDIDATES_SQL,
    "spc_run_rules": SPC_RUN_RULES_SQL,
    "spc_analysis": SPC_ANALYSIS_SQL,
    "spc_summary": SPC_SUMMARY_SQL,
    "spc_risk_summary": SPC_RISK_SUMMARY_SQL,
    "control_chart_series": CONTROL_CHART_SERIES_SQL,
    **{f"spc_{name}": sql for name, sql in SPC_RULE_SQL.items()},
    "quality_summary": QUALITY_SUMMARY_SQL,
    "release_gate_board": RELEASE_GATE_BOARD_SQL,
    **{f"rule_{label}": sql for label, sql in RULE_HITS_SQL.items()},
}

# Statements over the raw tables only, by query name.
OVER_RAW = {
    "upsert_measurements": UPSERT_MEASUREMENTS_SQL,
    "load_scenario_specs": LOAD_SCENARIO_SPECS_SQL,
    "ingest_kpi_csv": INGEST_KPI_CSV_SQL,
    "dq_completeness": DQ_COMPLETENESS_SQL,
    "dq_timeliness": DQ_TIMELINESS_SQL,
    "dq_assessment": DQ_ASSESSMENT_SQL,
}


def reference_sql(name: str) -> str:
    """The full statement for one query name."""
    if name in OVER_RAW:
        return OVER_RAW[name]
    body = OVER_ANALYZED[name].strip()
    head = f"WITH analyzed AS (\n{ANALYZED_MEASUREMENTS_SQL}\n)"
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def names() -> list[str]:
    return [*OVER_ANALYZED, *OVER_RAW]
