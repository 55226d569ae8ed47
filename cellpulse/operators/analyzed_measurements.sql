-- Analyzed measurement table, written as plain whole-series SQL windows.
-- Used by the tests as an independent statement of what the sliced Spark
-- plan must return.  Input: view kpi_measurements.
WITH delivered AS (
  SELECT * REPLACE (
      CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms,
      CASE WHEN isnan(jitter_ms) THEN NULL ELSE jitter_ms END AS jitter_ms,
      CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END AS packet_loss_pct)
  FROM kpi_measurements
  WHERE scenario_id IS NOT NULL
), canonical AS (
  SELECT * FROM delivered
  QUALIFY row_number() OVER (
    PARTITION BY scenario_id, "timestamp"
    ORDER BY received_at DESC NULLS LAST, latency_ms DESC NULLS LAST, jitter_ms DESC NULLS LAST,
             packet_loss_pct DESC NULLS LAST, measurement_time NULLS FIRST, measurement_hour NULLS FIRST,
             region_id NULLS FIRST, cell_id NULLS FIRST, sector_id NULLS FIRST, measurement_type NULLS FIRST,
             cell_priority NULLS FIRST, neighbor_cell_id NULLS FIRST, alarm_code NULLS FIRST,
             interference_flag NULLS FIRST) = 1
), features AS (
  SELECT *,
    row_number() OVER (PARTITION BY scenario_id ORDER BY "timestamp") - 1 AS pos,
    avg(latency_ms) OVER w20 AS latency_roll_mean,
    coalesce(stddev_samp(latency_ms) OVER w20, 0.0) AS latency_roll_std,
    avg(jitter_ms) OVER w20 AS jitter_roll_mean,
    avg(packet_loss_pct) OVER w20 AS packet_loss_roll_mean
  FROM canonical
  WINDOW w20 AS (PARTITION BY scenario_id ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), diffs AS (
  SELECT *,
    latency_ms - latency_roll_mean AS latency_diff,
    packet_loss_pct - packet_loss_roll_mean AS packet_loss_diff
  FROM features
), rules AS (
  SELECT *,
    coalesce(latency_ms >= 18, false) AS r1,
    coalesce(abs(latency_diff) >= 5, false) AS r2,
    coalesce(packet_loss_pct >= 3, false) AS r3,
    coalesce(packet_loss_diff >= 1, false) AS r4,
    alarm_code IS DISTINCT FROM 0 AS r5,
    coalesce(jitter_ms <= 0.1, false) AS r6,
    coalesce(interference_flag = 1, false) AS r7,
    coalesce(measurement_hour BETWEEN 18 AND 22 AND latency_ms >= 15, false) AS r8,
    coalesce(cell_priority >= 4 AND measurement_type = 'DATA' AND latency_ms >= 14, false) AS r9
  FROM diffs
), flagged AS (
  SELECT *,
    CASE WHEN r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9 THEN 1 ELSE 0 END AS anomaly_flag,
    CASE WHEN r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9 THEN
      concat_ws('|',
        CASE WHEN r1 THEN 'latency_high' END, CASE WHEN r2 THEN 'latency_spike' END,
        CASE WHEN r3 THEN 'packet_loss_high' END, CASE WHEN r4 THEN 'packet_loss_jump' END,
        CASE WHEN r5 THEN 'alarm_detected' END, CASE WHEN r6 THEN 'measurement_loss' END,
        CASE WHEN r7 THEN 'interference_event' END, CASE WHEN r8 THEN 'peak_hour_congestion' END,
        CASE WHEN r9 THEN 'priority_cell_degradation' END)
    ELSE 'normal' END AS anomaly_reason,
    r6 OR (r5 AND (r3 OR r4 OR r1 OR r2 OR r7)) OR ((r3 OR r4) AND (r1 OR r2)) AS severe
  FROM rules
), runs AS (
  SELECT *,
    sum(CASE WHEN severe THEN 1 ELSE 0 END) OVER (
      PARTITION BY scenario_id ORDER BY "timestamp" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS severe_30,
    min(CASE WHEN anomaly_flag = 1 THEN pos END) OVER (PARTITION BY scenario_id) AS first_anomaly
  FROM flagged
)
SELECT "timestamp", measurement_time, measurement_hour, region_id, cell_id, sector_id, measurement_type,
  cell_priority, neighbor_cell_id, scenario_id, latency_ms, jitter_ms, packet_loss_pct, alarm_code,
  interference_flag, latency_roll_mean, latency_roll_std, jitter_roll_mean, packet_loss_roll_mean,
  latency_diff, packet_loss_diff, anomaly_flag, anomaly_reason,
  CASE WHEN r6 OR severe_30 = 30 THEN 'BLACKOUT'
       WHEN severe THEN 'RED'
       WHEN anomaly_flag = 1 THEN 'YELLOW'
       WHEN pos > first_anomaly THEN 'RECOVERING'
       ELSE 'GREEN' END AS state
FROM runs
