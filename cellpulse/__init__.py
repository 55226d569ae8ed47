"""Cell KPI monitoring jobs on Spark: baselines, anomaly rules, health states, verdicts, SPC, data quality and reports."""
