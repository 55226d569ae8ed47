"""Readers of the workload's Parquet tables.

Each reader selects only the columns the jobs use, so Parquet scans prune
columns, and casts to the documented types so later code never guesses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("measurement_time", T.TimestampNTZType()),
        T.StructField("measurement_hour", T.IntegerType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("sector_id", T.StringType()),
        T.StructField("measurement_type", T.StringType()),
        T.StructField("cell_priority", T.IntegerType()),
        T.StructField("neighbor_cell_id", T.StringType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("jitter_ms", T.DoubleType()),
        T.StructField("packet_loss_pct", T.DoubleType()),
        T.StructField("alarm_code", T.IntegerType()),
        T.StructField("interference_flag", T.IntegerType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    MEASUREMENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, skip absent ones.

    Timestamps stored with a zone are read as local wall-clock times.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered measurement rows, with ``received_at``."""
    raw = spark.read.parquet(table_path(data_dir, "kpi_measurements"))
    return conform(raw, DELIVERY_SCHEMA)


def read_spec_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, "spec_limits"))
    return raw.select(
        F.col("param").cast("string"),
        F.col("lsl").cast("double"),
        F.col("usl").cast("double"),
    )


def read_series_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specification limits agreed per series and KPI."""
    raw = spark.read.parquet(table_path(data_dir, "series_spec_limits"))
    return raw.select(
        F.col("scenario_id").cast("string"), "param", F.col("lsl").cast("double"), F.col("usl").cast("double")
    )


def read_raw_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "scenario_specs"))


def read_fault_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "fault_plan"))


def read_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_responses"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "kpi_csv_lines"))
