"""File sources and sinks besides Parquet: expectation records as a JSON
array document, and result tables as CSV files with a header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Expectation records as engineers write them; the keyword list may be a
# JSON array or text holding one.
SPEC_JSON_SCHEMA = (
    "scenario_id string, description string, expected_final_result string, allowed_warning_ratio double, "
    "allowed_critical_ratio double, required_reason_keywords string, recommended_action string"
)


def read_specs_json(spark: SparkSession, path: str) -> DataFrame:
    """Expectation records from JSON documents holding an array of objects
    (one document per file).  A keyword list given as a JSON array is kept
    as its JSON text, so ``load_specs`` parses every form the same way."""
    return spark.read.schema(SPEC_JSON_SCHEMA).option("multiLine", True).json(path)


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Array, struct and map columns as JSON text, so every value fits a CSV cell."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header row, replacing what ``path`` held
    (``path`` is a folder of part files, one per task)."""
    flat_for_csv(df).write.mode("overwrite").option("header", True).csv(path)
