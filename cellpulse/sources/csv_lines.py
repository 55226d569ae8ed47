"""Parsing raw collector CSV exports stored one text line per row.

Lines are parsed with Spark expressions, so files of any size and number
split across tasks: strip the trailing carriage return and the spaces
around fields, split at commas, drop the double quotes around a field,
map missing-value tokens to NULL and parse each field by its column type.
Blank lines and header lines are skipped; lines with another field count
go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import MEASUREMENT_COLUMNS
from ..session import run_id, work_dir
from . import store
from .tables import MEASUREMENT_SCHEMA

# Field texts that mean "no value" in the collector exports.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "nan")

_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGRAL_PATTERN = r"^[+-]?\d+(\.0*)?$"


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all CSV exports in a folder and its subfolders: (file_name, line_no from 1, line).

    Large files are read in blocks by several tasks.  A line's number is its
    place in the block plus the lines of the blocks before.  The lines are
    written once, since another read may cut the files elsewhere.  Spark can't
    read names that start with a dot or an underscore; exports named so raise an
    error, as their series would otherwise be missing without notice.
    """
    unreadable = store.hidden_files(spark, path)
    if unreadable:
        raise ValueError(f"rename these exports, names must not start with a dot or an underscore: {', '.join(unreadable)}")
    read = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    lines = store.publish_and_read(read, f"{work_dir(spark)}/export_lines-{run_id()}")
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def split_fields(line: Column) -> Column:
    """Fields of a line: trailing CR and spaces stripped, fields trimmed, quotes dropped."""
    stripped = F.regexp_replace(line, r"[\r ]+$", "")
    parts = F.split(stripped, ",", -1)
    return F.transform(parts, lambda p: F.regexp_replace(F.trim(p), r'^"(.*)"$', "$1"))


def _value(fields: Column, i: int) -> Column:
    raw = F.get(fields, F.lit(i))
    return F.when(raw.isin(*NULL_TOKENS), F.lit(None)).otherwise(raw)


def _integral(text: Column, kind: str) -> Column:
    """An integer, also written with a zero fraction ('21.0'); else NULL."""
    whole = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(text.rlike(_INTEGRAL_PATTERN), whole.try_cast(kind))


def _typed(text: Column, name: str) -> Column:
    dtype = MEASUREMENT_SCHEMA[name].dataType.simpleString()
    if dtype in ("bigint", "int"):
        return _integral(text, dtype)
    if dtype == "double":
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if dtype == "timestamp_ntz":
        return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return text


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of a table of CSV text lines.

    Accepted rows carry file_name, line_no and the 15 measurement columns;
    quarantined lines carry file_name, line_no, line and a reason.
    """
    n = len(MEASUREMENT_COLUMNS)
    header = F.array(*[F.lit(c) for c in MEASUREMENT_COLUMNS])
    fields = split_fields(F.col("line"))
    stripped = F.regexp_replace(F.col("line"), r"[\r ]+$", "")
    staged = lines.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        fields.alias("_fields"),
        (F.trim(stripped) == "").alias("_blank"),
    )
    staged = staged.where(~F.col("_blank") & ~F.coalesce(F.col("_fields") == header, F.lit(False)))
    good = F.size("_fields") == n
    accepted = staged.where(good).select(
        "file_name",
        "line_no",
        *[_typed(_value(F.col("_fields"), i), c).alias(c) for i, c in enumerate(MEASUREMENT_COLUMNS)],
    )
    quarantined = staged.where(~good).select(
        "file_name",
        "line_no",
        "line",
        F.format_string("expected %d fields, found %d", F.lit(n), F.size("_fields")).alias("reason"),
    )
    return accepted, quarantined
