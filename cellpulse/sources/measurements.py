"""The canonical measurement table: merging deliveries into it.

The table is cut into parts by period of order values, then by series hash.
New measurements mostly touch the latest periods, so the history before them
stays as it is, and one long series spreads over many parts.  A merge reads
only the parts the deliveries touch, applies the canonical-row choice to those
rows and the deliveries together, and replaces those parts in one step.  Merging
the same rows again changes nothing, so a merge stopped part-way is simply run
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, SeriesLayout
from ..operators.series import canonical_rows, floor_div
from . import store, tables

#: Order values per period, and parts per period.
PERIOD = 1 << 17
BUCKETS = 64
PART = "part"
COLUMNS = [f.name for f in tables.DELIVERY_SCHEMA.fields]


def part_of(layout: SeriesLayout, period: int, buckets: int) -> Column:
    bucket = F.pmod(F.xxhash64(*layout.keys), F.lit(buckets))
    return F.concat_ws("_", floor_div(F.col(layout.order), period), bucket)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], tables.DELIVERY_SCHEMA)
    return spark.read.schema(tables.DELIVERY_SCHEMA).parquet(*folders)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return _read(spark, list(store.newest_parts(spark, target, PART).values()))


def merge_measurements(
    delivered: DataFrame,
    target: str,
    layout: SeriesLayout = DEFAULT.layout,
    period: int = PERIOD,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge delivered rows into the table at ``target``; return the whole table.

    ``period`` and ``buckets`` must stay the same for all merges into a table.
    """
    spark = delivered.sparkSession
    part = part_of(layout, period, buckets)
    rows = tables.conform(delivered, tables.DELIVERY_SCHEMA)
    stored = store.newest_parts(spark, target, PART)
    if stored:
        keyed = rows.dropna(subset=[*layout.keys, layout.order])
        touched = [r[0] for r in keyed.select(part).distinct().collect()]
        rows = rows.unionByName(_read(spark, [stored[p] for p in touched if p in stored]))
    merged = canonical_rows(rows, layout, positions=False).select(*COLUMNS)
    store.publish_parts(merged.withColumn(PART, part), target, PART)
    return read_table(spark, target)
