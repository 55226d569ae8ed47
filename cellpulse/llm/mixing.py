"""Mixing sources to target weights by capped water-filling.

Each source should give the mix a share of its weight, but no source may be
repeated more than ``max_epochs`` times.  Sources whose share would exceed that
are clamped, and what they can't give is shared among the others by weight,
until no source is above its limit.  With the sources ordered by limit / weight
the clamped ones come first, so running sums give the final shares in one pass.

A source with a target of 1.4 times its size gives every document once and
about four in ten a second time.  Which ones is decided in slices of bounded
size: a slice's documents are ordered by size and picked at even steps, from
the seeded start that brings the slice closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.text import WORD, small, stored

ROWS_PER_SLICE = 20_000
STARTS = 16


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Add ``target`` to a table of (``source``, ``source_size``, ...), one row for each source.

    Sources in code-point order, null last, take the weights in turn.  The
    table has one row per source, so its running sums need no partitions.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.orderBy("__fill", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * total_share - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    weight_left = F.sum("__weight").over(all_rows) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))
    first_free = F.first(F.when(F.col("__fill") > F.col("__level"), F.col("__level")), ignorenulls=True).over(all_rows)
    return (
        sources.withColumn("__weight", weight)
        .withColumn("__limit", limit)
        .withColumn("__fill", F.col("__limit") / F.col("__weight"))
        .withColumn("__level", left / weight_left)
        .withColumn("__free", first_free)
        .withColumn("target", F.least("__limit", F.coalesce(F.col("__free") * F.col("__weight"), F.col("__limit"))))
        .drop("__weight", "__limit", "__fill", "__level", "__free")
    )


def mix(
    rows: DataFrame,
    source: str,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` (how often the mix takes the row).

    A null source is a source of its own; rows without words have size 0 and
    change nothing in the mix; an empty table gives an empty result.  The same
    rows and seed always give the same mix; among equal rows, which one is
    taken is left open.  Same-named input columns are replaced.
    """
    keep = [c for c in rows.columns if c not in ("size", "source_size", "target", "repeats")]
    sized = rows.select(*keep, size.cast("long").alias("size"), F.col(source).alias("__source"))
    per_source = sized.groupBy(F.col("__source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("__rows")
    )
    targets = small(stored(source_targets(per_source, weights, total_share, max_epochs), "mix_targets"))
    joined = sized.join(targets.withColumnRenamed("source", "__of"), F.col("__source").eqNullSafe(F.col("__of")))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    pick = F.xxhash64(F.lit(seed), *[F.col(c) for c in keep])
    slices = F.ceil(F.col("__rows") / ROWS_PER_SLICE)
    sliced = (
        joined.withColumn("__whole", F.floor(epochs))
        .withColumn("__part", epochs - F.floor(epochs))
        .withColumn("__pick", pick)
        .withColumn("__slice", F.pmod(F.col("__pick"), slices))
    )
    one_slice = Window.partitionBy("__source", "__slice")
    ranked = sliced.withColumn("__rank", F.row_number().over(one_slice.orderBy(F.desc("size"), "__pick")))

    def picked(start: Column | float) -> Column:
        """1 for the ranks at which the even steps of ``__part`` reach a new whole number."""
        here = F.col("__rank") * F.col("__part") + start
        return F.floor(here) - F.floor(here - F.col("__part"))

    wanted = F.sum("size").over(one_slice) * F.col("__part")
    misses = [
        F.struct(
            F.abs(F.sum(F.col("size") * picked(start / STARTS)).over(one_slice) - wanted).alias("miss"),
            F.xxhash64(F.lit(seed), F.lit(start), F.col("__slice")).alias("tie"),
            F.lit(start / STARTS).alias("start"),
        )
        for start in range(STARTS)
    ]
    return (
        ranked.withColumn("__start", F.least(*misses)["start"])
        .withColumn("repeats", (F.col("__whole") + picked(F.col("__start"))).cast("int"))
        .select(*keep, "size", "source_size", "target", "repeats")
    )


def count_words(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))


def document_mix(documents: DataFrame) -> DataFrame:
    """How many words of each document a mix of one and a half times the collection takes."""
    sized = documents.select("doc_id", "source", count_words("text").alias("n_words"))
    mixed = mix(sized, "source", F.col("n_words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its own columns."""
    mixed = mix(documents, "source", count_words("text"))
    return mixed.select(*documents.columns, F.explode(F.array_repeat(F.lit(1), F.col("repeats"))).alias("__copy")).drop("__copy")
