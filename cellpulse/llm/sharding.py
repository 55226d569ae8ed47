"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values.  A row
belongs to the first point clockwise from its key's hash.  Each shard has a
fixed capacity; rows that reach a full shard go on clockwise to the next point
whose shard has room.  Capacities differ by at most one row and add up to all
rows, so shards end at most one row apart, while most rows stay with the shard
the plain ring gives them.

The ring is cut into equal arcs.  Only the row count of each arc (at most
65,536 numbers) is read by the driver, which plans which stretch of each arc
goes where; the rows then look up their stretch by arc and rank.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.text import stored

POINTS_PER_SHARD = 64
ROWS_PER_ARC = 2_000
MIN_ARC_BITS, MAX_ARC_BITS = 10, 16


def ring_points(shards: int, arc_bits: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, clockwise."""
    points = []
    for shard in range(shards):
        for point in range(POINTS_PER_SHARD):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            points.append((int.from_bytes(digest[:8], "big") >> (64 - arc_bits), shard))
    return sorted(points)


def plan_stretches(arc_rows: dict[int, int], shards: int, arc_bits: int) -> list[tuple[int, int, int, int]]:
    """(arc, first rank, shard, first slot) for each stretch of rows.

    An arc's rows fill its own shard while there is room and then go on
    clockwise, so a stretch ends where a shard becomes full.
    """
    total = sum(arc_rows.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    points = ring_points(shards, arc_bits)
    arcs_of_points = [arc for arc, _ in points]
    plan = []
    for arc in sorted(arc_rows):
        at, placed = bisect.bisect_left(arcs_of_points, arc), 0
        while placed < arc_rows[arc]:
            shard = points[at % len(points)][1]
            take = min(room[shard] - filled[shard], arc_rows[arc] - placed)
            if take:
                plan.append((arc, placed, shard, filled[shard]))
                filled[shard] += take
                placed += take
            at += 1
    return plan


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` places a row on the ring; give it a column with many values, such
    as a document id.  Rows with a null key are placed by their other columns.
    Equal rows are interchangeable.  Same-named input columns are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    position = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(F.xxhash64(*kept))
    placed = stored(rows.select(*kept, position.alias("__position")), "ring")
    total = placed.count()
    arc_bits = min(MAX_ARC_BITS, max(MIN_ARC_BITS, (total // ROWS_PER_ARC).bit_length()))
    placed = placed.withColumn("__arc", F.shiftrightunsigned("__position", 64 - arc_bits).cast("int"))
    arc_rows = {r["__arc"]: r["count"] for r in placed.groupBy("__arc").count().collect()}
    stretches = rows.sparkSession.createDataFrame(
        plan_stretches(arc_rows, shards, arc_bits), "__arc int, first long, shard int, slot long"
    )
    by_arc = stretches.groupBy("__arc").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "slot"))).alias("__plan"))
    rank = F.row_number().over(Window.partitionBy("__arc").orderBy("__position", *kept)) - 1
    found = F.element_at(F.filter("__plan", lambda s: s["first"] <= F.col("__rank")), -1)
    return (
        placed.withColumn("__rank", rank.cast("long"))
        .join(F.broadcast(by_arc), "__arc")
        .withColumn("__found", found)
        .select(
            *kept,
            F.col("__found.shard").alias("shard"),
            (F.col("__found.slot") + F.col("__rank") - F.col("__found.first")).alias("slot"),
        )
    )


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to a shard so that shards hold equally many documents.

    A null text has no bytes and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
