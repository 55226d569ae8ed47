"""Nearest neighbours by a blocked matrix join with int8 codes.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block in one task.  There, vectors are rounded to int8 codes with one
scale each.  The product of the codes gives all inner products of the tile
together with a bound on their rounding error, so only pairs that could still
be among a query's nearest are computed again from the original vectors.  Each
query keeps its best pairs in a heap while its candidates pass by.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.text import small, stored

QUERY_BLOCK, CANDIDATE_BLOCK = 4_096, 8_192

#: Queries and candidates multiplied at a time within a tile.
STEP = 1_024


def int8_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes from -127 to 127 and the scale of each vector."""
    scales = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scales[:, None]).astype(np.int8), scales


def product_bounds(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of the coded vectors, and how far the true ones can be from them.

    A component is off by at most half a scale, which the other vector's
    absolute sum carries into the product.
    """
    (codes, scales), (other, other_scales) = left, right
    exact = np.float32 if codes.shape[1] <= 1_000 else np.float64  # sums of products stay whole numbers
    products = (codes.astype(exact) @ other.T.astype(exact)) * np.outer(scales, other_scales)
    sums, other_sums = (np.abs(x.astype(np.int64)).sum(axis=1) for x in (codes, other))
    error = (sums[:, None] + other_sums[None, :] + codes.shape[1] / 2) * np.outer(scales, other_scales) / 2
    return products, error * (1 + 1e-6)


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, score) of each query's ``k`` nearest rows; ties go to the smaller id."""
    found = []
    row_codes = int8_codes(rows)
    for start in range(0, len(queries), STEP):
        part = slice(start, start + STEP)
        codes, ids, exact = int8_codes(queries[part]), query_ids[part], queries[part]
        heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        for first in range(0, len(rows), STEP):
            others = slice(first, first + STEP)
            products, error = product_bounds(codes, (row_codes[0][others], row_codes[1][others]))
            own = ids[:, None] == row_ids[others][None, :]
            sure = np.where(own, -np.inf, products - error)
            if sure.shape[1] > k:
                least = np.partition(sure, -k, axis=1)[:, -k]
            else:
                least = np.full(len(ids), -np.inf)
            worst = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
            possible = (products + error >= np.maximum(least, worst)[:, None]) & ~own
            for at in np.flatnonzero(possible.any(axis=1)):
                close = np.flatnonzero(possible[at]) + first
                scores = rows[close] @ exact[at]
                best = np.lexsort((row_ids[close], -scores))[:k]
                for score, row in zip(scores[best].tolist(), row_ids[close[best]].tolist()):
                    if len(heaps[at]) < k:
                        heapq.heappush(heaps[at], (score, -row))
                    elif (score, -row) > heaps[at][0]:
                        heapq.heapreplace(heaps[at], (score, -row))
        found += [(query, -row, score) for query, heap in zip(ids.tolist(), heaps) for score, row in heap]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): each query's ``k`` rows with the largest inner product.

    A query is not its own neighbour.  Vectors that are null, all zero, or hold
    a null or non-finite component take no part, nor do rows without an id.
    Vectors of different lengths do not meet.  Rows with equal ids are one
    vector, the smallest in order of its components.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    usable = vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False)))
    rows = stored(
        usable.select(F.col(id_column).alias("id"), F.struct(values.alias("vector"), F.size(vector).alias("width"), is_query.alias("query")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*"),
        "vectors",
    )
    blocks = rows.groupBy("width").agg(
        F.ceil(F.count_if("query") / QUERY_BLOCK).cast("int").alias("query_blocks"),
        F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("row_blocks"),
    )
    blocks = small(stored(blocks, "vector_blocks"))  # one row for each length of vectors
    placed = rows.join(blocks, "width").where("query_blocks > 0")

    def dealt(own: str, others: str, by: str, against: str) -> list[Column]:
        return [
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(by),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(against),
        ]

    columns = ["width", "query_block", "row_block", "id", "vector", "asks"]
    asking = placed.where("query").select("*", *dealt("query_blocks", "row_blocks", "query_block", "row_block"), F.lit(True).alias("asks"))
    answering = placed.select("*", *dealt("row_blocks", "query_blocks", "row_block", "query_block"), F.lit(False).alias("asks"))

    def tile(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        matrix = table.column("vector").combine_chunks().values.to_numpy().reshape(len(ids), -1)
        asks = np.array(table.column("asks").to_pylist())
        found = nearest_in_tile(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k) if asks.any() else []
        query, row, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})

    tile_key = ["width", "query_block", "row_block"]
    # Dealt by tile: by length alone, all vectors could end up in one task.
    tiles = asking.select(*columns).union(answering.select(*columns)).repartition(*tile_key).groupBy(*tile_key)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(tile, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
