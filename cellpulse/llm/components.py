"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import stored


def _nearest_smallest(links: DataFrame) -> DataFrame:
    """(``node``, ``least``): the smallest of each node and its neighbours."""
    both = links.union(links.select("b", "a"))
    return both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``); the root is the component's smallest node.

    Every round points all larger neighbours of a node to its smallest
    neighbour, then all smaller ones, until nothing changes; that takes about
    log(n) rounds however long the chains are.  No task receives a whole
    component: a node's smallest neighbour is an aggregate, joined back.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(ordered.distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        before = state
        both = current.union(current.select("b", "a"))
        larger = (
            both.join(_nearest_smallest(current).withColumnRenamed("node", "a"), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(_nearest_smallest(current).where(F.col("node") != F.col("least")))
            .distinct()
        )
        larger = stored(larger, "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (
            larger.join(smallest, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        current = stored(smaller, "links")
