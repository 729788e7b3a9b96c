"""Connected components of a graph that is given by its edges, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node with an edge.

    ``edges`` has two integer columns. Each round hangs every node's larger neighbours, then
    its smaller ones, onto the smallest node it knows; this halves distances, so the number of
    rounds grows with the logarithm of the longest path. Minima are combined before each
    shuffle, and every round ends in a checkpoint. Loops and null ends are left out.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first())
        if state == before:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component"))
                                 .distinct()))
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = (both.join(least, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high")
        links = (smaller.select("high", F.col("root").alias("low"))
                 .unionByName(smaller.select(F.col("low").alias("high"), F.col("root").alias("low")))
                 .where(F.col("high") != F.col("low")).distinct().checkpoint())


class Forest:
    """Groups of numbered rows inside one task, merged link by link."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def merge(self, i: int, j: int) -> bool:
        """Join two groups; false if they were one already."""
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
