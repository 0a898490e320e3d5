"""Connected components of an undirected graph, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node that has an edge. Each
    round links all neighbours of a node to the smallest of them, first those
    above the node, then those below, until every node hangs on its smallest.
    The number of rounds follows the logarithm of the longest path. Nodes with
    many neighbours only pass on a minimum, which is combined before the shuffle.
    """
    shared_root(edges.sparkSession)

    def linked(ends: DataFrame) -> DataFrame:
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return ends.join(lowest, "a")

    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = linked(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = linked(large.distinct())
        edges = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(small.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        # A star forest is a fixed point: same number of links and the same sums.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
