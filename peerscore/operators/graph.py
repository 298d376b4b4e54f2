"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b), a > b: rows (a, root) for every node but the least of its component, the root.

    Nodes may be of any type that has an order. Stars are built in turns around
    the least neighbour until nothing changes, which takes about the logarithm
    of the longest path. Every turn is written, so lost executors repeat one
    turn at most.
    """
    edges, before = cut_lineage(links, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of a node move to the least neighbour of that node.
        wide = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        edges = cut_lineage(near.select("x.a", F.col("x.m").alias("b")).filter("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("b", "root")
        before = state
