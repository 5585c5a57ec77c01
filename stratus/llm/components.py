"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that is not itself the smallest.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component``. Each round points all neighbours of a node to its smallest
    neighbour, first the larger ones, then the smaller ones, until nothing
    changes; rounds grow with the logarithm of the longest path. Links with a
    null, and links from a node to itself, say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = inward.union(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
