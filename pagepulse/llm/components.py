"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.common import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links``; component is its smallest node.

    Each round hangs the larger neighbours of every node on the smallest node of its
    neighbourhood, then the smaller ones, until every component is a star. The number of
    rounds grows with the logarithm of the longest chain. Links stay in written tables;
    a node with many links only ever needs the minimum of them, which Spark combines
    before the shuffle. Links with a null end and links of a node to itself are ignored.
    """
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
        now = tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
