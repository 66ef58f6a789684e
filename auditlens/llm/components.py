"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``edges`` (a, b: long).

    Each round hangs the larger neighbours of every node, then the smaller
    ones, onto the smallest; the graph becomes one star per component after a
    number of rounds that grows with the logarithm of its size.  Rounds are
    cut by checkpoints.  A hub's neighbours are aggregated before the shuffle
    and joined back, never gathered.
    """
    links = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    now = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        outward = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .where("a <> b").distinct())
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        joined = outward.join(low, "a")
        inward = (joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                  .union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        links = inward
        before, now = now, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
