"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans.strategy import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest path, links never
    multiply, and a hub costs one row for each neighbour.  Every round is
    checkpointed, so a lost executor repeats at most one.
    """
    links = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(least, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                         .alias("a"), F.col("low").alias("b")).distinct())
        links = materialize(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
