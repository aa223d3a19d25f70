"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Each round points every node to the smallest node it can see through its
    neighbours, first from above and then from below, until the links form
    stars. Rounds grow with the logarithm of the longest chain. Tasks take
    minima before rows are exchanged, so a node may have any number of links.
    Every round's links are written to the shared folder.
    """
    spark = links.sparkSession
    current, state = _kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = upward.where("a <> b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        joined = stars.join(least, "a")
        current = _kept(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state = now


def _kept(links: DataFrame) -> DataFrame:
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)
