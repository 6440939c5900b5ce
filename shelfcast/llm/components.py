"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller ones and itself) at its smallest neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
    joined = links.join(smallest, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("hub").alias("b")).unionByName(smallest.select("a", F.col("hub").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of undirected links.

    Takes ``a`` and ``b``; returns ``node`` and ``component`` for the nodes that
    have a link. Alternates two star steps until nothing moves, which takes a
    number of rounds logarithmic in the graph's size; each round's links are
    stored, so a lost executor never restarts the loop.
    """
    current, before = stored(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        current = stored(_stars(_stars(current, larger=True), larger=False), "links")
    hubs = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hubs.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
