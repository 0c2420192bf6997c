"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); a component is named by its smallest node.

    Alternates two steps that keep components and shorten paths until every
    node points at its component's smallest: link all larger neighbours of a
    node to its smallest one, then all smaller ones. The number of rounds
    grows with the logarithm of the longest path. Self-links only add their
    node; no edges give no rows.
    """
    def neighbours(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        near = both.join(smallest, "a")
        moved = near.where("b > a" if larger else "b <= a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            moved = moved.union(smallest.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        links = stored(neighbours(neighbours(links, larger=True), larger=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return nodes.distinct().join(links.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
