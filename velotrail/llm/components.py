"""Connected components of a large graph, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.session import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node around it, then its smaller ones. Paths
    shrink by half or more in each round. A node with very many neighbours is
    reduced to its minimum before the shuffle, and the joins can be split by
    adaptive execution. Each round's edges are stored, which cuts the lineage.

    Returns ``node, component`` for every node on an edge, the smallest included.
    """
    links = stage(_oriented(edges), "links")
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stage(_oriented(_to_smallest(_to_smallest(both, F.col("b") > F.col("a")), F.lit(True), turn=True)), "links")
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("node", "node"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, moved, turn: bool = False) -> DataFrame:
    """Link the neighbours of each node ``a`` that ``moved`` selects, to the smallest node around ``a``."""
    if turn:
        edges = _oriented(edges)
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    handed = edges.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(least.select("a", F.col("m").alias("b"))) if turn else handed
