"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``: long), ``root`` the smallest node reachable.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    smallest of its neighbourhood, then link every smaller neighbour, and the node, to the
    smallest. Each pass about squares the distance covered, no step gathers a node's neighbours, and
    the edges only shrink. Loops and repeated edges are allowed; an empty table gives no rows.
    """
    links = _distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    links, before = cut_lineage(links), None
    while (now := _signature(links)) != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _distinct(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, before = cut_lineage(_distinct(small.union(low.select("a", F.col("low").alias("b"))))), now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.union(found.select("root", "root").distinct())


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def _signature(links: DataFrame) -> tuple:
    """Tells edge tables apart: the number of edges and the sum of their hashes."""
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())
