"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeat.llm.common import saved


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node the smallest of itself and its neighbours: (u, least)."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on just one smaller node, and that on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("above"), F.min("hangs").alias("least")).where("above > 1 OR (above = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (u, v); a
    component is named by its smallest node.

    Links are moved towards the smallest neighbour, first those to larger
    nodes, then those to smaller ones, until every node hangs on the smallest
    of its component. Only the smallest neighbour of a node is ever gathered,
    so a node with very many links is no burden, and long chains shorten fast.
    """
    edges = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component-links")
    while not _is_settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        down = large.groupBy("u").agg(F.min("v").alias("least"))
        moved = large.join(down, "u")
        edges = saved(
            moved.select("u", F.col("least").alias("v")).union(moved.select(F.col("v").alias("u"), F.col("least").alias("v"))).where("u <> v").distinct(),
            "component-links",
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
