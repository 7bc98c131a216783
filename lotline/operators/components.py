"""Connected components of a large graph by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each round links the larger neighbours of every node, then its smaller ones, to the
    smallest neighbour. Components keep their nodes and turn into stars around
    their smallest one in a few rounds, also where a chain is long or a node has very
    many links.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node <> to").distinct()
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("lowest"))
        larger = both.filter("to > node").join(lowest, "node")
        larger = larger.select(F.col("to").alias("node"), F.least("node", "lowest").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("lowest"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("lowest").alias("to")), F.struct(F.col("to").alias("node"), F.col("lowest").alias("to")))).alias("e")
        )
        edges = materialize(smaller.select("e.*").filter("node <> to").distinct())
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(roots)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = edges.selectExpr("stack(2, node, 1, to, 0) AS (node, down)")
    links = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("all"))
    return links.filter("down > 1 OR (down = 1 AND all > 1)").count() == 0
