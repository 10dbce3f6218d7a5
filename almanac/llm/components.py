"""Connected components of a large, sparse graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.sources.store import gathered


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b) but the smallest one of its component.

    `component` is that smallest node. Each round hangs every node's larger neighbours on its
    smallest one, then does the same with the smaller neighbours (large star, small star). Rounds
    grow with the logarithm of the longest chain. A round that changes no edge is the last. Only
    whether any did reaches the driver; lineage is cut by a checkpoint a round. Edges are never united
    with a second table, which would add its partitions, and so tasks and small files, in every round.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = gathered(edges.where("node > component"))
    while True:
        ends = F.struct("node", "component"), F.struct(F.col("component").alias("node"), F.col("node").alias("component"))
        both = edges.select(F.inline(F.array(*ends)))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("root"))
        larger = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), "root", (F.col("root") != F.col("node")).alias("changed")
        )
        smallest = larger.groupBy("node").agg(F.min("root").alias("component"))
        moves = F.col("root") > F.col("component")  # a node's other roots go below its smallest one
        moved = larger.join(smallest, "node").groupBy("node", F.when(moves, F.col("root")).otherwise(F.col("node")).alias("end"), "component")
        moved = moved.agg(F.bool_or(moves | F.col("changed")).alias("changed")).select(F.col("end").alias("node"), "component", "changed")
        moved = gathered(moved)
        edges = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return edges
