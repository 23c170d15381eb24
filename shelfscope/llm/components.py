"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Every step
    aggregates neighbours to a minimum before it joins, so no list of
    neighbours is built, and the number of steps grows with the logarithm of
    the longest chain. Each step's table is written to the checkpoint folder.
    Nulls and links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
             .distinct().checkpoint())
    state = None
    while True:
        edges = _to_smallest(edges, both_ways=True)
        edges = _to_smallest(edges, both_ways=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        state = now


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    ``both_ways``: look at all neighbours and relink the larger ones; otherwise
    look at the smaller neighbours and relink these and the node.
    """
    near = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.union(edges.select("low", "high"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    linked = near.join(least, "node")
    if both_ways:
        moved = linked.filter(F.col("other") > F.col("node")).select(F.col("other").alias("high"), "least")
    else:
        moved = linked.select(F.col("other").alias("high"), "least").union(
            least.select(F.col("node").alias("high"), "least"))
    return moved.filter(F.col("high") != F.col("least")).select("high", F.col("least").alias("low")).distinct()
