"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself where that is smaller."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    The component is its smallest node.  Large and small stars alternate: each
    node hands its larger, then its smaller neighbours to the smallest one it
    knows, until every edge points at a component's smallest node.  A node with
    very many neighbours is only ever pre-aggregated or joined, never gathered.
    No edges give no rows; edges from a node to itself are ignored.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = _nearest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
