"""Link-graph structure: vertices, self-loops, adjacency, degrees.

Edges arrive as collapsed pairs ``(src, dst, multiplicity)`` (see
:func:`chunkrank.sources.edges.link_pairs`).  The vertex set V holds every id
seen at either end, self-loops included; self-loops are then dropped and
out-degrees count the remaining edges with parallel edges counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vertex_degrees(pairs: DataFrame) -> DataFrame:
    """Every vertex with its out- and in-degree (self-loops excluded) and self-loop flag.

    Columns: ``id, out_degree, in_degree, n_targets, has_self_loop``.  One
    shuffle on the id; partial aggregation absorbs hub vertices.
    """
    loop = F.col("src") == F.col("dst")
    m = F.col("multiplicity")
    zero = F.lit(0).cast("long")
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"),
                 F.when(loop, zero).otherwise(m).alias("out_d"),
                 zero.alias("in_d"),
                 F.when(loop, zero).otherwise(F.lit(1).cast("long")).alias("targets"),
                 loop.alias("self_loop")),
        F.struct(F.col("dst").alias("id"),
                 zero.alias("out_d"),
                 F.when(loop, zero).otherwise(m).alias("in_d"),
                 zero.alias("targets"),
                 F.lit(False).alias("self_loop")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("out_d").alias("out_degree"),
        F.sum("in_d").alias("in_degree"),
        F.sum("targets").alias("n_targets"),
        F.max("self_loop").alias("has_self_loop"),
    )


def graph_vertices(pairs: DataFrame) -> DataFrame:
    """Every id seen as a source or target, including sinks and ids with only a self-loop."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def node_count(pairs: DataFrame) -> DataFrame:
    """One row: the exact number of vertices."""
    return graph_vertices(pairs).agg(F.count(F.lit(1)).alias("n_vertices"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Edges with ``src != dst``; parallel edges stay."""
    return edges.where(F.col("src") != F.col("dst"))


def adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Per vertex: ascending neighbour list with repeats for parallel edges, and out-degree.

    Lists are built from collapsed pairs, so a hub ships one entry per distinct
    target through the shuffle (``collect_list`` aggregates partially).
    Sinks, including vertices whose only out-edge is a self-loop, get an empty list.
    """
    lists = (drop_self_loops(pairs)
             .groupBy("src")
             .agg(F.array_sort(F.collect_list(F.struct("dst", "multiplicity"))).alias("targets")))
    expanded = F.flatten(F.transform(
        "targets", lambda t: F.array_repeat(t["dst"], t["multiplicity"].cast("int"))))
    vertices = graph_vertices(pairs)
    out = (vertices.join(lists, vertices["id"] == lists["src"], "left")
           .select("id", F.coalesce(expanded, F.array().cast("array<bigint>")).alias("neighbors")))
    return out.select("id", "neighbors", F.size("neighbors").cast("long").alias("out_degree"))


def sink_vertices(pairs: DataFrame) -> DataFrame:
    """Vertices with no edge to a different vertex, and whether they have a self-loop."""
    d = vertex_degrees(pairs)
    return d.where(F.col("out_degree") == 0).select("id", "has_self_loop")


def parallel_edge_multiplicity(pairs: DataFrame) -> DataFrame:
    """One row per distinct non-loop pair with multiplicity and share of the source's out-degree."""
    nl = drop_self_loops(pairs)
    deg = nl.groupBy(F.col("src").alias("s")).agg(F.sum("multiplicity").alias("deg"))
    return (nl.join(deg, nl["src"] == deg["s"])
            .select("src", "dst", "multiplicity",
                    (F.col("multiplicity") / F.col("deg")).alias("share")))


def degree_distribution(pairs: DataFrame) -> DataFrame:
    """How many vertices have each in-degree and each out-degree (self-loops excluded)."""
    d = vertex_degrees(pairs)
    both = d.select(F.explode(F.array(
        F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
    )).alias("k")).select("k.*")
    return both.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))
