"""Where the rank of a group of pages comes from: its own links, those of others, or random jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.operators import pagerank as PR


def rank_origins(pairs: DataFrame, groups: DataFrame, alpha: float, rounds: int) -> DataFrame:
    """Splits each group's rank after ``rounds`` (one or more) by what gave it in the last round.

    ``pairs`` are collapsed links and ``groups`` has ``(id, group)``.  Vertices
    without a group form one of their own, null; of several groups of a vertex
    the first by order counts.  Returns ``group, rank, from_itself, from_others,
    from_jumps, linking_groups``; the three parts add up to the rank.

    Links are summed by source group and target before they meet the target's
    group, so a page that everybody links to is one row for each linking group.
    """
    if rounds < 1:
        raise ValueError(f"ranks come from links only after a round, got {rounds}")
    graph = PR.build_rank_graph(pairs)
    state = PR.uniform_jump(graph)
    mass = 0.0
    for _ in range(rounds):
        state, _, mass = PR.step(graph, state, alpha)
    groups = groups.groupBy("id").agg(F.min("group").alias("group"))
    vertices = state.join(groups, "id", "left").checkpoint()

    senders = vertices.where("out_degree > 0").select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.col("group").alias("source"),
        ((1 - alpha) * F.col("prev_rank") / F.col("out_degree")).alias("unit"))
    given = (graph.links.join(senders, ["src", "salt"]).groupBy("source", "dst")
             .agg(F.sum(F.col("unit") * F.col("multiplicity")).alias("given")))
    flows = (given.join(vertices.select(F.col("id").alias("dst"), "group"), "dst")
             .groupBy("source", "group").agg(F.sum("given").alias("given")))
    own = F.col("source").eqNullSafe(F.col("group"))
    received = flows.groupBy(F.col("group").alias("receiver")).agg(
        F.sum(F.when(own, F.col("given")).otherwise(0.0)).alias("from_itself"),
        F.sum(F.when(own, 0.0).otherwise(F.col("given"))).alias("from_others"),
        F.count_if(~own).alias("linking_groups"))
    jumps = F.count(F.lit(1)) * F.lit((alpha + (1 - alpha) * mass) / max(1, graph.n))
    totals = vertices.groupBy("group").agg(F.sum("rank").alias("rank"), jumps.alias("from_jumps"))
    return (totals.join(received, totals["group"].eqNullSafe(received["receiver"]), "left")
            .select("group", "rank", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("from_itself", "from_others")), "from_jumps",
                    F.coalesce("linking_groups", F.lit(0)).alias("linking_groups")))
