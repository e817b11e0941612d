"""Monte Carlo PageRank by random walks.

A walk starts at every vertex ``walks_per_vertex`` times; at each step it ends
with the jump probability, otherwise it follows a uniformly chosen out-edge
(parallel edges weigh by multiplicity).  At a sink the ranking sends the walk
to a uniformly random vertex, which is the same in distribution as ending the
walk and starting a fresh one from a uniform vertex; so walks simply stop at
sinks and the estimate is each vertex's share of all visits,
``rank(v) = visits(v) / total visits``.

Execution: walkers are rows ``(vertex)``; every step is one equi-join of the
surviving walkers with an edge-slot table on ``(src, slot)``, where a vertex
of out-degree d owns slots 0..d-1 and a walker draws its slot uniformly.
Slots are numbered with a two-level scan over the salted links, so a hub's
edges are never numbered by one task, and the join key includes the slot, so a
hub's walkers spread over many tasks.  Walker tables are checkpointed every
step.  Expected visits from a vertex of rank ``20/N`` are about ``20 R / alpha``
(R walks per vertex), which gives relative errors of a few percent for R = 64.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkrank.functions import draws
from chunkrank.operators.pagerank import RankGraph, _fixed_partitioning
from chunkrank.operators.timeline import running_sums
from chunkrank.session import checkpoint_root

WALKERS_PER_CHUNK = 100_000


def edge_slots(graph: RankGraph) -> DataFrame:
    """``(src, slot, dst, dst_degree)``: one row per unit of multiplicity of each non-loop edge."""
    links = graph.links
    within = Window.partitionBy("src", "salt").orderBy("dst").rowsBetween(Window.unboundedPreceding, -1)
    numbered = links.withColumn("_in", F.coalesce(F.sum("multiplicity").over(within), F.lit(0)))
    per_salt = links.groupBy("src", "salt").agg(F.sum("multiplicity").alias("_tot"))
    across = Window.partitionBy("src").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_salt.select("src", "salt", F.coalesce(F.sum("_tot").over(across), F.lit(0)).alias("_off"))
    ranged = numbered.join(offsets, ["src", "salt"]).select(
        "src", "dst", (F.col("_off") + F.col("_in")).alias("first"), "multiplicity")
    slots = ranged.select("src", "dst", F.explode(F.sequence(
        F.col("first"), F.col("first") + F.col("multiplicity") - 1)).alias("slot"))
    degrees = graph.vertices.select(F.col("id").alias("dst"), F.col("out_degree").alias("dst_degree"))
    return slots.join(degrees, "dst").select("src", "slot", "dst", "dst_degree")


def monte_carlo_ranks(graph: RankGraph, alpha: float, walks_per_vertex: int = 128,
                      seed: int = 17, max_steps: int | None = None) -> DataFrame:
    """Estimated ranks ``(id, rank)`` from visit counts of random walks.

    The walker state is kept as counts per vertex ``(at, deg, n)``; each step
    expands the counts into walkers, draws survival and an edge slot for each,
    joins the slots and counts the arrivals, in one job.  Each step's state is
    also that step's visit counts.  Walks run until every one has ended
    (``max_steps`` only guards against a misconfigured jump probability).
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("random-walk ranking needs a jump probability in (0, 1]")
    spark = graph.vertices.sparkSession
    parts = graph.parts
    with _fixed_partitioning(spark, parts):
        slots = edge_slots(graph).repartition(parts, "src", "slot").checkpoint(eager=True)
    state = graph.vertices.select(F.col("id").alias("at"), F.col("out_degree").alias("deg"),
                                  F.lit(walks_per_vertex).cast("long").alias("n")).checkpoint(eager=True)
    visits = [state]
    step = 0
    while max_steps is None or step < max_steps:
        step += 1
        # A popular vertex may hold millions of walkers: split its count into
        # bounded chunks spread over tasks before expanding them.
        chunks = (state.where(F.col("deg") > 0)
                  .select("at", "deg", "n", F.explode(F.sequence(
                      F.lit(0), F.floor((F.col("n") - 1) / F.lit(WALKERS_PER_CHUNK)))).alias("_c"))
                  .repartition(parts, "at", "_c"))
        sizes = F.least(F.lit(WALKERS_PER_CHUNK), F.col("n") - F.col("_c") * F.lit(WALKERS_PER_CHUNK))
        walkers = chunks.select("at", "deg", F.explode(F.sequence(F.lit(1), sizes)).alias("_w"))
        moving = walkers.where(F.rand(seed * 1_000_003 + 2 * step) >= F.lit(alpha))
        picked = moving.select(F.col("at").alias("src"),
                               F.floor(F.rand(seed * 1_000_003 + 2 * step + 1) * F.col("deg")).cast("long").alias("slot"))
        with _fixed_partitioning(spark, parts):
            state = (picked.join(slots, ["src", "slot"])
                     .groupBy(F.col("dst").alias("at"), F.col("dst_degree").alias("deg"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .checkpoint(eager=True))
        if state.isEmpty():
            break
        visits.append(state)
    total = visits[0].select("at", "n")
    for v in visits[1:]:
        total = total.unionByName(v.select("at", "n"))
    per_vertex = total.groupBy("at").agg(F.sum("n").alias("n"))
    grand = per_vertex.agg(F.sum("n")).first()[0]
    ids = graph.vertices.select(F.col("id"))
    return (ids.join(per_vertex, ids["id"] == per_vertex["at"], "left")
            .select("id", (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(grand))).alias("rank")))


#: Walkers of one vertex that a task moves at a time.
WALKERS_AT_ONCE = 10_000


def fixed_walks(links: DataFrame, rounds: int = 10, per_vertex: int = 100, jump_percent: int = 15) -> DataFrame:
    """Where walkers end that start ``per_vertex`` strong at every vertex: ``id``, ``walkers`` and ``rank``, their share.

    ``links`` has ``link_id`` (unique), ``src`` and ``dst``.  Every draw comes from the
    MD5 of vertex, round and walker, so runs give equal rows on any cluster.  A
    walker jumps to any vertex in ``jump_percent`` of all draws and where no link
    leads away, and else follows one of its vertex's links; self-loops are no links.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("number", F.lit(1))
    numbered = running_sums(ends, "id", ["number"]).withColumn("number", F.col("number") - 1)
    # Links are numbered over all vertices first, so that a hub's links need not meet in one task.
    ordered = links.where("src <> dst").select(F.struct("src", "link_id").alias("place"), "dst", F.lit(1).alias("number"))
    ordered = running_sums(ordered, "place", ["number"]).select("place.src", "dst", "number").checkpoint()
    firsts = ordered.groupBy("src").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("degree")).checkpoint()
    vertices = numbered.join(firsts, numbered["id"] == firsts["src"], "left").select("id", "number", "first", "degree").checkpoint()
    n, jump_percent = vertices.count(), int(jump_percent)
    # Few bytes stand for many walkers: a number given here keeps Spark from joining their partitions.
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = vertices.select("id", F.lit(per_vertex).cast("long").alias("walkers"))
    for k in range(1, rounds + 1):
        groups = (state.join(vertices, "id").withColumn("group", F.explode(F.expr(f"sequence(0, (walkers - 1) div {WALKERS_AT_ONCE})")))
                  .repartition(parts, "id", "group")
                  .selectExpr("id", "first", "degree", f"group * {WALKERS_AT_ONCE} as low", f"least(walkers, (group + 1) * {WALKERS_AT_ONCE}) as high"))
        moved = (groups.mapInArrow(lambda batches, k=k: draws.move_batches(batches, k, n, jump_percent), "jumps boolean, number long, walkers long")
                 .groupBy("jumps", "number").agg(F.sum("walkers").alias("walkers"))).checkpoint()
        arrived = (moved.where("jumps").join(vertices, "number").select("id", "walkers")
                   .union(moved.where("not jumps").join(ordered, "number").select("dst", "walkers")))
        state = arrived.groupBy("id").agg(F.sum("walkers").alias("walkers")).checkpoint()
    walkers = F.coalesce("walkers", F.lit(0))
    return vertices.select("id").join(state, "id", "left").select("id", walkers.alias("walkers"), (walkers / F.lit(float(per_vertex * max(n, 1)))).alias("rank"))
