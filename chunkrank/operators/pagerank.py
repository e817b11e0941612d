"""PageRank with random jumps and sink-mass redistribution, round by round.

One round, with jump probability ``alpha`` and a jump distribution ``w`` (``1/N``
on every vertex for plain PageRank, ``1/|S|`` on a seed set for personalised
ranking)::

    incoming(v) = sum over edges u -> v of rank(u) / deg(u)
    mass        = 1 - sum over V of incoming(v)          (rank held by sinks)
    rank'(v)    = (1 - alpha) * incoming(v) + (alpha + (1 - alpha) * mass) * w(v)

With ``w = 1/N`` this is ``alpha/N + (1 - alpha) * (mass/N + incoming(v))``.

Execution plan per round: the non-loop links, collapsed to ``(src, dst,
multiplicity)``, are partitioned once by ``(src, salt)`` and checkpointed, so
the per-round join ships only the V-sized rank messages; contributions are
summed with map-side partial aggregation and joined back to the vertices.  A
hub vertex whose distinct targets exceed ``hot_targets`` has its links spread
over several salts, and its one rank message is replicated to each salt, so no
task receives a hub's whole edge list.  Each round's result is checkpointed to
the session's reliable checkpoint folder (or written as a resumable state
table), which cuts lineage and survives executor loss.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkrank.operators.graph import drop_self_loops, vertex_degrees
from chunkrank.session import checkpoint_root

DEFAULT_HOT_TARGETS = 50_000
# A vertex is a hub from one in so many of all pairs on, so there are never more hubs than this.
MOST_HUBS = 1_000_000

RANK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("rank", T.DoubleType(), False),
])


@dataclass
class RankGraph:
    """Vertices ``(id, out_degree, salts)``, salted non-loop links and the vertex count."""
    vertices: DataFrame
    links: DataFrame
    n: int
    parts: int


@dataclass
class RankResult:
    ranks: DataFrame                      # id, rank
    rounds: int
    trace: list = field(default_factory=list)   # per round: round, missing_mass, rank_sum, max_rank, l1_change


# Rows of collapsed links per partition of the round plan (about 128 MB).
ROWS_PER_PARTITION = 4_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a graph of ``rows`` collapsed links: enough for the cluster, bounded in size."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))


@contextmanager
def _fixed_partitioning(spark: SparkSession, parts: int | None = None):
    """Plan without adaptive execution so checkpoints keep their hash partitioning.

    The round plan relies on the links staying partitioned by ``(src, salt)``
    and the vertex state by ``id`` in ``parts`` partitions; adaptive plans
    report an unknown partitioning for checkpointed data, which would reshuffle
    the links every round.  Hubs are salted explicitly, so nothing is lost.
    Shuffles in the round use the graph's own partition count.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if parts is not None:
        settings["spark.sql.shuffle.partitions"] = str(parts)
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def build_rank_graph(pairs: DataFrame, hot_targets: int = DEFAULT_HOT_TARGETS) -> RankGraph:
    """Prepare a graph of collapsed pairs ``(src, dst, multiplicity)`` for ranking rounds.

    Links of vertices with more than ``hot_targets`` targets are dealt out over
    several partitions.  The threshold rises with the graph, which bounds the
    number of such hubs; it decides where rows lie, not the result.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    pairs = pairs.checkpoint(eager=True)
    n_pairs = pairs.count()
    parts, hot_targets = partitions_for(spark, n_pairs), max(hot_targets, n_pairs // MOST_HUBS)
    degrees = vertex_degrees(pairs)
    salts = F.greatest(F.lit(1), F.ceil(F.col("n_targets") / F.lit(hot_targets))).cast("int")
    with _fixed_partitioning(spark, parts):
        vertices = (degrees.select("id", "out_degree", salts.alias("salts"))
                    .repartition(parts, "id").checkpoint(eager=True))
    n = vertices.count()
    hubs = vertices.where(F.col("salts") > 1).select(F.col("id").alias("hub"), F.col("salts").alias("hub_salts"))
    nl = drop_self_loops(pairs)
    salt = F.when(F.col("hub_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("dst"), F.col("hub_salts")).cast("int"))
    with _fixed_partitioning(spark, parts):
        links = (nl.join(F.broadcast(hubs), nl["src"] == hubs["hub"], "left")
                 .select("src", salt.alias("salt"), "dst", "multiplicity")
                 .repartition(parts, "src", "salt").checkpoint(eager=True))
    return RankGraph(vertices=vertices, links=links, n=n, parts=parts)


def uniform_jump(graph: RankGraph) -> DataFrame:
    """State for plain PageRank: jump weight and starting rank 1/N everywhere."""
    w = F.lit(1.0 / graph.n) if graph.n else F.lit(0.0)
    return graph.vertices.select("id", "out_degree", "salts", w.alias("jump"), w.alias("rank"))


def seeded_jump(graph: RankGraph, seeds: DataFrame) -> DataFrame:
    """State for personalised PageRank: jumps (and starting rank) spread over ``seeds(id)`` only."""
    s = graph.vertices.join(seeds.select("id").distinct(), "id", "left_semi").count()
    if s == 0:
        raise ValueError("personalised ranking needs at least one seed vertex in the graph")
    tagged = seeds.select("id").distinct().withColumn("is_seed", F.lit(True))
    w = F.when(F.col("is_seed"), F.lit(1.0 / s)).otherwise(F.lit(0.0))
    return (graph.vertices.join(tagged, "id", "left")
            .select("id", "out_degree", "salts", w.alias("jump"), w.alias("rank")))


def warm_start(graph: RankGraph, previous: DataFrame) -> DataFrame:
    """State starting from earlier ranks ``(id, rank)``: new vertices get 1/N, then renormalised."""
    n = graph.n
    joined = graph.vertices.join(previous.select("id", F.col("rank").alias("prev")), "id", "left")
    start = F.coalesce(F.col("prev"), F.lit(1.0 / n))
    state = joined.select("id", "out_degree", "salts", F.lit(1.0 / n).alias("jump"), start.alias("rank"))
    total = state.agg(F.sum("rank")).first()[0] or 1.0
    return state.withColumn("rank", F.col("rank") / F.lit(total))


def _incoming(graph: RankGraph, state: DataFrame) -> DataFrame:
    msgs = (state.where(F.col("out_degree") > 0)
            .select(F.col("id").alias("src"),
                    F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                    (F.col("rank") / F.col("out_degree")).alias("unit")))
    # Hash joins build on the vertex-sized side and stream the pre-partitioned
    # links, so the edge table is neither shuffled nor sorted in any round.
    contrib = (graph.links.join(msgs.hint("shuffle_hash"), ["src", "salt"])
               .select("dst", (F.col("unit") * F.col("multiplicity")).alias("c")))
    sums = contrib.groupBy("dst").agg(F.sum("c").alias("inc"))
    return (state.join(sums.hint("shuffle_hash"), state["id"] == sums["dst"], "left")
            .select("id", "out_degree", "salts", "jump", F.col("rank").alias("prev_rank"),
                    F.coalesce(F.col("inc"), F.lit(0.0)).alias("incoming")))


def _next_rank(alpha: float, mass: float) -> Column:
    return ((1.0 - alpha) * F.col("incoming") + (alpha + (1.0 - alpha) * mass) * F.col("jump"))


def step(graph: RankGraph, state: DataFrame, alpha: float):
    """One round: returns ``(new_state, incoming_checkpoint, mass)``; new_state keeps ``prev_rank``."""
    with _fixed_partitioning(state.sparkSession, graph.parts):
        inc = _incoming(graph, state).checkpoint(eager=True)
    total = inc.agg(F.sum("incoming")).first()[0] or 0.0
    mass = 1.0 - total
    new_state = inc.select("id", "out_degree", "salts", "jump", "prev_rank",
                           _next_rank(alpha, mass).alias("rank"))
    return new_state, inc, mass


def _validate(alpha: float, rounds: int) -> None:
    if not 0.0 <= alpha <= 1.0:
        raise ValueError(f"jump probability must lie in [0, 1], got {alpha}")
    if rounds < 0:
        raise ValueError(f"rounds must be non-negative, got {rounds}")


def run_rounds(graph: RankGraph, alpha: float, rounds: int, state: DataFrame | None = None,
               trace: bool = False, tolerance: float | None = None,
               on_round=None) -> RankResult:
    """Run up to ``rounds`` rounds from ``state`` (plain PageRank start if None).

    With ``tolerance`` set, stop after the first round whose L1 change is below it.
    ``on_round(k, state)`` may persist each round (and must return the state to
    continue from, e.g. the re-read saved table).
    """
    _validate(alpha, rounds)
    if state is None:
        state = uniform_jump(graph)
    records = []
    done = 0
    for k in range(1, rounds + 1):
        state, _inc, mass = step(graph, state, alpha)
        done = k
        if trace or tolerance is not None:
            row = state.agg(F.sum("rank").alias("s"), F.max("rank").alias("mx"),
                            F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("l1")).first()
            records.append({"round": k, "missing_mass": mass, "rank_sum": row["s"],
                            "max_rank": row["mx"], "l1_change": row["l1"]})
        if on_round is not None:
            state = on_round(k, state)
        if tolerance is not None and records[-1]["l1_change"] is not None and records[-1]["l1_change"] < tolerance:
            break
    return RankResult(ranks=state.select("id", "rank"), rounds=done, trace=records)


def pagerank(pairs: DataFrame, alpha: float, rounds: int,
             hot_targets: int = DEFAULT_HOT_TARGETS) -> DataFrame:
    """Ranks ``(id, rank)`` after a fixed number of rounds on collapsed pairs."""
    graph = build_rank_graph(pairs, hot_targets)
    return run_rounds(graph, alpha, rounds).ranks


def ranks_above(ranks: DataFrame, threshold: float) -> DataFrame:
    """Vertices whose rank is strictly above ``threshold``; no renormalisation."""
    return ranks.where(F.col("rank") > F.lit(threshold))


def trace_frame(spark: SparkSession, trace: list) -> DataFrame:
    schema = T.StructType([
        T.StructField("round", T.IntegerType()),
        T.StructField("missing_mass", T.DoubleType()),
        T.StructField("rank_sum", T.DoubleType()),
        T.StructField("max_rank", T.DoubleType()),
        T.StructField("l1_change", T.DoubleType()),
    ])
    rows = [(r["round"], r["missing_mass"], r["rank_sum"], r["max_rank"], r["l1_change"]) for r in trace]
    return spark.createDataFrame(rows, schema)


def first_round_pieces(graph: RankGraph) -> DataFrame:
    """Round-one incoming rank with every vertex starting at 1/N: ``(id, incoming)``."""
    return _incoming(graph, uniform_jump(graph)).select("id", "incoming")


INCOMING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("out_degree", T.LongType()),
    T.StructField("salts", T.IntegerType()),
    T.StructField("jump", T.DoubleType()),
    T.StructField("incoming", T.DoubleType()),
])


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None):
    from pyspark.errors import AnalysisException
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its job commit wrote ``_SUCCESS``)."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.text(f"{path}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


class ResumableRanking:
    """Ranking whose graph and every round are saved under ``state_dir``.

    Layout: ``graph/vertices`` and ``graph/links`` (saved once) and
    ``rounds/<k>``, the round's incoming-rank table.  The round's ranks follow
    from it and its missing mass, so saving it is the round's only write; the
    write's commit marker records that round k is done.  A stopped job
    restarts after the last committed round; no finished round is computed
    again.  Resume with the same jump probability.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")

    def graph(self, pairs: DataFrame | None = None, hot_targets: int = DEFAULT_HOT_TARGETS) -> RankGraph:
        spark = self.spark
        if not (_committed(spark, f"{self.dir}/graph/vertices") and _committed(spark, f"{self.dir}/graph/links")):
            if pairs is None:
                raise FileNotFoundError(f"no saved graph under {self.dir}")
            built = build_rank_graph(pairs, hot_targets)
            built.vertices.write.mode("overwrite").parquet(f"{self.dir}/graph/vertices")
            built.links.write.mode("overwrite").parquet(f"{self.dir}/graph/links")
            return built
        checkpoint_root(spark)
        saved_links = spark.read.parquet(f"{self.dir}/graph/links")
        parts = partitions_for(spark, saved_links.count())
        with _fixed_partitioning(spark, parts):
            vertices = spark.read.parquet(f"{self.dir}/graph/vertices").repartition(parts, "id").checkpoint(eager=True)
            links = saved_links.repartition(parts, "src", "salt").checkpoint(eager=True)
        return RankGraph(vertices=vertices, links=links, n=vertices.count(), parts=parts)

    def last_round(self) -> int:
        k = 0
        while _committed(self.spark, f"{self.dir}/rounds/{k + 1}"):
            k += 1
        return k

    def state(self, graph: RankGraph, k: int, alpha: float) -> DataFrame:
        """Vertex state after round ``k`` (the starting state for k = 0)."""
        if k == 0:
            return uniform_jump(graph)
        inc = self.spark.read.schema(INCOMING_SCHEMA).parquet(f"{self.dir}/rounds/{k}")
        mass = 1.0 - (inc.agg(F.sum("incoming")).first()[0] or 0.0)
        return inc.select("id", "out_degree", "salts", "jump", _next_rank(alpha, mass).alias("rank"))

    def run(self, pairs: DataFrame | None, alpha: float, rounds: int, stop_after: int | None = None,
            hot_targets: int = DEFAULT_HOT_TARGETS) -> RankResult:
        """Continue to ``rounds`` rounds (or stop after round ``stop_after``)."""
        _validate(alpha, rounds)
        graph = self.graph(pairs, hot_targets)
        start = self.last_round()
        state = self.state(graph, start, alpha)
        target = rounds if stop_after is None else min(rounds, stop_after)
        for k in range(start + 1, target + 1):
            path = f"{self.dir}/rounds/{k}"
            with _fixed_partitioning(self.spark, graph.parts):
                _incoming(graph, state).select(*INCOMING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
            state = self.state(graph, k, alpha)
        done = max(start, target)
        return RankResult(ranks=state.select("id", "rank"), rounds=done)
