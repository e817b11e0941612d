"""Ranking jobs and graph reports over the crawled link tables and edge-list text.

Every public function here takes ``(spark, folder)``: ``folder`` holds the
input Parquet tables (``web_links``, ``web_nodes``, ``link_lines``, ``orders``,
``lineitem``).  Jobs that write (rank text, graph state, quarantine tables)
write into a new folder under the session's checkpoint storage.

Graph conventions shared by all jobs: edges are link records with both ends
known, one per distinct ``link_id``; V is every id at either end, self-loops
included; self-loops are then dropped and parallel links each count.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkrank.operators import graph as G
from chunkrank.operators.dedup import count_distinct_by
from chunkrank.operators import pagerank as PR
from chunkrank.operators.random_walks import fixed_walks
from chunkrank.operators.rank_origins import rank_origins
from chunkrank.operators.timeline import running_sums
from chunkrank.session import scratch_path
from chunkrank.sources import edges as E
from chunkrank.sources import rank_io
from chunkrank.sources.tables import read_table

JUMP = 0.15
ROUNDS = 10
# Boundary between the "early" crawl (first two weeks) and the rest.
EARLY_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_links")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return E.link_pairs(_links(spark, folder))


def _ranked(spark: SparkSession, folder: str, rounds: int = ROUNDS, alpha: float = JUMP) -> PR.RankResult:
    graph = PR.build_rank_graph(_pairs(spark, folder))
    return PR.run_rounds(graph, alpha, rounds)


# ---------------------------------------------------------------- structure

def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-list text lines read into typed ``(file_name, line_no, src, dst)`` edges."""
    return E.parse_edge_lines(read_table(spark, folder, "link_lines"))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex id of the link graph."""
    return G.graph_vertices(_pairs(spark, folder))


def drop_self_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Link records without self-loops, one per link_id, parallel links kept."""
    return G.drop_self_loops(E.link_records(_links(spark, folder)))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted neighbour list (repeats for parallel links) and out-degree of every vertex."""
    return G.adjacency_lists(_pairs(spark, folder))


def node_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of vertices."""
    return G.node_count(_pairs(spark, folder))


def sink_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices without out-links to other vertices, with a self-loop flag."""
    return G.sink_vertices(_pairs(spark, folder))


def parallel_edge_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-loop pairs with multiplicity and share of the source's out-degree."""
    return G.parallel_edge_multiplicity(_pairs(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices per in-degree and per out-degree."""
    return G.degree_distribution(_pairs(spark, folder))


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the vertex count (relative standard error 0.5%)."""
    links = _links(spark, folder).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd=0.005).cast("long").alias("n_vertices_estimate"))


def unregistered_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets missing from the page registry, for the crawl frontier."""
    links = _links(spark, folder)
    records = (links.where(F.col("dst").isNotNull())
               .select("link_id", "src", "dst", "seen_at").dropDuplicates(["link_id"]))
    nodes = read_table(spark, folder, "web_nodes").select(F.col("node_id"))
    missing = records.join(nodes, records["dst"] == nodes["node_id"], "left_anti").withColumnRenamed("dst", "id")
    counts = missing.groupBy("id").agg(F.count(F.lit(1)).alias("in_links"), F.min("seen_at").alias("first_seen"))
    pages = count_distinct_by(missing, ["id"], "src", "linking_pages")
    return counts.join(pages, "id").select("id", "in_links", "linking_pages", "first_seen")


# ------------------------------------------------------------ round one

def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex at rank 1/N (the zero-round result)."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    return PR.uniform_jump(graph).select("id", "rank")


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """First-round message of every non-loop link record: (1/N) / deg(src)."""
    links = _links(spark, folder)
    records = G.drop_self_loops(E.link_records(links))
    pairs = E.link_pairs(links)
    degrees = G.vertex_degrees(pairs)
    n = degrees.count()
    deg = degrees.select(F.col("id").alias("u"), "out_degree")
    return (records.join(deg, records["src"] == deg["u"])
            .select("link_id", "src", "dst",
                    (F.lit(1.0 / n) / F.col("out_degree")).alias("contribution")))


def incoming_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank received by every vertex in round one (0 when nobody links to it)."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    return PR.first_round_pieces(graph)


def missing_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Round-one missing mass: 1 - total incoming rank (the rank held by sinks)."""
    inc = incoming_rank(spark, folder)
    return inc.agg((F.lit(1.0) - F.sum("incoming")).alias("mass"))


def adjust_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after round one: random jump plus evenly spread missing mass."""
    return _ranked(spark, folder, rounds=1).ranks


# ------------------------------------------------------------ full ranking

def pagerank_fixed_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after three rounds with jump probability 0.2."""
    return _ranked(spark, folder, rounds=3, alpha=0.2).ranks


def ranks_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices whose 10-round rank (jump 0.15) is strictly above the average 1/N."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    res = PR.run_rounds(graph, JUMP, ROUNDS)
    return PR.ranks_above(res.ranks, 1.0 / graph.n)


def pagerank_round_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round missing mass, rank sum, largest rank and L1 change over 10 rounds."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    res = PR.run_rounds(graph, JUMP, ROUNDS, trace=True)
    return PR.trace_frame(spark, res.trace)


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds until the L1 change drops below 1e-9 (at most 200), with the rounds run."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    res = PR.run_rounds(graph, JUMP, 200, tolerance=1e-9)
    return res.ranks.withColumn("rounds", F.lit(res.rounds).cast("int"))


def web_links_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ranking job: 10 rounds over link records, ranks written as sorted text."""
    out = scratch_path(spark, "web-links-ranks")
    res = _ranked(spark, folder)
    rank_io.write_ranks_text(res.ranks, out)
    return res.ranks


def write_ranks_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write 10-round ranks as id<TAB>rank text in id order and read the lines back."""
    out = scratch_path(spark, "ranks-text")
    res = _ranked(spark, folder)
    rank_io.write_ranks_text(res.ranks, out)
    return rank_io.read_ranks_text(spark, out)


def graph_state_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Graph state (id, rank, neighbours) after round 2, saved and reloaded."""
    pairs = _pairs(spark, folder)
    res = PR.run_rounds(PR.build_rank_graph(pairs), JUMP, 2)
    state = res.ranks.join(G.adjacency_lists(pairs).select("id", "neighbors"), "id")
    out = scratch_path(spark, "graph-state")
    rank_io.save_graph_state(state, out)
    return rank_io.load_graph_state(spark, out)


def pagerank_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A ranking stopped after round 4 and resumed from its saved state to round 10."""
    state_dir = scratch_path(spark, "resumable-ranking")
    pairs = _pairs(spark, folder)
    PR.ResumableRanking(spark, state_dir).run(pairs, JUMP, ROUNDS, stop_after=4)
    # A second job: only the saved state is used; the graph is loaded, not rebuilt.
    return PR.ResumableRanking(spark, state_dir).run(None, JUMP, ROUNDS).ranks


def rank_change_between_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks from the first two weeks of links next to ranks from all links."""
    links = _links(spark, folder)
    early_links = links.where(F.col("seen_at") < F.lit(EARLY_CUTOFF))
    early = PR.run_rounds(PR.build_rank_graph(E.link_pairs(early_links)), JUMP, ROUNDS).ranks
    full = PR.run_rounds(PR.build_rank_graph(E.link_pairs(links)), JUMP, ROUNDS).ranks
    early = early.select("id", F.col("rank").alias("rank_early"))
    return (full.join(early, "id", "left")
            .select("id", "rank_early", F.col("rank").alias("rank_full"),
                    (F.col("rank") - F.col("rank_early")).alias("delta")))


def incremental_pagerank_update(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after new links arrive, warm-started from the ranks of the first two weeks.

    The early graph is ranked for 10 rounds; the full graph then starts from
    those ranks (new vertices at 1/N, renormalised) and runs until the L1 change
    falls below 1e-6.  Returns ``id, rank, rounds`` (rounds of the update).
    """
    links = _links(spark, folder)
    early_links = links.where(F.col("seen_at") < F.lit(EARLY_CUTOFF))
    previous = PR.run_rounds(PR.build_rank_graph(E.link_pairs(early_links)), JUMP, ROUNDS).ranks
    graph = PR.build_rank_graph(E.link_pairs(links))
    res = PR.run_rounds(graph, JUMP, 200, state=PR.warm_start(graph, previous), tolerance=1e-6)
    return res.ranks.withColumn("rounds", F.lit(res.rounds).cast("int"))


# ------------------------------------------------------------ pages and hosts

def personalized_pagerank_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking whose jumps and missing mass go only to pages registered in German."""
    graph = PR.build_rank_graph(_pairs(spark, folder))
    nodes = read_table(spark, folder, "web_nodes")
    seeds = nodes.where(F.col("lang") == "de").select(F.col("node_id").alias("id"))
    res = PR.run_rounds(graph, JUMP, ROUNDS, state=PR.seeded_jump(graph, seeds))
    return res.ranks.where(F.col("rank") > 0)


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest-ranked pages after 10 rounds, with URL and host."""
    ranks = _ranked(spark, folder).ranks
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(100)
    nodes = read_table(spark, folder, "web_nodes").select(F.col("node_id"), "url", "host")
    joined = top.join(nodes, top["id"] == nodes["node_id"], "left")
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return joined.select(F.row_number().over(w).cast("int").alias("rank_no"), "id", "rank", "url", "host")


def host_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank, page count and largest rank per host (unregistered pages under null)."""
    ranks = _ranked(spark, folder).ranks
    nodes = read_table(spark, folder, "web_nodes").select(F.col("node_id"), "host")
    joined = ranks.join(nodes, ranks["id"] == nodes["node_id"], "left")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total"), F.max("rank").alias("max_rank"))


def host_rank_origins_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each host's rank comes from its own links, other hosts' links and random jumps.

    Hosts that promote themselves have most of their rank from their own pages.
    """
    hosts = read_table(spark, folder, "web_nodes").select(F.col("node_id").alias("id"), F.col("host").alias("group"))
    return rank_origins(_pairs(spark, folder), hosts, JUMP, ROUNDS).withColumnsRenamed({"group": "host", "linking_groups": "linking_hosts"})


def _host_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link record whose two ends have registered hosts: ``(src, dst, h_src, h_dst)``."""
    records = E.link_records(_links(spark, folder))
    nodes = read_table(spark, folder, "web_nodes").where(F.col("host").isNotNull())
    src_host = nodes.select(F.col("node_id").alias("s_id"), F.col("host").alias("h_src"))
    dst_host = nodes.select(F.col("node_id").alias("d_id"), F.col("host").alias("h_dst"))
    return (records.join(src_host, records["src"] == src_host["s_id"])
            .join(dst_host, records["dst"] == dst_host["d_id"])
            .select("src", "dst", "h_src", "h_dst"))


def host_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Links between registered hosts: per (source host, target host) pair, links and linking pages.

    Site-level link structure for crawl scheduling; same-host pairs are kept.
    """
    edges = _host_edges(spark, folder)
    counts = edges.groupBy("h_src", "h_dst").agg(F.count(F.lit(1)).alias("links"))
    pages = count_distinct_by(edges, ["h_src", "h_dst"], "src", "linking_pages")
    return (counts.join(pages, ["h_src", "h_dst"])
            .select(F.col("h_src").alias("src_host"), F.col("h_dst").alias("dst_host"), "links", "linking_pages"))


def host_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the host graph: each link between two registered hosts is a host edge."""
    host_edges = _host_edges(spark, folder).select(F.col("h_src").alias("src"), F.col("h_dst").alias("dst"))
    pairs = E.edge_pairs(host_edges)
    res = PR.run_rounds(PR.build_rank_graph(pairs), JUMP, ROUNDS)
    return res.ranks.select(F.col("id").alias("host"), "rank")


# ------------------------------------------------------------ other graphs

def supply_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers and parts ranked above average after five rounds on supplier -> part edges."""
    lineitem = spark.read.parquet(f"{folder}/lineitem.parquet")
    edges = lineitem.select(F.col("l_suppkey").cast("long").alias("src"),
                            F.col("l_partkey").cast("long").alias("dst"))
    graph = PR.build_rank_graph(E.edge_pairs(edges))
    res = PR.run_rounds(graph, JUMP, 5)
    return PR.ranks_above(res.ranks, 1.0 / graph.n)


def trade_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks on the customer -> supplier trade graph after 10 rounds."""
    orders = spark.read.parquet(f"{folder}/orders.parquet").select("o_orderkey", "o_custkey")
    lineitem = spark.read.parquet(f"{folder}/lineitem.parquet").select("l_orderkey", "l_suppkey")
    edges = (lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"])
             .select(F.col("o_custkey").cast("long").alias("src"),
                     F.col("l_suppkey").cast("long").alias("dst")))
    return _rank_pairs(E.edge_pairs(edges), ROUNDS)


def _rank_pairs(pairs: DataFrame, rounds: int) -> DataFrame:
    return PR.run_rounds(PR.build_rank_graph(pairs), JUMP, rounds).ranks


# ------------------------------------------------------------ edge-list text jobs

def edge_list_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-list lines that cannot be read as two 64-bit ids, written to a quarantine table."""
    bad = E.invalid_edge_lines(read_table(spark, folder, "link_lines"))
    out = scratch_path(spark, "edge-quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def edge_list_preprocess_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lists and vertex count from edge-list text, saved as the initial graph state."""
    lines = read_table(spark, folder, "link_lines")
    base = scratch_path(spark, "edge-preprocess")
    E.invalid_edge_lines(lines).write.parquet(f"{base}/quarantine")
    pairs = E.edge_pairs(E.parse_edge_lines(lines))
    adjacency = G.adjacency_lists(pairs).checkpoint(eager=True)
    n = adjacency.count()
    state = adjacency.withColumn("rank", F.lit(1.0 / n) if n else F.lit(0.0))
    rank_io.save_graph_state(state, f"{base}/state")
    return adjacency.withColumn("n_vertices", F.lit(n).cast("long"))


def pagerank_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole text ranking job: parse, quarantine, 5 resumable rounds, threshold 1/N, sorted text."""
    lines = read_table(spark, folder, "link_lines")
    base = scratch_path(spark, "pagerank-text")
    return run_text_ranking(spark, lines, base, alpha=JUMP, rounds=5)


def run_text_ranking(spark: SparkSession, lines: DataFrame, base: str, alpha: float, rounds: int,
                     threshold: float | None = None) -> DataFrame:
    """Rank an edge-list line table end to end, writing everything under ``base``.

    ``base/quarantine`` gets invalid lines, ``base/state`` the per-round state
    (a rerun with the same ``base`` resumes after the last finished round), and
    a new folder ``base/ranks-...`` the ``id<TAB>rank`` text of vertices ranked
    above ``threshold`` (1/N unless given).  Folders with complete text are
    listed in ``base/written``; one that a stop left half-written is not.
    """
    E.invalid_edge_lines(lines).write.mode("overwrite").parquet(f"{base}/quarantine")
    pairs = E.edge_pairs(E.parse_edge_lines(lines))
    ranking = PR.ResumableRanking(spark, f"{base}/state")
    res = ranking.run(pairs, alpha, rounds)
    n = ranking.graph().n
    above = PR.ranks_above(res.ranks, 1.0 / n if threshold is None else threshold)
    location = f"{base}/ranks-{uuid.uuid4().hex}"
    rank_io.write_ranks_text(above, location)
    spark.createDataFrame([(location,)], "location string").coalesce(1).write.mode("append").parquet(f"{base}/written")
    return above


def rank_text_folder(spark: SparkSession, folder: str, alpha: float, rounds: int, threshold: float | None = None,
                     base: str | None = None) -> DataFrame:
    """Rank the graph in a folder of edge-list text files; returns the vertices ranked above ``threshold``.

    Everything is written under ``base`` as in :func:`run_text_ranking`, by
    default a new folder in the session's shared storage, never in ``folder``.
    """
    return run_text_ranking(spark, E.read_edge_lines(spark, folder), base or scratch_path(spark, "text-folder-ranking"),
                            alpha, rounds, threshold)


def crawl_html_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of all URLs that crawled pages link from or to, after 10 rounds.

    The ids given to the URLs and the links as edge-list text are written to new
    folders ``urls`` and ``edges``.
    """
    base = scratch_path(spark, "html-ranking")
    pages = read_table(spark, folder, "pages").where("url like 'http://%' or url like 'https://%'").select("url", "html")
    pairs = E.edge_pairs(E.html_links(pages)).checkpoint()
    urls = pairs.select(F.explode(F.array("src", "dst")).alias("url")).distinct().withColumn("id", F.lit(1))
    running_sums(urls, "url", ["id"]).write.parquet(f"{base}/urls")
    urls = spark.read.schema("url string, id long").parquet(f"{base}/urls")
    for end in ("src", "dst"):
        pairs = pairs.join(urls.withColumnsRenamed({"url": end, "id": f"{end}_id"}), end)
    pairs = pairs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "multiplicity").checkpoint()
    lines = pairs.withColumn("weight", F.explode(F.expr("array_repeat(1, cast(multiplicity as int))")))
    lines.select(F.concat_ws(" ", "src", "dst", "weight").alias("value")).write.text(f"{base}/edges")
    crawled = pages.select(F.substring_index("url", "#", 1).alias("url"), F.lit(True).alias("crawled")).distinct()
    return (_rank_pairs(pairs, ROUNDS).join(urls, "id").join(crawled, "url", "left")
            .select("url", "rank", F.coalesce("crawled", F.lit(False)).alias("crawled")))


def monte_carlo_pagerank_sample_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks estimated by 100 walkers per vertex over 10 rounds, with draws that every run repeats."""
    return fixed_walks(E.link_records(_links(spark, folder)))


# ------------------------------------------------------------ link table

def link_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge link records week by week into a link table keyed by link_id (a rerun adds nothing)."""
    from chunkrank.operators.link_table import LinkTable
    links = _links(spark, folder)
    table = LinkTable(spark, scratch_path(spark, "link-table"))
    week = F.floor((F.unix_micros("seen_at") - F.lit(0)) / F.lit(7 * 86_400_000_000)).cast("long")
    batches = [r[0] for r in links.select(week.alias("w")).distinct().orderBy("w").collect()]
    for b in batches:
        table.merge(links.where(week == F.lit(b)), batch_id=str(b))
    if batches:
        table.merge(links.where(week == F.lit(batches[-1])), batch_id=str(batches[-1]))
    return table.read()


def monte_carlo_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ranks (jump 0.15, sinks spread evenly) from 128 random walks per vertex."""
    from chunkrank.operators.random_walks import monte_carlo_ranks
    graph = PR.build_rank_graph(_pairs(spark, folder))
    return monte_carlo_ranks(graph, JUMP, walks_per_vertex=128)
