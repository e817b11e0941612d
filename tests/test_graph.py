"""Graph ranking: golden values, operators on awkward edge lists, resumable rounds and sinks."""

from __future__ import annotations

import math

import pytest

from chunkrank.operators import graph as G
from chunkrank.operators import pagerank as PR
from chunkrank.sources import edges as E
from chunkrank.sources import rank_io
from chunkrank.session import scratch_path

# A parallel edge, weights to ignore, a sink with a self-loop (4) and a vertex with no in-edges (5).
GOLDEN_LINES = ["1 2 7", "1 2 1", "1 3 9", "2 3 1", "3 1 1", "3 4 2", "4 4 1", "5 1 3"]
ROUND1 = {1: 39 / 125, 2: 67 / 375, 3: 107 / 375, 4: 19 / 125, 5: 9 / 125}
ROUND2 = {1: 2213 / 9375, 2: 721 / 3125, 3: 2723 / 9375, 4: 1673 / 9375, 5: 201 / 3125}


@pytest.fixture(scope="module")
def golden_pairs(spark):
    lines = spark.createDataFrame([("g", i + 1, s) for i, s in enumerate(GOLDEN_LINES)],
                                  "file_name string, line_no long, line string")
    return E.edge_pairs(E.parse_edge_lines(lines))


def ranks(df):
    return {r.id: r.rank for r in df.collect()}


@pytest.mark.parametrize("hot", [1, 1_000_000])
def test_golden_rounds(golden_pairs, hot):
    graph = PR.build_rank_graph(golden_pairs, hot_targets=hot)
    assert graph.n == 5
    r0 = ranks(PR.run_rounds(graph, 0.2, 0).ranks)
    assert all(math.isclose(v, 0.2) for v in r0.values())
    res = PR.run_rounds(graph, 0.2, 2, trace=True)
    got = ranks(res.ranks)
    for k, v in ROUND2.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)
    assert math.isclose(res.trace[0]["missing_mass"], 1 / 5, rel_tol=1e-12)
    assert math.isclose(res.trace[1]["missing_mass"], 19 / 125, rel_tol=1e-12)
    r1 = ranks(PR.run_rounds(graph, 0.2, 1).ranks)
    assert {k for k, v in r1.items() if v > 0.2} == {1, 3}
    assert {k for k, v in got.items() if v > 0.2} == {1, 2, 3}
    for k, v in ROUND1.items():
        assert math.isclose(r1[k], v, rel_tol=1e-12)


def test_adjacency_and_sinks(golden_pairs):
    adj = {r.id: (list(r.neighbors), r.out_degree) for r in G.adjacency_lists(golden_pairs).collect()}
    assert adj == {1: ([2, 2, 3], 3), 2: ([3], 1), 3: ([1, 4], 2), 4: ([], 0), 5: ([1], 1)}
    sinks = {(r.id, r.has_self_loop) for r in G.sink_vertices(golden_pairs).collect()}
    assert sinks == {(4, True)}


def test_edge_line_parsing(spark):
    # Made-up dump lines covering every separator and token rule.
    lines = ["1 2 3", "1\t2", "  7  8  ", "9 10\r", "", "   \t\r", "+5 -6", "x 1", "12",
             "1,2", "99999999999999999999 1", "9223372036854775807 -9223372036854775808",
             "3 4 # comment", "١ 2", "5 6 7", "0012 0013"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no long, line string")
    good = {(r.line_no, r.src, r.dst) for r in E.parse_edge_lines(df).collect()}
    assert good == {(1, 1, 2), (2, 1, 2), (3, 7, 8), (4, 9, 10), (7, 5, -6),
                    (12, 9223372036854775807, -9223372036854775808), (13, 3, 4), (16, 12, 13)}
    bad = {r.line_no for r in E.invalid_edge_lines(df).collect()}
    assert bad == {8, 9, 10, 11, 14, 15}


def test_link_records_drop_redeliveries_and_null_targets(spark):
    rows = [(1, 10, 20), (1, 10, 20), (2, 10, 20), (3, 10, None), (4, 30, 30)]
    links = spark.createDataFrame(rows, "link_id long, src long, dst long")
    pairs = {(r.src, r.dst, r.multiplicity) for r in E.link_pairs(links).collect()}
    assert pairs == {(10, 20, 2), (30, 30, 1)}
    assert {r.id for r in G.graph_vertices(E.link_pairs(links)).collect()} == {10, 20, 30}


def test_resume_equals_uninterrupted(spark, golden_pairs):
    state_dir = scratch_path(spark, "test-resume")
    PR.ResumableRanking(spark, state_dir).run(golden_pairs, 0.2, 2, stop_after=1)
    ranking = PR.ResumableRanking(spark, state_dir)
    assert ranking.last_round() == 1
    got = ranks(ranking.run(None, 0.2, 2).ranks)
    for k, v in ROUND2.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)
    assert PR.ResumableRanking(spark, state_dir).last_round() == 2


def test_rank_text_order_and_round_trip(spark):
    df = spark.createDataFrame([(5, 0.1), (-3, 0.25), (10, 1e-9), (-9223372036854775808, 0.3), (0, 1 / 3)],
                               "id long, rank double")
    out = scratch_path(spark, "test-text")
    rank_io.write_ranks_text(df.repartition(3), out)
    back = sorted((r.position, r.id, r.rank) for r in rank_io.read_ranks_text(spark, out).collect())
    assert [b[1] for b in back] == [-9223372036854775808, -3, 0, 5, 10]
    assert [b[0] for b in back] == [1, 2, 3, 4, 5]
    assert {b[1]: b[2] for b in back} == {r.id: r.rank for r in df.collect()}


def test_graph_state_round_trip(spark, golden_pairs):
    res = PR.run_rounds(PR.build_rank_graph(golden_pairs), 0.2, 2)
    state = res.ranks.join(G.adjacency_lists(golden_pairs).select("id", "neighbors"), "id")
    out = scratch_path(spark, "test-state")
    rank_io.save_graph_state(state, out)
    back = {r.id: (r.rank, list(r.neighbors)) for r in rank_io.load_graph_state(spark, out).collect()}
    assert back[1][1] == [2, 2, 3] and back[4][1] == []
    assert math.isclose(back[3][0], ROUND2[3], rel_tol=1e-12)


def test_personalised_ranks_sum_to_one(spark, golden_pairs):
    graph = PR.build_rank_graph(golden_pairs)
    seeds = spark.createDataFrame([(2,), (5,)], "id long")
    got = ranks(PR.run_rounds(graph, 0.15, 10, state=PR.seeded_jump(graph, seeds)).ranks)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_rank_sum_and_partition_independence(spark, mid_dir):
    from chunkrank.sources.tables import read_table
    pairs = E.link_pairs(read_table(spark, mid_dir, "web_links"))
    a = ranks(PR.run_rounds(PR.build_rank_graph(pairs, hot_targets=10), 0.15, 5).ranks)
    b = ranks(PR.run_rounds(PR.build_rank_graph(pairs.repartition(3)), 0.15, 5).ranks)
    assert math.isclose(sum(a.values()), 1.0, rel_tol=1e-9)
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)


def test_invalid_parameters_raise(golden_pairs):
    graph = PR.build_rank_graph(golden_pairs)
    with pytest.raises(ValueError):
        PR.run_rounds(graph, 1.5, 1)
    with pytest.raises(ValueError):
        PR.run_rounds(graph, 0.15, -1)


def test_monte_carlo_within_bounds(spark, mid_dir):
    from chunkrank.plans import graph_jobs
    mc = ranks(graph_jobs.monte_carlo_pagerank(spark, mid_dir))
    exact = ranks(graph_jobs.pagerank_until_converged(spark, mid_dir).select("id", "rank"))
    n = len(exact)
    assert mc.keys() == exact.keys()
    assert math.isclose(sum(mc.values()), 1.0, rel_tol=0.01)
    for k, v in exact.items():
        if v >= 20 / n:
            assert abs(mc[k] - v) <= 0.1 * v, k
        else:
            assert abs(mc[k] - v) <= 2 / n, k
