"""Rank by origin, against sums over single links."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chunkrank.operators.rank_origins import rank_origins
from chunkrank.sources.edges import edge_pairs


def by_single_links(edges, group, alpha, rounds):
    vertices = sorted({v for e in edges for v in e})
    links = [(u, v) for u, v in edges if u != v]
    degree, n = Counter(u for u, _ in links), len(vertices)
    rank = dict.fromkeys(vertices, 1 / n)
    for _ in range(rounds):
        given = [(u, v, rank[u] / degree[u]) for u, v in links]
        mass = 1 - sum(g for _, _, g in given)
        rank = dict.fromkeys(vertices, (alpha + (1 - alpha) * mass) / n)
        parts = {group.get(v): [0.0, 0.0, 0.0, set()] for v in vertices}
        for v in vertices:
            parts[group.get(v)][2] += rank[v]
        for u, v, g in given:
            rank[v] += (1 - alpha) * g
            same = group.get(u) == group.get(v)
            parts[group.get(v)][0 if same else 1] += (1 - alpha) * g
            parts[group.get(v)][3] |= set() if same else {group.get(u)}
    totals = defaultdict(float)
    for v in vertices:
        totals[group.get(v)] += rank[v]
    return {g: (totals[g], *p[:3], len(p[3])) for g, p in parts.items()}


@pytest.mark.parametrize("rounds", [1, 4])
def test_parts_of_rank_equal_sums_over_links(spark, rounds):
    r = random.Random(rounds)
    edges = [(r.randrange(40), min(r.randrange(60), r.randrange(60))) for _ in range(300)] + [(70, 70), (71, 72), (71, 72)]
    group = {v: f"host{v % 7}" for v in range(60) if v % 5}
    rows = [*group.items(), *list(group.items())[:9], (999, "not in the graph"), (0, None)]
    found = rank_origins(edge_pairs(spark.createDataFrame(edges, "src long, dst long")), spark.createDataFrame(rows, "id long, group string"), 0.15, rounds)
    found = {x.group: (x.rank, x.from_itself, x.from_others, x.from_jumps, x.linking_groups) for x in found.collect()}
    wanted = by_single_links(edges, group, 0.15, rounds)
    assert found.keys() == wanted.keys()
    assert all(found[g] == pytest.approx(wanted[g], abs=1e-12) for g in wanted)


def test_no_links_give_no_groups_and_no_rounds_are_refused(spark):
    links = edge_pairs(spark.createDataFrame([], "src long, dst long"))
    groups = spark.range(3).withColumn("group", F.lit("a"))
    assert rank_origins(links, groups, 0.15, 2).count() == 0
    with pytest.raises(ValueError):
        rank_origins(links, groups, 0.15, 0)
