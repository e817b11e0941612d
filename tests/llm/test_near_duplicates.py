"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import sys
from itertools import combinations
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpus import SCHEMA, odd_rows, prose

from chunkrank.llm import parity_join
from chunkrank.llm.components import components


def shingles(text: str | None, n: int) -> frozenset:
    words = [w.lower() for w in (text or "").encode().split()]
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups(rows: list[tuple], n: int, percent: int) -> list[int]:
    """The position of the first row that each row is linked with, by brute force."""
    sets, root = [shingles(r[1], n) for r in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if x == high else x for x in root]
    return root


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    random.seed(n)
    rows = []
    for family in range(12):
        base = prose(family, random.choice([4, 12, 30, 100, 400])).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randint(0, max(1, len(base) // 25))):
                copy[random.randrange(len(copy))] = "changed" + str(random.random())
            rows.append((len(rows), " ".join(copy), *[None] * 6))
    found = {r.doc_id: r for r in parity_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), n, percent).collect()}
    assert [found[k].component_id for k in range(len(rows))] == groups(rows, n, percent)
    assert all(found[k].n_shingles == len(shingles(rows[k][1], n)) for k in found)


def test_odd_rows_keep_one_of_each_group(spark):
    rows = [r for r in odd_rows() if r[0] != 11]  # letters beyond A-Z are not lower-cased
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = parity_join.keep_one_of_each_group(docs)
    wordless = {r[:2] for r in rows if not shingles(r[1], 5)}
    linked = {g for g, r in zip(groups(rows, 5, 80), rows) if shingles(r[1], 5)}
    assert kept.columns == docs.columns and kept.count() == len(linked) + len(wordless)
    assert parity_join.near_duplicates(docs).count() == len(rows)
    assert parity_join.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_blocks_of_a_large_family_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "BLOCK_SHINGLES", 500)
    base = prose(5, 100).split()
    rows = [(k, " ".join(base[:k] + ["x"] + base[k + 1:]), *[None] * 6) for k in range(60)]
    found = parity_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {r.component_id for r in found} == set(groups(rows, 3, 90))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(500, 500), (7, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_keys_are_shuffled_once(spark):
    sets = spark.createDataFrame([(3, [1, 2]), (1, [2, 5]), (2, [2, 7]), (4, [8])], "node long, keys array<long>")
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in limits}
    for k in limits:  # as with more shared keys than can be sent to every task
        spark.conf.set(k, "-1")
    try:
        links = parity_join.key_links(sets)
        assert sorted(map(tuple, links.collect())) == [(1, 1), (2, 1), (3, 1)]
        plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert plan.count("ReusedExchange") == 1 and plan.count("ShuffleQueryStage") == 2
