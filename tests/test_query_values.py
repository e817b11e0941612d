"""Values of graph, chunk and page queries against plain evaluations of their definitions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chunkrank.plans import dedup_jobs as DJ
from chunkrank.plans import graph_jobs as GJ
from store_model import chunks_of, dedupe, valid


@pytest.fixture(scope="module")
def neighbors(odd_dir) -> dict[int, list[int]]:
    links = pq.read_table(os.path.join(odd_dir, "web_links.parquet"), columns=["link_id", "src", "dst"]).to_pylist()
    lists = defaultdict(list)
    for _, src, dst in {tuple(r.values()) for r in links if r["src"] is not None and r["dst"] is not None}:
        lists[src] += [dst] * (src != dst)
        lists[dst] += []
    return {k: sorted(v) for k, v in lists.items()}


def ranked(neighbors: dict[int, list[int]], rounds: int) -> dict[int, float]:
    n = len(neighbors)
    ranks = dict.fromkeys(neighbors, 1 / n)
    for _ in range(rounds):
        incoming = dict.fromkeys(neighbors, 0.0)
        for src, targets in neighbors.items():
            for dst in targets:
                incoming[dst] += ranks[src] / len(targets)
        lost = 1 - sum(incoming.values())
        ranks = {k: GJ.JUMP / n + (1 - GJ.JUMP) * (v + lost / n) for k, v in incoming.items()}
    return ranks


def test_adjacency_lists_and_vertex_estimate(spark, odd_dir, neighbors):
    found = {r.id: (list(r.neighbors), r.out_degree) for r in GJ.adjacency_lists(spark, odd_dir).collect()}
    assert found == {k: (v, len(v)) for k, v in neighbors.items()}
    estimate = GJ.approx_vertex_count(spark, odd_dir).first().n_vertices_estimate
    assert abs(estimate - len(neighbors)) <= 0.02 * len(neighbors)


def test_graph_state_after_two_rounds(spark, odd_dir, neighbors):
    wanted = ranked(neighbors, 2)
    found = {r.id: r for r in GJ.graph_state_round_trip(spark, odd_dir).collect()}
    assert found.keys() == neighbors.keys()
    assert all(list(r.neighbors) == neighbors[k] and abs(r["rank"] - wanted[k]) < 1e-12 for k, r in found.items())


def test_top_ranked_pages(spark, odd_dir, neighbors):
    wanted = ranked(neighbors, GJ.ROUNDS)
    found = sorted(GJ.top_ranked_pages(spark, odd_dir).collect(), key=lambda r: r.rank_no)
    best = sorted(wanted.values(), reverse=True)[:100]
    assert len({r.id for r in found}) == len(best)
    assert all(abs(r["rank"] - b) < 1e-12 and abs(wanted[r.id] - b) < 1e-12 for r, b in zip(found, best))


def test_chunks_of_every_valid_upload(spark, odd_dir):
    uploads = dedupe(pq.read_table(os.path.join(odd_dir, "file_uploads.parquet")).to_pylist(), "upload_id")
    wanted = {(u["upload_id"], c[0]): c[1:] for u in uploads if valid(u) for c in chunks_of(u)}
    bounds, digests, parts = (q(spark, odd_dir).collect() for q in (DJ.chunk_boundaries, DJ.chunk_digests, DJ.split_chunks))
    assert len(bounds) == len(digests) == len(parts) == len(wanted)
    assert {(r.upload_id, r.chunk_no): (r.offset, r.size) for r in bounds} == {k: v[:2] for k, v in wanted.items()}
    assert {(r.upload_id, r.chunk_no): (r.size, r.digest) for r in digests} == {k: v[1:3] for k, v in wanted.items()}
    assert {(r.upload_id, r.chunk_no): (r.offset, bytes(r.data)) for r in parts} == {k: (v[0], v[3]) for k, v in wanted.items()}


def test_page_bytes_by_host(spark, odd_dir):
    pages, total, unique = Counter(), Counter(), defaultdict(dict)
    for page in pq.read_table(os.path.join(odd_dir, "pages.parquet")).to_pylist():
        found = re.search(r"://([^/:]*)", page["url"] or "")
        host, content = found and found[1].lower(), (page["html"] or "").encode()
        pages[host] += 1
        total[host] += len(content)
        for _, _, size, digest, _ in chunks_of({"content": content, "m": 32, "q": 128, "max_chunk": 1024}):
            unique[host][digest] = size
    found = {r.host: (r.pages, r.logical_bytes, r.unique_bytes) for r in DJ.pages_html_dedup(spark, odd_dir).collect()}
    assert found == {h: (n, total[h], sum(unique[h].values())) for h, n in pages.items()}
