"""Reproducible walks, links in HTML, and line numbers of split files, against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chunkrank.operators import random_walks
from chunkrank.plans import graph_jobs
from chunkrank.session import scratch_path
from chunkrank.sources import edges as E


def brute_walks(links, rounds, per_vertex):
    ids = sorted({v for _, a, b in links for v in (a, b)})
    out = {v: [b for _, a, b in sorted(links) if a == v != b] for v in ids}
    held = dict.fromkeys(ids, per_vertex)
    for s in range(1, rounds + 1):
        after = dict.fromkeys(ids, 0)
        for x, c in held.items():
            for j in range(c):
                h = hashlib.md5(f"{x},{s},{j}".encode()).hexdigest()
                a, b = int(h[:8], 16), int(h[8:23], 16)
                after[ids[b % len(ids)] if a % 100 < 15 or not out[x] else out[x][b % len(out[x])]] += 1
        held = after
    return held


def test_walks_equal_moving_every_walker(spark, monkeypatch):
    monkeypatch.setattr(random_walks, "WALKERS_AT_ONCE", 7)
    r = random.Random(1)
    links = [(k * 31 % 997, r.choice([-5, 3, 8, 2 ** 40]), r.choice([-5, 3, 8, 9, 10, 2 ** 40])) for k in range(60)]
    found = random_walks.fixed_walks(spark.createDataFrame(links, "link_id long, src long, dst long"), rounds=3, per_vertex=20).collect()
    assert {f.id: f.walkers for f in found} == brute_walks(links, 3, 20)
    assert abs(sum(f["rank"] for f in found) - 1) < 1e-12


PAGES = [
    (1, "http://a.org/x?q#top", '<A class="b"\nHREF="/y#part">y</a> <a href="//cdn/z"> <a href="mailto:me"> <a\thref="">'),
    (2, "http://a.org/y", "<!-- <a href=\"https://b.org?&amp;k=1\"> --> <a title='>' href=\"/lost\"> <abbr href=\"/no\"> <a href='/single'>"),
    (3, "https://b.org?&amp;k=1", '<a href="/r/"><a href="/r/"><a rel="x" data-href="http://a.org/y" href="/second">'),
    (4, "ftp://c.org/", '<a href="/never">'), (5, "http://d.org", None),
]


def test_draws_are_those_of_the_md5_of_each_text():
    import hashlib

    import numpy as np

    from chunkrank.functions.draws import draws
    prefixes, low, high = [b"7,1,", b"-9223372036854775808,10,", b"123456,3,", b"8,1,"], np.array([0, 95, 9998, 5]), np.array([120, 103, 10_003, 5])
    found = sorted((int(o), int(a), int(b)) for part in draws(prefixes, low, high) for o, a, b in zip(*part))
    texts = [(k, hashlib.md5(p + b"%d" % j).hexdigest()) for k, p in enumerate(prefixes) for j in range(low[k], high[k])]
    assert found == sorted((k, int(h[:8], 16), int(h[8:23], 16)) for k, h in texts)


def test_links_of_html_pages(spark):
    found = E.html_links(spark.createDataFrame(PAGES, "page_id long, url string, html string").where("url like 'http%'"))
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("http://a.org/x?q", "http://a.org/y"), ("http://a.org/y", "https://b.org?&amp;k=1"),
        ("https://b.org?&amp;k=1", "https://b.org/r/"), ("https://b.org?&amp;k=1", "https://b.org/r/"), ("https://b.org?&amp;k=1", "http://a.org/y")])


def test_urls_of_html_pages_are_ranked(spark):
    folder = scratch_path(spark, "test-html")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {r.url: r for r in graph_jobs.crawl_html_pagerank_job(spark, folder).collect()}
    assert {u: r.crawled for u, r in found.items()} == {
        "http://a.org/x?q": True, "http://a.org/y": True, "https://b.org?&amp;k=1": True, "https://b.org/r/": False}
    ranks, out = dict.fromkeys(found, 0.25), {"http://a.org/x?q": ["http://a.org/y"], "http://a.org/y": ["https://b.org?&amp;k=1"],
                                              "https://b.org?&amp;k=1": ["https://b.org/r/"] * 2 + ["http://a.org/y"]}
    for _ in range(10):
        incoming = dict.fromkeys(ranks, 0.0)
        for u, targets in out.items():
            for v in targets:
                incoming[v] += ranks[u] / len(targets)
        mass = 1 - sum(incoming.values())
        ranks = {v: 0.15 / 4 + 0.85 * (mass / 4 + incoming[v]) for v in ranks}
    assert {u: r["rank"] for u, r in found.items()} == pytest.approx(ranks)


@pytest.mark.parametrize("split", [37, 1 << 20])
def test_bad_lines_have_their_number_however_files_are_split(spark, split):
    r = random.Random(split)
    folder, wanted = scratch_path(spark, "test-bad-lines"), []
    for k in range(3):
        lines = [r.choice(["1 2 3", "", " \t", "bad", "4 x", "5", "7 8"]) for _ in range(200)]
        content = "".join(line + r.choice(["\n", "\r\n"]) for line in lines)
        spark.createDataFrame([(content[:-1],)], "value string").coalesce(1).write.text(f"{folder}/part={k}")
        wanted += [(k, n, line) for n, line in enumerate(lines, 1) if line in ("bad", "4 x", "5")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        found = E.invalid_file_lines(spark, folder).withColumn("part", F.regexp_extract("file_name", "part=([0-9])/", 1).cast("int"))
        assert sorted((f.part, f.line_no, f.line) for f in found.collect()) == sorted(wanted)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
