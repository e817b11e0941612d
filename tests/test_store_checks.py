"""Range downloads, damage reports, recut and compacted stores against the model of the store."""

from __future__ import annotations

import hashlib

import pytest
import store_model as M
from pyspark.sql import functions as F

from chunkrank.functions.chunking import cut_offsets
from chunkrank.operators.byte_ranges import restore_ranges
from chunkrank.plans import dedup_jobs
from chunkrank.session import scratch_path
from chunkrank.sources.tables import read_table


@pytest.fixture(scope="module")
def commands(spark, odd_dir):
    return [[r.asDict() for r in read_table(spark, odd_dir, name).collect()] for name in ("file_uploads", "file_requests")]


def test_partial_downloads_are_slices_of_the_file_at_that_time(spark, odd_dir, commands):
    uploads, requests = read_table(spark, odd_dir, "file_uploads"), read_table(spark, odd_dir, "file_requests").dropDuplicates(["request_id"])
    base = scratch_path(spark, "test-partial")
    found = dedup_jobs.partial_downloads(uploads, requests, base, F.expr("file_size div 3"), F.expr("request_id % 70000")).collect()
    whole = M.replay(*commands)[0].downloads
    assert {r.request_id: (r.path, r.file_size, bytes(r.content)) for r in found} == {
        i: (path, len(c), bytes(c[len(c) // 3:len(c) // 3 + i % 70000])) for i, (path, c) in whole.items()}


def test_ranges_across_segments_and_outside_the_file(spark, monkeypatch):
    monkeypatch.setattr("chunkrank.operators.byte_ranges.SEGMENT_BYTES", 10)
    content, cuts = bytes(range(100)), [0, 3, 9, 10, 41, 42, 80, 100]
    chunks = [(b - a, f"d{a}", bytearray(content[a:b])) for a, b in zip(cuts, cuts[1:])]
    recipes = spark.createDataFrame([(1, a, size, d) for a, (size, d, _) in zip(cuts, chunks)], "upload_id long, offset long, size int, digest string")
    stored = spark.createDataFrame([(d, data) for _, d, data in chunks], "digest string, data binary")
    asked = [(start, n) for start in (0, 5, 9, 10, 79, 99, 100, 500) for n in (0, 1, 10, 33, 1000)]
    ranges = spark.createDataFrame([(k, 1, *a) for k, a in enumerate(asked)] + [(99, 2, 0, 5)], "range_id long, upload_id long, start long, length long")
    found = {r.range_id: bytes(r.content) for r in restore_ranges(ranges, recipes, lambda digests: stored).collect()}
    assert found == {k: content[start:start + n] for k, (start, n) in enumerate(asked)} | {99: b""}


def test_recut_store_keeps_every_file(spark, odd_dir, commands):
    model = M.replay(commands[0], [])[0]
    found = {r.path: tuple(r)[1:] for r in dedup_jobs.store_recut_job(spark, odd_dir).collect()}
    assert found == {path: (i, size, len(held), len(cut_offsets(bytes(model.contents[i]), 64, 512, 4096)), hashlib.md5(model.contents[i]).hexdigest())
                     for path, (i, size, held) in model.live.items()}


def test_compacted_store_holds_the_live_chunks(spark, odd_dir, commands):
    found = dedup_jobs.store_compaction_job(spark, odd_dir).collect()
    live = {d: size for _, _, held in M.replay(*commands)[0].live.values() for d, size in held}
    assert {r.digest: r["size"] for r in found} == live and len(found) == len(live)


def test_a_hot_path_within_one_hour_is_spread_over_ranges(spark):
    from chunkrank.operators.timeline import even_ranges, previous_max, running_sums
    rows = spark.range(20_000).selectExpr("'log' as path", "id", "(id * 7919) % 20011 as v").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these rows are few enough for one range
    try:
        held = [r["count"] for r in even_ranges(rows, "path", "id").groupBy("range_no").count().collect()]
        maxima = {r.id: r.m for r in previous_max(rows, ["path"], "id", "v", "m").collect()}
        sums = {r.id: r.v for r in running_sums(rows.select("id", "v"), "id", ["v"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(held) == 8 and max(held) < 5000
    values, best, total = {r.id: r.v for r in rows.collect()}, None, 0
    for k in range(20_000):
        total += values[k]
        assert maxima[k] == best and sums[k] == total
        best = max(values[k], best or 0)
