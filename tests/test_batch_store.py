"""The store of daily batches: against the one-command-at-a-time model, over appends, compaction and repeats."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
import store_model as M
from pyspark.sql import functions as F

from chunkrank.operators import batch_store as B
from chunkrank.session import scratch_path
from chunkrank.sources.tables import FILE_REQUESTS, FILE_UPLOADS


def made_up(seed: int, n: int) -> tuple[list, list]:
    """Uploads that share long runs of bytes, some invalid, and requests over six days."""
    r = random.Random(seed)
    runs = [r.randbytes(r.choice([40, 700, 3000])) for _ in range(12)]

    def at():
        return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=r.randrange(6 * 1440))

    uploads = [(k, f"dir/{r.randrange(9)}", None if r.random() < 0.05 else b"".join(r.choices(runs, k=r.randrange(6))),
                16, r.choice([64, 64, 63]), 512, at()) for k in range(n)]
    requests = [(k, r.choice(["delete", "download", "Delete"]), f"dir/{r.randrange(11)}", at()) for k in range(n // 2)]
    return uploads, requests


def frames(spark, uploads, requests):
    return spark.createDataFrame(uploads, FILE_UPLOADS).repartition(3), spark.createDataFrame(requests, FILE_REQUESTS)


def model(uploads, requests):
    return M.replay([dict(zip(FILE_UPLOADS.fieldNames(), u)) for u in uploads],
                    [dict(zip(FILE_REQUESTS.fieldNames(), q)) for q in requests])[0]


def check_store(spark, store, wanted):
    files = {f.path: f for f in store.files().collect()}
    assert {p: (f.upload_id, f.size, f.n_chunks) for p, f in files.items()} == {
        p: (i, size, len(chunks)) for p, (i, size, chunks) in wanted.live.items()}
    restored = {r.upload_id: bytes(r.content) for r in store.restore(store.files()).collect()}
    assert restored == {i: wanted.contents[i] for i, _, _ in wanted.live.values()}


def saved_files(base):
    root = base.removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/parts") for f in names}


def test_appends_add_only_new_chunks_and_compaction_changes_no_file(spark):
    uploads, requests = made_up(1, 60)
    base = scratch_path(spark, "test-batch-store")
    half = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    early = [u for u in uploads if u[-1] < half] + uploads[:3], [q for q in requests if q[-1] < half]
    B.append(spark, base, *frames(spark, *early))
    check_store(spark, B.open_store(spark, base), model(*early))
    before, known = saved_files(base), {r.digest for r in B.open_store(spark, base).places.collect()}

    B.append(spark, base, *frames(spark, uploads, requests))  # early commands come again
    after = saved_files(base)
    assert before.items() <= after.items()
    places = B.open_store(spark, base).places.collect()
    assert len({p.digest for p in places}) == len(places) > len(known)
    wanted = model(uploads, requests)
    check_store(spark, B.open_store(spark, base), wanted)

    report = {r.state: r for r in B.compact(spark, base).collect()}
    store = B.open_store(spark, base)
    check_store(spark, store, wanted)
    live = {d: size for _, _, chunks in wanted.live.values() for d, size in chunks}
    assert {p.digest: p.size for p in store.places.collect()} == live
    assert report["after"].stored_bytes == sum(live.values()) < report["before"].stored_bytes
    assert report["after"].containers == 1 < report["before"].containers
    assert B.compact(spark, base).select("stored_bytes").distinct().count() == 1
    B.append(spark, base, *frames(spark, uploads, requests))  # dropped files stay dropped
    check_store(spark, B.open_store(spark, base), wanted)


def test_a_compaction_that_would_change_a_file_is_refused(spark, monkeypatch):
    uploads, requests = made_up(2, 8)
    base = scratch_path(spark, "test-batch-damage")
    B.append(spark, base, *frames(spark, uploads, requests))
    monkeypatch.setattr(B, "filled", lambda pieces, offset: pieces.groupBy("container").agg(
        F.lit(b"x" * 99).alias("content"), F.lit(99).cast("long").alias("size")))
    with pytest.raises(ValueError, match="left as it is"):
        B.compact(spark, base)
    check_store(spark, B.open_store(spark, base), model(uploads, requests))


@pytest.mark.parametrize("sizes", [[300] * 50, [600, 501, 500, 499, 1] * 9, [5000, 20, 20], [1000] * 4, []])
def test_containers_are_filled_without_gaps(spark, monkeypatch, sizes):
    monkeypatch.setattr(B, "PACKED_BYTES", 2500)
    chunks = spark.createDataFrame([(f"{k:04}", s) for k, s in enumerate(sizes)], "digest string, size int")
    containers = {}
    for r in B.repacked(chunks, 1000).collect():
        containers.setdefault(r.container, []).append((r.container_offset, r.size))
    for held in containers.values():
        held.sort()
        assert all(a + size == b for (a, size), (b, _) in zip(held, held[1:])) and held[0][0] == 0
        assert sum(s for _, s in held) <= 1000 or len(held) == 1
    assert sum(sum(s for _, s in held) <= 500 for held in containers.values()) <= 1
    assert sorted(s for held in containers.values() for _, s in held) == sorted(sizes)


def test_an_empty_store(spark):
    base = scratch_path(spark, "test-batch-empty")
    assert B.open_store(spark, base).files().isEmpty()
    B.append(spark, base, *frames(spark, [], []))
    B.compact(spark, base)
    assert B.open_store(spark, base).places.isEmpty()


def test_merged_stores_hold_the_latest_file_of_each_path_and_each_chunk_once(spark):
    uploads, requests = made_up(5, 70)
    base = scratch_path(spark, "test-merge")
    stores = [f"{base}/{k}" for k in range(4)]
    shares = [([u for u in uploads if u[0] % 3 == k], [q for q in requests if q[0] % 3 == k]) for k in range(3)] + [([], [])]
    for store, share in zip(stores, shares):
        B.append(spark, store, *frames(spark, *share))
    B.compact(spark, stores[0])
    B.compact(spark, stores[1])  # names of containers now repeat between stores
    merged, usage = B.merge(spark, stores[::-1], f"{base}/merged")
    wanted = model(uploads, requests)
    check_store(spark, B.open_store(spark, f"{base}/merged"), wanted)
    held = [model(*share).live for share in shares]
    assert {r.path: r.stores for r in merged.collect()} == {p: sum(p in live for live in held) for p in wanted.live}
    sizes = {r.digest: r["size"] for r in B.open_store(spark, f"{base}/merged").places.collect()}
    before, after = usage.orderBy(F.desc("state")).collect()
    assert after.stored_bytes == sum(sizes.values()) < before.stored_bytes
    with pytest.raises(ValueError):
        B.merge(spark, stores, f"{base}/merged")
