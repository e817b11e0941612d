"""Store reports and stream jobs against brute-force evaluations of their definitions."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from chunkrank.functions import chunking
from chunkrank.plans import dedup_jobs as DJ
from store_model import chunks_of, dedupe, micros, replay, valid
from test_dedup import made_up_commands, write_folder

CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folders(spark, odd_dir):
    uploads, requests = made_up_commands()
    made = write_folder(spark, uploads, requests)
    return {"made_up": made, "odd": odd_dir}


@pytest.fixture(params=["made_up", "odd"])
def folder(request, folders):
    return folders[request.param]


def utc(rows, field):
    for r in rows:
        ts = r[field]
        if ts is not None:
            r[field] = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)
    return rows


def load(folder):
    ups = dedupe(pq.read_table(os.path.join(folder, "file_uploads.parquet")).to_pylist(), "upload_id")
    reqs = dedupe(pq.read_table(os.path.join(folder, "file_requests.parquet")).to_pylist(), "request_id")
    return utc(ups, "uploaded_at"), utc(reqs, "requested_at")


def order(u):
    return (micros(u["uploaded_at"]), u["upload_id"])


def live_uploads(ups):
    latest = {}
    for u in sorted((u for u in ups if valid(u)), key=order):
        latest[u["path"]] = u
    return latest


def test_unique_chunks_first_occurrence(spark, folder):
    ups, _ = load(folder)
    expected = {}
    for u in sorted((u for u in ups if valid(u)), key=order):
        for no, _, size, d, data in chunks_of(u):
            if d not in expected:
                expected[d] = [size, data, u["upload_id"], no, 0]
            expected[d][4] += 1
    got = {r.digest: [r.size, bytes(r.data), r.first_upload_id, r.first_chunk_no, r.occurrences]
           for r in DJ.unique_chunks(spark, folder).collect()}
    assert got == expected


def test_rolling_anchors(spark, folder):
    ups, _ = load(folder)
    expected = {(u["upload_id"], int(p)) for u in ups if valid(u)
                for p in chunking.anchors(u["content"], u["m"], u["q"])}
    assert {(r.upload_id, r.position) for r in DJ.rolling_anchors(spark, folder).collect()} == expected


def test_classify_new_chunks(spark, folder):
    ups, _ = load(folder)
    before = [u for u in ups if valid(u) and u["uploaded_at"] < CUTOFF]
    store = {d for u in live_uploads(before).values() for _, _, _, d, _ in chunks_of(u)}
    seen, expected = set(), {}
    for u in sorted((u for u in ups if valid(u) and u["uploaded_at"] >= CUTOFF), key=order):
        for no, _, _, d, _ in chunks_of(u):
            expected[(u["upload_id"], no)] = (d, d not in store and d not in seen)
            seen.add(d)
    got = {(r.upload_id, r.chunk_no): (r.digest, r.is_new) for r in DJ.classify_new_chunks(spark, folder).collect()}
    assert got == expected


def test_live_chunk_reports(spark, folder):
    ups, _ = load(folder)
    live = live_uploads(ups)
    rows = [(p, u, no, size, d) for p, u in live.items() for no, _, size, d, _ in chunks_of(u)]
    hist = {}
    for _, _, _, size, d in rows:
        b = size.bit_length() - 1
        h = hist.setdefault(b, [0, set(), 0])
        h[0] += 1
        h[1].add(d)
        h[2] += size
    got = {r.bucket: (r.logical_chunks, r.unique_chunks, r.logical_bytes)
           for r in DJ.chunk_size_histogram(spark, folder).collect()}
    assert got == {b: (c, len(s), n) for b, (c, s, n) in hist.items()}

    refs, users, sizes = {}, {}, {}
    for p, _, _, size, d in rows:
        refs[d] = refs.get(d, 0) + 1
        users.setdefault(d, set()).add(p)
        sizes[d] = size
    ranked = sorted(refs, key=lambda d: (-refs[d], d))[:50]
    got = [(r.rank_no, r.digest, r.size, r.ref_count, r.n_files) for r in
           sorted(DJ.top_shared_chunks(spark, folder).collect(), key=lambda r: r.rank_no)]
    assert got == [(i + 1, d, sizes[d], refs[d], len(users[d])) for i, d in enumerate(ranked)]

    owner = {}
    for p, u, no, size, d in sorted(rows, key=lambda r: (order(r[1]), r[2])):
        owner.setdefault(d, (p.split("/")[0], size))
    usage = {}
    for p, u in live.items():
        e = usage.setdefault(p.split("/")[0], [0, 0, 0])
        e[0] += 1
        e[1] += len(u["content"])
    for directory, size in owner.values():
        usage[directory][2] += size
    got = {r.directory: [r.files, r.logical_bytes, r.owned_bytes]
           for r in DJ.directory_storage_usage(spark, folder).collect()}
    assert got == usage


def test_folder_delete_savings(spark, folder):
    ups, _ = load(folder)
    live = live_uploads(ups)
    inside = {p: {p[:i + 1] for i, c in enumerate(p) if c == "/"} for p in live}
    users, expected = {}, {f: [0, 0, 0] for folders in inside.values() for f in folders}
    for path, u in live.items():
        for f in inside[path]:
            expected[f][0] += 1
            expected[f][1] += len(u["content"])
        for _, _, size, digest, _ in chunks_of(u):
            users.setdefault(digest, (size, set()))[1].add(path)
    for size, paths in users.values():
        for f in set.intersection(*(inside[p] for p in paths)):
            expected[f][2] += size
    got = {r.folder: [r.files, r.logical_bytes, r.freed_bytes] for r in DJ.folder_delete_savings(spark, folder).collect()}
    assert got == expected


def test_path_version_savings(spark, folder):
    ups, _ = load(folder)
    by_path = {}
    for u in ups:
        if valid(u):
            by_path.setdefault(u["path"], []).append(u)
    expected = {}
    for p, vs in by_path.items():
        if len(vs) >= 2:
            uniq = {d: s for u in vs for _, _, s, d, _ in chunks_of(u)}
            logical = sum(len(u["content"]) for u in vs)
            unique = sum(uniq.values())
            ratio = None if unique == 0 else (200 * logical + unique) // (2 * unique) / 100
            expected[p] = (len(vs), logical, unique, ratio)
    got = {r.path: (r.versions, r.logical_bytes, r.unique_bytes, r.ratio)
           for r in DJ.path_version_savings(spark, folder).collect()}
    assert got == expected


def test_dedup_ratio_by_params(spark, folder):
    ups, _ = load(folder)
    live = live_uploads(ups).values()
    sets = {(u["m"], u["q"], u["max_chunk"]) for u in ups if valid(u)}
    expected = {}
    for m, q, mx in sets:
        uniq, n, logical = {}, 0, 0
        for u in live:
            for _, _, s, d, _ in chunks_of(dict(u, m=m, q=q, max_chunk=mx)):
                uniq[d] = s
                n += 1
                logical += s
        unique = sum(uniq.values())
        ratio = None if unique == 0 else (200 * logical + unique) // (2 * unique) / 100
        expected[(m, q, mx)] = (n, len(uniq), logical, unique, ratio)
    got = {(r.m, r.q, r.max_chunk): (r.chunks, r.unique_chunks, r.logical_bytes, r.unique_bytes, r.ratio)
           for r in DJ.dedup_ratio_by_params(spark, folder).collect()}
    assert got == expected


def test_pack_usage_and_deletes(spark, folder):
    ups, reqs = load(folder)
    model, _ = replay(ups, [])
    refs = {}
    for _, _, ch in model.live.values():
        for d, _ in ch:
            refs[d] = refs.get(d, 0) + 1
    current, packs = {}, {}
    for upload_id, d, pack_no, _, size in model.packs:
        current[d] = (upload_id, pack_no)
        e = packs.setdefault((upload_id, pack_no), [0, 0, 0])
        e[0] += 1
        e[1] += size
    for d, key in current.items():
        packs[key][2] += refs.get(d, 0)
    got = {(r.upload_id, r.pack_no): [r.chunks, r.bytes, r.ref_count] for r in DJ.pack_usage(spark, folder).collect()}
    assert got == packs
    gone = {r["path"] for r in reqs if r["action"] == "delete"}
    remaining = {p: v for p, v in model.live.items() if p not in gone}
    left_refs = {}
    for _, _, ch in remaining.values():
        for d, s in ch:
            left_refs[d] = (s, left_refs.get(d, (s, 0))[1] + 1)
    got = {r.digest: (r.size, r.ref_count) for r in DJ.dedup_delete_job(spark, folder).collect()}
    assert got == left_refs
    users = {}
    for p, (_, _, ch) in remaining.items():
        for d, _ in ch:
            users.setdefault(d, set()).add(p)
    got = {r.path: (r.upload_id, r.n_chunks, r.shared_chunks) for r in DJ.delete_files(spark, folder).collect()}
    assert got == {p: (u, len(ch), sum(1 for d, _ in ch if len(users[d]) > 1)) for p, (u, _, ch) in remaining.items()}


def test_upload_job_and_store_round_trip(spark, folder):
    ups, _ = load(folder)
    model, _ = replay(ups, [])
    got = {r.path: (r.upload_id, r.size, r.n_chunks) for r in DJ.dedup_upload_job(spark, folder).collect()}
    assert got == {p: (u, size, len(ch)) for p, (u, size, ch) in model.live.items()}
    tables = {r.table_name: (r.rows, r.content_hash_equal) for r in DJ.save_and_load_store(spark, folder).collect()}
    assert set(tables) == {"catalog", "recipes", "unique_chunks", "packs"}
    assert all(ok for _, ok in tables.values())
    assert tables["catalog"][0] == len(model.live)
    assert tables["packs"][0] == len(model.packs)


def test_exact_duplicates_and_approx_count(spark, folder):
    ups, _ = load(folder)
    groups = {}
    for p, u in live_uploads(ups).items():
        groups.setdefault(hashlib.md5(u["content"]).hexdigest(), []).append(p)
    expected = {k: sorted(v, key=lambda s: s.encode()) for k, v in groups.items() if len(v) >= 2}
    got = {r.content_md5: list(r.paths) for r in DJ.exact_duplicate_files(spark, folder).collect()}
    assert got == expected
    digests = [d for u in ups if valid(u) for _, _, _, d, _ in chunks_of(u)]
    row = DJ.approx_distinct_chunks(spark, folder).first()
    assert row.total_chunks == len(digests)
    assert abs(row.distinct_chunks_estimate - len(set(digests))) <= 0.02 * len(set(digests))


def test_pages_host_rule(spark):
    from chunkrank.plans.dedup_jobs import url_host
    urls = ["https://Example.COM/a", "http://h:8080/x", "ftp://only", "no-scheme/path", "https://", None,
            "https://first.example/go?to=http://second.example/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.h for r in df.select(url_host().alias("h")).collect()] == \
        ["example.com", "h", "only", None, "", None, "first.example"]


def test_pack_compaction_plan(spark, folder):
    ups, _ = load(folder)
    model, _ = replay(ups, [])
    refs = {d for _, _, ch in model.live.values() for d, _ in ch}
    current, total = {}, {}
    for upload_id, d, pack_no, _, size in model.packs:
        current[d] = (upload_id, pack_no)
        total[(upload_id, pack_no)] = total.get((upload_id, pack_no), 0) + size
    live = {k: 0 for k in total}
    for upload_id, d, pack_no, _, size in model.packs:
        if d in refs and current[d] == (upload_id, pack_no):
            live[(upload_id, pack_no)] += size
    got = {(r.upload_id, r.pack_no): (r.bytes, r.live_bytes, r.dead_bytes)
           for r in DJ.pack_compaction_plan(spark, folder).collect()}
    assert got == {k: (total[k], live[k], total[k] - live[k]) for k in total}
