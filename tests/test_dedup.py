"""The file store: golden lifecycle, packs, and every order-dependent job against a sequential model."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from chunkrank.operators import dedup as D
from chunkrank.plans import dedup_jobs as DJ
from chunkrank.sources.tables import FILE_REQUESTS, FILE_UPLOADS
from store_model import chunks_of, dedupe, replay, valid

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def made_up_commands():
    """Made-up upload and request commands that exercise every rule (not real client data)."""
    log1 = b"line one\n" * 300
    log2 = log1 + b"line two\n" * 200
    shared = bytes(range(256)) * 20
    uploads = [
        (1, "a", b"\x01" * 20, 4, 8, 8, at(0)),
        (2, "b", b"\x01" * 16, 4, 8, 8, at(1)),
        (3, "c", b"\x00" * 10, 4, 8, 8, at(2)),
        (4, "logs/current.log", log1, 16, 64, 256, at(3)),
        (5, "logs/current.log", log2, 16, 64, 256, at(30)),
        (5, "logs/current.log", log2, 16, 64, 256, at(30)),          # redelivered
        (6, "A", b"\x01" * 20, 4, 8, 8, at(3)),                        # same time as 4, other path
        (7, "a ", shared, 32, 512, 1024, at(4)),                       # trailing space: another file
        (8, "./a", shared + b"tail", 32, 512, 1024, at(5)),
        (9, "bad-m", b"xyz", 3, 8, 8, at(6)),
        (10, "bad-q", b"xyz", 4, 6, 8, at(6)),
        (11, "bad-max", b"xyz", 8, 8, 4, at(6)),
        (12, "null", None, 4, 8, 8, at(6)),
        (13, "empty", b"", 4, 8, 8, at(7)),
        (14, "a", shared, 32, 128, 1024, at(50)),                      # re-upload of "a"
        (15, "late", log1, 16, 64, 256, at(1.5)),                      # arrives late in row order
        (16, "b", b"\x02" * 40, 4, 8, 8, at(80)),
        (17, "tie", b"\x03" * 30, 4, 8, 8, at(60)),
    ]
    requests = [
        (101, "download", "a", at(0.5)),
        (102, "delete", "b", at(1.5)),
        (103, "download", "b", at(1.6)),
        (104, "Download", "a", at(2)),
        (105, "delete", "missing", at(2)),
        (106, "download", "logs/current.log", at(30)),               # same time as upload 5: upload first
        (107, "delete", "tie", at(60)),                              # same time as upload 17: upload first
        (108, "remove", "c", at(61)),
        (109, "download", "a", at(70)),
        (109, "download", "a", at(70)),                              # redelivered
        (110, "delete", "A", at(75)),
        (111, "download", "A", at(76)),
    ]
    return uploads, requests


def write_folder(spark, uploads, requests) -> str:
    folder = tempfile.mkdtemp(prefix="chunkrank-made-up-")
    spark.createDataFrame(uploads, FILE_UPLOADS).coalesce(1).write.parquet(f"{folder}/file_uploads.parquet")
    spark.createDataFrame(requests, FILE_REQUESTS).coalesce(1).write.parquet(f"{folder}/file_requests.parquet")
    return folder


def as_dicts(rows, schema):
    return [dict(zip(schema.fieldNames(), r)) for r in rows]


@pytest.fixture(scope="module")
def made_up(spark):
    uploads, requests = made_up_commands()
    return write_folder(spark, uploads, requests), as_dicts(uploads, FILE_UPLOADS), as_dicts(requests, FILE_REQUESTS)


@pytest.fixture(scope="module")
def odd(odd_dir):
    ups = pq.read_table(os.path.join(odd_dir, "file_uploads.parquet")).to_pylist()
    reqs = pq.read_table(os.path.join(odd_dir, "file_requests.parquet")).to_pylist()
    return odd_dir, ups, reqs


@pytest.fixture(params=["made_up", "odd"])
def case(request, made_up, odd):
    return made_up if request.param == "made_up" else odd


# ------------------------------------------------------------ golden cases


# ------------------------------------------------------------ against the sequential model

def test_upload_report_matches_model(spark, case):
    folder, ups, _ = case
    model, _ = replay(ups, [])
    got = sorted(tuple(r) for r in DJ.dedup_upload_report(spark, folder).drop("ratio").collect())
    assert got == sorted(model.report)


def test_assign_packs_matches_model(spark, case):
    folder, ups, _ = case
    model, _ = replay(ups, [])
    got = sorted(tuple(r) for r in DJ.assign_packs(spark, folder).collect())
    assert got == sorted(model.packs)


def test_daily_growth_matches_model(spark, case):
    folder, ups, reqs = case
    _, days = replay(ups, reqs)
    got = {r.day: (r.files, r.logical_bytes, r.unique_bytes) for r in DJ.daily_store_growth(spark, folder).collect()}
    first, last = min(days), max(days)
    assert min(got) == first and max(got) == last and len(got) == (last - first).days + 1
    carried = None
    for d in sorted(got):
        carried = days.get(d, carried)
        assert got[d] == carried, d


def test_command_replay_matches_model(spark, case):
    folder, ups, reqs = case
    model, _ = replay(ups, reqs)
    got = {r.path: (r.upload_id, r.size, r.n_chunks) for r in DJ.dedup_command_replay_job(spark, folder).collect()}
    assert got == {p: (u, size, len(ch)) for p, (u, size, ch) in model.live.items()}


def test_download_job_matches_model(spark, case):
    folder, ups, reqs = case
    model, _ = replay(ups, reqs)
    got = {r.request_id: (r.path, bytes(r.content)) for r in DJ.dedup_download_job(spark, folder).collect()}
    assert got == model.downloads


def test_live_store_queries(spark, case):
    folder, ups, reqs = case
    model, _ = replay(ups, [])
    live = model.live
    refs = {}
    for _, _, ch in live.values():
        for d, _ in ch:
            refs[d] = refs.get(d, 0) + 1
    got = {r.digest: r.ref_count for r in DJ.chunk_ref_counts(spark, folder).collect()}
    assert got == refs
    stats = DJ.dedup_stats(spark, folder).first()
    files, lc, uc, lb, ub = model.totals()
    assert (stats.files, stats.logical_chunks, stats.unique_chunks, stats.logical_bytes, stats.unique_bytes) == \
        (files, lc, uc, lb, ub)
    current = {}
    for upload_id, digest, pack_no, _, _ in model.packs:
        current[digest] = (upload_id, pack_no)
    assert stats.live_packs == len({current[d] for d in refs})
    recipes = DJ.file_recipes(spark, folder).collect()
    assert sorted((r.path, r.chunk_no, r.digest) for r in recipes) == sorted(
        (p, i, d) for p, (_, _, ch) in live.items() for i, (d, _) in enumerate(ch))
    assert all(r.ok for r in DJ.restore_identity_audit(spark, folder).collect())
    ever = {d for u in dedupe(ups, "upload_id") if valid(u) for _, _, _, d, _ in chunks_of(u)}
    assert {r.digest for r in DJ.collect_garbage(spark, folder).collect()} == ever - set(refs)


def test_incremental_equals_batch(spark, case):
    folder, _, _ = case
    inc = sorted(tuple(r) for r in DJ.incremental_ingest(spark, folder).collect())
    refs = DJ.chunk_ref_counts(spark, folder)
    sizes = DJ.file_recipes(spark, folder).select("digest", "size").distinct()
    batch = sorted(tuple(r) for r in refs.join(sizes, "digest").select("digest", "size", "ref_count").collect())
    assert inc == batch


def test_restore_files_byte_for_byte(spark, case):
    folder, ups, reqs = case
    model, _ = replay(ups, [])
    wanted = {r["path"] for r in reqs if r["action"] == "download"}
    got = {r.path: bytes(r.content) for r in DJ.restore_files(spark, folder).collect()}
    assert got == {p: model.contents[u] for p, (u, _, _) in model.live.items() if p in wanted}
    written = {r.path: (r.size, r.content_md5) for r in DJ.write_restored_files(spark, folder).collect()}
    assert written == {p: (len(c), hashlib.md5(c).hexdigest()) for p, c in got.items()}


def test_validation(spark, made_up):
    folder, _, _ = made_up
    got = {(r.upload_id, r.reason) for r in DJ.upload_validation(spark, folder).collect()}
    assert got == {(9, "bad_m"), (10, "bad_q"), (11, "bad_max"), (12, "null_content")}
    got = {(r.request_id, r.reason) for r in DJ.request_validation(spark, folder).collect()}
    assert got == {(104, "unknown_action"), (105, "unknown_path"), (108, "unknown_action")}


def test_near_duplicates_match_brute_force(spark, case):
    folder, ups, _ = case
    model, _ = replay(ups, [])
    sets = {p: {d for d, _ in ch} for p, (_, _, ch) in model.live.items() if ch}
    expected = {}
    for a, b in itertools.combinations(sorted(sets, key=lambda s: s.encode()), 2):
        inter = len(sets[a] & sets[b])
        jac = inter / len(sets[a] | sets[b])
        if jac >= 0.5:
            expected[(a, b)] = (inter, jac)
    got = {(r.path_a, r.path_b): (r.shared, r.jaccard) for r in DJ.near_duplicate_files(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-12 for k in got)
    approx = {(r.path_a, r.path_b): r.jaccard_estimate for r in DJ.minhash_near_duplicates(spark, folder).collect()}
    strong = {k for k, (_, j) in expected.items() if j >= 0.7}
    assert len(strong - approx.keys()) <= 0.02 * max(1, len(strong))
    for k, est in approx.items():
        inter = len(sets[k[0]] & sets[k[1]])
        exact = inter / len(sets[k[0]] | sets[k[1]])
        assert exact >= 0.3 and abs(est - exact) <= 0.1


def test_many_stretches_of_a_large_content_are_cut_in_a_short_time(spark):
    import time
    content = bytes(range(256)) * (1 << 16)  # copying its 16 MB for each stretch would take minutes
    contents = spark.createDataFrame([(1, bytearray(content))], "id int, content binary")
    wanted = spark.range(50_000).selectExpr("1 as id", "id * 300 as offset", "300 as size")
    begun = time.monotonic()
    found = D.cut_out(contents, wanted, ["id"]).selectExpr("offset", "md5(data) as digest").collect()
    assert time.monotonic() - begun < 30
    assert {r.offset: r.digest for r in found} == {k * 300: hashlib.md5(content[k * 300:k * 300 + 300]).hexdigest() for k in range(50_000)}
