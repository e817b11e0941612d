"""Content-defined chunking: golden cuts, brute-force agreement, blocks and Spark wiring."""

from __future__ import annotations

import random

import pytest

from chunkrank.functions import chunking
from store_model import brute_cuts

GOLDEN = [
    (b"\x00" * 10, 4, 8, 8, [0, 4, 8]),          # minimum size, short tail
    (b"\x01" * 20, 4, 8, 8, [0, 8, 16]),         # forced cuts
    (b"\x01" * 16, 4, 8, 8, [0, 8]),             # no empty tail
    (b"abcd", 4, 8, 8, [0]),                     # length equal to m
    (b"the quick brown fox jumps over the lazy dog", 4, 8, 16, [0, 11, 26, 39]),
    (b"Xthe quick brown fox jumps over the lazy dog", 4, 8, 16, [0, 12, 27, 40]),
    (bytes([0xFF, 1, 1, 1, 1]), 2, 512, 4, [0, 4]),  # signed bytes matter for q > 256
    (b"ab", 4, 8, 8, [0]),                       # shorter than m: one chunk
    (b"", 4, 8, 8, []),                          # empty: no chunk
]


@pytest.mark.parametrize("data,m,q,mx,expected", GOLDEN)
def test_golden_cuts(data, m, q, mx, expected):
    assert chunking.cut_offsets(data, m, q, mx) == expected


def test_agrees_with_brute_force_on_random_bytes():
    rng = random.Random(7)
    for _ in range(400):
        n = rng.randint(0, 260)
        m = rng.choice([2, 4, 6, 8, 16])
        q = rng.choice([2, 4, 8, 64, 256, 512, 4096, 1 << 20, 1 << 30])
        mx = m * rng.randint(1, 5)
        alphabet = [0, 1, 127, 128, 255, rng.randint(0, 255)]
        data = bytes(rng.choice(alphabet) for _ in range(n))
        assert chunking.cut_offsets(data, m, q, mx) == brute_cuts(data, m, q, mx), (n, m, q, mx)


def test_block_boundaries_do_not_change_anchors(monkeypatch):
    rng = random.Random(3)
    data = bytes(rng.randint(0, 255) for _ in range(5000))
    whole = chunking.anchors(data, 16, 64).tolist()
    monkeypatch.setattr(chunking, "BLOCK_BYTES", 37)
    assert chunking.anchors(data, 16, 64).tolist() == whole
    assert whole == [p for p in range(16, len(data))
                     if sum((b - 256 if b > 127 else b) * 257 ** (15 - j)
                            for j, b in enumerate(data[p - 16:p])) % 64 == 0]


def test_chunks_tile_content():
    rng = random.Random(11)
    data = bytes(rng.randint(0, 255) for _ in range(3000))
    starts = chunking.cut_offsets(data, 8, 32, 64)
    sizes = [b - a for a, b in zip(starts, starts[1:] + [len(data)])]
    assert sum(sizes) == len(data) and all(0 < s <= 64 for s in sizes)
    assert all(s >= 8 for s in sizes[:-1])


def test_spark_chunking_matches_kernel(spark):
    from chunkrank.operators import dedup as D
    rows = [(1, b"\x01" * 20, 4, 8, 8), (2, b"", 4, 8, 8), (3, None, 4, 8, 8), (4, b"abc", 3, 8, 8),
            (5, b"the quick brown fox jumps over the lazy dog", 4, 8, 16)]
    df = spark.createDataFrame(rows, "upload_id long, content binary, m int, q int, max_chunk int")
    got = sorted((r.upload_id, r.chunk_no, r.offset, r.size) for r in D.chunk_files(df).collect())
    assert got == [(1, 0, 0, 8), (1, 1, 8, 8), (1, 2, 16, 4),
                   (5, 0, 0, 11), (5, 1, 11, 15), (5, 2, 26, 13), (5, 3, 39, 4)]
    digests = {r.digest for r in D.chunk_files(df).where("upload_id = 1").collect()}
    assert "8afef86de3b0eff1ded7591aa5ff2769" in digests


def test_documents_totals(spark, mid_dir):
    from chunkrank.plans import dedup_jobs
    row = dedup_jobs.documents_chunk_dedup(spark, mid_dir).first()
    assert (row.chunks, row.unique_chunks, row.logical_bytes, row.unique_bytes, row.ratio) == \
        (29066, 25444, 2472458, 2184402, 1.13)


def test_last_position_is_never_an_anchor():
    # Every window of zeros hashes to 0; position n must still not be reported.
    assert chunking.anchors(b"\x00" * 12, 4, 8).tolist() == list(range(4, 12))
