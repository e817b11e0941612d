"""Archives cut in blocks against one pass over all bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chunkrank.functions.chunking import cut_offsets
from chunkrank.operators import archive as A
from chunkrank.session import scratch_path

R = random.Random(4)
CONTENTS = {
    "random": R.randbytes(30_000),
    "repeats": b"".join(R.choices([R.randbytes(300), R.randbytes(900)], k=60)),
    "zeros": bytes(9000),
    "no anchor": b"\x01" * 9001,
    "mixed": bytes(2500) + R.randbytes(2500) + b"\x01" * 5000 + R.randbytes(100),
    "short": b"abc",
}


@pytest.mark.parametrize("name", CONTENTS)
@pytest.mark.parametrize("size", [1, 70, 1000, 50_000])
def test_blocks_know_where_the_last_cut_lies(name, size):
    content, (m, q, largest) = CONTENTS[name][:4000 if size == 1 else None], (16, 32, 200)
    cuts = np.array(cut_offsets(content, m, q, largest))
    entry = 0
    for start in range(0, len(content), size):
        lead, end = min(start, largest), min(len(content), start + size)
        exits = A.block_exits(content[start - lead:end], lead, m, q, largest)
        entry = int(exits[min(entry, len(exits) - 1)])
        assert end - entry == cuts[cuts < end].max(), start


def test_cuts_of_all_entries_soon_fall_together(monkeypatch):
    steps, step = [], A.next_cuts
    monkeypatch.setattr(A, "next_cuts", lambda *a: steps.append(1) or step(*a))
    content = random.Random(9).randbytes(200_000)
    assert len(A.block_exits(content, 4096, 64, 512, 4096)) == 1 and len(steps) < 50


@pytest.mark.parametrize(("block", "chained"), [(90, 7), (4096, 3), (1 << 20, 1024)])
def test_an_uploaded_archive_is_cut_as_in_one_pass(spark, monkeypatch, block, chained):
    monkeypatch.setattr(A, "CHAINED_BLOCKS", chained)
    texts = [(k, bytearray(c)) for k, c in enumerate([b"", *(CONTENTS[n][:6000] for n in CONTENTS), b"", CONTENTS["random"][:6000]])]
    whole = b"".join(bytes(c) for _, c in texts)
    base = scratch_path(spark, "test-archive")
    pieces = A.archive_pieces(spark.createDataFrame(texts, "id long, data binary").repartition(3), "id")
    found = sorted(tuple(r) for r in A.upload_archive(pieces, base, 16, 32, 200, block).collect())
    starts = cut_offsets(whole, 16, 32, 200)
    digests = [hashlib.md5(whole[a:b]).hexdigest() for a, b in zip(starts, [*starts[1:], len(whole)])]
    assert found == [(a, b - a, d, starts[digests.index(d)]) for a, b, d in zip(starts, [*starts[1:], len(whole)], digests)]
    assert spark.read.parquet(f"{base}/chunks").count() == len(set(digests))
    totals = spark.read.parquet(f"{base}/totals").first()
    assert (totals.files, totals.logical_bytes, totals.unique_chunks) == (1, len(whole), len(set(digests)))


def test_an_archive_without_bytes(spark):
    pieces = A.archive_pieces(spark.createDataFrame([(1, bytearray())], "id long, data binary"), "id")
    assert A.upload_archive(pieces, scratch_path(spark, "test-archive-empty"), 16, 32, 200).isEmpty()
