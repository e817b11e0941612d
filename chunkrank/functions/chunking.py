"""Content-defined chunking kernel, run inside Spark tasks via ``mapInArrow``.

For bytes ``t[0..n)`` read as signed values, window width ``m``, modulus ``q``
(a power of two) and maximum chunk size ``mx``::

    h(p) = sum_{j<m} t[p-m+j] * 257^(m-1-j)   (mod q, non-negative)
    scanning p = m .. n-1 with last = 0:
        cut at p when (h(p) == 0 and p - last >= m) or p - last == mx; last = p

Chunks run between 0, the cuts and n; content shorter than ``m`` is one chunk
and empty content has none.

Anchors are found without a sequential hash loop: 257 is odd, hence a unit
modulo 2^32, and q divides 2^32.  With ``P[k] = sum_{i<k} t[i] * 257^-i`` (mod
2^32), ``h(p) = 257^(p-1) * (P[p] - P[p-m])``, so ``h(p) = 0 (mod q)`` exactly
when ``P[p] - P[p-m]`` is a multiple of q.  Prefix sums are taken per block of
the file (blocks overlap by ``m`` bytes), which bounds the kernel's memory for
large files.  Only the choice of cuts, which depends on the previous cut, is a
loop, and it advances one chunk per step.
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BASE = 257
MODULUS_BITS = 32
_MASK = (1 << MODULUS_BITS) - 1
_INV_BASE = pow(BASE, -1, 1 << MODULUS_BITS)
BLOCK_BYTES = 4 * 1024 * 1024


_POWERS = np.empty(0, dtype=np.uint32)


def _inverse_powers(count: int) -> np.ndarray:
    """``257^-i mod 2^32`` for i < count, from a table grown on demand and reused across files."""
    global _POWERS
    if len(_POWERS) < count:
        size = max(count, 1 << 16)
        powers = np.full(size, _INV_BASE, dtype=np.uint32)
        powers[0] = 1
        _POWERS = np.cumprod(powers, dtype=np.uint32)
    return _POWERS[:count]


def anchors(content: bytes, m: int, q: int) -> np.ndarray:
    """Positions p in [m, n-1] whose window hash is 0 modulo q (q a power of two <= 2^30)."""
    n = len(content)
    if n <= m:
        return np.empty(0, dtype=np.int64)
    # Signed bytes, taken modulo 2^32 (two's complement wrap-around).
    data = np.frombuffer(content, dtype=np.int8)
    mask = np.uint32(q - 1)
    found = []
    # Block [start, stop) of positions p; needs bytes [start - m, stop).
    start = m
    while start < n:
        stop = min(n, start + BLOCK_BYTES)
        window = data[start - m:stop].astype(np.uint32)
        weighted = window * _inverse_powers(len(window))
        prefix = np.empty(len(window) + 1, dtype=np.uint32)
        prefix[0] = 0
        np.cumsum(weighted, dtype=np.uint32, out=prefix[1:])
        span = stop - start
        diff = prefix[m:m + span] - prefix[:span]
        hits = np.flatnonzero((diff & mask) == 0)
        found.append(hits.astype(np.int64) + start)
        start = stop
    return np.concatenate(found) if len(found) > 1 else found[0]


def cut_offsets(content: bytes, m: int, q: int, mx: int) -> list:
    """Start offsets of the chunks of ``content``; empty list for empty content."""
    n = len(content)
    if n == 0:
        return []
    points = anchors(content, m, q).tolist()
    starts = [0]
    last = 0
    i = 0
    limit = n - 1
    while True:
        i = bisect_left(points, last + m, i)
        cut = last + mx
        if i < len(points) and points[i] < cut:
            cut = points[i]
        if cut > limit:
            break
        starts.append(cut)
        last = cut
    return starts


def valid_params(m, q, mx) -> bool:
    return (m is not None and q is not None and mx is not None and m > 0 and m % 2 == 0
            and 2 <= q <= (1 << 30) and q & (q - 1) == 0 and mx >= m)


def _chunk_rows(content: bytes, m: int, q: int, mx: int, with_data: bool):
    """``(starts, sizes, digests, pieces)`` of one file's chunks (pieces only with ``with_data``)."""
    starts = cut_offsets(content, m, q, mx)
    ends = starts[1:] + [len(content)]
    view = memoryview(content)
    md5 = hashlib.md5
    digests = [md5(view[a:b]).hexdigest() for a, b in zip(starts, ends)]
    sizes = [b - a for a, b in zip(starts, ends)]
    pieces = [content[a:b] for a, b in zip(starts, ends)] if with_data else None
    return starts, sizes, digests, pieces


def chunk_batches(batches, id_names, with_data: bool, params=None, emit_params: bool = False):
    """``mapInArrow`` body: one output row per chunk of every input row.

    Input columns: the id columns, ``content`` and, unless ``params`` is given,
    ``m``, ``q``, ``max_chunk``.  ``params`` is a list of ``(m, q, max_chunk)``
    applied to every row (and echoed in the output when ``emit_params``).
    """
    for batch in batches:
        cols = batch.to_pydict()
        ids = {k: [] for k in id_names}
        out = {"chunk_no": [], "offset": [], "size": [], "digest": [], "data": [], "m": [], "q": [], "max_chunk": []}
        for r, content in enumerate(cols["content"]):
            if content is None:
                continue
            sets = params if params is not None else [(cols["m"][r], cols["q"][r], cols["max_chunk"][r])]
            for (m, q, mx) in sets:
                if not valid_params(m, q, mx):
                    continue
                starts, sizes, digests, pieces = _chunk_rows(content, m, q, mx, with_data)
                k = len(starts)
                for name in id_names:
                    ids[name].extend([cols[name][r]] * k)
                out["chunk_no"].extend(range(k))
                out["offset"].extend(starts)
                out["size"].extend(sizes)
                out["digest"].extend(digests)
                if with_data:
                    out["data"].extend(pieces)
                if emit_params:
                    out["m"].extend([m] * k)
                    out["q"].extend([q] * k)
                    out["max_chunk"].extend([mx] * k)
        arrays = {k: pa.array(v, type=batch.schema.field(k).type) for k, v in ids.items()}
        arrays["chunk_no"] = pa.array(out["chunk_no"], type=pa.int32())
        arrays["offset"] = pa.array(out["offset"], type=pa.int64())
        arrays["size"] = pa.array(out["size"], type=pa.int32())
        arrays["digest"] = pa.array(out["digest"], type=pa.string())
        if with_data:
            arrays["data"] = pa.array(out["data"], type=pa.binary())
        if emit_params:
            for name in ("m", "q", "max_chunk"):
                arrays[name] = pa.array(out[name], type=pa.int32())
        yield pa.RecordBatch.from_pydict(arrays)


def anchor_batches(batches, id_names):
    """``mapInArrow`` body: one row per anchor position of every input row."""
    for batch in batches:
        cols = batch.to_pydict()
        ids = {k: [] for k in id_names}
        positions = []
        for r, content in enumerate(cols["content"]):
            m, q, mx = cols["m"][r], cols["q"][r], cols["max_chunk"][r]
            if content is None or not valid_params(m, q, mx):
                continue
            found = anchors(content, m, q).tolist()
            positions.extend(found)
            for k in id_names:
                ids[k].extend([cols[k][r]] * len(found))
        arrays = {k: pa.array(v, type=batch.schema.field(k).type) for k, v in ids.items()}
        arrays["position"] = pa.array(positions, type=pa.int64())
        yield pa.RecordBatch.from_pydict(arrays)


# Executors receive these kernels by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
