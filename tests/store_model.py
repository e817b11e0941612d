"""A brute-force, one-command-at-a-time model of the deduplicating store, for tests.

It follows the rules literally (sequential cuts from the window hash, a dict of
live files, a set of stored digests) so the Spark jobs, which compute the same
answers with set operations, can be checked against it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib

CAPACITY = 1_048_576


def signed(b: int) -> int:
    return b - 256 if b > 127 else b


def brute_cuts(data: bytes, m: int, q: int, mx: int) -> list:
    """Chunk start offsets by evaluating the window hash at every position."""
    n = len(data)
    if n == 0:
        return []
    t = [signed(b) for b in data]
    starts, last = [0], 0
    for p in range(m, n):
        h = 0
        for j in range(m):
            h = h * 257 + t[p - m + j]
        h %= q
        if (h == 0 and p - last >= m) or p - last == mx:
            starts.append(p)
            last = p
    return starts


def valid(u: dict) -> bool:
    m, q, mx = u["m"], u["q"], u["max_chunk"]
    return (u["content"] is not None and m is not None and m > 0 and m % 2 == 0 and q is not None
            and 2 <= q <= 1 << 30 and q & (q - 1) == 0 and mx is not None and mx >= m)


def chunks_of(u: dict, cut=None) -> list:
    """``[(chunk_no, offset, size, digest, data)]`` of a valid upload."""
    from chunkrank.functions.chunking import cut_offsets
    cut = cut or cut_offsets
    data = u["content"]
    starts = cut(data, u["m"], u["q"], u["max_chunk"])
    ends = starts[1:] + [len(data)]
    return [(i, a, b - a, hashlib.md5(data[a:b]).hexdigest(), data[a:b]) for i, (a, b) in enumerate(zip(starts, ends))]


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1_000_000))


class Model:
    def __init__(self):
        self.live = {}          # path -> (upload_id, size, [(digest, size)])
        self.chunk_bytes = {}   # digest -> bytes
        self.packs = []         # (upload_id, digest, pack_no, pack_offset, size)
        self.report = []        # (upload_id, files, lc, uc, lb, ub)
        self.downloads = {}     # request_id -> (path, content)
        self.unknown_deletes = []
        self.contents = {}      # upload_id -> content

    def stored(self) -> set:
        return {d for (_, _, ch) in self.live.values() for d, _ in ch}

    def totals(self):
        files = len(self.live)
        lc = sum(len(ch) for _, _, ch in self.live.values())
        lb = sum(s for _, _, ch in self.live.values() for _, s in ch)
        uniq = {}
        for _, _, ch in self.live.values():
            for d, s in ch:
                uniq[d] = s
        return files, lc, len(uniq), lb, sum(uniq.values())

    def upload(self, u: dict) -> None:
        if not valid(u):
            return
        chunks = chunks_of(u)
        before = self.stored()
        seen, new = set(), []
        for no, off, size, d, data in chunks:
            self.chunk_bytes.setdefault(d, data)
            if d not in before and d not in seen:
                new.append((d, size))
            seen.add(d)
        pack, used = 0, 0
        for i, (d, size) in enumerate(new):
            if i > 0 and used + size > CAPACITY:
                pack, used = pack + 1, 0
            self.packs.append((u["upload_id"], d, pack, used, size))
            used += size
        self.live[u["path"]] = (u["upload_id"], len(u["content"]), [(d, s) for _, _, s, d, _ in chunks])
        self.contents[u["upload_id"]] = u["content"]
        self.report.append((u["upload_id"],) + self.totals())

    def delete(self, r: dict) -> None:
        if r["path"] in self.live:
            del self.live[r["path"]]
        else:
            self.unknown_deletes.append(r["request_id"])

    def download(self, r: dict) -> None:
        if r["path"] in self.live:
            upload_id = self.live[r["path"]][0]
            self.downloads[r["request_id"]] = (r["path"], self.contents[upload_id])


def dedupe(rows: list, key: str) -> list:
    out = {}
    for r in rows:
        out.setdefault(r[key], r)
    return list(out.values())


def replay(uploads: list, requests: list, day_end=None) -> tuple:
    """Apply commands in order; returns the model and end-of-day totals ``{date: (files, lb, ub)}``."""
    cmds = [((micros(u["uploaded_at"]), 0, u["upload_id"]), "upload", u) for u in dedupe(uploads, "upload_id")]
    for r in dedupe(requests, "request_id"):
        if r["action"] in ("delete", "download"):
            cmds.append(((micros(r["requested_at"]), 1, r["request_id"]), r["action"], r))
    cmds.sort(key=lambda c: c[0])
    model = Model()
    days = {}
    for key, kind, row in cmds:
        getattr(model, kind)(row)
        day = dt.datetime.fromtimestamp(key[0] / 1e6, tz=dt.timezone.utc).date()
        f, _, _, lb, ub = model.totals()
        days[day] = (f, lb, ub)
    return model, days
