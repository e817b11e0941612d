"""Word and shingle hashes of whole texts, computed for many documents at a time.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
shingle is ``n`` consecutive words; a text with fewer words, but at least one,
is a single shingle.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1_000_000
U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> U(33))
    h = h * U(0xFF51AFD7ED558CCD)
    h = h ^ (h >> U(33))
    h = h * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


WORD = np.ones(256, bool)
WORD[[9, 10, 11, 12, 13, 32]] = False
BYTE = mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))
BYTE[65:91] = BYTE[97:123]
BYTE[~WORD] = 0
BASE, BASE_INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(0, U), np.ones(0, U)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return [p[:n] for p in _powers]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a byte array."""
    inside = np.concatenate(([False], WORD[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE[data] * power[:-1], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * inverse[starts])


def combine(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes."""
    last = len(words) - n + 1
    out = words[:last] + U(n)
    for k in range(1, n):
        out = mix(out * U(0x9E3779B97F4A7C15) + words[k:last + k])
    return out


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``SLICE_BYTES`` together."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"") + 1
        if held >= SLICE_BYTES:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def shingle_runs(texts: list[bytes | None], n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice: its first text's index, the shingles of all its texts in order, and where each text's begin.

    The third item has one entry more than the slice has texts.
    """
    for begin, end in slices(texts):
        part = [t or b"" for t in texts[begin:end]]
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part])))
        starts, words = word_hashes(data)
        first = np.searchsorted(starts, offsets)
        counts = np.diff(first)
        if len(words) >= n:
            runs = combine(words, n)
            keep = np.ones(len(words), bool)  # a text's last n - 1 words begin no shingle
            for k in range(1, n):
                keep[(first[1:] - k)[counts >= k]] = False
            runs = np.concatenate((runs, np.zeros(n - 1, U)))
        else:
            keep, runs = np.zeros(len(words), bool), np.zeros(len(words), U)
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            keep[first[i]] = True
            runs[first[i]] = combine(words[first[i]:first[i + 1]], int(counts[i]))[0]
        kept = np.concatenate(([0], np.cumsum(keep)))
        yield begin, runs[keep], kept[first]


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; empty for texts without words."""
    for _, runs, first in shingle_runs(texts, n):
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(runs[a:b])
