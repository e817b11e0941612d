"""Random draws that anyone can repeat: taken from the MD5 of a text, for many walkers at a time (runs in Spark tasks).

The texts are short enough for a single block of the hash, so its 64 steps are
done on arrays with an item for each text, several times faster than one by one.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

W = np.uint32
START = [0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476]
SINES = [int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)]
MIXED = [lambda b, c, d: d ^ (b & (c ^ d)), lambda b, c, d: c ^ (d & (b ^ c)), lambda b, c, d: b ^ c ^ d, lambda b, c, d: c ^ (b | ~d)]
TURNS = [[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]]
#: Texts hashed together, so that all arrays stay in a processor's cache, and walkers moved together.
HASHED, MOVED = 16_384, 500_000


def md5_words(words: np.ndarray, size: int) -> list[np.ndarray]:
    """The MD5 of texts of ``size`` bytes, under 56, as four 32-bit words each.

    ``words`` has the first words of all texts in its rows, with the byte 0x80 behind each text.
    """
    a, b, c, d = (np.full(words.shape[1], s, W) for s in START)
    for i in range(64):
        kind = i // 16
        at = (i, 5 * i + 1, 3 * i + 5, 7 * i)[kind] % 16
        f = MIXED[kind](b, c, d)
        f += a
        f += W((SINES[i] + (8 * size if at == 14 else 0)) & 0xFFFFFFFF)
        if at < len(words):
            f += words[at]
        turn = TURNS[kind][i % 4]
        a, d, c, b = d, c, b, b + ((f << W(turn)) | (f >> W(32 - turn)))
    return [x + W(s) for x, s in zip((a, b, c, d), START)]


def draws(prefixes: list[bytes], low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Two numbers for each text made of a prefix and a decimal number from its ``low`` up to, not including, its ``high``.

    They are the first 8 and the next 15 hexadecimal digits of the text's MD5.
    Yields arrays of the prefix's index and both numbers, in no certain order.
    """
    lengths = np.array([len(p) for p in prefixes])
    table = np.array(prefixes, f"S{lengths.max(initial=1)}")
    table = table.view(np.uint8).reshape(len(prefixes), -1)
    for length in np.unique(lengths):
        for digits in range(1, len(str(high.max())) + 1):
            first = np.maximum(low, 10 ** (digits - 1) if digits > 1 else 0)
            counts = np.where(lengths == length, np.maximum(np.minimum(high, 10 ** digits) - first, 0), 0)
            owner = np.repeat(np.arange(len(prefixes)), counts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - first, counts)
            size = int(length) + digits
            for begin in range(0, len(owner), HASHED):
                own, rest = owner[begin:begin + HASHED], number[begin:begin + HASHED]
                text = np.zeros((len(own), size // 4 * 4 + 4), np.uint8)
                text[:, :length] = table[own, :length]
                for k in range(size - 1, length - 1, -1):
                    left = rest // 10
                    text[:, k], rest = 48 + rest - 10 * left, left
                text[:, size] = 0x80
                a, b, c, _ = (x.byteswap().astype(np.int64) for x in md5_words(np.ascontiguousarray(text.view("<u4").T), size))
                yield own, a, (b << 28) | (c >> 4)


def move_batches(batches: Iterator[pa.RecordBatch], step: int, vertices: int, jump_percent: int) -> Iterator[pa.RecordBatch]:
    """Where walkers go: ``(jumps, number, walkers)``, the number of a vertex for those that jump and else of a link.

    Input: ``id``, the number of its ``first`` link, its ``degree`` (null without
    links), and the walkers from ``low`` up to, not including, ``high``.
    """
    for batch in batches:
        ids, (first, degree, low, high) = batch.column(0).to_pylist(), (batch.column(k).fill_null(0).to_numpy(zero_copy_only=False) for k in range(1, 5))
        parts = np.flatnonzero(np.diff(np.cumsum(high - low) // MOVED)) + 1
        for rows in np.split(np.arange(len(ids)), parts):
            found = {True: [], False: []}
            for own, a, b in draws([b"%d,%d," % (ids[r], step) for r in rows], low[rows], high[rows]):
                own = rows[own]
                jumps = (a % 100 < jump_percent) | (degree[own] == 0)
                found[True].append(b[jumps] % vertices)
                found[False].append(first[own[~jumps]] + b[~jumps] % degree[own[~jumps]])
            for jumps, numbers in found.items():
                numbers, walkers = np.unique(np.concatenate([np.empty(0, np.int64), *numbers]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(numbers), jumps)), pa.array(numbers), pa.array(walkers, pa.int64())], ["jumps", "number", "walkers"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
