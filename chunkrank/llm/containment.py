"""Search for short texts inside long ones by MinHash over windows, verified on exact shingles.

The wanted texts are partitioned by their number of shingles.  For each size a
document is covered by overlapping windows of about that size, so that a text
inside it makes up a good part of one window however long the document is.  From
that lowest similarity follows how many MinHash bands are needed to miss a text
no more often than ``MISSED``.  What the bands retrieve is then compared shingle
by shingle with the whole document.  Punctuation only separates words, so a text
is also found inside quotes, markup or JSON.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import map_batches, texts
from chunkrank.llm.shingles import U, mix, shingle_runs, shingle_sets

MISSED = 1e-7
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 16_000_000
SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Punctuation of two and three bytes in UTF-8: inverted marks and guillemets; dashes, quotes and ellipses; East Asian marks.
TWO_BYTES = re.compile(rb"\xc2[\xa0\xa1\xa7\xab\xb7\xbb\xbf]")
THREE_BYTES = re.compile(rb"\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\x9f]|\xe3\x80[\x80-\x83\x88-\x91]|\xef\xbc[\x81-\x8f\x9a-\xa0]")


def lower_case(text: bytes | None) -> bytes:
    """The text with letters of all alphabets in lower case."""
    text = text or b""
    return text if text.isascii() else text.decode().lower().encode()


def only_words(text: bytes) -> bytes:
    """The text with as many spaces in place of punctuation as it has bytes."""
    if not text.isascii():
        text = THREE_BYTES.sub(b"   ", TWO_BYTES.sub(b"  ", text))
    return text.translate(SPACED)


def place_of_word(text: bytes, number: int) -> int:
    """How many words between white space come before the one that holds a word of ``only_words(text)``."""
    word = next(islice(re.finditer(rb"\S+", only_words(text)), number, None))
    return len(text[:word.start() + 1].split()) - 1


def bands_needed(similarity: float, rows: int) -> int:
    """How many bands of ``rows`` MinHashes find a set of this similarity but for the share ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity, 1 - 1e-9) ** rows))


@dataclass
class SizeClass:
    """Texts of ``low`` to ``2 * low - 1`` shingles, by the key of each band."""

    low: int
    rows: int
    percent: int
    items: dict[int, np.ndarray]

    def __post_init__(self) -> None:
        self.step = max(1, self.low // 2)
        self.steps = math.ceil((2 * self.low - 2) / self.step) + 1
        found = self.low * self.percent / 100
        bands = bands_needed(found / (self.step * self.steps + self.low - found), self.rows)
        self.factors = mix(np.arange(1, bands * self.rows + 1, dtype=U)).reshape(bands, self.rows) | U(1)
        self.by_band = []
        for factors in self.factors:
            known = defaultdict(list)
            for item, hashes in self.items.items():
                known[int(self.key([(hashes * f).min(keepdims=True) for f in factors])[0])].append(item)
            maybe = np.zeros(1 << 16, bool)  # most keys are ruled out by their last bits
            maybe[np.array(list(known), U) & U(0xFFFF)] = True
            self.by_band.append((maybe, known))

    def key(self, lowest: list[np.ndarray]) -> np.ndarray:
        out = lowest[0]
        for k, more in enumerate(lowest[1:]):
            out = mix(out + U(k)) ^ more
        return out

    def candidates(self, runs: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document's index and an item that share a band in one of the document's windows."""
        place = np.arange(len(runs)) - np.repeat(first[:-1], np.diff(first))
        starts = np.flatnonzero(place % self.step == 0)
        owner = np.searchsorted(first, starts, "right") - 1
        out = set()
        for factors, (maybe, known) in zip(self.factors, self.by_band):
            lowest = []
            for factor in factors:
                block = np.minimum.reduceat(runs * factor, starts)
                window = block.copy()
                for k in range(1, min(self.steps, len(block))):
                    np.minimum(window[:-k], block[k:], out=window[:-k])
                lowest.append(window)
            found = self.key(lowest)
            hits = np.flatnonzero(maybe[found & U(0xFFFF)])
            out.update((doc, item) for doc, key in zip(owner[hits].tolist(), found[hits].tolist()) for item in known.get(key, ()))
        return out


class ItemIndex:
    """Finds which of the given texts lie in documents.

    A text is found where at least ``percent`` of its distinct ``words``-word
    shingles are in the document.  Texts with fewer words than a shingle are found
    as whole runs of words with ``short``, else never.  ``kinds`` says what each text stands for:
    where one is nearly contained in a text of another kind, as many of the
    shingles that set it apart must be found as well.
    """

    def __init__(self, items: list[str | None], words: int, percent: int, rows: int = 1, kinds: list[str] | None = None,
                 short: bool = False):
        self.words, self.percent = words, percent
        encoded = [only_words((t or "").lower().encode()) for t in items]
        lengths = [len(t.split()) for t in encoded]
        self.sets = {i: s for i, s in enumerate(shingle_sets(encoded, words)) if lengths[i] >= words}
        self.short = {n: {} for n in sorted({n for n in lengths if short and 0 < n < words})}
        for n, known in self.short.items():
            for i in (i for i, length in enumerate(lengths) if length == n):
                known.setdefault(int(next(shingle_sets([encoded[i]], n))[0]), []).append(i)
        self.apart = {i: [rest for j, other in self.sets.items() if kinds[i] != kinds[j]
                          and 0 < 100 * len(rest := np.setdiff1d(own, other)) <= (100 - percent) * len(own)]
                      for i, own in self.sets.items()} if kinds else {}
        classes = defaultdict(dict)
        for i, hashes in self.sets.items():
            classes[1 << (len(hashes).bit_length() - 1)][i] = hashes
        self.classes = [SizeClass(low, rows, percent, members) for low, members in sorted(classes.items())]

    def search(self, documents: list[bytes | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Document, item, shingles shared, shingles of the item, and the first word they share."""
        lowered = [lower_case(t) for t in documents]
        spaced = [only_words(t) for t in lowered]
        for n, known in self.short.items():
            for begin, runs, first in shingle_runs(spaced, n):
                at = np.flatnonzero(np.isin(runs, np.array(list(known), U)))
                owners, places = np.searchsorted(first, at, "right") - 1, {}
                for doc, place in zip(owners.tolist(), at.tolist()):
                    for item in known[int(runs[place])]:
                        places.setdefault((doc, item), place - int(first[doc]))
                yield from ((begin + doc, item, 1, 1, place_of_word(lowered[begin + doc], place)) for (doc, item), place in places.items())
        for begin, runs, first in shingle_runs(spaced, self.words):
            if not len(runs):
                continue
            pairs = set().union(*(c.candidates(runs, first) for c in self.classes))
            for doc, item in sorted(pairs):
                own, wanted = runs[first[doc]:first[doc + 1]], self.sets[item]
                at = np.flatnonzero(np.isin(own, wanted))
                shared = len(np.unique(own[at]))
                if 100 * shared >= self.percent * len(wanted) and all(
                        100 * np.isin(rest, own).sum() >= self.percent * len(rest) for rest in self.apart.get(item, ())):
                    yield begin + doc, item, shared, len(wanted), place_of_word(lowered[begin + doc], int(at[0]))


def blocks(items: DataFrame, name: str) -> Iterator[list[tuple]]:
    """The rows ``(name, text)`` of a table in blocks of bounded size, each small enough to send to every task."""
    rows = items.select(name, "text").where("text is not null")
    n, chars = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(math.ceil(n / BLOCK_ITEMS), math.ceil(chars / BLOCK_CHARS))
    for part in range(parts):
        yield sorted({tuple(r) for r in rows.where(F.pmod(F.xxhash64(name, "text"), F.lit(parts)) == part).collect()},
                     key=lambda r: (r[0] is None, r))


def found_items(docs: DataFrame, names: list, index: ItemIndex, kind: str) -> DataFrame:
    """``doc_id``, ``item``, ``n_shared``, ``n_shingles`` and ``first_word`` for each text found in each row of ``docs``.

    ``names`` holds what to call the index's texts, of the SQL type ``kind``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((names, index))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, index = shared.value
        for batch in batches:
            found = list(zip(*index.search(texts(batch)))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found[0], pa.int64())),
                 pa.array([names[i] for i in found[1]], pa.string() if kind == "string" else pa.int64()),
                 *(pa.array(v, pa.int64()) for v in found[2:])],
                ["doc_id", "item", "n_shared", "n_shingles", "first_word"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, item {kind}, n_shared long, n_shingles long, first_word long")


def without_items(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """The rows of ``docs`` in which none of the index's texts is found, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = {row[0] for row in shared.value.search(texts(batch))}
            yield batch.filter(pa.array([i not in hit for i in range(len(batch))], pa.bool_()))

    return map_batches(docs, run, docs.schema)
