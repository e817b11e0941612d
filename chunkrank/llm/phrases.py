"""Phrases that recur in a corpus, found in two passes over the texts.

The first pass hashes every run of up to four words and deals the hashes out over
parts of the hash space.  Each part keeps a Misra-Gries summary: a bounded number
of counters that may fall behind, but never by more than a known amount, so every
frequent phrase is still among them at the end.  Summaries of the same part can
be merged in any order.  The second pass counts only the phrases that survived,
by their words, so hash collisions and the summaries' errors leave no trace.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage, map_batches, texts
from chunkrank.llm.shingles import BYTE, U, mix, powers

BREAKS = b".,;:!?\n\v\f\r"
NEXT_BREAK = re.compile(rb"[.,;:!?\n\v\f\r]")
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IN_WORD = ~np.isin(np.arange(256), list(BREAKS + b" \t"))
SLICE_BYTES = 1_000_000
#: Text whose phrases one summary takes on average, and the most that a counter may fall behind, as a share of the threshold.
PART_BYTES, BEHIND = 8 << 20, 0.25
#: Size of the filter that tells the second pass which phrases survived; a fuller filter lets more rare phrases through.
FILTER_BITS = 1 << 27
#: Phrases that a task deals out at a time.
DEALT_PHRASES = 1_500_000
LOW = U(0xFFFFFFFF)


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str | None, bytes]]:
    """The lower-cased texts of each language in slices that end where a phrase cannot go on."""
    groups = defaultdict(list)
    for text, lang in zip(texts(batch), batch.column(1).to_pylist()):
        if text:
            groups[lang].append(text)
    for lang, found in groups.items():
        text, begin = b"\n".join(found).lower(), 0
        while begin < len(text):
            stop = NEXT_BREAK.search(text, begin + SLICE_BYTES)
            end = stop.end() if stop else len(text)
            yield lang, text[begin:end]
            begin = end


def word_runs(text: bytes, longest: int) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where the words of a text begin and end; for each length, the first words and hashes of all phrases."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], IN_WORD[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE[data] * power[:-1], out=total[1:])
    words = mix((total[ends] - total[starts]) * inverse[starts])
    piece, hashes, found = np.cumsum(IS_BREAK[data])[starts], words, []
    for n in range(1, min(longest, len(words)) + 1):
        if n > 1:
            hashes = mix(hashes[:-1] * U(0x9E3779B97F4A7C15) + words[n - 1:])
        first = np.flatnonzero(piece[:len(hashes)] == piece[n - 1:])
        found.append((first, hashes[first]))
    return starts, ends, found


def places(hashes: np.ndarray, lang: str | None, parts: int) -> np.ndarray:
    """A phrase's part in the upper and its key in the lower 32 bits; the same words of two languages differ."""
    seed = np.frombuffer((lang or "").encode() + bytes(8), np.uint8)
    mixed = mix(hashes + mix(np.array([(BYTE[seed] * powers(len(seed))[0]).sum()], U)))
    return (mixed >> U(32)) % U(parts) << U(32) | mixed & LOW


class Summary:
    """Counters of 32-bit keys; none is further below its true count than ``lost``.

    When more than ``capacity`` keys are held, all counters are lowered by the
    largest one too many, and those at zero go.  Each unit of ``lost`` thus costs
    ``capacity`` counts, so a capacity above mass / ``behind`` keeps ``lost`` below
    ``behind``.  Should a part get more than its share, its summary grows instead.
    """

    def __init__(self, capacity: int, behind: int):
        self.capacity, self.behind, self.lost = capacity, behind, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.waiting, self.n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(self.capacity, len(self.keys)) // 2:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self.keys, self.counts = keys[first], np.minimum(np.add.reduceat(counts, first, dtype=np.int64), 1 << 31).astype(np.uint32)
        extra = len(self.keys) - self.capacity
        if extra > 0:
            lower = int(np.partition(self.counts, extra - 1)[extra - 1])
            if self.lost + lower <= self.behind:
                self.lost += lower
                kept = self.counts > lower
                self.keys, self.counts = self.keys[kept], self.counts[kept] - lower

    def frequent(self, threshold: int) -> np.ndarray:
        """The keys that may have occurred ``threshold`` times: all that did, and few others."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def filter_places(found: np.ndarray) -> np.ndarray:
    return mix(found) & U(FILTER_BITS - 1)


def surviving_phrases(docs: DataFrame, longest: int, threshold: int, parts: int) -> np.ndarray:
    """The first pass: a bit for each hash of a phrase that may have occurred ``threshold`` times in its language."""
    behind = max(1, int(threshold * BEHIND))
    capacity = longest * PART_BYTES // 2 // behind + 1  # a word takes two bytes at least

    def dealt(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, U), return_counts=True)
        edges = np.searchsorted(keys, np.arange(parts + 1, dtype=U) << U(32))
        low, counts = (keys & LOW).astype(np.uint32), counts.astype(np.uint32)
        held = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), *(pa.array([a[edges[p]:edges[p + 1]].tobytes() for p in held], pa.binary()) for a in (low, counts))],
            ["part", "keys", "counts"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for lang, text in chain.from_iterable(map(by_language, batches)):
            found += [places(h, lang, parts) for _, h in word_runs(text, longest)[2]]
            if sum(map(len, found)) >= DEALT_PHRASES:
                yield dealt(found)
                found = []
        yield dealt(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = defaultdict(lambda: Summary(capacity, behind))  # each part has a task of its own
        for batch in batches:
            for part, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                summaries[part].add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32))
        for part, summary in summaries.items():
            found = filter_places(U(part) << U(32) | summary.frequent(threshold).astype(U)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["place"])

    spread_out = map_batches(docs, spread, "part int, keys binary, counts binary").repartitionById(parts, F.col("part"))
    bits = (map_batches(spread_out, merge, "place long")
            .groupBy(F.shiftright("place", 6).cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")))
    held = bits.toArrow()  # at most FILTER_BITS / 64 rows
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[held.column("word").to_numpy()] = held.column("bits").to_numpy()
    return out.view(np.uint8)


def phrase_counts(docs: DataFrame, longest: int = 4, threshold: int = 30) -> DataFrame:
    """Exact counts of all phrases that occur ``threshold`` times or more in their language.

    Returns ``lang``, ``words`` (how many the phrase has), ``phrase`` and ``a`` (how
    often it occurs), and for each language a row with 0 words that counts all words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    shared = docs.sparkSession.sparkContext.broadcast(surviving_phrases(docs, longest, threshold, parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in by_language(batch):
                starts, ends, runs = word_runs(text, longest)
                lengths, phrases, counts = [0], [b""], [len(starts)]
                for n, (first, hashes) in enumerate(runs, 1):
                    place = filter_places(places(hashes, lang, parts))
                    kept = np.flatnonzero(shared.value[place >> U(3)] >> (place & U(7)).astype(np.uint8) & 1)
                    _, at, often = np.unique(hashes[kept], return_index=True, return_counts=True)
                    at = first[kept[at]]
                    phrases += [b" ".join(text[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]
                    lengths += [n] * len(at)
                    counts += often.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(lengths, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64())], ["lang", "words", "phrase", "a"])

    found = map_batches(docs, run, "lang string, words int, phrase string, a long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a")).where(f"words = 0 or a >= {int(threshold)}")


def collocations(docs: DataFrame, longest: int = 4, threshold: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together more than apart, best first.

    A phrase of ``a`` occurrences, cut in two, has parts that occur ``l`` and ``r``
    times.  Its ``score`` is 2,000,000 a / (l + r), rounded down, at the cut where
    that is lowest.  A phrase is left out if a longer one holds it in at least 80
    percent of its occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.

    Words end at spaces and tabs, phrases also at punctuation and line ends; A-Z
    are lower-cased.  Null and empty texts have no words, a null ``lang`` counts as
    ``und``, repeated rows count each, and an empty table gives no rows.
    """
    counts = cut_lineage(phrase_counts(docs, longest, threshold))
    phrases, parts = counts.where("words > 1"), counts.where(f"words between 1 and {longest - 1}")
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("within is null or 100 * within < 80 * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of a language, so that no task sorts all phrases of a large one.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
