"""Near-duplicate join on word shingles by parity sketches.

A document's set of shingle hashes is cut into ``m`` bands by value, and the
hashes of each band are XORed into one word.  A shingle that only one of two
documents has changes one word, so the number of differing words never exceeds
the size of the symmetric difference.  The wanted similarity bounds that size:
within a band of set sizes at most ``k`` words differ, and with ``m = k + s``
at least ``s`` are equal.  In any common order of words, two documents then
share one of the first words, one more than may differ; the order puts words of many shingles first,
so that empty words and words of one common phrase are rarely looked at.

Documents that share such a word form families.  Inside a family, parity bits
(each shingle flips one) rule out most pairs, and the exact shingle sets decide
the rest.  Equal sets are joined before all that and count as one document.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage, few, map_batches, texts
from chunkrank.llm.components import components
from chunkrank.llm.shingles import U, mix, shingle_sets

BLOCK_SHINGLES = 400_000
#: Parity bits of all sets that a task compares, in words of 64.
PARITY_WORDS = 4_000_000


def allowed_difference(sizes, percent: int):
    """The largest symmetric difference of two sets with this total size that are similar enough."""
    return sizes * (100 - percent) // (100 + percent)


@functools.lru_cache(256)
def band_limits(bands: int) -> np.ndarray:
    """Where each of ``bands`` equal ranges of 64-bit values begins."""
    return np.array([-(-(k << 64) // bands) for k in range(bands)], U)


def band_words(hashes: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """The XOR and the number of the sorted ``hashes`` in each of ``bands`` equal ranges of values."""
    edges = np.append(np.searchsorted(hashes, band_limits(bands)), len(hashes))
    counts = np.diff(edges)
    running = np.concatenate((np.zeros(1, U), np.bitwise_xor.accumulate(hashes)))
    return running[edges[1:]] ^ running[edges[:-1]], counts


def join_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if they are similar enough but not equal.

    Size bands double in width.  A set joins its own, and the next one if that
    may hold a larger partner.
    """
    out, size = [], len(hashes)
    largest = size * 100 // percent
    for size_band in range(size.bit_length(), largest.bit_length() + 1):
        limit = (1 << size_band) - 1
        differ = allowed_difference(size + min(largest, limit), percent)
        if not differ:
            continue
        most = allowed_difference(2 * limit, percent)
        bands = most + 1 + most // 5
        words, counts = band_words(hashes, bands)
        first = np.lexsort((np.arange(bands), words, -counts))[:differ + 1]
        out.append(mix(words[first] + mix((first + (size_band << 40)).astype(U) + U(1))))
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null without words) and ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, ends = [], [], [], [0]
            for hashes in shingle_sets(texts(batch), words):
                sizes.append(len(hashes))
                ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(join_keys(hashes, percent) if len(hashes) else np.zeros(0, np.int64))
                ends.append(ends[-1] + len(keys[-1]))
            values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["row_key", "doc_id", "n_shingles", "set_id", "keys"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    return map_batches(rows, run, "row_key long, doc_id long, n_shingles long, set_id binary, keys array<long>")


def parity_bits(sets: list[np.ndarray], words: int) -> np.ndarray:
    """One row of ``64 * words`` bits for each set; each element flips one bit."""
    out = np.zeros((len(sets), words), U)
    for row, hashes in zip(out, sets):
        spread = mix(hashes)
        np.bitwise_xor.at(row, (spread >> U(8)) % U(words), U(1) << (spread & U(63)))
    return out


def linked_pairs(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that join up all that are linked.

    Pairs already joined through others are left out.  With ``sides``, only
    pairs from two sides are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    bits = parity_bits(sets, int(max(4, min(256, sizes.max() // 16, PARITY_WORDS // len(sets)))))
    root = np.arange(len(sets))
    out = []
    for i in range(1, len(sets)):
        near = np.flatnonzero((root[:i] != root[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
                              & (True if sides is None else sides[:i] != sides[i]))
        if len(near):
            apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1)
            near = near[apart <= allowed_difference(sizes[near] + sizes[i], percent)]
        for j in near:
            if root[j] == root[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                out.append((int(j), i))
                root[root == root[i]] = root[j]
    return out


def key_links(sets: DataFrame) -> DataFrame:
    """``(a, b)``: each of the sets ``(node, keys)`` that share a key, and the smallest one with that key.

    There are far more keys than documents, so they are shuffled once: the smallest
    sets are found, and joined with the others, where the keys of a value already are.
    """
    keyed = sets.select("node", F.explode("keys").alias("key")).where("key is not null").repartition("key")
    shared = (keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first <> last").select("key", "first"))
    return keyed.join(shared.hint("shuffle_hash"), "key").select(F.col("node").alias("a"), F.col("first").alias("b"))


def candidate_families(sets: DataFrame) -> DataFrame:
    """``(node, family)`` of sets that share a key with another; ``sets`` has ``node`` and ``keys``."""
    return components(key_links(sets))


def family_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the set ids of ``members`` (``set_id``, ``family``, ``blocks``, ``text``).

    A large family is dealt out over blocks; every two blocks meet in one task,
    so that no task holds more than two blocks' texts.
    """
    dealt = (members.select("set_id", "family", "blocks", "text")
             .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("set_id", "text", "family", "block", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right")))

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_pylist()
        sets = list(shingle_sets(group.column("text").cast(pa.binary()).to_pylist(), words))
        sides = None
        if group.column("left")[0] != group.column("right")[0]:
            sides = group.column("block").to_numpy()
        pairs = linked_pairs(sets, percent, sides)
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.binary()),
                         "b": pa.array([ids[j] for _, j in pairs], pa.binary())})

    return dealt.groupBy("family", "left", "right").applyInArrow(run, "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with the group of near-duplicates it belongs to.

    Two documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; groups are what links connect.
    Returns ``row_key`` (hash of ``doc_id`` and ``text``), ``doc_id``,
    ``n_shingles``, ``group_id`` and ``component_id``, the group's smallest
    ``doc_id``.  Texts that are null or have no word link with nothing and keep
    their own ``doc_id``.  Repeated rows stay and share a group.  A null
    ``doc_id`` never names a group that has another one.  An empty table gives
    no rows; further columns are ignored.
    """
    rows = cut_lineage(signatures(docs, words, percent))
    sets = (rows.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
                 F.first("n_shingles").alias("n_shingles")))
    node = F.xxhash64("set_id")
    families = cut_lineage(candidate_families(rows.select(node.alias("node"), "keys")))
    members = cut_lineage(sets.withColumn("node", node).join(families, "node")
                          .select("set_id", "row_key", "n_shingles", F.col("component").alias("family")))
    large = (members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("blocks > 1"))
    members = cut_lineage(members.join(large, "family", "left").select("set_id", "row_key", "family", F.coalesce("blocks", F.lit(1)).alias("blocks")))
    with_text = (docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
                 .join(few(members), "row_key").dropDuplicates(["row_key"]))
    groups = components(family_links(with_text, words, percent))
    named = cut_lineage(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                        .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", F.col("component").alias("group_id"), "component_id")
    found = rows.drop("keys").join(named, "set_id", "left")
    return found.select("row_key", "doc_id", "n_shingles", "group_id",
                        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows without any word link with nothing and stay.  Of rows that are equal in
    ``doc_id`` and ``text``, one stays.  All columns are kept as they are.
    """
    found = (near_duplicates(docs, words, percent).groupBy("group_id", "row_key")
             .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).alias("first")
    kept = found.where("group_id is not null").groupBy("group_id").agg(first).select("group_id", "first.row_key", F.lit(True).alias("kept"))
    found = cut_lineage(found.join(kept, ["group_id", "row_key"], "left")
                        .select("row_key", "n", F.expr("kept is null and group_id is not null").alias("dropped")))
    repeated = found.where("n > 1 and not dropped").select("row_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    once = rows.join(few(found.where("n > 1 or dropped").select("row_key")), "row_key", "left_anti")
    again = rows.join(few(repeated), "row_key").dropDuplicates(["row_key"])
    return once.select("row").union(again.select("row")).select("row.*")
