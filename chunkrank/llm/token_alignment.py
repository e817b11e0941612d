"""Alignment of two tokenizers' tokens over the bytes of the same texts.

Both token sequences cover the same bytes, so they are merged by where tokens
end.  All documents of a batch advance together: one array holds a pair of
pointers for each, and every step moves the pointer of the token that ends first,
or both where the two end together.  Such a place links the two tokens and cuts
the text into groups.  Long documents are entered as several stretches, and
finished ones leave the arrays, so few steps serve many documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chunkrank.llm.columns import cut_lineage, map_batches, texts
from chunkrank.llm.shingles import slices
from chunkrank.llm.token_counts import BYTE_CHARACTERS

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs without a split are merged in quadratic time by the faster of the two libraries; longer ones go to the other.
LONG_RUN = re.compile(r"\S{1000}|\s{1000}")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
STRETCH = 256
LINKS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def byte_level_tokenizer(file: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """How a byte-level BPE file encodes texts, and the bytes of each token; special tokens in a text are plain text."""
    config = json.loads(file)
    plain = {c: b for b, c in BYTE_CHARACTERS.items()}
    vocabulary = {bytes(plain[ord(c)] for c in token): k for token, k in config["model"]["vocab"].items()
                  if all(ord(c) in plain for c in token)}
    special = {t["content"].encode() for t in config["added_tokens"]}
    ranks = {token: k for token, k in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    library = Tokenizer.from_str(file.decode())
    library.encode_special_tokens = True
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        pieces[k] = token

    def encode(rows: list[str]) -> list[list[int]]:
        return [library.encode(t, add_special_tokens=False).ids if LONG_RUN.search(t) else fast.encode_ordinary(t) for t in rows]

    return encode, pieces


def piece_tokenizer(file: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """How a sentencepiece model encodes texts, and the bytes of each token."""
    model = SentencePieceProcessor(model_proto=file)
    pieces = []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        byte = BYTE_PIECE.fullmatch(piece) if model.is_byte(k) else None
        pieces.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return lambda rows: model.encode(rows, num_threads=1), pieces


def shared_ends(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens of the two sequences that end at the same place, in order.

    ``a`` and ``b`` hold where the tokens of all documents end, in one ascending
    count of bytes; ``first_a`` and ``first_b`` say at which tokens the documents
    begin, with one entry more than there are documents.
    """
    sizes = np.diff(first_a)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    i = first_a[:-1][owner] + number * STRETCH
    # A stretch begins behind a token of the first sequence, and with the other's first token that ends later.
    j = np.where(number > 0, np.searchsorted(b, a[np.maximum(i, 1) - 1], "right"), first_b[:-1][owner])
    stop = np.minimum(i + STRETCH, first_a[1:][owner])
    last = first_b[1:][owner]
    found_a, found_b = [], []
    while len(i):
        end_a, end_b = a[i], b[j]
        together = end_a == end_b
        found_a.append(i[together])
        found_b.append(j[together])
        i = i + (end_a <= end_b)
        j = j + (end_b <= end_a)
        running = (i < stop) & (j < last)
        if not running.all():
            i, j, stop, last = i[running], j[running], stop[running], last[running]
    left = np.concatenate(found_a) if found_a else np.zeros(0, np.int64)
    right = np.concatenate(found_b) if found_b else np.zeros(0, np.int64)
    order = np.argsort(left)
    return left[order], right[order]


class Aligner:
    """Two tokenizers, and what their tokens look like as bytes and in a list of groups."""

    def __init__(self, first: bytes, second: bytes):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = byte_level_tokenizer(first), piece_tokenizer(second)
        self.lengths_a, self.lengths_b = (np.array([len(p) for p in pieces]) for pieces in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(self.size)]

    def align(self, rows: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """For each text: tokens of both kinds, groups, the SHA-256 of the groups, and the linked ids as 32-bit pairs."""
        held = [k for k, t in enumerate(rows) if t]
        whole = [" " + rows[k] for k in held]
        ids_a, ids_b = self.encode_a(whole), self.encode_b([t[1:] for t in whole])
        same = [b"".join(map(self.bytes_a.__getitem__, a)) == t.encode() == b"".join(map(self.bytes_b.__getitem__, b))
                for t, a, b in zip(whole, ids_a, ids_b)]
        held, ids_a, ids_b = ([v for v, s in zip(values, same) if s] for values in (held, ids_a, ids_b))
        first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        all_a, all_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        left, right = shared_ends(np.cumsum(self.lengths_a[all_a]), np.cumsum(self.lengths_b[all_b]), first_a, first_b)
        # Each group is written as its first tokens, then its second tokens; a mark follows every one.
        mark_a, mark_b = np.zeros(len(all_a), np.int64), np.zeros(len(all_b), np.int64)
        mark_a[left], mark_b[right] = self.size, 2 * self.size
        order = np.argsort(np.concatenate((np.searchsorted(left, np.arange(len(all_a))) * 2,
                                           np.searchsorted(right, np.arange(len(all_b))) * 2 + 1)), kind="stable")
        marked = np.concatenate((all_a + mark_a, all_b + mark_b))[order]
        links = np.stack((all_a[left], all_b[right]), axis=1).astype("<u4")
        groups = np.searchsorted(left, first_a)
        out = [(0, 0, 0, "", b"")] * len(rows)
        for k, a, a2, b, b2, g, g2 in zip(held, first_a.tolist(), first_a[1:].tolist(), first_b.tolist(), first_b[1:].tolist(),
                                          groups.tolist(), groups[1:].tolist()):
            text = "".join(map(self.written.__getitem__, marked[a + b:a2 + b2].tolist()))[:-1]
            out[k] = (a2 - a, b2 - b, g2 - g, hashlib.sha256(text.encode()).hexdigest(), links[g:g2].tobytes())
        return out


_aligners: dict[tuple[bytes, bytes], Aligner] = {}


def cached_aligner(first: bytes, second: bytes) -> Aligner:
    """The aligner of two tokenizer files, made once in each worker process."""
    if (first, second) not in _aligners:
        _aligners.clear()
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def aligned_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links`` of every row of ``docs``.

    ``first`` is the content of a byte-level tokenizer's JSON file, which gets the
    text behind a space; ``second`` that of a sentencepiece model, which puts the
    space there itself.  Texts that are null or empty, or that the tokens of one
    side don't give back byte for byte, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = cached_aligner(*shared.value)
        for batch in batches:
            rows = texts(batch)
            found = [row for begin, end in slices(rows) for row in aligner.align([t and t.decode() for t in rows[begin:end]])]
            found = list(zip(*found)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, t) for v, t in zip(found, types))],
                                             [part.split()[0] for part in LINKS.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, LINKS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``count``: how many links of the corpus join two token ids.

    Linked tokens end together, so one's bytes end with the other's.  That bounds
    the pairs by the vocabularies, whatever the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                              pa.array((pairs >> np.uint64(32)).astype(np.int64)), pa.array(counts)], ["a", "b", "count"])

    return map_batches(aligned.select("links"), run, "a long, b long, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def token_links(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How the tokens of two tokenizers meet in every row of ``docs``.

    To :func:`aligned_documents` this adds ``n_links``, ``n_best`` (links to the
    partner that their second token has most often in the corpus, ties included)
    and ``count_sum`` (how often each link's pair is linked in the corpus, summed
    up).  Texts without tokens have zeros and an empty ``groups_sha256``.
    Repeated rows count each, further columns are ignored, and an empty table
    gives no rows.
    """
    aligned = cut_lineage(aligned_documents(docs, first, second))
    counts = pair_counts(aligned).toArrow()
    a, b, count = (counts.column(k).to_numpy() for k in range(3))
    highest = np.zeros(int(b.max()) + 1 if len(b) else 1, np.int64)
    np.maximum.at(highest, b, count)
    pairs = a.astype(np.uint64) | b.astype(np.uint64) << np.uint64(32)
    order = np.argsort(pairs)
    shared = docs.sparkSession.sparkContext.broadcast((pairs[order], count[order], (count == highest[b])[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            links = batch.column(5).to_pylist()
            first = np.cumsum([0, *(len(found) // 8 for found in links)])
            at = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<u8"))
            sums = [np.concatenate(([0], np.cumsum(v[at]))) for v in (best, count)]
            n_best, count_sum = (pa.array(s[first[1:]] - s[first[:-1]], pa.int64()) for s in sums)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(4)), pa.array(np.diff(first), pa.int64()), n_best, count_sum,
                                              batch.column(4)], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return map_batches(aligned, run, ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in names))
