"""Token counts of texts by byte-pair merging, without making any token.

The symbols of a word form a linked list, and a heap holds the adjacent pairs
that the vocabulary can merge.  The pair of lowest rank is merged first; the
count is the number of symbols at the start less the merges made.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import map_batches, texts

#: Words whose result a worker remembers, and pieces of words: punctuation and words that stand beside it.
CACHED_WORDS, CACHED_PIECES = 1_000_000, 50_000
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [b for b in range(256) if b not in VISIBLE]
#: Byte-level vocabularies write a byte as a visible character: itself, or else one from code point 256 on.
BYTE_CHARACTERS = {b: b for b in VISIBLE} | {b: 256 + k for k, b in enumerate(HIDDEN)}


def byte_characters(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left after all merges, lowest rank first and leftmost among equals."""
    if len(symbols) < 2:
        return len(symbols)
    symbols = list(symbols)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left, end = len(symbols), len(symbols)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= end or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
            new = symbols[i], symbols[after[i]]
            if new in ranks:
                heapq.heappush(heap, (ranks[new], i, new))
        if before[i] >= 0:
            new = symbols[before[i]], symbols[i]
            if new in ranks:
                heapq.heappush(heap, (ranks[new], before[i], new))
    return left


class WordPieces:
    """Cuts words into the pieces that a tokenizer merges, as its file describes.

    The file must normalise by NFC, white space and lower case, split by one
    pattern that drops white space, and work on bytes.  White space then ends
    every piece, so each word between white space can be cut alone.
    """

    def __init__(self, config: dict):
        kinds = [n["type"] for n in config["normalizer"]["normalizers"]]
        split, level = config["pre_tokenizer"]["pretokenizers"]
        if kinds != ["NFC", "Replace", "Lowercase"] or (split["behavior"], level["type"]) != ("Removed", "ByteLevel"):
            raise ValueError("only tokenizers that drop white space and lower-case their input are supported")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]) or r"(?!)")

    def cut(self, word: str) -> Iterator[tuple[str, bool]]:
        """The pieces of a word, each with whether it is a special token."""
        at = 0
        for found in self.special.finditer(word):
            yield from ((p, False) for p in self._plain(word[at:found.start()]))
            yield found.group(), True
            at = found.end()
        yield from ((p, False) for p in self._plain(word[at:]))

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            return self.pattern.findall("".join(map(str.lower, text)))  # one by one: a final sigma is not special
        return self.pattern.findall(text.lower())


def word_counter(config: dict) -> Callable[[str], int]:
    """A function that counts the tokens of a word without white space."""
    pieces, model = WordPieces(config), config["model"]
    ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
    ending = model["end_of_word_suffix"] or ""

    @lru_cache(CACHED_PIECES)
    def piece_length(piece: str) -> int:
        symbols = list(byte_characters(piece))
        symbols[-1] += ending
        return merged_length(symbols, ranks)

    def count(word: str) -> int:
        return sum(1 if special else piece_length(piece) for piece, special in pieces.cut(word))

    return count


class CachedWords(dict):
    """Remembers what a function returns for words given as bytes, a bounded number of them."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.function(word.decode())
        return value


_counters: dict[bytes, CachedWords] = {}


def cached_counter(tokenizer: bytes) -> CachedWords:
    """The counter of a tokenizer file, made once in each worker process."""
    if tokenizer not in _counters:
        _counters.clear()
        _counters[tokenizer] = CachedWords(word_counter(json.loads(tokenizer)))
    return _counters[tokenizer]


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the content of the tokenizer's JSON file.  Null texts count
    as empty, with 0 bytes and tokens.  Repeated rows are counted each; further
    columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = cached_counter(shared.value).__getitem__
        for batch in batches:
            rows = [t or b"" for t in texts(batch)]
            tokens = [sum(map(count, t.split())) for t in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in rows], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
