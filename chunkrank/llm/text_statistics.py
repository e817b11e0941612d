"""Counts and ratios that tell running text from tables, slogans and junk."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import map_batches, texts

SPACES = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))  # of a code point in UTF-8, all but the first
CAPITALS = bytes(range(65, 91)) + b"!"
DIGITS = b"0123456789"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["symbol_ratio", "capital_ratio", "digit_ratio", "repeat_ratio", "dup_line_ratio", "word_length",
          "echo_ratio", "short_text"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if window in often:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def statistics(text: bytes | None) -> tuple:
    """The values of ``COUNTS`` and ``RATIOS`` for one text; all zero but ``short_text`` for one without words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.translate(None, SPACES + LATER_BYTES))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    dup_lines, repeats, n = len(lines) - len(set(lines)), repeated_words(words), len(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    digits = len(text) - len(text.translate(None, DIGITS))
    echoes = sum(map(eq, words, words[1:]))
    per_char, per_word = max(1, chars), max(1, n)
    return (n, chars, symbols, dup_lines, repeats, symbols / per_char, capitals / per_char, digits / per_char,
            repeats / per_word, dup_lines / max(1, len(lines)), chars / per_word, echoes / per_word, 1 / (1 + n))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list(zip(*map(statistics, texts(batch)))) or [[]] * len(COUNTS + RATIOS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(v, pa.int64() if k < len(COUNTS) else pa.float64()) for k, v in enumerate(values)],
                ["doc_id", *COUNTS, *RATIOS])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATIOS)])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Statistics and ``quality`` of at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are
    left out.  The chosen labels are few enough to be sent to every task.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    return with_statistics(rows).join(F.broadcast(chosen), "doc_id")
