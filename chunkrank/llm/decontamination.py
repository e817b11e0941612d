"""Benchmark decontamination: which documents hold test items, and the corpus without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.containment import ItemIndex, blocks, found_items, without_items

WORDS, PERCENT = 5, 80


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each document and test item of which it holds at least ``percent`` of the shingles.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles``, ``containment``
    and ``first_word`` (the place of the first shared word).  All items are
    searched, in blocks that fit into every task; one of fewer than ``words`` words
    counts as one shingle.  Null and empty items or texts match nothing; repeated items of one id count once; an empty
    table on either side gives no rows; further columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    parts = [found_items(docs, [i for i, _ in block], ItemIndex([t for _, t in block], words, percent, short=True), "long")
             for block in blocks(items, "item_id")]
    found = reduce(DataFrame.union, parts or [found_items(docs.limit(0), [], ItemIndex([], words, percent), "long")])
    return found.select("doc_id", F.col("item").alias("item_id"), "n_shared", "n_shingles",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment"), "first_word")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns.

    Null and empty texts hold none and stay, repeated rows stay or go together,
    and without items all rows stay.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    return reduce(without_items, (ItemIndex([t for _, t in block], words, percent, short=True) for block in blocks(items, "item_id")), docs)
