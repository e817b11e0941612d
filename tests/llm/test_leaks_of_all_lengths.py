"""Benchmark items of every length, against comparing shingles one by one."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpus import prose

from chunkrank.llm import decontamination


def brute_leaks(docs, items, words=5, percent=80):
    found = set()
    for d, text in docs:
        own = (text or "").lower().split()
        for i, item in items:
            wanted = (item or "").lower().split()
            n = min(words, len(wanted))
            shingles = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            held = shingles & {tuple(own[k:k + n]) for k in range(len(own) - n + 1)}
            if shingles and 100 * len(held) >= percent * len(shingles):
                found.add((d, i, len(held), len(shingles)))
    return found


@pytest.mark.parametrize("lengths", [range(1, 8), range(8, 101, 7)])
def test_leaks_equal_comparing_all_shingles(spark, lengths):
    r = random.Random(2)
    items = [(n, prose(500 + n, n)) for n in lengths] + [(900, None), (901, "")]
    docs = [(0, None), (1, ""), (2, items[0][1])]
    for n, item in items[:-2]:
        words = item.split()
        changed = words[:len(words) // 2] + ["changed"] + words[len(words) // 2 + 1:]
        for inner in (words, changed, words[: max(1, len(words) * 9 // 10)]):
            around = prose(len(docs), r.choice([0, 3, 300])).split()
            at = r.randint(0, len(around))
            docs.append((len(docs), " ".join([*around[:at], *inner, *around[at:]])))
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(f.doc_id, f.item_id, f.n_shared, f.n_shingles) for f in found} == brute_leaks(docs, items)
    assert len(found) == len({(f.doc_id, f.item_id) for f in found})


def test_short_items_are_found_between_punctuation(spark):
    docs = spark.createDataFrame([(1, '{"question":"Who wrote Hamlet?"}'), (2, "who never wrote Hamlet")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet?")], "item_id long, text string")
    assert [tuple(f)[:2] for f in decontamination.benchmark_leaks(docs, items).collect()] == [(1, 7)]
    assert [d.doc_id for d in decontamination.drop_leaking_documents(docs, items).collect()] == [2]
