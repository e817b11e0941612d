"""Made-up documents with every oddity that the operators must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, kept string, taken string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeiounrstlmd") for _ in range(r.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, ties, repeated rows and ids, and columns named like results."""
    texts = [(1, prose(1, 200)), (2, prose(1, 200)), (3, prose(1, 199) + " end"), (4, None), (5, ""), (6, " \n\t "), (7, "one"),
             (8, "one two"), (9, "ONE two"), (None, prose(9, 80)), (None, None), (10, prose(10, 30_000)), (11, "é Ü 日本 \x1c 🙂 ÉCOLE"),
             (12, "a b c " * 40), (12, prose(12, 70)), (1, prose(1, 200))]
    return [(i, t, None, (None, "a", "b", "ß")[k % 4], None, "x", None, "y") for k, (i, t) in enumerate(texts)]
