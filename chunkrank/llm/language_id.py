"""Language identification in two steps: the family first, then the language within it.

A text is described by the frequencies of its letter n-grams.  Related languages
share most of them, so one decision among all languages would rest on what
separates distant ones.  Instead, each two families and each two languages of one
family have a linear support vector machine of their own.  The family that wins
most of its duels is chosen first, then the language among its members.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage, map_batches, texts
from chunkrank.llm.shingles import U

#: Languages by family, as ISO 639 codes.  A code that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nds nl nn no sv yi",
    "Romance": "an ast ca co es fr fur gl it la lmo oc pt rm ro sc scn wa",
    "Slavic": "be bg bs cs hr hsb mk pl ru sh sk sl sr uk",
    "Celtic": "br cy ga gd gv kw",
    "Baltic": "lt ltg lv",
    "Uralic": "et fi hu se",
    "Turkic": "az ba crh kk ky tk tr tt ug uz",
    "Indo-Aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "Iranian": "ckb fa ku ps tg",
    "Semitic": "am ar he mt ti",
    "Malayo-Polynesian": "ceb id jv mg ms su tl war",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
NO_LANGUAGE = "und"
MOST_LANGUAGES = 200
FEATURES = 1 << 14
LONGEST = 3
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], U)
SAMPLES = "lang string, draw double, used array<int>, weights array<double>"
MACHINES = "first string, second string, weights array<float>, intercept double"
#: Weights and intercept of the machine that tells two names apart; it is positive for the first.
Duels = dict[tuple[str, str], tuple[np.ndarray, float]]


def family_of(language: str) -> str:
    """The family of a language code; subtags as in ``pt-BR`` don't matter."""
    code = language.lower().replace("_", "-").split("-")[0]
    return FAMILY_OF.get(code, code)


@cache
def character_kinds() -> np.ndarray:
    """For each code point: 2 for letters, 1 for marks, which belong to the letter before them, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their values: hashed runs of up to ``LONGEST`` letters, as a vector of length 1.

    Case is ignored, and whatever is neither letter nor mark only ends a word.
    Without any letter there are no features.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    kinds = character_kinds()[points]
    if not (kinds == 2).any():
        return np.zeros(0, np.int32), np.zeros(0)
    kept = kinds > 0
    kept[1:] |= kept[:-1]  # one other character stays behind each word, as a space
    letters = np.where(kinds > 0, points, 32)[kept].astype(U)
    letters, found = np.concatenate((np.full(1, 32, U), letters)), []
    for n in range(1, min(LONGEST, len(letters)) + 1):
        total = np.full(len(letters) - n + 1, n, U)
        for k in range(n):
            total += letters[k:len(letters) - n + 1 + k] * FACTORS[k]
        found.append((total ^ (total >> U(29))) * FACTORS[0] >> U(65 - FEATURES.bit_length()))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used.astype(np.int32), np.sqrt(counts[used] / counts.sum())


def fit_machine(samples: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, cost: float = 10.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine for sparse vectors on the ``sides`` 1 and -1.

    Dual coordinate descent on the squared hinge loss: each sample in turn gets
    the multiplier that is best while all others stay.
    """
    weights, intercept, held = np.zeros(FEATURES), 0.0, np.zeros(len(samples))
    shuffled = np.random.default_rng(7)
    for _ in range(rounds):
        for i in shuffled.permutation(len(samples)):
            used, values = samples[i]
            slope = sides[i] * (weights[used] @ values + intercept) - 1 + held[i] / (2 * cost)
            new = max(0.0, held[i] - slope / (values @ values + 1 + 1 / (2 * cost)))
            change = (new - held[i]) * sides[i]
            weights[used] += change * values
            intercept, held[i] = intercept + change, new
    return weights, intercept


def winner(names: list[str], duels: Duels, used: np.ndarray, values: np.ndarray) -> tuple[str, float]:
    """The name that wins most duels, of equals the surer one, and its mean chance in them."""
    won, chance = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0)
    for first, second in combinations(names, 2):
        weights, intercept = duels[first, second]
        p = 1 / (1 + np.exp(-4 * np.clip(weights[used] @ values + intercept, -9, 9)))
        won[first if p >= 0.5 else second] += 1
        chance[first] += p
        chance[second] += 1 - p
    best = max(names, key=lambda name: (won[name], chance[name]))
    return best, float(chance[best] / (len(names) - 1)) if len(names) > 1 else 1.0


@dataclass
class LanguageModel:
    """The languages by family, with the duels between families and between languages of one family."""

    languages: dict[str, list[str]]
    family_duels: Duels
    language_duels: Duels

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure that is, from 0 to 1."""
        used, values = letter_grams(text)
        if not len(used) or not self.languages:
            return NO_LANGUAGE, 0.0
        family, sure = winner(list(self.languages), self.family_duels, used, values)
        language, surer = winner(self.languages[family], self.language_duels, used, values)
        return language, sure * surer


def training_samples(docs: DataFrame, counts: dict[str, int], most: int) -> DataFrame:
    """Features of about ``most`` documents of each language in ``counts``, chosen by a hash of their id.

    ``draw`` is evenly spread from 0 to 1 among the chosen documents of a language.
    """
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, most / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) / F.element_at(share, F.col("lang"))
    chosen = docs.select("text", "lang", draw.alias("draw")).where("draw < 1 and text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [letter_grams(t.decode()) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([u for u, _ in rows], pa.list_(pa.int32())),
                 pa.array([v for _, v in rows], pa.list_(pa.float64()))], ["lang", "draw", "used", "weights"])

    return map_batches(chosen, run, SAMPLES).where("size(used) > 0")


def fit_duels(samples: DataFrame, sides: list[tuple[str, str, str, int, float]]) -> Duels:
    """Machines fitted side by side, one task for each pair of names.

    ``sides`` has the pair, a language, its side (1 or -1) and the share of its
    samples to take, so that no pair has more samples than two languages.
    """
    if not sides:
        return {}
    table = samples.sparkSession.createDataFrame(sides, "first string, second string, lang string, side int, share double")

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by([("lang", "ascending"), ("draw", "ascending")]).combine_chunks()
        ends = np.cumsum(pc.list_value_length(group.column("used")).to_numpy())[:-1]
        used, values = (np.split(pc.list_flatten(group.column(name)).to_numpy(), ends) for name in ("used", "weights"))
        weights, intercept = fit_machine(list(zip(used, values)), group.column("side").to_numpy())
        return pa.table({"first": group.column("first")[:1], "second": group.column("second")[:1],
                         "weights": pa.array([weights], pa.list_(pa.float32())), "intercept": [intercept]})

    fitted = samples.join(F.broadcast(table), "lang").where("draw < share").groupBy("first", "second").applyInArrow(fit, MACHINES)
    return {(r["first"], r["second"]): (np.array(r["weights"], np.float32), r["intercept"]) for r in fitted.toLocalIterator()}


def fit_languages(docs: DataFrame, most: int = 1500) -> LanguageModel:
    """Learn from the rows of ``docs`` with text and ``lang``, from about ``most`` documents of each language.

    The ``MOST_LANGUAGES`` most frequent values of ``lang`` are learnt.  Without
    any row the model finds no language.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang").where("lang is not null")
    frequent = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not frequent:
        return LanguageModel({}, {}, {})
    samples = cut_lineage(training_samples(docs, {r["lang"]: r["count"] for r in frequent}, most))
    languages = defaultdict(list)
    for row in samples.select("lang").distinct().orderBy("lang").collect():
        languages[family_of(row["lang"])].append(row["lang"])
    families = [(a, b, lang, side, 1 / len(languages[name])) for a, b in combinations(languages, 2)
                for side, name in ((1, a), (-1, b)) for lang in languages[name]]
    within = [(a, b, lang, side, 1.0) for names in languages.values() for a, b in combinations(names, 2) for side, lang in ((1, a), (-1, b))]
    return LanguageModel(dict(languages), fit_duels(samples, families), fit_duels(samples, within))


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    The whole text counts, and nothing but the text.  Null texts and texts
    without a letter get ``und`` and a score of 0.  Repeated rows are judged
    each, further columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t and t.decode()) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, lang_pred string, score double")


def document_languages(docs: DataFrame, most: int = 1500) -> DataFrame:
    """The language of every document, learnt from the ``lang`` of the others.

    Documents whose crc32 of the id, written in digits, is a multiple of 5 are
    held out and never learnt from.  Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``; odd rows are treated as in
    :func:`predicted_languages`.  A document without id is not learnt from.
    """
    fold = F.crc32(F.col("doc_id").cast("long").cast("string")) % 5
    model = fit_languages(docs.where(fold != 0), most)
    found = predicted_languages(docs, model)
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
