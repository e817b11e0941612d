"""Language identification, phrase mining and token alignment: held-out accuracy, brute force and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import re
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpus import SCHEMA, odd_rows, prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chunkrank.llm import language_id, phrases, token_alignment
from chunkrank.llm.columns import tokenizer_file

FIRST, SECOND = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
#: Made-up sentences in five languages of three families.
WORDS = {
    "de": "der die und nicht ein schön über möchte zwischen straße haben werden",
    "nl": "het een niet voor zijn maar wij hebben tussen straat worden mooi",
    "es": "el los una pero también señor calle entre quiero haber hermoso donde",
    "pt": "os uma não mas também senhor rua entre quero haver bonito onde",
    "ru": "и не что улица между хотеть красивый быть один также где",
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def rows_of(spark, texts, langs=None):
    return spark.createDataFrame([(k, t, langs[k] if langs else "en", "s", 0, "", "", "") for k, t in enumerate(texts)], SCHEMA)


def test_languages_of_held_out_documents(spark):
    r = random.Random(3)
    langs = [list(WORDS)[k % 5] for k in range(600)]
    docs = rows_of(spark, [" ".join(r.choices(WORDS[lang].split(), k=r.randint(3, 40))) for lang in langs], langs)
    found = language_id.document_languages(docs, most=200).collect()
    assert len(found) == 600 and all(0 <= f.score <= 1 for f in found)
    assert all(f.held_out == (zlib.crc32(str(f.doc_id).encode()) % 5 == 0) for f in found)
    held = [f for f in found if f.held_out]
    assert np.mean([f.lang_pred == langs[f.doc_id] for f in held]) > 0.97


def test_languages_are_not_learnt_from_held_out_documents(spark):
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0]
    langs = ["xx" if k in held else ("de", "es")[k % 2] for k in range(400)]
    docs = rows_of(spark, [WORDS[("de", "es")[k % 2]] for k in range(400)], langs)
    found = language_id.document_languages(docs).collect()
    assert all(f.lang_pred == ("de", "es")[f.doc_id % 2] for f in found)


def test_languages_of_odd_rows_and_empty_tables(spark, odd):
    model = language_id.fit_languages(rows_of(spark, [WORDS["de"], WORDS["es"]] * 20, ["de", "es"] * 20))
    found = language_id.predicted_languages(odd, model).collect()
    texts = [(r[0], r[1]) for r in odd_rows()]
    assert Counter(f.doc_id for f in found) == Counter(i for i, _ in texts)
    assert sum(f.lang_pred == "und" for f in found) == sum(not any(c.isalpha() for c in t or "") for _, t in texts)
    assert language_id.document_languages(odd.limit(0)).count() == 0
    unnamed = language_id.document_languages(odd).collect()  # no language to learn
    assert {f.lang_pred for f in unnamed} == {"und"}
    single = language_id.fit_languages(rows_of(spark, [WORDS["de"]] * 3, ["de"] * 3))
    assert single.predict("und") == ("de", 1.0) and single.predict("12 + 5")[0] == "und"


def brute_collocations(rows, longest, threshold, top):
    """The same phrases by counting every one in a dictionary."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                for i in range(len(found) - n + 1):
                    key = lang, tuple(found[i:i + n])
                    counts[key] = counts.get(key, 0) + 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= threshold}
    out = {}
    for (lang, phrase), a in candidates.items():
        if any(lang == other and len(more) > len(phrase) and 100 * b >= 80 * a
               and any(more[i:i + len(phrase)] == phrase for i in range(len(more))) for (other, more), b in candidates.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
            for lang, found in out.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("capacity", [None, 40])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, capacity):
    r = random.Random(5)
    vocabulary = ["New", "york", "é", "the", "of", "a\x1cb", "日本", "x-y", "Sea", "salt", *(f"w{k}" for k in range(60))]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", " \v"]
    texts = ["".join(w + r.choice(marks) for w in r.choices(vocabulary, weights=[9] * 10 + [1] * 60, k=r.randint(0, 400))) for _ in range(60)]
    texts += ["once upon a time " * 12, None, "", " .. ", "New York " * 9]
    langs = [r.choice(["en", "de", None]) for _ in texts]
    if capacity:  # small summaries in few parts of short slices must give the same result
        monkeypatch.setattr(phrases, "PART_BYTES", 20_000)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    found = phrases.collocations(rows_of(spark, texts, langs).repartition(5), longest=4, threshold=12, top=50)
    assert {tuple(f) for f in found.collect()} == brute_collocations(list(zip(texts, langs)), 4, 12, 50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_collocations_of_odd_rows_and_empty_tables(spark, odd):
    found = phrases.collocations(odd, threshold=3)
    assert {tuple(f) for f in found.collect()} == brute_collocations([(r[1], r[2]) for r in odd_rows()], 4, 3, 2000)
    assert phrases.collocations(odd.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    r = np.random.default_rng(1)
    stream = np.concatenate([r.integers(0, 1 << 32, 60_000), np.repeat(r.integers(0, 1 << 32, 300), 20)])
    r.shuffle(stream)
    exact = Counter(stream.tolist())
    summary = phrases.Summary(capacity=len(stream) // 5 + 1, behind=5)
    for part in np.split(stream, 100):
        keys, counts = np.unique(part, return_counts=True)
        summary.add(keys.astype(np.uint32), counts)
    kept = set(summary.frequent(20).tolist())
    assert 0 < summary.lost <= 5 and {k for k, n in exact.items() if n >= 20} <= kept
    assert all(exact[k] >= 15 for k in kept)


def library_alignment(text):
    """Ids, groups and linked pairs of one text, token by token."""
    first, second = Tokenizer.from_str(FIRST.decode()), SentencePieceProcessor(model_proto=SECOND)
    first.encode_special_tokens = True
    plain = {chr(c): b for b, c in token_alignment.BYTE_CHARACTERS.items()}
    whole = (" " + (text or "")).encode()
    a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
    bytes_a = [bytes(plain[c] for c in first.id_to_token(k)) for k in a]
    bytes_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], [], "", []
    ends = [[len(b"".join(part[:k + 1])) for k in range(len(part))] for part in (bytes_a, bytes_b)]
    groups, links, begin = [], [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        own = [[k for k, e in zip(ids, side) if begin < e <= end] for ids, side in zip((a, b), ends)]
        groups.append("|".join(",".join(map(str, side)) for side in own))
        links.append((own[0][-1], own[1][-1]))
        begin = end
    return a, b, ";".join(groups), links


def test_token_links_equal_the_libraries(spark, odd, monkeypatch):
    texts = [r[1] for r in odd_rows() if r[0] != 10] + [
        "<|endoftext|> and <s>", "▁ marks", "tabs\t\tand\n\n\nlines  ", "👩‍👩‍👧 naïve café", "aaaa" * 700, " " * 1500, "\x00x", "don't we'll", prose(3, 900)]
    expected = [library_alignment(t) for t in texts]
    count = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    monkeypatch.setattr(token_alignment, "STRETCH", 64)
    found = {f.doc_id: tuple(f)[1:] for f in token_alignment.token_links(rows_of(spark, texts), FIRST, SECOND).collect()}
    for k, (a, b, groups, links) in enumerate(expected):
        best = sum(count[pair] == highest[pair[1]] for pair in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        assert found[k] == (len(a), len(b), len(links), len(links), best, sum(count[p] for p in links), digest), texts[k]
    assert token_alignment.token_links(odd, FIRST, SECOND).count() == len(odd_rows())
    assert token_alignment.token_links(odd.limit(0), FIRST, SECOND).count() == 0
