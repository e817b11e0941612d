"""Operators on single documents: against brute force, the tokenizer library and held-out labels."""

from __future__ import annotations

import io
import random
import string
import struct
import sys
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpus import SCHEMA, odd_rows, prose
from tokenizers import Tokenizer

from chunkrank.llm import (curriculum, decontamination, isolation_rules, license_scan, page_text, rule_classifier, secret_scan,
                           token_counts, token_records)
from chunkrank.llm.columns import tokenizer_file
from chunkrank.llm.containment import ItemIndex
from chunkrank.llm.text_statistics import repeated_words

VOCABULARY = tokenizer_file("word_bpe_49k.json")
JUNK = "BUY!! NOW!! *** $$$ ### "


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def judged(spark):
    """Good and junk documents with their labels."""
    texts = [prose(k, 60 + k) if k % 4 else (prose(k, 20) + JUNK * (20 + k)) for k in range(400)]
    docs = spark.createDataFrame([(k, t, None, "s", 0, "", "", "") for k, t in enumerate(texts)], SCHEMA)
    return docs, spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(400)], "doc_id long, quality int, toxic int")


def test_token_counts_and_records_equal_the_library(odd):
    library, rows = Tokenizer.from_str(VOCABULARY.decode()), odd.select("doc_id", "text").collect()
    ids = [library.encode(r.text or "", add_special_tokens=False).ids for r in rows]
    counts = token_counts.token_counts(odd, VOCABULARY, limit=100).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in counts) == Counter(
        (r.doc_id, len((r.text or "").encode()), len(x), len(x) > 100) for r, x in zip(rows, ids))
    at, expected = 0, []
    for _, r, x in sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()), r, x) for r, x in zip(rows, ids)):
        expected.append((r.doc_id, at, len(x) + 1, zlib.crc32(struct.pack(f"<{len(x) + 1}I", *x, 2))))
        at += len(x) + 1
    found = [tuple(r) for r in token_records.token_records(odd, VOCABULARY).collect()]
    assert sorted(found, key=lambda r: r[1]) == expected


@pytest.mark.parametrize("word", ["<|endoftext|>a", "ΣΑΣ", "don't", "é", "İx", "🙂🙂", "x" * 500, "4５①", "'S'sx"])
def test_single_words_are_cut_like_the_library_does(word):
    library = Tokenizer.from_str(VOCABULARY.decode())
    ids = library.encode(word, add_special_tokens=False).ids
    assert token_counts.cached_counter(VOCABULARY)[word.encode()] == len(ids)
    assert token_records.cached_encoder(VOCABULARY, 2)[word.encode()] == struct.pack(f"<{len(ids)}H", *ids)


def test_damaged_records_are_noticed():
    framed = token_records.record(5, 2, b"\1\0\2\0")
    assert token_records.read_record(io.BytesIO(framed)) == (5, struct.pack("<2I", 1, 2))
    for at in range(len(framed)):
        with pytest.raises(ValueError):
            token_records.read_record(io.BytesIO(framed[:at] + bytes([framed[at] ^ 1]) + framed[at + 1:]))
        with pytest.raises(ValueError):
            token_records.read_record(io.BytesIO(framed[:at]))


def test_repeated_words_against_brute_force():
    for text in (b"a b c a b c", b"a a a a a", b"a b c d", b"", b"x a b c y a b c z b c z"):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(words) == len(covered)


def test_quality_rules_separate_junk(judged, odd, spark):
    docs, labels = judged
    forest = isolation_rules.fit_rules(docs, labels)
    verdicts = {r.doc_id: r for r in isolation_rules.quality_verdicts(docs, forest).collect()}
    assert sum(verdicts[k].kept == (k % 4 > 0) for k in range(400)) >= 396
    assert isolation_rules.keep_good_documents(docs, forest).columns == docs.columns
    found = isolation_rules.quality_verdicts(odd, forest).collect()
    assert len(found) == odd.count() and not any(r.kept for r in found if r.n_words < 50)
    unlabelled = isolation_rules.fit_rules(docs, labels.limit(0))
    assert all(r.kept != r.base_failed for r in isolation_rules.quality_verdicts(docs, unlabelled).collect())
    assert isolation_rules.keep_good_documents(docs.limit(0), forest).count() == 0


def test_quality_scores_on_held_out_documents(judged, odd):
    docs, labels = judged
    found = rule_classifier.quality_scores(docs, labels).collect()
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held_out) >= 0.97 * len(held_out)
    scored = rule_classifier.quality_scores(odd, labels.limit(0)).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)


def test_leaks_are_found_whatever_surrounds_them(spark, odd):
    items = [(k, prose(1000 + k, 12 + 5 * k)) for k in range(12)] + [(90, "too short"), (91, None), (92, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{prose(k, 3000)} {items[k][1].upper()} {prose(k + 50, 40 * k)}", *[None] * 6) for k in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(k, k) for k in range(12)}
    clean = decontamination.drop_leaking_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == odd.count()
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("around", ['{{"id":7,"question":"{}","answer":"x"}}', "He asked: “{}”", "<li>{}</li>", "«{}»", "({})", "{}"])
def test_short_items_are_found_between_punctuation(around):
    items = ["What is the capital of France?", "Name five rivers in Peru", "Who wrote the “Ode to Joy”, and when?"]
    index = ItemIndex(items, decontamination.WORDS, decontamination.PERCENT)
    texts = [f"one, two-three {around.format(item)} four five".encode() for item in items]
    found = list(index.search([*texts, b"What is the capital of Peru?"]))
    assert [(doc, item) for doc, item, *_ in found] == [(0, 0), (1, 1), (2, 2)]
    assert {row[4] for row in found} == {4 if around.startswith("He") else 2}


def test_license_notices(spark, odd):
    rows = [(k, f"{prose(k, 100)}\n{text}\n{prose(k + 500, 9)}", *[None] * 6) for k, (_, text) in enumerate(license_scan.NOTICES)]
    found = license_scan.license_notices(spark.createDataFrame(rows, SCHEMA).union(odd)).collect()
    assert {(k, name) for k, (name, _) in enumerate(license_scan.NOTICES)} == {(r.doc_id, r.license) for r in found}


@pytest.mark.parametrize("name, text", [
    ("MIT", "Licensed under the MIT License"), ("Apache-2.0", "(distributed under the Apache License 2.0)"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-all-rights-reserved", "(c) Someone. All rights reserved.")])
def test_usual_forms_of_licences_are_told_apart(name, text):
    names, templates = zip(*license_scan.NOTICES)
    index = ItemIndex(list(templates), 3, 80, kinds=list(names))
    assert {names[row[1]] for row in index.search([f"{prose(1, 50)} {text} {prose(2, 50)}".encode()])} == {name}


def test_mix_comes_near_its_targets(spark, odd):
    rows = [(k, prose(k, 5 + k % 90), None, "abcd"[min(3, k % 7)], None, "", "", "") for k in range(700)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = curriculum.training_mix(docs).collect()
    assert sorted(found) == sorted(curriculum.training_mix(docs).collect())
    for source in "abcd":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 50 and sum(r["size"] for r in own) == own[0].source_size
    assert abs(sum({r.source: r.target for r in found}.values()) - sum(r["size"] for r in found)) < 1e-6
    assert all(r.taken == r["size"] * len(r.positions) <= 3 * r["size"] for r in found)
    mixed = curriculum.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in found)
    assert curriculum.training_mix(odd).count() == odd.count() and curriculum.training_mix(docs.limit(0)).count() == 0


def test_secrets_and_their_owners(spark, odd):
    # All credentials here are made up for the test.
    common, own = "Zk3mQ9xT7vLw2RbY8nHc4JdP", "Qw8eRt6yUi4oPa2sDf0gHj1kL"
    texts = ["é password: hunter22", "token=secret=abc", f"see {common}", f"see {common}", f"see {common}", f"key {own} x", "AKIA" + "A1" * 9]
    rows = [(k, t, None, f"s{k}", None, "", "", "") for k, t in enumerate(texts)]
    found = {r.doc_id: r for r in secret_scan.secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[k].spans for k in range(7)] == ["assign:2:20", "assign:0:16", "", "", "", "mixed:4:29", "access:0:22"]
    assert found[5].n_assign == 0 and found[0].n_live == 1
    assert all(r.spans == "" for r in secret_scan.secrets(odd).collect()) and secret_scan.secrets(odd).count() == odd.count()


@pytest.mark.parametrize("alphabet", [string.ascii_letters + string.digits + "_-", string.ascii_letters, string.ascii_lowercase + string.digits,
                                      string.ascii_uppercase + string.digits])
def test_random_strings_of_any_length_may_be_secrets(alphabet):
    # All keys here are made up for the test.
    r = random.Random(1)
    for length in (24, 32, 40, 130, 600):
        keys = ["".join(r.choices(alphabet, k=length)) for _ in range(500)]
        assert sum(map(secret_scan.looks_random, keys)) >= 498


@pytest.mark.parametrize("name", ["-" * 30, "1234567890" * 3, "how-to-write-a-long-title-in-2024", "MAX_RESPONSE_BUFFER_SIZE_IN_BYTES",
                                  "AbstractTransactionManagerFactory", "donaudampfschifffahrtsgesellschaft", "chapter-12-section-34-page-567"])
def test_long_names_are_no_secrets(name):
    assert not secret_scan.looks_random(name)


def test_page_text_leaves_furniture_out(spark):
    article = f"<h1>Title &amp; more</h1><p>{prose(1, 60)}<br>next</p><p>Short.</p>"
    pages = [f"<body><header>Site</header><nav><a>x</a></nav><div class='cookie-notice'>{prose(2, 9)}</div><{tag}>{article}"
             f"<div id='comments'><p>{prose(3, 50)}</p></div></{tag.split()[0]}><aside>{prose(4, 30)}</aside><footer>f</footer>"
             for tag in ("article", "main", "div class=content")]
    rows = [(k, None, h, "x") for k, h in enumerate([*pages, None, "", "<script>x", "plain\n text"])]
    found = [r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    assert found == [f"Title & more\n{prose(1, 60)} next\nShort."] * 3 + ["", "", "", "plain text"]


@pytest.mark.parametrize("tag", ["section", "div", "article"])
def test_all_parts_of_an_article_are_its_text(tag):
    parts = [[prose(10 * k + i, words) for i in range(3)] for k, words in enumerate((90, 40, 300, 25))]
    html = "".join(f"<{tag}>{''.join(f'<p>{text}</p>' for text in part)}</{tag}>" for part in parts)
    links = "".join(f"<li><a href='/{k}'>{prose(k, 2)}</a></li>" for k in range(9))
    assert page_text.main_text(f"<body><div><ul>{links}</ul></div>{html}</body>") == "\n".join(sum(parts, []))


@pytest.mark.parametrize("outer", ["body", "main"])
def test_teasers_marked_as_articles_do_not_replace_the_main_text(outer):
    text = [prose(k, 60 + 20 * k) for k in range(5)]
    teasers = "".join(f"<article><h3><a href='/{k}'>{prose(k, 4)}</a></h3><p>{prose(k + 9, 8)} <a href='/{k}'>more</a></p></article>"
                      for k in range(4))
    article = f"<div>{''.join(f'<p>{t}</p>' for t in text)}</div>"
    assert page_text.main_text(f"<{outer}>{article}{teasers}</{outer}>") == "\n".join(text)
    assert page_text.main_text(f"<{outer}>{teasers}{article}</{outer}>") == "\n".join(text)


def test_the_source_mix_names_documents_that_it_never_takes(spark, tmp_path):
    from chunkrank.llm.queries import source_mix
    rows = [(1, "some words of a text", "a"), (2, "", "a"), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: (r.taken, r.first_position is None) for r in source_mix(spark, str(tmp_path)).collect()} == {
        1: (5, False), 2: (0, True), 3: (0, True)}


def test_rows_without_a_position_follow_in_many_partitions(spark):
    rows = spark.range(400).selectExpr("id", "IF(id < 100, id / 100D, NULL) AS position")
    found = curriculum.by_position(rows, "position", F.xxhash64("id")).withColumn("part", F.spark_partition_id()).collect()
    placed = [r for r in found if r.position is not None]
    assert len(found) == 400 and [r.id for r in placed] == list(range(100))
    others = {r.part for r in found if r.position is None}
    assert len(others) > 1 and min(others) > max(r.part for r in placed)
