"""The operators of this package applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkrank.llm import (curriculum, decontamination, isolation_rules, language_id, license_scan, page_text, parity_join, phrases,
                           rule_classifier, secret_scan, token_alignment, token_counts, token_records)
from chunkrank.llm.columns import table, tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    docs = table(spark, folder, "documents")
    forest = isolation_rules.fit_rules(docs, table(spark, folder, "labels"))
    return isolation_rules.quality_verdicts(docs, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry a licence notice, and which licence."""
    return license_scan.license_notices(table(spark, folder, "documents"))


def token_records_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as binary records and read back."""
    return token_records.token_records(table(spark, folder, "documents"), tokenizer_file(VOCABULARY))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return rule_classifier.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file(VOCABULARY))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, in the order of their first use."""
    mix = curriculum.training_mix(table(spark, folder, "documents"))
    mix = mix.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("first_position"), "positions")
    return curriculum.by_position(mix, "first_position", F.xxhash64("doc_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; each source stands for an owner with one repository."""
    return secret_scan.secrets(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on three-word shingles with a Jaccard similarity of 0.9 or more."""
    found = parity_join.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language_id.document_languages(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary meet in every document."""
    return token_alignment.token_links(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
