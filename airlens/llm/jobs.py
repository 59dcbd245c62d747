"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import (byte_bpe, decontamination, language_id, license_scan, line_dedup, ngram_join, personal_data, quality_rules,
                         repeated_text, secret_scan, url_filter)
from airlens.sources import store
from airlens.sources.tables import read_table


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices, labels and reuse freedom of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    return byte_bpe.token_digests(read_table(spark, folder, "documents"), byte_bpe.read_ranks())


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document; equal texts are scanned once."""
    found, _ = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def scan_new_versions(spark: SparkSession, versions: DataFrame, ledger: str) -> DataFrame:
    """Secrets in all versions; only texts that the ledger at that path doesn't hold yet are scanned, and then added to it.

    The job can be repeated after a stop: it scans what is still missing.
    """
    _, fresh = secret_scan.scan_secrets(versions, store.read_or_none(spark, ledger))
    store.append_new(spark, fresh, ledger, ["blob", "rule_version"])
    return secret_scan.scan_secrets(versions, store.read_or_none(spark, ledger))[0]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, against references learned from all documents."""
    documents = read_table(spark, folder, "documents")
    return quality_rules.judge_quality(documents, quality_rules.language_references(documents))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of the learning.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    names, likelihoods = language_id.learn_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents, names, likelihoods)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a digest of the items concerned."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents of nearly the same five-word sequences."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in long strings that occur elsewhere too, and a digest of what is left."""
    found = repeated_text.remove_repeated(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without boilerplate lines, with the number of lines that it had and lost."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
