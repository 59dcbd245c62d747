"""Prepare documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last one returns their tokens.
``run`` writes every stage's result and reads it again as the next one's input,
so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import byte_bpe, decontamination, language_id, line_dedup, ngram_join
from airlens.llm.tables import broadcast_if_small, written
from airlens.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; those without an id stay."""
    return docs.join(broadcast_if_small(written(ids.select("doc_id").dropna().distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all, those that are null or have no letter, and name the language of the others.

    Languages are learned from the labelled documents; a document keeps its
    label, and one without gets the language that was found. Where there are no
    labels, nothing can be told apart and all documents stay as they are.
    """
    names, likelihoods = language_id.learn_languages(docs)
    if not names:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language_id.language_of(F.col("text"), names, likelihoods)["lang_pred"].alias("found"))
    found = found.where(F.col("found") != language_id.UNDETERMINED)
    return found.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found")).alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut boilerplate lines from the texts; ``n_chars`` follows the new text where it is given."""
    cut = line_dedup.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id.

    If ids repeat, one row of each id stays.
    """
    groups = ngram_join.similar_documents(docs)
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("apart", apart).dropDuplicates(["doc_id", "apart"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark in ``sf_dir``."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    tokens = byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.read_ranks())
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decodes")


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents of ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
