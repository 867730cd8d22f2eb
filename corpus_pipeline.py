"""Prepare a corpus for training: from the ``documents`` table to token ids.

``STAGES`` lists the stages in order. Each takes the session, the documents that
its predecessor kept and the folder of tables. All but the last return the
columns of ``documents``. A row without a ``doc_id`` can't be named by a stage
that drops documents by id, and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm import bpe, decontamination, language, near_dedup, substring_dedup
from freightlake.llm.tables import stored
from freightlake.sources.tables import source_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those that are null or have no letter."""
    trees = language.train(docs)
    if not trees.languages:  # no document is labelled, so languages can't be told apart
        return docs.filter(language.has_letter(F.col("text")))
    others = [c for c in docs.columns if c != "doc_id"]
    found = language.identify(docs, trees, carry=others).toDF("doc_id", "lang_pred", "score", "bits_per_byte", *(f"own_{c}" for c in others))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("doc_id", *(F.col(f"own_{c}").alias(c) for c in others)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    copies = near_dedup.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return rest.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(rest.filter("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words that start earlier in the corpus; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substring_dedup.remove_repeats(docs, carry=others).drop("n_words", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    leaks = decontamination.find_copies(docs, source_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``n_tokens`` and the packed ``ids``."""
    return bpe.encode(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark copies", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, writing each one's result."""
    docs = source_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
