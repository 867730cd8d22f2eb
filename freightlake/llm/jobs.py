"""Ready-made jobs over the ``documents`` table of a folder.

Each takes a session and the folder, applies one operator to the whole table
and returns one row per document. Texts and token ids are given as digests, so
that two runs can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm import (
    bpe,
    decontamination,
    divergence,
    language,
    licenses,
    near_dedup,
    packing,
    quality,
    resampling,
    sharding,
    substring_dedup,
    toxicity,
)
from freightlake.llm.tables import stored
from freightlake.sources.tables import new_run_folder, source_table

SHARDS = 24


def _part_of(doc_id: str, parts: int) -> Column:
    """A fixed part of the documents, from 0 to ``parts`` - 1."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them (``held_out``) is never learned from."""
    docs = source_table(spark, folder, "documents")
    model = toxicity.train(docs, source_table(spark, folder, "labels").filter(_part_of("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_part_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them (``held_out``) is never learned from."""
    docs = source_table(spark, folder, "documents")
    trees = language.train(docs.filter(_part_of("doc_id", 4) != 2))
    return language.identify(docs, trees).select(
        "doc_id", F.coalesce(_part_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again: token count and digests of both results."""
    decoded = bpe.decode(bpe.encode(source_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(source_table(spark, folder, "documents"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and the verdict of the quality rules."""
    return quality.apply_rules(quality.repetition(source_table(spark, folder, "documents")))


def shards_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards of nearly equal bytes; ``slot`` is its place there.

    ``grown_shard`` is null, as the slot map depends on the sizes of the
    documents and not on their ids alone.
    """
    rows = sharding.records(source_table(spark, folder, "documents"))
    mapping = sharding.slot_map(sharding.slot_loads(rows), SHARDS)
    mapping = sharding.store_map(mapping, new_run_folder(spark, "slot-map"), version=1)
    return sharding.place_records(rows, mapping).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 20 words that start earlier in the corpus: word counts and a digest of what is left."""
    cut = substring_dedup.remove_repeats(source_table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, edited copies included."""
    return decontamination.find_copies(source_table(spark, folder, "documents"), source_table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.find_notices(source_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to the ``benchmark`` texts and draw a tenth of those with 20 words."""
    drawn = resampling.resample(source_table(spark, folder, "documents"), source_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in sequences of 4096 tokens, with a digest of its ids."""
    pieces = packing.token_pieces(source_table(spark, folder, "documents"))
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return packing.pack(pieces)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the ten words that mark each source."""
    return divergence.audit_sources(source_table(spark, folder, "documents"))
