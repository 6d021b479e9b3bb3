"""The operations of this package on the tables of a data folder.

Every function takes the session and the folder that holds ``<table>.parquet`` and returns
one row per document, piece or match. Digests stand for texts and ids, so that results are
small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import (
    bpe,
    chat,
    divergence,
    exact_dedup,
    packing,
    pii,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no classifier learns from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def bytes_without_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that earlier documents hold."""
    return suffix_dedup.remove_repeated_bytes(_table(spark, data, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept").alias("kept_sha256"))


def token_pieces(spark: SparkSession, data: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return packing.pack(_table(spark, data, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def dialogue_perspectives(spark: SparkSession, data: str) -> DataFrame:
    """Every conversation as each of its speakers would continue it."""
    return chat.perspectives(_table(spark, data, "conversations"))


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return vector_search.top_inner_products(_table(spark, data, "embeddings"), F.col("id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    documents, held_out = _table(spark, data, "documents"), is_held_out(F.col("doc_id"))
    score = toxicity.toxicity_scorer(documents, _table(spark, data, "labels"), held_out)
    return (documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def words_without_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What stays of every document without the 20-word sequences that stand earlier."""
    return substring_dedup.remove_repeated_words(_table(spark, data, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = pii.find_personal_data(_table(spark, data, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(counted, pii.PATTERN_KINDS)
    added = F.array_sort("added")
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("base", added)).alias("spans"))


def token_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.encode_decode(_table(spark, data, "documents"), tokenizer_file()).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """The document that stays for every document, among those with the same text."""
    return exact_dedup.duplicate_groups(_table(spark, data, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_in_shards(spark: SparkSession, data: str) -> DataFrame:
    """Every document's place in one of 16 shards, and the shard it would have among 17."""
    return sharding.assign_shards(_table(spark, data, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_differences(spark: SparkSession, data: str) -> DataFrame:
    """How the sources of each language differ in their words, and the words that mark a source."""
    return divergence.source_divergence(_table(spark, data, "documents"))
