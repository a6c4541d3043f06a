"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, byte_bpe, contamination, fluency, language, licenses, near_duplicates, repeated_text, shards
from tradelens.llm import exact_duplicates as duplicates
from tradelens.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document, with the first and last place."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts; of each group, the document with the largest id stays."""
    return duplicates.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards, and where each would go with one more."""
    return shards.assign_shards(read_table(spark, folder, "documents"), [1.0] * 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten consecutive words of benchmark items."""
    found = contamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds."""
    found = repeated_text.remove_repeated_text(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under a BPE vocabulary file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return bpe.encode_digests(read_table(spark, folder, "documents"), file.read())


def encode_bytes(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under a byte-level vocabulary of ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return byte_bpe.encode_digests(read_table(spark, folder, "documents"), file.read())


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the rest,
    chosen by id, is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_on(docs.where(~held_out))
    return language.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rate_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of each document under a model of those labelled as good and harmless."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return fluency.rate_documents(read_table(spark, folder, "documents"), trusted)
