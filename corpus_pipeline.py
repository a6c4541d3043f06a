"""The training-data pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and works on everything that its predecessor kept.
``run`` writes every stage's result as Parquet before the next one reads it, so a lost
executor never repeats more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, contamination, exact_duplicates, language, members, near_duplicates
from tradelens.llm.settings import session_settings
from tradelens.session import new_run_dir
from tradelens.sources.tables import read_table

# Whole rows are large here: hand fewer of them to Python at a time.
FEWER_TEXTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter, and those that
    the network is less sure of than of nearly all labelled documents held out from it."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language.train_on(docs.where(~held_out))
    return language.keep_identified(docs, model, language.least_score(docs.where(held_out), model))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group that shares four fifths of its five-word shingles."""
    with session_settings(spark, FEWER_TEXTS):
        groups = near_duplicates.near_duplicate_groups(docs, width=5, near=4, whole=5, counted_in=3)
    return members.without_ids(docs, groups.where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    found = contamination.find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return members.without_ids(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document and the text they decode to, under the vocabulary in the folder of TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return bpe.encode_documents(docs, file.read()).select("doc_id", "n_tokens", "tokens", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    out = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
