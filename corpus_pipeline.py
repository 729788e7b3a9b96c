"""Turns raw documents into packed token sequences for training a language model.

Each stage takes what the one before it kept. Documents of low quality go first, then all but
one of each group of near-duplicates, then those that hold benchmark passages. Secrets in the
rest are masked, and the texts are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaks
from tessera.llm.packing import default_tokenizer_path, pack_documents
from tessera.llm.quality import fit_quality, reject_low_quality, training_labels
from tessera.llm.scratch import remove_folder
from tessera.llm.secret_scan import redact_secrets
from tessera.llm.shingle_join import drop_near_duplicates
from tessera.session import scratch_path
from tessera.sources.tables import read_table

# Near-duplicates share this percentage of their sets of shingles of so many words.
DUPLICATE_WORDS, DUPLICATE_PERCENT = 5, 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't reject."""
    model = fit_quality(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return reject_low_quality(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, DUPLICATE_WORDS, DUPLICATE_PERCENT)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets masked and their lengths counted again."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, piece by piece, with their places in the sequences."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_leaks", keep_unseen),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each result is stored under the checkpoint folder until the next one is written; the last stays.
    """
    docs, before = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
