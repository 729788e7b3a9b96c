"""Shared steps of the post jobs: read per-film files and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import read_corpus, read_csv


def film_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line)`` of the ``.txt`` files in ``folder`` only."""
    return read_corpus(spark, folder, ".txt")


def lexicon(spark: SparkSession, path: str) -> DataFrame:
    """``(term, polarity)`` from a Parquet table or a headered CSV file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("term", "polarity")
    return read_csv(spark, path).select("term", "polarity")
