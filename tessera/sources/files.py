"""Readers for raw inputs: text lines, per-film corpora, headered CSV, numeric vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.csv import csv_records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(line)`` per line of a file or of every file in a folder."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_corpus(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """Lines of the files in ``folder`` whose names end with ``suffix``, with the file name.

    The suffix filter is applied while listing files, so other files are never read.
    """
    lines = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("line"))


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
             header: bool = True, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """A CSV file read with every column a string; malformed rows are dropped.

    Set ``multi_line`` where quoted values may hold line breaks; each file is then read by one
    task. Which rows count as malformed must not depend on the columns a later query reads,
    so the parser's column pruning is off for this table.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("mode", "DROPMALFORMED").option("multiLine", multi_line).option("escape", '"')
              .option("columnPruning", False))
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """The records of raw CSV files as ``(file_name, record_no, record)``, headers being number 0.

    Quoted values may hold line feeds, so a file is cut by one task and must fit its memory.
    """
    files = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.posexplode(csv_records(F.col("value"))).alias("record_no", "record")
                        ).withColumn("record_no", F.col("record_no").cast("bigint"))


def read_numeric_csv(spark: SparkSession, path: str, columns: Sequence[str],
                     sep: str = ",") -> DataFrame:
    """A headerless numeric CSV with the given column names, as doubles."""
    schema = ", ".join(f"`{c}` double" for c in columns)
    return (spark.read.option("header", False).option("sep", sep).option("mode", "DROPMALFORMED")
            .schema(schema).csv(path))


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Lines of numbers separated by ``sep`` as a dense ``features`` vector."""
    lines = read_lines(spark, path).where(F.trim("line") != "")
    parts = F.split(F.trim(F.col("line")), sep if sep != " " else " +", -1)
    return lines.select(array_to_vector(F.transform(parts, lambda p: p.cast("double")))
                        .alias("features"))
