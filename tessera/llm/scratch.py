"""Intermediate tables on shared storage that last as long as they are needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once as a Parquet table in a new folder, which is removed at the end.

    What is returned from the block must not read the table any more.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_folder(spark, path)
