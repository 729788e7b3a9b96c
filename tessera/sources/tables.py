"""Parquet tables: the columnar inputs every report reads.

A table folder holds one ``<name>.parquet`` per table. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its schema."""
    return spark.read.parquet(path)


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame registered as a temporary view by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
