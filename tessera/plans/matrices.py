"""Sparse matrix reports over ``matrix_cells`` (``matrix`` is ``M`` or ``N``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import matrix as Mx
from tessera.sources.tables import read_table

# Products with |v| at or below this are floating-point cancellation noise.
ZERO_TOLERANCE = 1e-9


def _cells(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    cells = read_table(spark, tables_dir, "matrix_cells")
    return cells.where(F.col("matrix") == name).select("i", "j", "v")


def matrix_multiply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-zero cells of M times N."""
    return Mx.matmul(_cells(spark, tables_dir, "M"), _cells(spark, tables_dir, "N"),
                     ZERO_TOLERANCE)


def edges_from_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges of N read as an adjacency matrix (one per non-zero cell)."""
    return G.edges_from_cells(_cells(spark, tables_dir, "N")).select(
        F.col("src").cast("bigint"), F.col("dst").cast("bigint"))


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

MATRIX_MULTIPLY_JOB_SQL = f"""
WITH m AS (SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix = 'M' GROUP BY i, j),
n AS (SELECT i AS j, j AS k, sum(v) AS v FROM matrix_cells WHERE matrix = 'N' GROUP BY i, j)
SELECT m.i, n.k, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.j
GROUP BY m.i, n.k HAVING abs(sum(m.v * n.v)) > {ZERO_TOLERANCE}"""

EDGES_FROM_MATRIX_SQL = """
SELECT i AS src, j AS dst FROM matrix_cells WHERE matrix = 'N'
GROUP BY i, j HAVING sum(v) <> 0"""
