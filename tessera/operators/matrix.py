"""Sparse matrix product over cell tables ``(i, j, v)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def sum_cells(cells: DataFrame, row: str = "i", col: str = "j") -> DataFrame:
    """One row per cell; a cell given more than once holds the sum of its values."""
    return cells.groupBy(row, col).agg(F.sum("v").alias("v"))


def matmul(m: DataFrame, n: DataFrame, tol: float = 0.0) -> DataFrame:
    """``P[i,k] = sum_j M[i,j] * N[j,k]`` over sparse cells; only ``|P| > tol`` is kept.

    ``m`` has columns ``(i, j, v)`` and ``n`` has ``(i, j, v)`` meaning ``(j, k, v)``.
    M is shuffled once, by row ``i``: the cell sums per ``(i, j)`` and the products per
    ``(i, k)`` both reuse that partitioning where Spark finds N small enough to send to all
    tasks. A larger N is joined by a shuffle on the inner index.
    """
    n_cells = sum_cells(n).select(F.col("i").alias("j"), F.col("j").alias("k"),
                                  F.col("v").alias("nv"))
    m_cells = (m.select("i", "j", "v").repartition("i")
               .groupBy("i", "j").agg(F.sum("v").alias("mv")))
    products = m_cells.join(n_cells, "j").groupBy("i", "k").agg(
        F.sum(F.col("mv") * F.col("nv")).alias("v"))
    return products.where(F.abs(F.col("v")) > F.lit(tol)).select(
        F.col("i").cast("bigint"), F.col("k").cast("bigint"), F.col("v").cast("double"))
