"""Sparse matrix product of M and N from cell lines ``tag,i,j,v``.

    python -m tessera.jobs.matrix_multiply --input CELL_LINES --output OUT

Writes the non-zero cells of the product as text lines ``i,k,v``.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.matrix import matmul
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_text


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "matrix-multiply")
    parts = F.split(F.trim(F.col("line")), r"\s*,\s*")
    cells = read_lines(spark, args.input).select(
        F.get(parts, 0).alias("matrix"),
        F.get(parts, 1).try_cast("bigint").alias("i"),
        F.get(parts, 2).try_cast("bigint").alias("j"),
        F.get(parts, 3).try_cast("double").alias("v"))
    cells = cells.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())
    m = cells.where(F.col("matrix") == "M").select("i", "j", "v")
    n = cells.where(F.col("matrix") == "N").select("i", "j", "v")
    write_text(matmul(m, n, 1e-9), out(args, "product"), "csv", mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
