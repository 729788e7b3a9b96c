"""Writers: text lines, one ordered file, CSV, and outputs partitioned by key.

Batch writers take ``mode``; the default ``errorifexists`` refuses to replace an
existing output, and jobs pass ``overwrite`` where a rerun should replace it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(cols: Sequence[str], style: str) -> Column:
    parts = [F.col(c).cast("string") for c in cols]
    if style == "values":
        return parts[0] if len(parts) == 1 else F.concat_ws(",", *parts)
    if style == "tsv":
        return F.concat_ws("\t", *[F.coalesce(p, F.lit("")) for p in parts])
    if style == "csv":
        return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts])
    if style == "tuple":
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    raise ValueError(f"unknown text style {style!r}")


def write_text(df: DataFrame, path: str, style: str = "values",
               mode: str = "errorifexists") -> None:
    """Write each row as one text line: ``values``, ``tsv``, ``csv`` or ``(k,v)`` tuples."""
    df.select(_as_text(df.columns, style).alias("value")).write.mode(mode).text(path)


def write_single(df: DataFrame, path: str, order_by: Sequence[Column], style: str = "values",
                 mode: str = "errorifexists") -> None:
    """Write an ordered result as one text file in that order.

    One task sorts and writes, as one ordered file needs: Spark doesn't promise the order
    in which a single writer would take over partitions that were sorted before. The sort
    spills to disk when the rows exceed the task's memory.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    ordered.select(_as_text(df.columns, style).alias("value")).write.mode(mode).text(path)


def write_sorted_values(df: DataFrame, value: str, path: str, mode: str = "errorifexists",
                        at_once: int = 65_536) -> None:
    """Write all values of a column in ascending order as one text file, repeats kept.

    Only distinct values and their counts reach the one task that writes; it repeats each value
    as it goes, at most ``at_once`` copies in memory. Nulls come first, as empty lines.
    """
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.repartition(1).sortWithinPartitions(F.col("value").asc_nulls_first())
    last = F.floor((F.col("n") - 1) / at_once).cast("bigint")
    parts = ordered.select("value", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("part"))
    copies = F.least(F.lit(at_once), F.col("n") - F.col("part") * at_once).cast("int")
    line = F.coalesce(F.col("value").cast("string"), F.lit(""))
    parts.select(F.explode(F.array_repeat(line, copies)).alias("value")).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a table as CSV, with or without a header line."""
    df.write.mode(mode).option("header", header).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                      mode: str = "errorifexists") -> None:
    """One output folder per value of ``by`` (``key=value/``).

    Rows are shuffled by the partition keys, so no task writes into every folder. Adaptive
    execution then divides a large key among as many tasks as its measured bytes need, and
    joins small keys into one task.
    """
    clustered = df.hint("rebalance", *by)
    if fmt == "text":
        rest = [c for c in df.columns if c not in by]
        out = clustered.select(*by, _as_text(rest, "tsv").alias("value"))
        out.write.mode(mode).partitionBy(*by).text(path)
        return
    clustered.write.mode(mode).partitionBy(*by).format(fmt).save(path)
