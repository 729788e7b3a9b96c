"""Relational operators: projections, joins, aggregates, sorts, top-k and positions.

Ordering-sensitive operators always take an explicit order and break ties by key, so
results never depend on file or partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the mapping's columns in order, renamed ``old -> new``."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def concat_columns(df: DataFrame, cols: Sequence[ColumnLike], sep: str, out: str) -> DataFrame:
    """Join columns with ``sep``; the result is null when any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return df.withColumn(out, F.concat(*parts))


def equi_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              select: Sequence[ColumnLike] | None = None, how: str = "inner") -> DataFrame:
    """Equi-join on one key per side; duplicate keys multiply as in SQL."""
    joined = left.join(right, left[left_on] == right[right_on], how)
    return joined.select(*select) if select else joined


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; repeats are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """Total number of rows, as one row."""
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct combinations of ``cols``."""
    return (df.select(*cols) if cols else df).distinct()


def duplicates(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Key combinations seen more than once, with their row counts (null keys group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None,
             out: str = "n") -> DataFrame:
    """Rows per key, or non-null values of ``col`` per key."""
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(out))


def mean_by(df: DataFrame, keys: Sequence[str], col: ColumnLike, out: str = "mean") -> DataFrame:
    """Arithmetic mean of ``col`` per key over every row (a true mean, not of means)."""
    return df.groupBy(*keys).agg(F.avg(_col(col).cast("double")).alias(out))


def column_max(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Global maximum of a column (strings compare by code points), as one row."""
    return df.agg(F.max(col).alias(out or f"max_{col}"))


def column_avg(df: DataFrame, col: ColumnLike, out: str = "avg") -> DataFrame:
    """Mean of the values that read as decimal numbers (after trimming); others ignored."""
    return df.agg(F.avg(decimal_or_null(_col(col))).alias(out))


DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_or_null(col: Column) -> Column:
    """The trimmed string as a double when it is a plain decimal number, else null."""
    trimmed = F.trim(col.cast("string"))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.cast("double"))


def sort(df: DataFrame, by: Sequence[ColumnLike]) -> DataFrame:
    """Total order; repeats kept."""
    return df.orderBy(*by)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit is planned as a per-partition top-k plus a final merge of k rows per
    partition, so no task ever holds more than k rows per input partition.
    """
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; a partial group limit runs before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def first_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-partition top-n plus a final merge)."""
    return df.orderBy(*order).limit(n)


def nth_row(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The ``n``-th row (1-based) in ``order``; no row when there are fewer."""
    return df.orderBy(*order).offset(n - 1).limit(1)


def with_global_position(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total ``order``, without one-task windows.

    The data is range-partitioned and sorted once. Within a partition, the row index
    comes from ``monotonically_increasing_id`` (partition id in the high bits, row
    index in the low 33); each partition's offset is the count of all rows in earlier
    partitions, computed from one row per partition and broadcast back. The sorted rows
    and their ids are written to a checkpoint first: sorted a second time, they could be
    cut into other partitions. Partitions must hold fewer than 2**33 rows, far above any
    sensible partition size.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_part", F.shiftright(F.col("_mid"), 33)).checkpoint()
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a cumulative sum over them is tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    positioned = sorted_df.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return positioned.withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).drop(
        "_mid", "_part", "_offset")


def repeat_rows(df: DataFrame, times: str, out: str, at_once: int = 65_536) -> DataFrame:
    """Each row ``times`` times, numbered from 0 in ``out``.

    A row that repeats often is first divided into stretches of ``at_once``, which are spread
    over all tasks.
    """
    last = F.floor((F.col(times) - 1) / at_once).cast("bigint")
    stretches = (df.where(F.col(times) > 0)
                 .withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
                 .repartition(*df.columns, "_stretch"))
    first = F.col("_stretch") * at_once
    numbers = F.sequence(first, F.least(F.col(times), first + at_once) - 1)
    return stretches.withColumn(out, F.explode(numbers)).drop("_stretch")


def sorted_values(df: DataFrame, value: str, out: str = "pos") -> DataFrame:
    """``(value, out)``: all values, repeats kept, with their 1-based places in ascending order.

    Equal values are interchangeable, so only distinct values and their counts are sorted, and
    a frequent value costs one row until the result is written out.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counts, [F.col(value).asc_nulls_first()], ["_n"], "_upto")
    rows = repeat_rows(placed, "_n", "_index")
    return rows.select(value, (F.col("_upto_n") - F.col("_n") + F.col("_index") + 1).alias(out))


def positions_within_groups(df: DataFrame, key: str, value: str, out: str = "pos") -> DataFrame:
    """``(key, value, out)``: all values with their 1-based places in the group's ascending order.

    Works on distinct pairs and their counts, as :func:`sorted_values` does: a group's places
    start where its first value lies in the order of all pairs.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(key).asc_nulls_first(), F.col(value).asc_nulls_first()]
    placed = running_totals(counts, order, ["_n"], "_upto").withColumn(
        "_before", F.col("_upto_n") - F.col("_n"))
    firsts = placed.groupBy(F.col(key).alias("_key")).agg(F.min("_before").alias("_first"))
    joined = placed.join(firsts, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, value, "_n", (F.col("_before") - F.col("_first")).alias("_start"))
    rows = repeat_rows(joined, "_n", "_index")
    return rows.select(key, value, (F.col("_start") + F.col("_index") + 1).alias(out))


def running_totals(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                   prefix: str = "cum_", grand_prefix: str | None = None) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over this row and every row before it in ``order``.

    Range partitioning keeps each partition a contiguous slice of the order. Sums run
    inside each slice, and each slice's offset (the total of all earlier slices) comes
    from one row per slice, broadcast back; no single task ever holds all rows. With
    ``grand_prefix``, the grand total of each column rides along the same broadcast.
    """
    checkpoint_root(df.sparkSession)
    # Kept, since a second range partitioning could cut the order elsewhere.
    ranged = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_local_{c}") for c in cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_total_{c}") for c in cols])
    # One row per partition, so these windows are tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    extra = []
    if grand_prefix is not None:
        extra = [F.sum(f"_total_{c}").over(everything).alias(grand_prefix + c) for c in cols]
    offsets = totals.select("_part", *[
        F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_offset_{c}")
        for c in cols], *extra)
    out = local.join(F.broadcast(offsets), "_part")
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_local_{c}") + F.col(f"_offset_{c}"))
    return out.drop("_part", *[f"_local_{c}" for c in cols], *[f"_offset_{c}" for c in cols])


def running_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   results: dict[str, str], combine: str = "sum") -> DataFrame:
    """Add columns that run over each group in ``order``, up to and including the row.

    ``results`` names the column that each new one is made of; ``combine`` is ``sum`` or ``max``
    (nulls are passed over). A group's rows may span several tasks: rows are range-partitioned
    by ``keys`` and then ``order``, values run inside each slice, and only a slice's first group
    can have begun in an earlier one. What such groups carry in is at most one row per slice,
    sent to all tasks.
    """
    function = {"sum": F.sum, "max": F.max}[combine]
    checkpoint_root(df.sparkSession)
    in_order = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    # Kept, since a second range partitioning could cut the groups elsewhere.
    ranged = (df.repartitionByRange(*in_order).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[function(c).over(inside).alias(f"_local_{out}")
                                 for out, c in results.items()])
    slices = ranged.groupBy("_part", F.struct(*keys).alias("_group")).agg(
        *[function(c).alias(f"_slice_{out}") for out, c in results.items()])
    parts = Window.partitionBy("_group").orderBy("_part")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        F.col("_part").alias("_in"), "_group", F.row_number().over(parts).alias("_nth"),
        *[function(f"_slice_{out}").over(before).alias(f"_carried_{out}") for out in results])
    joined = local.join(F.broadcast(carried.where(F.col("_nth") > 1)), (
        F.col("_part") == F.col("_in")) & F.struct(*keys).eqNullSafe(F.col("_group")), "left")

    def merged(out: str) -> Column:
        here, carried_in = F.col(f"_local_{out}"), F.col(f"_carried_{out}")
        if combine == "max":
            return F.greatest(here, carried_in)
        return F.coalesce(here + carried_in, here, carried_in)

    return joined.select(*df.columns, *[merged(out).alias(out) for out in results])


def combine_single_rows(*rows: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with distinct columns into a single row.

    The rows are stacked by name (missing columns null) and collapsed with ``max``, so
    no join is needed to put independent global aggregates side by side.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = []
    for r in rows:
        cols.extend(r.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
