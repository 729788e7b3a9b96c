"""Dividing a corpus into shards of bounded size by extendible hashing.

Rows are addressed by the leading bits of a hash. A bucket that is too large is split on one
more bit, while its neighbours stay as they are, so small and large parts of the hash space
get prefixes of different lengths. Sizes are summed per fine bucket once; the directory then
follows from these sums alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import quoted
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SHARD_BYTES = 16 << 20
HASH_BITS = 63
# Bits below the average shard's prefix at which sizes are summed, and the bits first added
# when a bucket is still too large there.
SPARE_BITS = 6


def leading_bits(hashed: Column, depth: Column | int) -> Column:
    """The first ``depth`` of the hash's bits as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.call_function("shiftright", hashed, (F.lit(HASH_BITS) - depth).cast("int"))


def directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each bucket of ``depth`` bits, the shortest prefix whose bucket fits the limit.

    Buckets that don't fit at ``depth`` have a null ``bits``.
    """
    fine = rows.groupBy(leading_bits(F.col("_hash"), depth).alias("_bucket")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    up = (F.lit(depth) - F.col("bits")).cast("int")
    paths = fine.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "prefix", F.call_function("shiftright", F.col("_bucket"), up))
    sizes = paths.groupBy("bits", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"),
                                                F.sum("n").alias("n"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("bits") == HASH_BITS)
    return (paths.select("_bucket", "bits", "prefix").join(sizes, ["bits", "prefix"])
            .groupBy("_bucket").agg(F.min(F.when(fits, F.struct("bits", "shard_bytes"))).alias("leaf"))
            .select("_bucket", F.col("leaf.bits").alias("bits"), F.col("leaf.shard_bytes")))


def divide_copies(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of buckets that no hash bit can split, with further bits ``_tail`` that do.

    Such rows are copies of equal size. They are numbered where they lie, and each run of as many
    numbers as fit the limit is a shard.
    """
    checkpoint_root(rows.sparkSession)
    fitting = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.lit(1), "n_bytes")))
    numbered = (rows.sortWithinPartitions("_hash").withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_tail", F.lpad(F.bin(F.floor(F.col("_row") / fitting)), HASH_BITS, F.lit("0")))
                .drop("_row", "shard_bytes").checkpoint())
    sizes = numbered.groupBy("_hash", "_tail").agg(F.sum("n_bytes").alias("shard_bytes"))
    return numbered.join(sizes, ["_hash", "_tail"])


def shard_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with each row's ``shard``, so that no shard's texts exceed ``shard_bytes``.

    New columns (in place of any of the same name): ``n_bytes`` of the text in UTF-8, 0 for
    null; ``shard``, the leading hash bits as text, empty for an undivided table; and
    ``shard_bytes``, the shard's size. The hash covers id and text, and
    rows that are equal in both are divided by their number. A text above the limit has a shard
    of its own. An empty table gives an empty result.
    """
    new = {"n_bytes", "shard", "shard_bytes", "_hash", "_bucket", "bits", "_row", "_tail"}
    kept = [c for c in docs.columns if c.lower() not in new]
    size = F.coalesce(F.octet_length(F.col(quoted(text_column))), F.lit(0)).cast("bigint")
    hashed = F.shiftrightunsigned(F.xxhash64(quoted(id_column), quoted(text_column)), 1)
    rows = docs.select(*map(quoted, kept), size.alias("n_bytes"), hashed.alias("_hash"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = math.ceil(math.log2(max(1.0, total / shard_bytes))) + SPARE_BITS
    done, left, step = [], rows, SPARE_BITS
    while True:
        depth = min(depth, HASH_BITS)
        leaves = directory(left, depth, shard_bytes).persist()
        placed = left.withColumn("_bucket", leading_bits(F.col("_hash"), depth)).join(leaves, "_bucket")
        done.append(placed.where(F.col("bits").isNotNull()))
        if leaves.where(F.col("bits").isNull()).isEmpty():
            break
        left = placed.where(F.col("bits").isNull()).select(rows.columns)
        # Each round nests the plan of the one before, so the steps grow to keep the rounds few.
        depth, step = depth + step, 4 * step
    done = [part.withColumn("_tail", F.lit("")) for part in done]
    copies = (F.col("bits") == HASH_BITS) & (F.col("shard_bytes") > shard_bytes)
    if not leaves.where(copies).isEmpty():
        last = done.pop()
        done += [last.where(~copies), divide_copies(last.where(copies), shard_bytes)]
    prefix = F.lpad(F.bin(leading_bits(F.col("_hash"), F.col("bits"))), F.col("bits"), F.lit("0"))
    return reduce(DataFrame.unionByName, done).select(
        *map(quoted, kept), "n_bytes",
        F.when(F.col("bits") > 0, F.concat(prefix, "_tail")).otherwise("").alias("shard"), "shard_bytes")


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the sizes of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_documents(docs).select("doc_id", "n_bytes", "shard", "shard_bytes")
