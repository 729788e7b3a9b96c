"""Word counts of lines arriving over time, per interval of arrival.

An interval's counts are those of the lines that arrived in it, whatever their order and
however they were grouped on their way. Each trigger therefore writes what its own lines add to
their intervals, in a folder that a replay overwrites, and reading sums these parts. No line
comes too late to count, and nothing is kept in memory between triggers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.relational import top_k_per_group
from tessera.operators.text import tokenize

COUNTS = "batch_start timestamp_ntz, word string, n bigint"


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming ``(received_at, line)`` rows of a text server, stamped as they arrive.

    A socket can't be read again, so lines that arrive around a failure may be lost.
    """
    stream = (spark.readStream.format("socket").option("host", host).option("port", port)
              .option("includeTimestamp", True).load())
    return stream.select(F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
                         F.col("value").alias("line"))


def stored_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The same rows from a watched folder of Parquet files."""
    return (spark.readStream.schema("received_at timestamp_ntz, line string")
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def interval_word_counts(lines: DataFrame, seconds: int) -> DataFrame:
    """``(batch_start, word, n)``: each word's occurrences per interval of so many seconds.

    Intervals start at whole multiples of their length; their end belongs to the next one.
    """
    words = tokenize(lines, "line", ["received_at"])
    start = F.window("received_at", f"{seconds} seconds")["start"]
    return words.groupBy(start.cast("timestamp_ntz").alias("batch_start"), "word").agg(
        F.count(F.lit(1)).alias("n"))


def first_counts(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` words of each interval, most frequent first."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_k_per_group(counts, ["batch_start"], k, order).orderBy("batch_start", "rank")


def interval_writer(output: str, seconds: int, shown: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes one trigger's counts and shows the first ones."""

    def write(lines: DataFrame, trigger_id: int) -> None:
        target = f"{output.rstrip('/')}/trigger_id={trigger_id}"
        interval_word_counts(lines, seconds).write.mode("overwrite").parquet(target)
        if shown:
            counts = lines.sparkSession.read.schema(COUNTS).parquet(target)
            intervals = counts.select("batch_start").distinct().count()
            first_counts(counts, shown).show(max(intervals, 1) * shown, truncate=False)

    return write


def count_words_by_interval(feed: DataFrame, output: str, checkpoint: str, seconds: int = 5,
                            shown: int = 10, until_drained: bool = False) -> StreamingQuery:
    """Start counting a feed of ``(received_at, line)`` rows.

    A trigger starts every ``seconds``, in step with the intervals. With ``until_drained`` the
    query reads what the feed holds and stops.
    """
    writer = (feed.writeStream.foreachBatch(interval_writer(output, seconds, shown))
              .option("checkpointLocation", checkpoint))
    due = {"availableNow": True} if until_drained else {"processingTime": f"{seconds} seconds"}
    return writer.trigger(**due).start()


def read_interval_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(batch_start, word, n)`` over everything written so far."""
    parts = spark.read.schema(f"{COUNTS}, trigger_id bigint").parquet(output)
    return parts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
