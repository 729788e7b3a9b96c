"""Streaming post ingestion and continuously updated post statistics.

Collected posts arrive as files of post rows. Re-delivered rows are recognised by
their key in the streaming de-duplication state, so each distinct key counts once
however many batches bring it, and rows fetched weeks late still count: state is kept
without a watermark because a repost can arrive at any time. Every query keeps a
checkpoint, so a restart after a stop counts and stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import text as T
from tessera.operators import posts as P

POST_SCHEMA = ("post_id bigint, file_name string, line string, lang string, "
               "created_at timestamp_ntz, fetched_at timestamp_ntz")
POST_COLUMNS = ("post_id", "file_name", "line", "lang", "created_at", "fetched_at")


# De-duplication state holds every distinct key, so it lives in RocksDB on local disk
# (with changelog checkpoints) rather than in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session set a provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.sparkContext.getConf().get(key) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true")


def watch_posts(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming post rows from the Parquet files arriving in ``folder``."""
    use_rocksdb_state(spark)
    return (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def read_counts(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The current counts per first column of ``schema``: what all batches added, summed."""
    added = spark.read.schema(schema).parquet(output)
    key, *counts = added.columns[:len(schema.split(","))]
    return added.groupBy(key).agg(*[F.sum(c).alias(c) for c in counts])


def _start(new_rows: DataFrame, count: Callable[[DataFrame], DataFrame], output: str,
           checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Store the counts of each batch's new rows as ``output/batch_id=N``.

    A batch that runs again after a stop replaces its own folder, so nothing counts twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = (new_rows.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def new_cleaned_posts(posts: DataFrame) -> DataFrame:
    """Streaming (film, cleaned text) pairs, each passed on when it first arrives."""
    films = P.with_cleaned(P.only_suffix(posts), "line", "cleaned")
    return films.select("file_name", "cleaned").dropDuplicates(["file_name", "cleaned"])


def new_tagged_lines(posts: DataFrame) -> DataFrame:
    """Streaming (film, raw line) pairs that may hold tags, each passed on when it first arrives."""
    films = P.only_suffix(posts).where(F.col("line").contains("#"))
    return films.select("file_name", "line").dropDuplicates(["file_name", "line"])


def run_film_sentiment_counts(spark: SparkSession, folder: str, lexicon: DataFrame,
                              output: str, checkpoint: str, files_per_batch: int = 1,
                              available_now: bool = True, interval: str = "1 minute"
                              ) -> StreamingQuery:
    """Keep per-film sentiment counts current in ``output`` after every batch."""
    new = new_cleaned_posts(watch_posts(spark, folder, files_per_batch))
    return _start(new, lambda rows: P.sentiment_counts(P.label_posts(rows, lexicon)), output,
                  checkpoint, available_now, interval)


def run_hashtag_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep hashtag occurrence counts current in ``output`` after every batch."""
    new = new_tagged_lines(watch_posts(spark, folder, files_per_batch))
    return _start(new, lambda rows: P.hashtag_counts(P.cleaned_posts(rows)), output, checkpoint,
                  available_now, interval)


def film_sentiment_counts(spark: SparkSession, folder: str, lexicon: DataFrame, output: str,
                          checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Drain ``folder`` through the sentiment stream and read the final counts."""
    run_film_sentiment_counts(spark, folder, lexicon, output, checkpoint,
                              files_per_batch).awaitTermination()
    return read_counts(
        spark, output, "file_name string, positive bigint, negative bigint, neutral bigint, "
        "total bigint")


def hashtag_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Drain ``folder`` through the hashtag stream and read the final counts."""
    run_hashtag_counts(spark, folder, output, checkpoint, files_per_batch).awaitTermination()
    return read_counts(spark, output, "tag string, n bigint")


def run_ingest(spark: SparkSession, folder: str, stored: str, quarantine: str,
               checkpoint: str, files_per_batch: int = 1, available_now: bool = True,
               interval: str = "1 minute", writers_per_film: int = 8) -> list[StreamingQuery]:
    """Store valid posts once per (post_id, file_name), partitioned by file; quarantine the rest.

    Two queries share the source: invalid lines are appended to ``quarantine``; valid
    rows pass a de-duplication on the key (the merge) and are appended to ``stored``,
    partitioned by ``file_name``. The file sinks commit through their own logs, so a
    replayed batch stores nothing twice. ``files_per_batch`` bounds a batch, and a film's share
    of one is written by at most ``writers_per_film`` tasks, so batches leave few small files.
    """
    posts = watch_posts(spark, folder, files_per_batch)
    valid = T.is_post_literal("line")
    root = checkpoint.rstrip("/")

    def start(df: DataFrame, path: str, name: str, partition: list[str]) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/{name}").option("path", path))
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=interval)
        return writer.start()

    bad = posts.where(~valid)
    good = posts.where(valid).dropDuplicates(["post_id", "file_name"]).repartition(
        "file_name", F.pmod(F.xxhash64("post_id"), F.lit(writers_per_film)))
    return [start(bad, quarantine, "quarantine", []),
            start(good, stored, "stored", ["file_name"])]


def ingest_posts(spark: SparkSession, folder: str, stored: str, quarantine: str,
                 checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Drain ``folder`` through ingestion and read the stored table back."""
    for query in run_ingest(spark, folder, stored, quarantine, checkpoint, files_per_batch):
        query.awaitTermination()
    return read_stored(spark, stored)


def read_stored(spark: SparkSession, stored: str) -> DataFrame:
    """The stored post table, partition column included, in post column order."""
    return spark.read.schema(POST_SCHEMA).parquet(stored).select(*POST_COLUMNS)
