"""Streaming jobs over small arrivals written by the tests: restarts count nothing twice.

All posts below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from tessera.streaming import posts as SP

SCHEMA = ("post_id bigint, file_name string, line string, lang string, "
          "created_at timestamp_ntz, fetched_at timestamp_ntz")


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_counts_survive_restart_and_redelivery(spark, tmp_path):
    t = datetime(2019, 3, 1)
    late = datetime(2019, 5, 1)
    lexicon = spark.createDataFrame([("love", "positive"), ("bad", "negative")],
                                    "term string, polarity string")
    folder = str(tmp_path / "arrivals")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrive(spark, folder, [(1, "K_a.txt", "b'I love it #Fun'", "en", t, t),
                           (2, "K_a.txt", "b'bad #fun'", "en", t, t),
                           (3, "K_b.txt.bak", "b'love'", "en", t, t)])
    SP.run_film_sentiment_counts(spark, folder, lexicon, out, ckpt).awaitTermination()
    SP.run_hashtag_counts(spark, folder, out + "_tags", ckpt + "_tags").awaitTermination()
    # a restart with the same checkpoint: re-delivered rows and a late row arrive
    arrive(spark, folder, [(1, "K_a.txt", "b'I love it #Fun'", "en", t, late),
                           (4, "K_a.txt", "b'meh #fun'", "en", t, late)])
    SP.run_film_sentiment_counts(spark, folder, lexicon, out, ckpt).awaitTermination()
    SP.run_hashtag_counts(spark, folder, out + "_tags", ckpt + "_tags").awaitTermination()
    counts = SP.read_counts(spark, out, "file_name string, positive bigint, "
                            "negative bigint, neutral bigint, total bigint").collect()
    assert [tuple(r) for r in counts] == [("K_a.txt", 1, 1, 1, 3)]
    tags = SP.read_counts(spark, out + "_tags", "tag string, n bigint").collect()
    assert [tuple(r) for r in tags] == [("#fun", 3)]


def test_ingest_stores_each_post_once_across_restarts(spark, tmp_path):
    t = datetime(2019, 3, 1)
    folder = str(tmp_path / "arrivals")
    stored, quarantine, ckpt = (str(tmp_path / x) for x in ("stored", "quarantine", "ckpt"))
    arrive(spark, folder, [(1, "K_a.txt", "b'x'", "en", t, t),
                           (1, "K_a.txt", "b'x'", "en", t, t),
                           (2, "K_a.txt", "Rate limit reached", "en", t, t)])
    SP.ingest_posts(spark, folder, stored, quarantine, ckpt)
    arrive(spark, folder, [(1, "K_a.txt", "b'x'", "en", t, t), (1, "K_b.txt", "b'x'", "en", t, t)])
    rows = SP.ingest_posts(spark, folder, stored, quarantine, ckpt).collect()
    assert sorted((r["post_id"], r["file_name"]) for r in rows) == [(1, "K_a.txt"),
                                                                    (1, "K_b.txt")]
    bad = spark.read.parquet(quarantine).collect()
    assert [r["post_id"] for r in bad] == [2]
