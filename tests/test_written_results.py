"""Results worked out by hand: post cleaning rule by rule, row order, the socket job.

All lines are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.jobs import socket_word_count
from tessera.plans import survey
from tessera.streaming.intervals import read_interval_counts
from tests.conftest import data_root

CLEANED = [
    ("see http://t.co/Ab rest", "see  rest"),  # a short link goes alone
    ("go http://www.example.com/a b c", "go "),  # a long one takes the rest of the line
    ("x\\xf0\\x9f\\x98\\xabz", "xz"),
    ('a1!$%^&*?,.;"/():-b_+=#', "ab_+=#"),
    ("b'RT hello it's'", " hello its"),
    ("b'hi'", "hi"),
    ("@ana hi", "hi"),
    ("wwwfoo bar", "bar"),
    ("httpfoo bar", "bar"),
    ("one\\ntwo quot amp", "onetwo  "),
    ("QUOT", "quot"),  # literals are deleted before letters become lower case
    ("hello @bob", "hello"),
    ("x@bob", "x@bob"),
    ("ÀÉ", "àé"),
    ("  a  ", "  a  "),
    ("", ""),
]


def test_each_cleaning_rule(spark):
    lines = spark.createDataFrame(list(enumerate(line for line, _ in CLEANED)), "i int, line string")
    rows = lines.select("i", T.clean_post(F.col("line")).alias("cleaned")).orderBy("i").collect()
    assert [r["cleaned"] for r in rows] == [cleaned for _, cleaned in CLEANED]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_union_is_sorted_by_country(spark, folder):
    rows = survey.union_all(spark, os.path.join(data_root(), folder)).collect()
    countries = [(r["country"] is not None, r["country"] or "") for r in rows]
    assert countries == sorted(countries)


def test_socket_job_counts_words_by_five_seconds(spark, tmp_path):
    """A folder of lines takes the server's place, so no connection is made."""
    start = datetime(2019, 4, 1, 12, 0, 0)
    feed = str(tmp_path / "feed")

    def arrive(rows):
        lines = [(start + timedelta(seconds=at), line) for at, line in rows]
        spark.createDataFrame(lines, "received_at timestamp_ntz, line string").coalesce(1).write.mode(
            "append").parquet(feed)

    def run():
        socket_word_count.main(["--feed", feed, "--once", "--output", str(tmp_path / "out"),
                                "--checkpoint", str(tmp_path / "ckpt")])
        counts = read_interval_counts(spark, str(tmp_path / "out")).collect()
        return sorted(((r["batch_start"] - start).seconds, r["word"], r["n"]) for r in counts)

    arrive([(0, "a b a"), (4.999, "a  b\r"), (5, "a\tb"), (5, ""), (12, " ")])
    assert run() == [(0, "a", 3), (0, "b", 1), (0, "b\r", 1), (5, "a\tb", 1)]
    arrive([(3600, "c"), (1, "a")])  # the second line comes an hour late
    assert run() == [(0, "a", 4), (0, "b", 1), (0, "b\r", 1), (5, "a\tb", 1), (3600, "c", 1)]
    assert run() == run()
