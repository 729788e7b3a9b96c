"""Post reports against DuckDB statements of the same results."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.jobs import hashtag_spans
from tessera.operators.tag_summaries import daily_summaries, top_tags_by
from tessera.plans import posts
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("clean_posts", posts.clean_posts, posts.CLEAN_POSTS_SQL),
    ("post_cleaning_run", posts.post_cleaning_run, posts.POST_CLEANING_RUN_SQL),
    ("hashtag_counts", posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    ("hashtag_trend_report", posts.hashtag_trend_report, posts.HASHTAG_TREND_REPORT_SQL),
    ("genre_hashtag_trends", posts.genre_hashtag_trends, posts.GENRE_HASHTAG_TRENDS_SQL),
    ("sentiment_label", posts.sentiment_label, posts.SENTIMENT_LABEL_SQL),
    ("film_sentiment_report", posts.film_sentiment_report, posts.FILM_SENTIMENT_REPORT_SQL),
    ("hashtag_span_job", posts.hashtag_span_job, posts.HASHTAG_SPAN_JOB_SQL),
    ("film_reception_timeline", posts.film_reception_timeline,
     posts.FILM_RECEPTION_TIMELINE_SQL),
    ("genre_popularity_report", posts.genre_popularity_report,
     posts.GENRE_POPULARITY_REPORT_SQL),
    ("hashtag_sentiment", posts.hashtag_sentiment, posts.HASHTAG_SENTIMENT_SQL),
    ("filter_posts", posts.filter_posts, posts.FILTER_POSTS_SQL),
    ("extract_urls", posts.extract_urls, posts.EXTRACT_URLS_SQL),
    ("invalid_post_lines", posts.invalid_post_lines, posts.INVALID_POST_LINES_SQL),
    ("film_line_counts", posts.film_line_counts, posts.FILM_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, name, query, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(query(spark, tables), tables, sql)


def test_distinct_tag_estimate_within_five_percent(spark, sf001):
    est = posts.hashtag_distinct_approx(spark, sf001).collect()[0]["n_tags"]
    _, rows = duckdb_rows(sf001, f"SELECT count(*) FROM ({posts.HASHTAG_COUNTS_SQL})")
    exact = rows[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_timeline_ends_with_the_film_report(spark, sf001):
    weeks = posts.film_reception_timeline(spark, sf001).collect()
    last = {r["file_name"]: r for r in sorted(weeks, key=lambda r: r["week"])}
    films = posts.film_sentiment_report(spark, sf001).collect()
    assert {(f["file_name"], f["positive"], f["negative"], f["neutral"], f["verdict"]) for f in films} == {
        (name, r["positive_so_far"], r["negative_so_far"], r["neutral_so_far"], r["verdict"])
        for name, r in last.items()}


def test_small_summaries_keep_within_their_error(spark):
    """Made-up posts: many rare tags a day, and summaries of 20 tags."""
    draw, start = random.Random(6), datetime(2019, 3, 1)
    rows, true, total = [], Counter(), 0
    for i in range(6_000):
        number = int(draw.paretovariate(0.6)) % 900
        tag = "#" + "".join("klmnopqrst"[int(digit)] for digit in str(number))  # cleaning drops digits
        rows.append(("K_a.txt", f"b'{i} {tag}'", start + timedelta(days=i % 9)))
        true[tag] += 1
        total += 1
    table = spark.createDataFrame(rows, "file_name string, line string, created_at timestamp_ntz")
    daily = daily_summaries(table, 20)
    assert daily.groupBy("day").count().where("count > 20").isEmpty()
    got = {r["tag"]: r["n"] for r in top_tags_by(daily, F.trunc("day", "month"), "month").collect()}
    error, tenth = total / 20, sorted(true.values())[-10]
    assert len(got) == 10 and all(true[t] - error <= n <= true[t] for t, n in got.items())
    assert all(true[t] >= tenth - 2 * error for t in got)
    assert all(t in got for t, n in true.items() if n > tenth + 2 * error)


def test_spans_are_answered_from_stored_summaries(spark, tmp_path, capsys):
    rows = [("K_a.txt", "b'x #Fun #sun'", datetime(2019, 3, 1)), ("K_a.txt", "b'x #Fun #sun'", datetime(2019, 3, 3)),
            ("K_a.txt", "b'y #fun'", datetime(2019, 3, 2)), ("K_a.txt", "b'z #late'", datetime(2019, 3, 3))]
    posts_path = str(tmp_path / "posts")
    spark.createDataFrame(rows, "file_name string, line string, created_at timestamp_ntz").write.parquet(posts_path)
    hashtag_spans.main(["--input", posts_path, "--output", str(tmp_path)])
    hashtag_spans.main(["--summaries", str(tmp_path / "daily"), "--first", "2019-03-01", "--last", "2019-03-02"])
    assert capsys.readouterr().out.splitlines() == ["1 #fun 2", "2 #sun 1"]
