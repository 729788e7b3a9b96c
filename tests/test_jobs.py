"""Command-line jobs run end to end on small inputs written by the tests.

All post texts, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest

from tessera.jobs import (common_friends, decision_tree, film_sentiment, genre_popularity,
                          hashtag_trends, kmeans, logistic_regression, matrix_multiply,
                          merge_sort, naive_bayes, post_cleaning, post_ingest, random_forest,
                          secondary_sort, station_graph, stream_post_counts, stream_word_count,
                          stream_words_by_length, survey_report, video_categories,
                          video_ratings, word_statistics)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def read_text_lines(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(path, encoding="utf-8") as f:
            lines.extend(x.rstrip("\n") for x in f if x.strip())
    return lines


def test_common_friends(spark, tmp_path):
    src = write(str(tmp_path / "in" / "friends.txt"),
                "1:2 1:3 1:4\n2:1 2:3  2:4\n3:1\t3:2 3:4 5:2\n4:1 4:2 4:3 x: 7:\n5:2 5:3\n")
    common_friends.main(["--input", src, "--output", str(tmp_path / "out")])
    lines = set(read_text_lines(str(tmp_path / "out" / "common_friends")))
    assert "1,2\t3 4" in lines
    assert "1,5\t2 3" in lines
    assert "2,5\t3" in lines


def test_matrix_multiply(spark, tmp_path):
    cells = [f"M,{i},{j},{v}" for (i, j), v in zip(
        [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)], [1, 2, 3, 4, 5, 6])]
    cells += [f"N,{i},{j},{v}" for (i, j), v in zip(
        [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1)], [7, 8, 9, 10, 11, 12])]
    src = write(str(tmp_path / "cells.txt"), "\n".join(cells) + "\n")
    matrix_multiply.main(["--input", src, "--output", str(tmp_path / "out")])
    got = {tuple(x.split(",")) for x in read_text_lines(str(tmp_path / "out" / "product"))}
    assert got == {("0", "0", "58.0"), ("0", "1", "64.0"), ("1", "0", "139.0"),
                   ("1", "1", "154.0")}


POSTS = {
    "KidsMovie_toyland.txt": ("b'I love this film #Fun https://t.co/abc'\n"
                              "b'I love this film #Fun https://t.co/abc'\n"
                              "b'what a boring plot #fun #Fun_2'\n"
                              "b'lovely day #fun'\n"
                              "Rate limit reached. Sleeping for: 10\n"),
    "ActionMovie_boom.txt": "b'RT @someone: awesome stunts #Boom'\nb'it was ok'\n",
    "ActionMovie_boom.txt.bak": "b'ignored love'\n",
}
LEXICON = "term,polarity\nlove,positive\nawesome,positive\nboring,negative\n"


def film_folder(tmp_path):
    for name, text in POSTS.items():
        write(str(tmp_path / "films" / name), text)
    write(str(tmp_path / "lexicon.csv"), LEXICON)
    return str(tmp_path / "films"), str(tmp_path / "lexicon.csv")


def test_post_cleaning_and_trends(spark, tmp_path):
    films, _ = film_folder(tmp_path)
    post_cleaning.main(["--input", films, "--output", str(tmp_path / "clean")])
    post_cleaning.main(["--input", films, "--output", str(tmp_path / "clean")])
    cleaned = read_text_lines(str(tmp_path / "clean" / "cleaned"))
    assert len(cleaned) == 6  # distinct lines per film, .bak ignored, rerun replaces
    hashtag_trends.main(["--input", films, "--output", str(tmp_path / "trends")])
    counts = read_text_lines(str(tmp_path / "trends" / "tag_counts"))
    assert counts[0] == "(#fun,3)"
    assert set(counts) == {"(#fun,3)", "(#boom,1)"}


def test_film_sentiment_and_genres(spark, tmp_path, capsys):
    films, lexicon = film_folder(tmp_path)
    film_sentiment.main(["--input", films, "--lexicon", lexicon,
                         "--output", str(tmp_path / "films_out")])
    header = read_text_lines(str(tmp_path / "films_out" / "counts"))
    assert header[0].startswith("file_name,genre,title,positive")
    assert any("toyland" in v and "well_received" in v
               for v in read_text_lines(str(tmp_path / "films_out" / "verdicts")))
    assert glob.glob(str(tmp_path / "films_out" / "posts" / "file_name=*" / "label=negative"))
    genre_popularity.main(["--input", films, "--lexicon", lexicon,
                           "--output", str(tmp_path / "genres")])
    assert "most popular genre" in capsys.readouterr().out


def test_station_graph(spark, tmp_path):
    stations = write(str(tmp_path / "stations.csv"),
                     "station_id,name,lat,long,dockcount,landmark,installation\n"
                     "1,Alpha,41.0,-9.1,11,Town,1/2/2015\n2,Beta,41.1,-9.2,15,Town,1/3/2015\n"
                     "2,Beta,41.1,-9.2,15,Town,1/3/2015\n")
    trips = write(str(tmp_path / "trips.csv"),
                  "trip_id,duration_sec,start_station,start_terminal,end_station,end_terminal\n"
                  "1,60,Alpha,1,Beta,2\n2,70,Beta,2,Alpha,1\n3,80,Alpha,1,Alpha,1\n")
    station_graph.main(["--stations", stations, "--trips", trips,
                        "--output", str(tmp_path / "g")])
    recip = read_text_lines(str(tmp_path / "g" / "reciprocal"))
    assert "Alpha,Beta,1,1,1" in recip and "Alpha,Alpha,1,1,1" in recip
    vertices = [v for v in read_text_lines(str(tmp_path / "g" / "vertices"))
                if not v.startswith("station_id")]
    assert len(vertices) == 2


def test_survey_report(spark, tmp_path):
    header = ("Timestamp,Age,Gender,Country,state,self_employed,family_history,treatment,"
              "work_interfere,no_employees,remote_work,tech_company,benefits,care_options,"
              "comments\n")
    rows = "".join(f"2014-08-27 11:29:{i:02d},{30 + i % 3},m,C{i % 2},,No,No,Yes,,1-5,No,"
                   f"Yes,No,No,\n" for i in range(20))
    rows += "2014-08-27 11:29:00,30,m,C0,,No,No,Yes,,1-5,No,Yes,No,No,\n"
    src = write(str(tmp_path / "survey.csv"), header + rows)
    survey_report.main(["--input", src, "--output", str(tmp_path / "s")])
    report = read_text_lines(str(tmp_path / "s" / "report"))
    assert report[1].startswith("21,1,32,")


def test_video_jobs(spark, tmp_path):
    src = write(str(tmp_path / "videos.txt"),
                "v1\tMusic\t4.5\tu\t1\t2\t3\nv1\tMusic\t3,5\tu\t1\t2\t3\nv2\tComedy\t4.\tu\t1\t2\n"
                "v3\tMusic\n")
    video_categories.main(["--input", src, "--output", str(tmp_path / "v")])
    video_ratings.main(["--input", src, "--output", str(tmp_path / "v")])
    assert set(read_text_lines(str(tmp_path / "v" / "categories"))) == {"Music\t2", "Comedy\t1"}
    assert set(read_text_lines(str(tmp_path / "v" / "ratings"))) == {"v1\t4.5", "v2\t4.0"}


def test_word_statistics(spark, tmp_path, capsys):
    src = write(str(tmp_path / "text.txt"), "hello world 42 hello\nspark  2019 lines!\n")
    word_statistics.main(["--input", src, "--output", str(tmp_path / "w")])
    assert "tokens: 7, distinct: 6" in capsys.readouterr().out
    assert sorted(read_text_lines(str(tmp_path / "w" / "long_words"))) == [
        "hello", "hello", "spark", "world"]
    assert sorted(read_text_lines(str(tmp_path / "w" / "numeric_tokens"))) == ["2019", "42"]


def test_sort_jobs(spark, tmp_path):
    src = write(str(tmp_path / "trips.csv"),
                "start_terminal,duration_sec\n2,50\n1,30\n2,10\n1,300\n1,30\n")
    merge_sort.main(["--input", src, "--output", str(tmp_path / "m")])
    files = glob.glob(str(tmp_path / "m" / "sorted" / "part-*"))
    assert len([f for f in files if os.path.getsize(f)]) == 1
    assert read_text_lines(str(tmp_path / "m" / "sorted")) == ["10", "30", "30", "50", "300"]
    secondary_sort.main(["--input", src, "--output", str(tmp_path / "s")])
    rows = read_text_lines(str(tmp_path / "s" / "by_terminal"))
    by_key = {}
    for r in rows:
        k, v = r.split(",")
        by_key.setdefault(k, []).append(int(v))
    assert by_key == {"1": [30, 30, 300], "2": [10, 50]}


def libsvm_file(tmp_path, n=200):
    lines = []
    for i in range(n):
        label = i % 2
        base = 1 if label else 300
        feats = " ".join(f"{base + k}:{(i * 7 + k) % 200 + 20}" for k in range(0, 40, 3))
        lines.append(f"{label} {feats}")
    return write(str(tmp_path / "points.libsvm"), "\n".join(lines) + "\n")


@pytest.mark.parametrize("job", [naive_bayes, decision_tree, random_forest, logistic_regression],
                         ids=["naive_bayes", "decision_tree", "random_forest",
                              "logistic_regression"])
def test_classifier_jobs(spark, tmp_path, job):
    src = libsvm_file(tmp_path)
    job.main(["--input", src, "--output", str(tmp_path / "o")])
    assert os.path.isdir(tmp_path / "o" / "model")
    evaluation = [e for e in read_text_lines(str(tmp_path / "o" / "evaluation"))
                  if not e.startswith("n,")]
    assert float(evaluation[0].split(",")[1]) >= 0.9
    if job in (decision_tree, random_forest):
        nodes = spark.read.option("header", True).csv(str(tmp_path / "o" / "nodes"))
        assert nodes.count() >= 3


def test_kmeans_job(spark, tmp_path):
    rows = [f"{i % 3},{100 + i % 5},70,20,0,30.0,0.5,{30 + i % 7},{i % 2}" for i in range(40)]
    rows += [f"{i % 3},{100 + i % 5},70,20,400,30.0,0.5,{30 + i % 7},1" for i in range(10)]
    src = write(str(tmp_path / "health.csv"), "\n".join(rows) + "\n")
    kmeans.main(["--input", src, "--output", str(tmp_path / "k")])
    centres = [c for c in read_text_lines(str(tmp_path / "k" / "centres"))
               if not c.startswith("cluster")]
    assert len(centres) == 16
    assert os.path.isdir(tmp_path / "k" / "model")


def test_stream_jobs(spark, tmp_path):
    watched = tmp_path / "watched"
    write(str(watched / "a.txt"), "one two two\n")
    write(str(watched / "b.txt"), "Two three\n")
    stream_word_count.main(["--input", str(watched), "--output", str(tmp_path / "wc"),
                            "--checkpoint", str(tmp_path / "ck1"), "--once"])
    batches = glob.glob(str(tmp_path / "wc" / "batch_id=*"))
    assert len(batches) == 2
    counts = spark.read.parquet(str(tmp_path / "wc")).collect()
    assert sorted((r["file_name"], r["word"], r["n"]) for r in counts) == [
        ("a.txt", "one", 1), ("a.txt", "two", 2), ("b.txt", "Two", 1), ("b.txt", "three", 1)]
    stream_word_count.main(["--input", str(watched), "--output", str(tmp_path / "text"),
                            "--checkpoint", str(tmp_path / "ck3"), "--once", "--format", "text"])
    assert sorted(read_text_lines(str(tmp_path / "text"))) == [
        "a.txt\tone\t1", "a.txt\ttwo\t2", "b.txt\tTwo\t1", "b.txt\tthree\t1"]
    write(str(watched / "c.txt"), "four\n")
    stream_word_count.main(["--input", str(watched), "--output", str(tmp_path / "wc"),
                            "--checkpoint", str(tmp_path / "ck1"), "--once"])
    assert len(glob.glob(str(tmp_path / "wc" / "batch_id=*"))) == 3  # only the new file
    stream_words_by_length.main(["--input", str(watched), "--output", str(tmp_path / "wl"),
                                 "--checkpoint", str(tmp_path / "ck2"), "--once"])
    rows = spark.read.parquet(str(tmp_path / "wl")).collect()
    assert ("b.txt", 3, "two") in {(r["file_name"], r["length"], r["words"]) for r in rows}


def test_post_ingest_job(spark, tmp_path):
    from datetime import datetime
    t = datetime(2019, 3, 1)
    rows = [(1, "K_a.txt", "b'hi'", "en", t, t), (1, "K_a.txt", "b'hi'", "en", t, t),
            (1, "K_b.txt", "b'hi'", "en", t, t), (2, "K_a.txt", "", None, t, t)]
    df = spark.createDataFrame(rows, "post_id bigint, file_name string, line string, "
                                     "lang string, created_at timestamp_ntz, "
                                     "fetched_at timestamp_ntz")
    df.coalesce(1).write.parquet(str(tmp_path / "arrivals" / "one"))
    post_ingest.main(["--input", str(tmp_path / "arrivals" / "one"),
                      "--output", str(tmp_path / "stored"),
                      "--checkpoint", str(tmp_path / "ck"), "--once"])
    stored = spark.read.parquet(str(tmp_path / "stored")).collect()
    assert sorted((r["post_id"], r["file_name"]) for r in stored) == [(1, "K_a.txt"),
                                                                      (1, "K_b.txt")]
    quarantined = spark.read.parquet(str(tmp_path / "stored_quarantine")).collect()
    assert [r["post_id"] for r in quarantined] == [2]


def test_existing_output_needs_overwrite(spark, tmp_path):
    src = write(str(tmp_path / "in" / "friends.txt"), "1:3\n2:3\n")
    args = ["--input", src, "--output", str(tmp_path / "out")]
    common_friends.main(args)
    with pytest.raises(Exception):
        common_friends.main(args)
    common_friends.main([*args, "--overwrite"])
    assert read_text_lines(str(tmp_path / "out" / "common_friends")) == ["1,2\t3"]


def test_stream_post_counts_job(spark, tmp_path):
    from datetime import datetime
    t = datetime(2019, 3, 1)
    rows = [(1, "K_a.txt", "b'love it #Fun'", "en", t, t),
            (1, "K_a.txt", "b'love it #Fun'", "en", t, t),
            (2, "K_a.txt", "b'awful #fun'", "en", t, t)]
    df = spark.createDataFrame(rows, "post_id bigint, file_name string, line string, "
                                     "lang string, created_at timestamp_ntz, "
                                     "fetched_at timestamp_ntz")
    df.coalesce(1).write.parquet(str(tmp_path / "arrivals"))
    write(str(tmp_path / "lexicon.csv"), "term,polarity\nlove,positive\nawful,negative\n")
    stream_post_counts.main(["sentiment", "--input", str(tmp_path / "arrivals"),
                             "--lexicon", str(tmp_path / "lexicon.csv"),
                             "--output", str(tmp_path / "s"), "--checkpoint",
                             str(tmp_path / "c1"), "--once"])
    stream_post_counts.main(["hashtags", "--input", str(tmp_path / "arrivals"),
                             "--output", str(tmp_path / "h"), "--checkpoint",
                             str(tmp_path / "c2"), "--once"])
    sentiment = spark.read.parquet(str(tmp_path / "s")).drop("batch_id").collect()
    assert [tuple(r) for r in sentiment] == [("K_a.txt", 1, 1, 0, 2)]
    tags = spark.read.parquet(str(tmp_path / "h")).drop("batch_id").collect()
    assert [tuple(r) for r in tags] == [("#fun", 2)]
