"""Sources, sinks and operator variants on small rows written by the tests.

All values are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import relational as R
from tessera.sources import files, sinks, tables
from tessera.streaming.intervals import socket_feed


def test_two_letter_pairs_and_common_friends(spark):
    # made up: P, Q and R list a few people each as two-letter tokens, one of them twice
    lines = spark.createDataFrame([("PX PY PZ PX",), ("QY QZ QW",), ("RW",)], "line string")
    edges = G.edges_from_pairs(lines)
    assert edges.count() == 7
    pairs = {(r["a"], r["b"]): list(r["common"]) for r in G.common_neighbours(edges).collect()}
    assert pairs == {("P", "Q"): ["Y", "Z"], ("Q", "R"): ["W"]}


def test_pairs_with_separator(spark):
    lines = spark.createDataFrame([("10:20 10:30 x: :4",)], "line string")
    got = sorted(tuple(r) for r in G.edges_from_pairs(lines, ":").collect())
    assert got == [("10", "20"), ("10", "30")]


def test_sql_over_named_frames(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    out = tables.sql(spark, "SELECT v FROM left_side WHERE k > 1", left_side=a).collect()
    assert [r["v"] for r in out] == ["y"]


def test_read_vectors_and_text_sinks(spark, tmp_path):
    path = tmp_path / "points.txt"
    path.write_text("1.5 -2 40\n\n0.25 7 3e2\n")
    vecs = files.read_vectors(spark, str(path)).collect()
    assert [list(r["features"]) for r in vecs] == [[1.5, -2.0, 40.0], [0.25, 7.0, 300.0]]
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, n bigint")
    sinks.write_single(df, str(tmp_path / "one"), [F.col("n").desc()], "tuple")
    parts = [p for p in glob.glob(str(tmp_path / "one" / "part-*")) if os.path.getsize(p)]
    assert len(parts) == 1
    assert open(parts[0]).read().split() == ["(c,3)", "(b,2)", "(a,1)"]
    sinks.write_partitioned(df, str(tmp_path / "by_k"), ["k"], "text")
    folders = sorted(n for n in os.listdir(tmp_path / "by_k") if n.startswith("k="))
    assert folders == ["k=a", "k=b", "k=c"]


def test_csv_reader_drops_malformed_rows(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,2\n3\n4,5,6\n7,8\n")
    rows = files.read_csv(spark, str(path), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "2"), ("7", "8")]
    assert files.read_csv(spark, str(path), ["a", "b"]).select("a").count() == 2


def test_corpus_reader_keeps_file_names_and_suffix(spark, tmp_path):
    (tmp_path / "KidsMovie_x.txt").write_text("b'one'\nb'two'\n")
    (tmp_path / "KidsMovie_x.txt.bak").write_text("b'skip'\n")
    rows = files.read_corpus(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [("KidsMovie_x.txt", "b'one'"),
                                              ("KidsMovie_x.txt", "b'two'")]


def test_socket_source_schema_without_connecting(spark):
    stream = socket_feed(spark, "localhost", 9)
    assert stream.isStreaming and stream.columns == ["received_at", "line"]


def test_edges_from_flat_matrix(spark):
    flat = spark.createDataFrame([([0.0, 1.0, 0.0, 2.0, 0.0, -1.0],)], "cells array<double>")
    got = sorted(tuple(r) for r in G.edges_from_flat_matrix(flat, "cells", 3).collect())
    assert got == [(0, 1), (1, 0), (1, 2)]
