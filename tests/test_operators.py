"""Operators on small rows built here, checked against brute force or exact properties.

Every value below is made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.functions import lexicon as Lx
from tessera.functions import text as T
from tessera.operators import graph as G
from tessera.operators import ml as L
from tessera.operators import overlaps
from tessera.operators import posts as P
from tessera.operators import relational as R
from tessera.plans import learning
from tests.conftest import data_root


def bfs_brute(edges, start):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    level = {start: 0}
    frontier = [start]
    while frontier:
        nxt = []
        for v in frontier:
            for w in adj[v]:
                if w not in level:
                    level[w] = level[v] + 1
                    nxt.append(w)
        frontier = nxt
    return level


def test_bfs_and_reachable_match_brute_force(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(90)}
    edges |= {(1, 1), (2, 3), (3, 2)}  # a self edge and a cycle
    df = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    got = {r["id"]: r["level"] for r in G.bfs_levels(df, 1).collect()}
    assert got == bfs_brute(edges, 1)
    pairs = {(r["seed"], r["id"]) for r in G.reachable(df, [1, 2, 39]).collect()}
    want = {(s, v) for s in (1, 2, 39) for v in bfs_brute(edges, s)}
    assert pairs == want


def test_bfs_start_without_edges(spark):
    df = spark.createDataFrame([(5, 6)], "src bigint, dst bigint")
    assert [tuple(r) for r in G.bfs_levels(df, 1).collect()] == [(1, 0)]


def test_common_neighbours_of_any_popularity(spark):
    rng = random.Random(7)
    edges = {(a, 0) for a in range(1, 60)}  # neighbour 0 is listed by everyone
    edges |= {(rng.randrange(1, 60), rng.randrange(60, 80)) for _ in range(80)}
    df = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    found = [{(r["a"], r["b"]): tuple(r["common"])
              for r in G.common_neighbours(df, block_size).collect()}
             for block_size in (1, 7, 2_000)]
    by_c = collections.defaultdict(set)
    for s, d in edges:
        by_c[d].add(s)
    brute = collections.defaultdict(set)
    for c, srcs in by_c.items():
        for a in srcs:
            for b in srcs:
                if a < b:
                    brute[(a, b)].add(c)
    assert found == [{k: tuple(sorted(v)) for k, v in brute.items()}] * 3


def test_common_neighbours_shuffle_lists_and_not_pairs(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (None, 3), (4, None)], "src bigint, dst bigint")
    pairs = G.common_neighbours(df)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffled and not any("a#" in line or "b#" in line for line in shuffled)
    assert "Join" not in plan
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, [3])]


def test_shared_entries_in_parts(monkeypatch):
    rng = random.Random(5)
    lists = {i: sorted(rng.sample(range(100, 130), rng.randrange(1, 12))) for i in range(40)}
    first, second = range(0, 40, 2), range(1, 40, 2)
    rows = [(0, overlaps.BOTH, i) for i in first]
    rows += [(1, overlaps.FIRST, i) for i in first] + [(1, overlaps.SECOND, i) for i in second]
    rows += [(2, overlaps.SECOND, i) for i in second]  # nobody there to meet them
    batches = pa.table({"meeting": [r[0] for r in rows], "side": [r[1] for r in rows],
                        "id": [r[2] for r in rows], "list": [lists[r[2]] for r in rows]}).to_batches(7)
    want = {(a, b): sorted(set(lists[a]) & set(lists[b])) for a in range(40) for b in range(a + 1, 40)
            if (a % 2 == 0 or b % 2 == 0) and set(lists[a]) & set(lists[b])}
    for at_once in (1, 50, 1_000_000):
        monkeypatch.setattr(overlaps, "ENTRIES_AT_ONCE", at_once)
        found = [r for batch in overlaps.shared_entries(batches) for r in batch.to_pylist()]
        assert len(found) == len(want)
        assert {(r["a"], r["b"]): r["common"] for r in found} == want


def test_edges_from_tokens_odd_tokens(spark):
    lines = spark.createDataFrame([("1:2  1:3\t1:2 x 4: :5 7:7",), ("",), ("2:1",)], "line string")
    got = sorted(tuple(r) for r in G.edges_from_tokens(lines).collect())
    assert got == [(1, 2), (1, 3), (2, 1), (7, 7)]


def test_forest_preorder_paths(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 4, 5, 16, 17, 20, 3, 13, 99]], "id bigint")
    rows = G.forest_preorder(nodes, F.expr("id div 4")).orderBy("seq").collect()
    assert [r["id"] for r in rows] == [1, 4, 16, 17, 5, 20, 3, 13, 99]
    assert [r["seq"] for r in rows] == list(range(1, 10))
    assert {r["id"]: r["root"] for r in rows}[20] == 1


def test_global_positions_over_many_partitions(spark):
    values = [random.Random(1).randrange(50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    rows = R.with_global_position(df, [F.col("v").asc()], "pos").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 501))
    assert [r["v"] for r in sorted(rows, key=lambda r: r["pos"])] == sorted(values)


def test_positions_with_other_columns_are_complete(spark):
    n = 1_200_000
    df = spark.range(n).select((F.col("id") * 7919 % 100_003).alias("v"), F.col("id").alias("other"))
    got = R.with_global_position(df, [F.col("v").asc()], "pos").agg(
        F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.countDistinct("other"))
    assert tuple(got.first()) == (n, n, 1, n, n)


def test_sorted_values_with_one_frequent_value(spark):
    df = spark.range(300_000).select(F.when(F.col("id") % 10 < 8, 5).otherwise(F.col("id") % 11).alias("v"))
    rows = R.sorted_values(df, "v").groupBy("v").agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"))
    start = 1
    counts = dict(df.groupBy("v").count().collect())
    for value, first, last, n in sorted(map(tuple, rows.collect())):
        assert (first, last, n) == (start, start + counts[value] - 1, counts[value])
        start += n
    assert start == 300_001


def test_split_with_one_frequent_line(spark):
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("line"))
    for share in (0.3, 0.4):
        sides = L.with_split_side(df.repartition(5), ["line"], share)
        again = L.with_split_side(df.repartition(9), ["line"], share)
        assert sides.exceptAll(again).isEmpty() and sides.count() == 30_000
        assert abs(sides.where("side = 'test'").count() / 30_000 - share) <= 3 * math.sqrt(0.21 / 30_000)


def test_cells_that_cancel_are_no_edge(spark):
    cells = spark.createDataFrame([(0, 1, 0.1), (0, 1, 0.2), (0, 1, -0.3), (1, 0, 1e-9)],
                                  "i bigint, j bigint, v double")
    assert [tuple(r) for r in G.edges_from_cells(cells).collect()] == [(1, 0)]


def test_positions_within_groups_with_a_hot_key(spark):
    rows = [(1, v) for v in range(300, 0, -1)] + [(2, 5), (2, 5), (3, 1)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(5)
    out = R.positions_within_groups(df, "k", "v", "pos").collect()
    for k in (1, 2, 3):
        got = sorted((r["pos"], r["v"]) for r in out if r["k"] == k)
        want = list(enumerate(sorted(v for kk, v in rows if kk == k), start=1))
        assert got == want


def test_running_totals(spark):
    df = spark.createDataFrame([(float(i), i % 3) for i in range(100)], "t double, x bigint")
    rows = R.running_totals(df.repartition(4), [F.col("t").desc()], ["x"]).collect()
    expect, acc = {}, 0
    for i in range(99, -1, -1):
        acc += i % 3
        expect[float(i)] = acc
    assert {r["t"]: r["cum_x"] for r in rows} == expect


def test_cleaning_rules_and_tags(spark):
    # made-up post lines
    lines = [
        ("b'RT @fan_1: I LOVED it!!! #Great #ok_then https://t.co/x1 \\xf0\\x9f'",),
        ("b\"it's www.site.org cool &amp; fun\"",),
        ("",),
    ]
    df = spark.createDataFrame(lines, "line string")
    out = df.select(T.clean_post("line").alias("c")).collect()
    assert out[0]["c"] == " i loved it #great #ok_then  "
    assert out[2]["c"] == ""
    tags = df.select(T.hashtags(T.clean_post("line")).alias("t")).collect()[0]["t"]
    assert tags == ["#great", "#ok_then"]


def test_lexicon_labels_with_few_and_many_terms(spark):
    terms = [("love", "positive"), ("bad", "negative"), ("ok", "positive"), ("", "positive"),
             (None, "negative")]
    texts = spark.createDataFrame([("lovely but bad",), ("badass",), ("nothing",), ("",),
                                   ("nothing",), (None,)], "t string")
    expected = [("", "neutral"), ("badass", "negative"), ("lovely but bad", "positive"),
                ("nothing", "neutral"), ("nothing", "neutral")]
    for more in (0, 12_000):
        lexicon = spark.createDataFrame(
            terms + [(f"zz{i}zz", "negative") for i in range(more)], "term string, polarity string")
        labels = Lx.label_by_lexicon(texts.where("t IS NOT NULL"), "t", lexicon).collect()
        assert sorted(map(tuple, labels)) == expected


def test_verdict_rules(spark):
    rows = [(1, 100, 2), (5, 5, 1), (3, 1, 10), (1, 3, 0), (0, 0, 0), (2, 1, 0)]
    df = spark.createDataFrame(rows, "p long, n long, u long")
    got = [r["v"] for r in df.select(P.verdict(F.col("p"), F.col("n"), F.col("u")).alias("v"))
           .collect()]
    assert got == ["well_received", "undecided", "weak_opinion", "poorly_received",
                   "undecided", "well_received"]


def test_genre_tie_priority(spark):
    films = spark.createDataFrame(
        [("ComedyMovie", 1, 2), ("ActionMovie", 1, 2), ("Zeta", 1, 2)],
        "genre string, positive long, total long")
    top = [r["genre"] for r in P.genre_popularity(films).where("is_top").collect()]
    assert top == ["ActionMovie"]


def test_keyed_split_is_stable_and_complete(spark):
    tables = os.path.join(data_root(), "sf0.01")
    a = learning.train_test_split(spark, tables)
    b = learning.train_test_split(spark, tables).repartition(3)
    ra = collections.Counter(tuple(r) for r in a.collect())
    rb = collections.Counter(tuple(r) for r in b.collect())
    assert ra == rb
    n = sum(ra.values())
    test_share = sum(c for (line, side), c in ra.items() if side == "test") / n
    assert abs(test_share - 0.3) <= 3 * math.sqrt(0.21 / n)


def test_dense_vectors_match_sparse(spark):
    df = spark.createDataFrame([("1 1:5 3:7",), ("0 4:1",), ("1",)], "line string")
    rows = L.libsvm_points(df, 4).collect()
    assert [list(r["features"]) for r in rows] == [[5.0, 0.0, 7.0, 0.0], [0.0, 0.0, 0.0, 1.0],
                                                    [0.0, 0.0, 0.0, 0.0]]


def test_classifier_reports_meet_floors(spark):
    tables = os.path.join(data_root(), "sf0.1")
    for job, floor in ((learning.naive_bayes_job, 0.85), (learning.decision_tree_job, 0.85),
                       (learning.random_forest_job, 0.80),
                       (learning.logistic_regression_job, 0.85)):
        row = job(spark, tables).collect()[0]
        assert row["n_test"] >= 500 and row["accuracy"] >= floor, (job.__name__, row)
        assert abs(row["accuracy"] + row["error"] - 1) < 1e-12


def test_model_roundtrip_predicts_the_same(spark):
    rows = learning.model_roundtrip(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_kmeans_report_and_saved_centres(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = learning.kmeans_job(spark, tables).collect()
    cost = learning.kmeans_cost(spark, tables).collect()[0]["cost"]
    n = spark.read.parquet(os.path.join(tables, "health_records.parquet")).count()
    assert sum(r["size"] for r in rows) == n
    assert rows[0]["cost"] <= cost
    table = learning.model_table(spark, tables).collect()
    assert len(table) == 16


def test_matmul_with_and_without_broadcast(spark):
    from tessera.operators.matrix import matmul
    rng = random.Random(5)
    m = [(rng.randrange(20), rng.randrange(6), float(rng.randrange(-3, 4))) for _ in range(80)]
    n = [(rng.randrange(6), rng.randrange(4), float(rng.randrange(-3, 4))) for _ in range(20)]
    mdf = spark.createDataFrame(m, "i bigint, j bigint, v double")
    ndf = spark.createDataFrame(n, "i bigint, j bigint, v double")
    small = {(r["i"], r["k"]): r["v"] for r in matmul(mdf, ndf).collect()}
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        large = {(r["i"], r["k"]): r["v"] for r in matmul(mdf, ndf).collect()}
    finally:
        spark.conf.set(key, before)
    brute = collections.defaultdict(float)
    msum, nsum = collections.defaultdict(float), collections.defaultdict(float)
    for i, j, v in m:
        msum[(i, j)] += v
    for j, k, v in n:
        nsum[(j, k)] += v
    for (i, j), a in msum.items():
        for (jj, k), b in nsum.items():
            if j == jj:
                brute[(i, k)] += a * b
    assert small == large == {key: v for key, v in brute.items() if v != 0}


def test_traversal_rounds_do_not_move_the_edges(spark):
    edges = spark.range(200_000).selectExpr("id % 5000 AS src", "id AS dst")
    held = G.held_by(edges, "src")
    frontier = spark.range(1000).repartition(3)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        joined = frontier.join(held, frontier["id"] == held["src"])
        assert joined.count() == 40_000
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
        held.unpersist()
    outside = plan.split("InMemoryRelation")[0]
    assert "hashpartitioning(src" not in outside and "hashpartitioning(id" in outside


def test_load_model_of_any_kind(spark, tmp_path):
    points = spark.createDataFrame(
        [(float(i % 2), [float((i * 3) % 7 + (5 if i % 2 else 0)), float(i % 3)])
         for i in range(40)], "label double, f array<double>")
    from pyspark.ml.functions import array_to_vector
    data = points.select("label", array_to_vector("f").alias("features"))
    for i, est in enumerate([L.naive_bayes(), L.decision_tree(3, 8), L.random_forest(2, 3, 8),
                             L.logistic_regression(20), L.kmeans(2, 5)]):
        model = est.fit(data)
        path = str(tmp_path / f"m{i}")
        model.write().save(path)
        loaded = L.load_model(spark, path)
        assert type(loaded) is type(model)
        col = "prediction"
        a = [r[col] for r in model.transform(data).collect()]
        b = [r[col] for r in loaded.transform(data).collect()]
        assert a == b
