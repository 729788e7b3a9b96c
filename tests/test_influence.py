"""Link scores against a direct solution, suggestions against a search of all two-step paths.

All graphs are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.jobs import friend_rank, friend_suggestions
from tessera.operators.graph import held_by
from tessera.operators.influence import link_scores, suggest_links


def popular_graph() -> list[tuple[int, int]]:
    """A random graph with one person whom most people list, a ring, and people without links."""
    draw = random.Random(4)
    edges = {(draw.randrange(200), draw.randrange(200)) for _ in range(900)}
    edges |= {(i, 0) for i in range(150)} | {(0, i) for i in range(120)}
    edges |= {(300 + i, 300 + (i + 1) % 30) for i in range(30)} | {(5, 400), (400, 401), (7, 7)}
    return sorted(edges)


@pytest.mark.parametrize("block", [10_000, 7])
def test_scores_equal_the_direct_solution(spark, block):
    edges = popular_graph()
    ids = sorted({i for edge in edges for i in edge})
    place, links = {i: n for n, i in enumerate(ids)}, Counter(src for src, _ in edges)
    system = np.eye(len(ids))
    for src, dst in edges:
        system[place[dst], place[src]] -= 0.85 / links[src]
    exact = np.linalg.solve(system, np.full(len(ids), 0.15))
    scores = {r["id"]: r["score"] for r in link_scores(
        spark.createDataFrame(edges, "src long, dst long"), block=block).collect()}
    assert sorted(scores) == ids
    assert max(abs(scores[i] / exact[place[i]] - 1) for i in ids) < 0.001


def searched(edges):
    lists = {}
    for src, dst in edges:
        lists.setdefault(src, set()).add(dst)
    expected = set()
    for person, listed in lists.items():
        counts = Counter(b for c in listed for b in lists.get(c, ()) if b != person and b not in listed)
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected |= {(person, rank, b, n) for rank, (b, n) in enumerate(best, 1)}
    return expected


@pytest.mark.parametrize("block", [10_000, 7])
def test_suggestions_equal_a_search_of_all_paths(spark, block):
    edges = popular_graph()
    got = suggest_links(spark.createDataFrame(edges, "src long, dst long"), block=block)
    assert {tuple(r) for r in got.collect()} == searched(edges)


def test_tasks_follow_the_number_of_two_step_paths(spark):
    """Few paths a task: more tasks than usual, and busy people's candidates are dealt into parts."""
    edges = popular_graph()
    got = suggest_links(spark.createDataFrame(edges, "src long, dst long"), most=500)
    assert {tuple(r) for r in got.collect()} == searched(edges)
    out, into = Counter(src for src, _ in edges), Counter(dst for _, dst in edges)
    tasks = -(-sum(into[i] * out[i] for i in into) // 500)
    assert tasks > 8 and f", {tasks})" in got._jdf.queryExecution().executedPlan().toString()


def test_rows_held_for_a_loop_are_sorted_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    held = held_by(spark.range(100).select("id", (F.col("id") % 7).alias("k")), "k")
    try:
        joined = held.join(spark.range(7).withColumnRenamed("id", "k"), "k")
        assert joined.count() == 100
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        above = plan.split("InMemoryRelation")[0]
        assert "SortMergeJoin" in above and "Sort [" not in above and "Exchange" not in above
    finally:
        held.unpersist()
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_edges_give_no_rows(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert link_scores(empty).count() == suggest_links(empty).count() == 0


def test_jobs(spark, tmp_path):
    (tmp_path / "lists.txt").write_text("1:2 2:3  x:\n2:1\n")
    for job, folder in ((friend_rank, "scores"), (friend_suggestions, "suggestions")):
        job.main(["--input", str(tmp_path / "lists.txt"), "--output", str(tmp_path / "out")])
        assert spark.read.option("header", True).csv(str(tmp_path / "out" / folder)).count()
    suggested = spark.read.option("header", True).csv(str(tmp_path / "out" / "suggestions"))
    assert [tuple(r) for r in suggested.collect()] == [("1", "1", "3", "1")]
