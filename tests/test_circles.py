"""Circles of people against a search of everyone whom each person reaches.

All graphs are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from tessera.jobs import friend_circles

SCHEMA = "src long, dst long"


def expected(edges):
    links = {}
    for src, dst in edges:
        links.setdefault(src, set()).add(dst)
        links.setdefault(dst, set())
    reached = {}
    for person in links:
        seen, todo = {person}, [person]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        reached[person] = seen
    groups = {p: [q for q in reached[p] if p in reached[q]] for p in links}
    return {(p, min(group), len(group)) for p, group in groups.items()}


def test_job(spark, tmp_path):
    (tmp_path / "follows.txt").write_text("1:2 2:3  x:\n2:1 4:4\n")
    friend_circles.main(["--input", str(tmp_path / "follows.txt"), "--output", str(tmp_path / "out")])
    rows = spark.read.option("header", True).csv(str(tmp_path / "out" / "circles")).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "1", "2"), ("2", "1", "2"), ("3", "3", "1"), ("4", "4", "1")]
