"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from tessera.plans import matrices, posts, stations
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = plan_text(posts.genre_hashtag_trends(spark, os.path.join(data_root(), "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    tables = os.path.join(data_root(), "sf0.01")
    plan = plan_text(posts.film_sentiment_report(spark, tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "line" in line]
    assert scan and "post_id" not in scan[0] and "fetched_at" not in scan[0]
    plan = plan_text(stations.top_routes(spark, tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "duration_sec" not in scan and "bike_id" not in scan


def test_matrix_product_shuffles_m_once(spark):
    plan = plan_text(matrices.matrix_multiply_job(spark, os.path.join(data_root(), "sf0.01")))
    # M is exchanged by row alone; the (i, k) and (i, j) aggregations reuse it.
    assert len(re.findall(r"Exchange hashpartitioning\(i#\d+L?, \d+\)", plan)) == 1
    assert not re.search(r"hashpartitioning\(i#\d+L?, k#", plan)
    assert "BroadcastHashJoin" in plan
