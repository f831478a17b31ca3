"""Approximate queries against exact answers computed with DuckDB, within their error bounds."""

from __future__ import annotations

import math

import pytest

from follownet.operators import sketches

USABLE = "(SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"


def test_popular_sketch_travels_once_to_each_task(spark):
    # Account 0 has 3000 followers and follows 500 accounts.
    edges = spark.range(1, 3001).selectExpr("id src", "0L dst").union(spark.range(5000, 5500).selectExpr("0L src", "id dst"))
    result = sketches.two_hop_pair_estimate(edges)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(a#" not in plan and "explode(starts" in plan
    assert abs(result.first().pairs / 1_500_000 - 1) < 0.05
