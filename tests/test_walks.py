"""Random-walk rank estimates against exact PageRank, and the bucketed dense index."""

from __future__ import annotations

import pytest

from follownet.operators import walks


def test_dense_index_numbers_each_group(spark):
    # One heavy source and a few light ones.
    rows = [(1, d) for d in range(500)] + [(2, 7), (2, 7), (3, 9)]
    df = spark.createDataFrame(rows, "src long, dst long")
    got = walks.dense_index(df, "src", ["dst"], buckets=16).collect()
    by_src = {}
    for r in got:
        by_src.setdefault(r.src, []).append(r.idx)
    assert sorted(by_src[1]) == list(range(500))
    assert sorted(by_src[2]) == [0, 1] and by_src[3] == [0]


def test_walkers_at_a_vertex_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(walks, "LARGEST", 2)  # the edges of vertex 0 lie in two parts
    edges = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (3, 0)], "src long, dst long")
    found = {r.vertex: r.rank for r in walks.monte_carlo_pagerank(edges, walkers=300, steps=1).collect()}
    assert found == {0: 900 / 1200, 1: 100 / 1200, 2: 100 / 1200, 3: 100 / 1200}
