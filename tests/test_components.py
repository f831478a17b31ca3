"""Connected components against SQL and a brute-force reachability check."""

from __future__ import annotations

from collections import defaultdict

import pytest

from follownet.operators import components


def brute_force_scc(pairs):
    out = defaultdict(set)
    nodes = set()
    for a, b in pairs:
        out[a].add(b)
        nodes |= {a, b}

    def reach(start):
        seen, stack = {start}, [start]
        while stack:
            for w in out[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    reach_of = {v: reach(v) for v in nodes}
    return {v: min(w for w in reach_of[v] if v in reach_of[w]) for v in nodes}


def test_scc_small_graph(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6), (7, 7), (8, 9), (9, 10), (10, 8), (10, 2), (1, 2)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.vertex: r.component for r in components.strongly_connected_components(edges).collect()}
    assert got == brute_force_scc(pairs)


def test_wcc_long_chain(spark):
    # A chain of 200 vertices whose ids descend, so labels must travel the whole chain.
    pairs = [(v, v - 1) for v in range(200, 1, -1)] + [(500, 501)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.vertex: r.component for r in components.weakly_connected_components(edges).collect()}
    assert all(got[v] == 1 for v in range(1, 201)) and got[500] == 500 and got[501] == 500


def test_wcc_rounds_shrink(spark, monkeypatch):
    stored = []

    def noted(df, path, write=components.write_and_reload):
        table, rows = write(df, path)
        stored.append(rows)
        return table, rows

    monkeypatch.setattr(components, "write_and_reload", noted)
    edges = spark.range(3000).selectExpr("id src", "id + 1 dst")
    assert components.weakly_connected_components(edges).where("component != 0").isEmpty()
    assert sum(stored) < 8 * 3000


def test_scc_long_chain_takes_few_phases(spark, monkeypatch):
    stored = []

    def noted(df, path, write=components.write_and_reload):
        stored.append(path)
        return write(df, path)

    monkeypatch.setattr(components, "write_and_reload", noted)
    # Two cycles joined by a chain of 300 vertices.
    edges = spark.createDataFrame([(v, v + 1) for v in range(300)] + [(1, 0), (300, 299)], "src long, dst long")
    got = {r.vertex: r.component for r in components.strongly_connected_components(edges).collect()}
    assert got == {v: {1: 0, 300: 299}.get(v, v) for v in range(301)}
    assert len(stored) < 100
