"""Shortest distances and paths against keyed recursive SQL, plus corner-case graphs."""

from __future__ import annotations

import pytest

from follownet.operators import paths
from follownet.plans import path_reports as q
from tests.helpers import assert_same_as_sql

CASES = [
    (q.shortest_distances, q.SHORTEST_DISTANCES_SQL),
    (q.shortest_paths, q.SHORTEST_PATHS_SQL),
    (q.multi_source_distances, q.MULTI_SOURCE_DISTANCES_SQL),
    (q.distances_to_account, q.DISTANCES_TO_ACCOUNT_SQL),
    (q.bfs_level_sizes, q.BFS_LEVEL_SIZES_SQL),
    (q.init_distances, q.INIT_DISTANCES_SQL),
    (q.propagate_distances, q.PROPAGATE_DISTANCES_SQL),
    (q.merge_distances, q.MERGE_DISTANCES_SQL),
    (q.min_distances, q.MIN_DISTANCES_SQL),
    (q.attach_adjacency, q.ATTACH_ADJACENCY_SQL),
    (q.changed_distances, q.CHANGED_DISTANCES_SQL),
    (q.best_paths, q.BEST_PATHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, folder), sql, folder)


def edges_of(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


def as_dict(df, col="distance"):
    return {r.vertex: r[col] for r in df.collect()}


SOCIAL = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 40), (3, 1), (3, 40), (40, 40), (40, 150), (7, 1), (7, 8)]


def test_social_paths(spark):
    got = {r.vertex: (r.distance, r.path) for r in paths.shortest_paths(edges_of(spark, SOCIAL), 1).collect()}
    assert got == {
        1: (0, [1]), 2: (1, [1]), 3: (1, [1]), 7: (None, None), 8: (None, None),
        40: (2, [2, 1]), 150: (3, [40, 2, 1]),
    }


def test_star_sink_source_empty(spark):
    assert as_dict(paths.shortest_distances(edges_of(spark, [(1, 2), (1, 3)]), 1)) == {1: 0, 2: 1, 3: 1}
    assert as_dict(paths.shortest_distances(edges_of(spark, [(2, 1)]), 1)) == {1: 0, 2: None}
    assert as_dict(paths.shortest_distances(edges_of(spark, []), 1)) == {1: 0}


def test_long_chain_has_no_round_cap(spark):
    # One chain 1 -> 2 -> ... -> 60 and a second chain that is never reached.
    rows = [(v, v + 1) for v in range(1, 60)] + [(v, v + 1) for v in range(100, 110)]
    got = as_dict(paths.shortest_distances(edges_of(spark, rows), 1))
    assert all(got[v] == v - 1 for v in range(1, 61))
    assert all(got[v] is None for v in range(100, 111))


def test_multi_source_prefers_smallest_source(spark):
    rows = [(0, 5), (2, 5), (5, 6), (9, 9)]
    got = {r.vertex: (r.distance, r.nearest_source) for r in paths.multi_source_distances(edges_of(spark, rows), [0, 1, 2]).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (0, 2), 5: (1, 0), 6: (2, 0), 9: (None, None)}


def test_partition_independence(spark, sf_small):
    from follownet.sources.tables import load_edges

    edges = load_edges(spark, sf_small)
    base = sorted(paths.shortest_distances(edges, 1).collect())
    assert sorted(paths.shortest_distances(edges.repartition(7), 1).collect()) == base
    assert sorted(paths.shortest_distances(edges.coalesce(1), 1).collect()) == base


def test_links_to_reached_vertices_are_dropped(spark, monkeypatch):
    kept = []

    def noted(df, path, write=paths.write_and_reload):
        table, rows = write(df, path)
        kept.append(rows)
        return table, rows

    monkeypatch.setattr(paths, "write_and_reload", noted)
    # 30 accounts that all follow each other, and a chain that starts at one of them.
    rows = [(a, b) for a in range(1, 31) for b in range(1, 31)] + [(v, v + 1) for v in range(30, 50)]
    got = as_dict(paths.shortest_distances(edges_of(spark, rows), 1))
    assert got == {v: 0 if v == 1 else max(1, v - 29) for v in range(1, 51)}
    assert kept and max(kept) <= 20
