"""Edge-table reports against plain SQL on DuckDB, on the stored tables and the odd copy."""

from __future__ import annotations

import pytest

from follownet.plans import edge_reports as q
from tests.helpers import assert_same_as_sql

CASES = [
    (q.follower_counts, q.FOLLOWER_COUNTS_SQL),
    (q.following_counts, q.FOLLOWING_COUNTS_SQL),
    (q.follower_count_range, q.FOLLOWER_COUNT_RANGE_SQL),
    (q.follower_count_histogram, q.FOLLOWER_COUNT_HISTOGRAM_SQL),
    (q.adjacency_lists, q.ADJACENCY_LISTS_SQL),
    (q.source_vertices, q.SOURCE_VERTICES_SQL),
    (q.reverse_edges, q.REVERSE_EDGES_SQL),
    (q.distinct_edges, q.DISTINCT_EDGES_SQL),
    (q.sink_vertices, q.SINK_VERTICES_SQL),
    (q.self_loop_accounts, q.SELF_LOOP_ACCOUNTS_SQL),
    (q.mutual_follows, q.MUTUAL_FOLLOWS_SQL),
    (q.degree_table, q.DEGREE_TABLE_SQL),
    (q.graph_stats, q.GRAPH_STATS_SQL),
    (q.top_followed_accounts, q.TOP_FOLLOWED_ACCOUNTS_SQL),
    (q.preview, q.PREVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, folder), sql, folder)


def test_follower_counts_sum_to_edges(spark, sf_medium):
    from follownet.sources.tables import load_edges

    edges = load_edges(spark, sf_medium)
    total = q.follower_counts(spark, sf_medium).agg({"followers": "sum"}).first()[0]
    assert total == edges.count()
