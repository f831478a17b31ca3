"""Entry-point jobs: results against SQL, written tables, and resumption."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from follownet import storage
from follownet.plans import jobs
from follownet.sources.tables import load_centroids, load_edges, read_table
from tests.helpers import assert_same_as_sql

CASES = [
    (jobs.edge_file_ingest_job, jobs.EDGE_FILE_INGEST_JOB_SQL),
    (jobs.adjacency_ingest_job, jobs.ADJACENCY_INGEST_JOB_SQL),
    (jobs.follower_kmeans_job, jobs.FOLLOWER_KMEANS_JOB_SQL),
    (jobs.two_hop_closure_job, jobs.TWO_HOP_CLOSURE_JOB_SQL),
    (jobs.adjacency_shortest_paths_job, jobs.ADJACENCY_SHORTEST_PATHS_JOB_SQL),
    (jobs.shortest_distances_job, jobs.SHORTEST_DISTANCES_JOB_SQL),
    (jobs.adjacency_shortest_distances, jobs.ADJACENCY_SHORTEST_DISTANCES_SQL),
    (jobs.follow_graph_pagerank_job, jobs.FOLLOW_GRAPH_PAGERANK_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, folder), sql, folder)


def test_edge_ingest_rerun_adds_nothing(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "edge_lines")
    out = os.path.join(scratch, "ingest")
    first = jobs.run_edge_file_ingest(lines, out).count()
    again = jobs.run_edge_file_ingest(lines, out).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert first == again
    assert first + quarantine.count() == lines.count()
    assert set(quarantine.columns) == {"line_id", "file_name", "line", "reason"}


def test_kmeans_job_writes_rounds_and_resumes(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "edge_lines")
    centroids = load_centroids(spark, sf_small)
    out = os.path.join(scratch, "kmeans")
    full = jobs.run_follower_kmeans(lines, centroids, out)
    rounds = storage.numbered_children(spark, f"{out}/centroids", "round=")
    assert rounds == list(range(1, len(full.result.rounds) + 1))
    assert full.min_followers >= 1 and full.max_followers >= full.min_followers
    # Drop the later rounds by resuming into a copy that holds only round 1.
    partial = os.path.join(scratch, "kmeans-partial")
    jobs.run_follower_kmeans(lines, centroids, partial, max_iter=1)
    resumed = jobs.run_follower_kmeans(lines, centroids, partial)
    assert sorted(resumed.centroids.collect()) == sorted(full.centroids.collect())
    assert [(r.sse, r.moved) for r in resumed.result.rounds] == [(r.sse, r.moved) for r in full.result.rounds]


def test_pagerank_job_outputs(spark, sf_small, scratch):
    edges = load_edges(spark, sf_small)
    out = os.path.join(scratch, "rank")
    ranks = jobs.run_pagerank_job(edges, out, iterations=10)
    trace = sorted(jobs.pagerank_trace(spark, out).collect())
    assert [r.iteration for r in trace] == list(range(1, 11))
    assert all(abs(r.total_rank - 1) < 1e-9 for r in trace)
    capped = [f for f in os.listdir(f"{out}/ranks_upto_100") if not f.startswith(("_", "."))]
    assert len(capped) == 1
    assert ranks.count() == edges.selectExpr("src AS v").union(edges.selectExpr("dst")).distinct().count()


def test_edge_ingest_without_completion_markers(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "edge_lines")
    expected = sorted(jobs.run_edge_file_ingest(lines, f"{scratch}/whole").collect())
    out = os.path.join(scratch, "cut")
    jobs.run_edge_file_ingest(lines.where("line_id % 3 = 0"), out)
    for name in ("edges", "quarantine"):
        os.rename(f"{out}/{name}/_SUCCESS", f"{out}/{name}-marker")
    for _ in range(2):
        assert sorted(jobs.run_edge_file_ingest(lines, out).collect()) == expected
        assert spark.read.parquet(f"{out}/quarantine").count() == lines.count() - len(expected)


def test_stopped_between_two_writes(spark, sf_small, scratch):
    """A missing completion marker stands for a write that was cut off."""
    lines, edges = read_table(spark, sf_small, "edge_lines"), load_edges(spark, sf_small)
    out = os.path.join(scratch, "kmeans")
    full = jobs.run_follower_kmeans(lines, load_centroids(spark, sf_small), out)
    for name in ("rounds/round=2", "counts"):
        os.rename(f"{out}/{name}/_SUCCESS", f"{out}/{name.replace('/', '-')}-marker")
        again = jobs.run_follower_kmeans(lines, load_centroids(spark, sf_small), out)
        assert sorted(again.centroids.collect()) == sorted(full.centroids.collect())

    out = os.path.join(scratch, "rank")
    jobs.run_pagerank_job(edges, out, iterations=3)
    for name in ("trace/round=2", "trace/round=3", "ranks_upto_100"):
        os.rename(f"{out}/{name}/_SUCCESS", f"{out}/{name.replace('/', '-')}-marker")
    jobs.run_pagerank_job(edges, out, iterations=5)
    trace = sorted(jobs.pagerank_trace(spark, out).collect())
    capped = {r.vertex: r.rank for r in spark.read.schema("vertex long, rank double").csv(f"{out}/ranks_upto_100").collect()}
    assert capped == {r.vertex: r.rank for r in spark.read.parquet(f"{out}/ranks").where("vertex <= 100").collect()}
    assert [r.iteration for r in trace] == [1, 2, 3, 4, 5] and all(abs(r.total_rank - 1) < 1e-9 for r in trace)
