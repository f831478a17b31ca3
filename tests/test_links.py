"""Links of popular sources are dealt over partitions without changing any result."""

from __future__ import annotations

import pytest

from follownet.operators import components, links, paths
from tests.test_paths import edges_of

# Account 0 has far more links than one partition may hold here.
HUB = [(0, v) for v in range(1, 60)] + [(v, v + 100) for v in range(1, 30)] + [(150, 0), (0, 0), (0, 1), (300, 301), (301, 300)]


def test_no_partition_holds_a_popular_source(spark):
    stored = links.StoredLinks(edges_of(spark, HUB), largest=10)
    parts = stored.table.where("src = 0").selectExpr("part").groupBy("part").count().collect()
    assert len(parts) == 6 and sum(r["count"] for r in parts) == 59
    found = stored.follow(spark.createDataFrame([(0, "x"), (5, "y")], "vertex long, tag string"))
    assert sorted((r.src, r.dst, r.tag) for r in found.collect()) == [*((0, v, "x") for v in range(1, 60)), (5, 105, "y")]
    stored.release()


@pytest.mark.parametrize("largest", [10, 1000])
def test_wide_rows_are_not_broadcast(spark, largest):
    stored = links.StoredLinks(edges_of(spark, HUB), largest=largest)
    rows = spark.createDataFrame([(0, "x"), (5, "y")], "vertex long, tag string").coalesce(1)
    found = stored.follow(rows, wide=True)
    assert len(found.collect()) == 60
    final_join = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in final_join
    stored.release()


@pytest.mark.parametrize("operator", [paths.shortest_distances, paths.shortest_paths, components.weakly_connected_components, components.strongly_connected_components])
def test_results_do_not_depend_on_dealing(spark, monkeypatch, operator):
    arguments = (0,) if operator.__module__.endswith("paths") else ()
    whole = sorted(map(str, operator(edges_of(spark, HUB), *arguments).collect()))
    monkeypatch.setattr(links, "LARGEST", 10)
    assert sorted(map(str, operator(edges_of(spark, HUB), *arguments).collect())) == whole
