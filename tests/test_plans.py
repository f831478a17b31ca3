"""Plan checks: no Python evaluation, no Cartesian products of large inputs, filters reach the scan."""

from __future__ import annotations

import pytest

from follownet.operators import  paths
from follownet.operators import edges as edge_ops
from follownet.sources.tables import load_edges

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda e: edge_ops.degree_table(e),
        lambda e: edge_ops.graph_stats(e),
        lambda e: paths.propagate_distances(e, paths.init_distances(e, 1)),
    ],
)
def test_no_python_or_cartesian(spark, sf_small, build):
    text = plan_text(build(load_edges(spark, sf_small)))
    assert not any(word in text for word in FORBIDDEN), text


def test_edge_filter_and_pruning_reach_the_scan(spark, sf_small):
    df = edge_ops.follower_counts(load_edges(spark, sf_small))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in text
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text
