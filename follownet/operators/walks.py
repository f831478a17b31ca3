"""Monte Carlo PageRank: the rank after a fixed number of rounds, estimated from random walks.

Each vertex starts ``walkers`` walks; a step moves a walker along one of its
vertex's out-edges chosen uniformly (repeated edges count), or, from a
vertex without out-edges, to a vertex chosen uniformly.  After ``steps``
steps, the share of walkers at a vertex estimates its rank after that many
undamped rounds from the uniform start (the rank spread of dangling
vertices is the uniform jump).

The walkers at a vertex are alike, so only their number is kept.  They are
dealt in turn over its edges, beginning at an edge drawn at random: each
walker still takes every edge with the same chance, and the estimate varies
less than with separate draws.  A step therefore costs at most one row per
edge, however many walkers there are.

Random draws are hashes of (vertex, step, seed) and the edge index is
written once per run, so task retries and lost executors cannot change a
run's result; a different input partitioning numbers repeated edges in a
different order and gives another, equally valid, estimate.  Edges and vertices get dense indices from
windows over (key, hash bucket), so a vertex with a huge out-degree is
numbered by many tasks, never one, and its edges lie in several partitions.
Each step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from follownet.operators.edges import vertices as edge_vertices
from follownet.session import new_run_folder, partition_count, write_and_reload

UNIT = float(1 << 53)
LARGEST = 1_000_000  # edges of one vertex in one partition


def _uniform(*cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(UNIT)


def dense_index(df: DataFrame, key: str | None, order: list[str], buckets: int = 64) -> DataFrame:
    """``df`` plus ``idx``: 0-based position within its ``key`` group (whole frame if None).

    Rows are spread over ``buckets`` hash buckets per group; positions are
    numbered inside each (group, bucket) and offset by the sizes of the
    group's earlier buckets.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    group = [key] if key else []
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_pos", F.row_number().over(within) - 1)
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (
        numbered.join(offsets, [*group, "_bucket"])
        .withColumn("idx", F.col("_offset") + F.col("_pos"))
        .drop("_bucket", "_pos", "_size", "_offset")
    )


def _dealt(held: Column | str, places: Column | str, place: str, first: Column) -> Column:
    """How many of ``held`` walkers go to ``place`` if they are dealt in turn over ``places``, beginning at ``first``."""
    held, places = (F.col(c) if isinstance(c, str) else c for c in (held, places))
    rest = F.pmod(held, places)
    return (F.floor((held - rest) / places) + F.when(F.pmod(F.col(place) - first, places) < rest, 1).otherwise(0)).cast("bigint")


def _store_walkers(state: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store ``state`` and return it with the number of walkers at vertices without out-edges."""
    seen = Observation()
    state.observe(seen, F.sum(F.when(F.col("out_degree") == 0, F.col("held"))).alias("jumping")).write.parquet(path)
    return state.sparkSession.read.parquet(path), int(seen.get.get("jumping") or 0)


def monte_carlo_pagerank(
    edges: DataFrame, walkers: int = 64, steps: int = 10, seed: int = 7, buckets: int = 64
) -> DataFrame:
    """``vertex, rank``: share of walkers at each vertex after ``steps`` steps (ranks sum to 1)."""
    spark = edges.sparkSession
    folder = new_run_folder(spark, "random-walks")
    rows = edges.select("src", "dst").withColumn("_row", F.monotonically_increasing_id())
    stored_edges, _ = write_and_reload(dense_index(rows, "src", ["dst", "_row"], buckets).drop("_row"), f"{folder}/edges")
    out_degree = stored_edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = edge_vertices(edges).join(out_degree.withColumnRenamed("src", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree")
    )
    nodes, size = write_and_reload(dense_index(nodes, None, ["vertex"], buckets), f"{folder}/nodes")
    if size == 0:
        return spark.createDataFrame([], "vertex bigint, rank double")
    part = F.expr(f"idx div {LARGEST}")
    links = stored_edges.select("src", part.alias("part"), F.col("idx").alias("pick"), "dst")
    links = links.repartition(partition_count(spark), "src", "part").sortWithinPartitions("src", "part").persist()
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(out_degree - 1) div {LARGEST}")))
    try:
        state, jumping = _store_walkers(nodes.withColumn("held", F.lit(walkers).cast("bigint")), f"{folder}/step=0")
        for step in range(1, steps + 1):
            first = F.floor(_uniform(F.col("vertex"), F.lit(step), F.lit(seed)) * F.col("out_degree"))
            leaving = state.where("held > 0 and out_degree > 0").select(F.col("vertex").alias("src"), "out_degree", "held", first.alias("first"), parts.alias("part"))
            arrived = (
                leaving.join(links, ["src", "part"])
                .select(F.col("dst").alias("vertex"), _dealt("held", "out_degree", "pick", F.col("first")).alias("walkers"))
                .where("walkers > 0")
                .groupBy("vertex")
                .agg(F.sum("walkers").alias("arrived"))
            )
            start = F.floor(_uniform(F.lit(step), F.lit(seed)) * size)
            landed = _dealt(F.lit(jumping), F.lit(size), "idx", start)
            moved = nodes.join(arrived, "vertex", "left").select(*nodes.columns, (F.coalesce("arrived", F.lit(0)) + landed).alias("held"))
            state, jumping = _store_walkers(moved, f"{folder}/step={step}")
    finally:
        links.unpersist()
    return state.select("vertex", (F.col("held") / F.lit(float(size * walkers))).alias("rank"))
