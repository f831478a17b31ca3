"""Approximate answers from mergeable sketches, and exact ones where those are cheaper.

Every estimate here is built from partial aggregates combined across tasks,
so no raw rows of a popular key gather in one place:

* quantiles: Spark's Greenwald-Khanna ``percentile_approx`` over the
  per-account counts;
* distinct vertices: one HyperLogLog++ over both edge ends;
* heavy hitters: frequent-item candidates (Karp et al., no false negatives
  above the support) followed by an exact count of just those candidates;
* distinct two-hop pairs: an HLL sketch of each account's followed set,
  unioned per follower, so the work per middle account is capped by the
  sketch size instead of in-degree times out-degree.

Per-account distinct follower counts are computed exactly: with one sketch
per key, sketch state would exceed the de-duplicated pairs it summarises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import follower_counts
from follownet.operators.motifs import followers_by_group
from follownet.session import partition_count

TASK_BYTES = 64_000_000  # sketches united in one task


def follower_count_quantiles(
    edges: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``p, followers``: follower counts at the given quantiles, rank error about n / accuracy."""
    counts = follower_counts(edges)
    values = counts.agg(F.percentile_approx("followers", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    return values.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.v").cast("bigint").alias("followers")
    )


def distinct_vertex_estimate(edges: DataFrame, log_registers: int = 17) -> DataFrame:
    """One row: HyperLogLog estimate of the distinct ids on either end of an edge; 2^17 registers err by about 0.3%."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.agg(F.hll_sketch_estimate(F.hll_sketch_agg("vertex", log_registers)).cast("double").alias("vertices"))


def distinct_followers(edges: DataFrame) -> DataFrame:
    """Distinct followers per followed account (exact: pairs de-duplicated, then counted)."""
    return (
        edges.select("dst", "src")
        .distinct()
        .groupBy(F.col("dst").alias("vertex"))
        .agg(F.count(F.lit(1)).cast("double").alias("distinct_followers"))
    )


def heavy_hitters(edges: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Accounts receiving at least ``share`` of all edges, with their share.

    Candidates come from a frequent-items pass at ``support`` (< share), at
    most a few hundred values; only edges to those candidates are counted.
    """
    spark = edges.sparkSession
    total = edges.count()
    if total == 0:
        return spark.createDataFrame([], "vertex bigint, share double")
    frequent = edges.select("dst").stat.freqItems(["dst"], support)
    candidates = frequent.select(F.explode(F.col("dst_freqItems")).alias("dst")).distinct()
    counted = edges.join(F.broadcast(candidates), "dst", "left_semi").groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(share * total)).select(
        F.col("dst").alias("vertex"), (F.col("n") / F.lit(float(total))).alias("share")
    )


def two_hop_pair_estimate(edges: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One row: estimated number of distinct (a, c) joined by a two-hop path."""
    pairs = edges.select("src", "dst").distinct()
    followed = pairs.groupBy(F.col("src").alias("mid")).agg(F.hll_sketch_agg("dst", lg_config_k).alias("sketch"))
    leaving = pairs.groupBy(F.col("src").alias("mid")).agg(F.count(F.lit(1)).alias("leaving"))
    arriving = pairs.groupBy(F.col("dst").alias("mid")).agg(F.count(F.lit(1)).alias("arriving"))
    # A sketch keeps four bytes for each of its first entries, then one for each register.
    size = F.least(F.col("leaving") * 4, F.lit(2**lg_config_k)).cast("double")
    total = leaving.join(arriving, "mid").agg(F.sum(size * F.col("arriving"))).first()[0] or 0
    tasks = max(partition_count(edges.sparkSession), int(total // TASK_BYTES) + 1)
    # An account's sketch travels once to each task that holds followers of it.
    per_source = (
        followers_by_group(pairs.select("src", F.col("dst").alias("mid")), tasks)
        .join(followed, "mid")
        .select("group", "starts", "sketch")
        .repartition(tasks, "group")
        .select("group", F.explode("starts").alias("a"), "sketch")
        .groupBy("group", "a")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select(F.hll_sketch_estimate("sketch").alias("reach"))
    )
    return per_source.agg(F.coalesce(F.sum("reach"), F.lit(0)).cast("double").alias("pairs"))
