"""Single-pass operators over an edge table ``(src, dst)``: src follows dst.

Each is one projection, filter or aggregation.  Aggregations rely on Spark's
partial (map-side) aggregation, so a key that holds a large share of all rows
(a very popular account) is combined inside every task before the shuffle and
never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ends of every edge row; NULL ends and repeats are kept."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def filter_max_id(df: DataFrame, cols: Sequence[str], max_id: int = 100) -> DataFrame:
    """Keep rows whose listed id columns are all at most ``max_id``."""
    condition: Column = F.lit(True)
    for name in cols:
        condition = condition & (F.col(name) <= F.lit(max_id))
    return df.where(condition)


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids on either end of an edge, as ``vertex``."""
    return (
        edges.select(F.col("src").alias("vertex"))
        .unionByName(edges.select(F.col("dst").alias("vertex")))
        .distinct()
    )


def follower_counts(edges: DataFrame) -> DataFrame:
    """Edges into each followed account; repeats and self-loops count."""
    return edges.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """Edges out of each account that follows someone."""
    return edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("following"))


def follower_count_range(counts: DataFrame, col: str = "followers") -> DataFrame:
    """One row: smallest and largest follower count (NULLs when empty)."""
    return counts.agg(
        F.min(col).cast("bigint").alias("min_followers"),
        F.max(col).cast("bigint").alias("max_followers"),
    )


def follower_count_histogram(counts: DataFrame, col: str = "followers") -> DataFrame:
    """How many accounts have each follower count.

    The result has at most about sqrt(2 * edges) rows, because distinct
    counts must sum to no more than the number of edges.
    """
    return counts.groupBy(F.col(col).alias("followers")).agg(F.count(F.lit(1)).alias("accounts"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each account's followed accounts as one ascending list, repeats kept.

    One row holds a whole list by definition, so the longest list must fit
    in a task's memory; the collection itself is partially aggregated.
    """
    return edges.groupBy(F.col("src").alias("vertex")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def source_vertices(edges: DataFrame) -> DataFrame:
    """Distinct accounts that follow at least one account."""
    return edges.where(F.col("dst").isNotNull()).select(F.col("src").alias("vertex")).where(
        F.col("vertex").isNotNull()
    ).distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Collapse repeated edges into one edge with its ``multiplicity``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity"))


def sink_vertices(edges: DataFrame) -> DataFrame:
    """Followed accounts that follow nobody, with their follower counts."""
    sources = edges.select(F.col("src").alias("vertex")).distinct()
    return follower_counts(edges).join(sources, "vertex", "left_anti")


def self_loop_accounts(edges: DataFrame) -> DataFrame:
    """Accounts with edges to themselves and how many such rows each has."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.count(F.lit(1)).alias("loops"))
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` of accounts that follow each other.

    Each distinct edge is keyed by its unordered pair; a pair is mutual when
    both directions occur.  One aggregation, no self-join.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        pairs.groupBy("a", "b")
        .agg(F.max(F.col("forward").cast("int")).alias("f"), F.min(F.col("forward").cast("int")).alias("r"))
        .where((F.col("f") == 1) & (F.col("r") == 0))
        .select("a", "b")
    )


def returned_follows(edges: DataFrame) -> DataFrame:
    """Per followed vertex: distinct followers other than itself (``follows``) and those it follows too (``returned``).

    Both directions of a pair meet in one aggregation, without a self-join.
    """
    low, high = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    pairs = edges.where("src <> dst").groupBy(low, high).agg(
        F.bool_or(F.col("dst") > F.col("src")).alias("up"), F.bool_or(F.col("dst") < F.col("src")).alias("down")
    )
    both = (F.col("up") & F.col("down")).alias("both")
    ends = pairs.select(both, F.explode(F.array(F.when(F.col("up"), F.col("high")), F.when(F.col("down"), F.col("low")))).alias("vertex"))
    return ends.where("vertex IS NOT NULL").groupBy("vertex").agg(F.count(F.lit(1)).alias("follows"), F.count_if("both").alias("returned"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Per account: followers, following, their distinct counts and mutual follows.

    Built from the distinct edges with their multiplicities, so every count
    is a sum over one aggregation of at most two rows per distinct edge.
    """
    weighted = distinct_edges(edges)
    # For the mutual count, each distinct non-loop edge reports its unordered pair.
    pair_sides = (
        weighted.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("directions"))
        .where(F.col("directions") == 2)
    )
    mutual = (
        pair_sides.select(F.col("a").alias("vertex"))
        .unionAll(pair_sides.select(F.col("b").alias("vertex")))
        .groupBy("vertex")
        .agg(F.count(F.lit(1)).alias("mutual"))
    )
    out_side = weighted.select(
        F.col("src").alias("vertex"),
        F.lit(0).cast("bigint").alias("followers"),
        F.col("multiplicity").alias("following"),
        F.lit(0).cast("bigint").alias("distinct_followers"),
        F.lit(1).cast("bigint").alias("distinct_following"),
    )
    in_side = weighted.select(
        F.col("dst").alias("vertex"),
        F.col("multiplicity").alias("followers"),
        F.lit(0).cast("bigint").alias("following"),
        F.lit(1).cast("bigint").alias("distinct_followers"),
        F.lit(0).cast("bigint").alias("distinct_following"),
    )
    degrees = out_side.unionAll(in_side).groupBy("vertex").agg(
        F.sum("followers").alias("followers"),
        F.sum("following").alias("following"),
        F.sum("distinct_followers").alias("distinct_followers"),
        F.sum("distinct_following").alias("distinct_following"),
    )
    return degrees.join(mutual, "vertex", "left").select(
        "vertex",
        "followers",
        "following",
        "distinct_followers",
        "distinct_following",
        F.coalesce(F.col("mutual"), F.lit(0)).cast("bigint").alias("mutual"),
    )


def graph_stats(rows: DataFrame) -> DataFrame:
    """One-row profile of a raw edge table, NULL ends included in ``rows``.

    The per-vertex flags come from one aggregation over both edge ends; the
    two results are single rows, joined without a key.
    """
    row_counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("src").isNull() | F.col("dst").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("src").isNotNull() & F.col("dst").isNotNull(), 1)).alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    edges = rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    distinct_count = edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    ends = edges.select(F.col("src").alias("vertex"), F.lit(1).alias("is_src"), F.lit(0).alias("is_dst")).unionAll(
        edges.select(F.col("dst").alias("vertex"), F.lit(0).alias("is_src"), F.lit(1).alias("is_dst"))
    )
    per_vertex = ends.groupBy("vertex").agg(F.max("is_src").alias("s"), F.max("is_dst").alias("d"))
    vertex_counts = per_vertex.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("d"), F.lit(0)).alias("followed"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("sources"),
        F.count(F.when(F.col("s") == 0, 1)).alias("sinks"),
    )
    stats = row_counts.crossJoin(distinct_count).crossJoin(vertex_counts)
    return stats.select(
        *[F.col(c).cast("bigint").alias(c) for c in (
            "rows", "null_rows", "edges", "distinct_edges", "self_loops",
            "vertices", "followed", "sources", "sinks",
        )]
    )


def top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most followed accounts with ``position`` 1..n (ties to the smaller id).

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top n and only those rows reach the final merge.
    """
    ranked = follower_counts(edges).orderBy(F.col("followers").desc(), F.col("vertex").asc()).limit(n)
    window = Window.orderBy(F.col("followers").desc(), F.col("vertex").asc())
    return ranked.select(
        F.row_number().over(window).cast("int").alias("position"), "vertex", "followers"
    )


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in a repeatable order."""
    return df.orderBy(*order_by).limit(n)
