"""Bridges: links whose loss would cut the graph apart.

A search from one vertex of every component gives a spanning forest.  Every
other link gets a random label, given to both of its ends; within a subtree the
labels of links that stay inside cancel out.  So the link from a subtree to the
rest is a bridge exactly if the subtree's labels add up to nothing: with two
labels of 64 bits, a false one is beyond all chance.

Sums over subtrees take few rounds: in each, every vertex adds what it has
gathered to an ancestor twice as far away as in the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.components import weakly_connected_components
from follownet.operators.links import both_ways
from follownet.operators.paths import DISTANCE, PREDECESSOR, frontier_search
from follownet.session import new_run_folder, write_and_reload


def subtree_sums(tree: DataFrame, folder: str) -> DataFrame:
    """``vertex, size, a, b``: vertices in each subtree, and their labels ``a`` and ``b`` combined.

    ``tree`` has ``vertex, parent, a, b``, with a null parent for roots.
    """
    current, _ = write_and_reload(tree.select("vertex", F.col("parent").alias("above"), F.lit(1).cast("long").alias("size"), "a", "b"), f"{folder}/reach=1")
    reach = 1
    while current.where("above is not null").limit(1).count():
        reach *= 2
        given = current.where("above is not null").groupBy(F.col("above").alias("vertex")).agg(
            F.sum("size").alias("more"), F.bit_xor("a").alias("more_a"), F.bit_xor("b").alias("more_b")
        )
        onward = current.select(F.col("vertex").alias("above"), F.col("above").alias("next")).where("next is not null")
        zero = F.lit(0).cast("long")
        further = current.where("above is not null").join(onward, "above").select("vertex", "next")
        current, _ = write_and_reload(
            current.join(given, "vertex", "left").join(further, "vertex", "left").select(
                "vertex", F.col("next").alias("above"), (F.col("size") + F.coalesce("more", zero)).alias("size"),
                *(F.col(k).bitwiseXOR(F.coalesce(f"more_{k}", zero)).alias(k) for k in "ab"),
            ),
            f"{folder}/reach={reach}",
        )
    return current.drop("above")


def bridge_links(edges: DataFrame) -> DataFrame:
    """``a, b, a_side, b_side`` for every bridge a < b, with the vertices left on either side without it.

    Direction, repeated edges and self-loops don't matter.
    """
    folder = new_run_folder(edges.sparkSession, "bridges")
    pairs, _ = write_and_reload(
        edges.where("src != dst").select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct(), f"{folder}/pairs"
    )
    links = pairs.select(F.col("low").alias("src"), F.col("high").alias("dst"))
    components, _ = write_and_reload(weakly_connected_components(links), f"{folder}/components")
    roots = components.where("vertex = component").select("vertex", F.lit(0).cast("long").alias(DISTANCE), F.lit(None).cast("long").alias(PREDECESSOR))
    forest = frontier_search(both_ways(links), roots, PREDECESSOR).select("vertex", F.col(PREDECESSOR).alias("parent"))

    in_tree = forest.where("parent is not null").select(F.least("vertex", "parent").alias("low"), F.greatest("vertex", "parent").alias("high"))
    label = [F.xxhash64(F.lit(name), "low", "high").alias(name) for name in "ab"]
    others = pairs.join(in_tree, ["low", "high"], "left_anti").select(F.explode(F.array("low", "high")).alias("vertex"), *label)
    labels = others.groupBy("vertex").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    tree = forest.join(labels, "vertex", "left").fillna(0, ["a", "b"])
    sums = subtree_sums(tree, folder)

    total = components.groupBy("component").agg(F.count(F.lit(1)).alias("total"))
    found = sums.where("a = 0 and b = 0").select("vertex", "size").join(forest.where("parent is not null"), "vertex")
    sized = found.join(components, "vertex").join(total, "component").withColumn("rest", F.col("total") - F.col("size"))
    lower = F.col("vertex") < F.col("parent")
    return sized.select(
        F.least("vertex", "parent").alias("a"),
        F.greatest("vertex", "parent").alias("b"),
        F.when(lower, F.col("size")).otherwise(F.col("rest")).alias("a_side"),
        F.when(lower, F.col("rest")).otherwise(F.col("size")).alias("b_side"),
    )
