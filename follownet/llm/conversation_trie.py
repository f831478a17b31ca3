"""The trie of conversation openings: which turns many conversations share, and what storing them once saves.

A node is a distinct sequence of first turns.  It is named by two 64-bit sums
of hashes of its turns and their places, so all nodes come from running sums
and one aggregation.

Totals over subtrees come from a centroid decomposition of the forest of parent
edges.  Each component is split at its centroid, the totals of the pieces below
are aggregated, and they are added along the path from the centroid to the
component's top.  Tasks do this for components of bounded weight; these are cut
off level by level from the lightest nodes to the root, and hand their totals
to the node above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.batches import map_batches, ship_package
from follownet.session import new_run_folder, partition_count, write_and_reload

COMPONENT = 10_000  # weight of a component that one task takes on; the weight counts turns below a node, copies included
KEY = ["depth", "a", "b"]
PARENT = ["parent_depth", "parent_a", "parent_b"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TOTALS = (
    "parent_depth long, parent_a long, parent_b long, parent_level int, is_top boolean, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_IDS = hashlib.sha256(b"").hexdigest()


def number_turns(turns: DataFrame, path: str, content: list[str]) -> DataFrame:
    """Add ``position`` (from 1) and ``turns`` (in all) of each row's conversation.

    Rows are ordered by ``turn``, null first, then by ``content``.  They are
    dealt by ranges and stored in ``path``, so a conversation of any length is
    numbered by many tasks.  ``part`` names the range of a row.
    """
    order = [F.asc_nulls_first("turn"), *content]
    dealt, _ = write_and_reload(
        turns.repartitionByRange(partition_count(turns.sparkSession), "conv_id", *order).withColumn("part", F.spark_partition_id()), path
    )
    parts = Window.partitionBy("conv_id")
    split = (  # conversations that lie in several ranges: no more rows than two a range
        dealt.groupBy("conv_id", "part")
        .agg(F.count(F.lit(1)).alias("own"))
        .withColumn("total", F.sum("own").over(parts))
        .withColumn("before", F.sum("own").over(parts.orderBy("part")) - F.col("own"))
        .where("total > own")
        .drop("own")
    )
    here = Window.partitionBy("part", "conv_id")
    return (
        dealt.join(F.broadcast(split), ["conv_id", "part"], "left")
        .withColumn("position", F.row_number().over(here.orderBy(*order)) + F.coalesce("before", F.lit(0).cast("long")))
        .withColumn("turns", F.coalesce("total", F.count(F.lit(1)).over(here)))
        .drop("total", "before")
    )


def prefix_keys(steps: DataFrame) -> DataFrame:
    """Name the node that each turn leads to, and the one it comes from."""
    hashed = steps.withColumns({k: F.xxhash64(F.lit(k), "depth", "print") for k in ("turn_a", "turn_b")})
    parts = Window.partitionBy("conv_id").orderBy("part")
    own = hashed.groupBy("conv_id", "part").agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"), F.min("depth").alias("first"))
    before = (  # again only conversations that lie in several ranges
        own.withColumns({f"before_{k}": F.bit_xor(k).over(parts).bitwiseXOR(F.col(k)) for k in "ab"}).where("first > 1").drop("a", "b", "first")
    )
    here = Window.partitionBy("part", "conv_id").orderBy("depth")
    zero = F.lit(0).cast("long")
    named = hashed.join(F.broadcast(before), ["conv_id", "part"], "left").withColumns(
        {k: F.bit_xor(f"turn_{k}").over(here).bitwiseXOR(F.coalesce(f"before_{k}", zero)) for k in "ab"}
    )
    return named.select(
        "conv_id", *KEY, (F.col("depth") - 1).alias("parent_depth"), *(F.col(k).bitwiseXOR(F.col(f"turn_{k}")).alias(f"parent_{k}") for k in "ab"), "chars", "turns"
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: a digest of the ids of the conversations that end at each node.

    Ids travel in strings of up to 65,536, and the digest streams over them.
    """
    strings = ends.groupBy(*KEY, F.shiftright("conv_id", 16).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total, done = None, None, []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(KEY, k)), "ends_sha256": d} for k, d in done], schema)

        schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*KEY, "ids"]), strict=True):
                if key == last:
                    total.update(b",")
                else:
                    if last:
                        done.append((last, total.hexdigest()))
                    last, total = key, hashlib.sha256()
                total.update(ids.encode())
            yield table()
            done.clear()
        if last:
            done.append((last, total.hexdigest()))
            yield table()

    ordered = strings.repartition(partition_count(ends.sparkSession), *KEY).sortWithinPartitions(*KEY, "run")
    return map_batches(ordered.select(*KEY, "ids"), digest, "depth long, a long, b long, ends_sha256 string")


def parent_rows(own: list[np.ndarray], parents: list[np.ndarray]) -> np.ndarray:
    """For each row, the row whose key is its parent's, or -1."""
    n = len(own[0])
    keys = [np.concatenate(pair) for pair in zip(own, parents)]
    order = np.lexsort(keys)
    new = np.zeros(2 * n, bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    names = np.empty(2 * n, np.int64)
    names[order] = np.cumsum(new)
    row_of = np.full(2 * n + 1, -1)
    row_of[names[:n]] = np.arange(n)
    return row_of[names[n:]]


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over each node's subtree, by centroid decomposition.

    ``parent`` holds the row of each node's parent, or -1; ``weight`` falls
    from every node to its children, by more than they weigh together.
    """
    n = len(parent)
    up, weight, totals = parent.copy(), weight.astype(np.int64), values.copy()

    def tops(nodes: np.ndarray) -> None:
        top[nodes] = np.where(up[nodes] < 0, nodes, up[nodes])
        while not np.array_equal(higher := top[top[nodes]], top[nodes]):
            top[nodes] = higher

    top = np.arange(n)
    nodes = np.arange(n)
    tops(nodes)
    while True:
        linked = np.zeros(n, bool)
        children = nodes[up[nodes] >= 0]
        linked[children] = linked[up[children]] = True
        nodes = nodes[linked[nodes]]
        if not len(nodes):  # only components of one node are left
            return totals
        heavy = nodes[2 * weight[nodes] >= weight[top[nodes]]]  # a path from the top to the centroid
        least = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, top[heavy], weight[heavy])
        centroids = heavy[weight[heavy] == least[top[heavy]]]
        is_centroid = np.zeros(n, bool)
        is_centroid[centroids] = True
        below = nodes[(up[nodes] >= 0) & is_centroid[up[nodes]]]
        above, up[below] = up[below], -1
        at, up[centroids] = up[centroids], -1
        tops(nodes)
        pieces = np.zeros_like(values)
        np.add.at(pieces, top[nodes], values[nodes])
        carried = np.zeros_like(values)
        np.add.at(carried, above, pieces[below])
        totals[centroids] += carried[centroids]
        carried, lost = carried[centroids] + values[centroids], weight[centroids]
        while len(going := np.flatnonzero(at >= 0)):
            at, carried, lost = at[going], carried[going], lost[going]
            totals[at] += carried  # one path a component, so no node occurs twice
            weight[at] -= lost
            at = up[at]


def trie_nodes(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node with its parent, members, children and the digest of the conversations ending there."""
    zero = F.lit(0).cast("long")
    lengths = steps.where("depth = turns").select("conv_id", "turns")
    starts = ids.join(lengths, "conv_id", "left").select(
        "conv_id", *(zero.alias(k) for k in KEY), F.lit(-1).cast("long").alias("parent_depth"), zero.alias("parent_a"), zero.alias("parent_b"),
        zero.alias("chars"), F.coalesce("turns", zero).alias("turns"),
    )
    places = steps.unionByName(starts)
    nodes = places.groupBy(*KEY, *PARENT).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
    )
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY))).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, KEY, "left").join(digest_ends(places.where("depth = turns")), KEY, "left").fillna({"n_children": 0, "ends_sha256": NO_IDS})


def level_bounds(weight: int, depth: int) -> list[int]:
    """The greatest weight of each level.

    Components of level 0 weigh up to ``COMPONENT``.  In a higher level, nodes
    of one depth weigh more than the level's lower bound each, which bounds the
    nodes of a component.
    """
    bounds, ratio = [COMPONENT], max(2, COMPONENT // (depth + 1))
    while bounds[-1] < weight:
        bounds.append(bounds[-1] * ratio)
    return bounds


def total_components(nodes: pa.Table) -> pa.Table:
    """The nodes of whole components with their two sums taken over subtrees."""
    column = lambda name: nodes.column(name).to_numpy()
    parent = parent_rows([column(k) for k in KEY], [column(p) for p in PARENT])
    values = np.stack([column("n_leaves"), column("saved_tokens")], 1)
    totals = subtree_totals(parent, column("weight"), values)
    for i, name in enumerate(["n_leaves", "saved_tokens"]):
        nodes = nodes.set_column(nodes.schema.get_field_index(name), name, pa.array(totals[:, i]))
    return nodes.select([*PARENT, "parent_level", "is_top", *NODE])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one down.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's rows are
    ordered by ``turn``, null first, and rows of one turn by a hash of their
    content.  Null roles and texts count as empty.  Rows without a ``conv_id``
    are left out.  ``conversations`` lists the ids of all conversations where
    some have no turns; these end at the root.  Without any conversation there
    are no rows.

    A node carries its smallest member as ``conv_id``, its ``depth``, the
    parent's ``conv_id``, members (``n_convs``), children, leaves of its subtree,
    characters saved in its subtree if shared turns are stored once
    (``saved_tokens``), and a digest of the ids of conversations that end there.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_run_folder(spark, "conversations")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", content.alias("print"), F.char_length(text).cast("long").alias("chars"))
    numbered = number_turns(hashed, f"{folder}/turns", ["print"]).withColumnRenamed("position", "depth")
    steps, _ = write_and_reload(prefix_keys(numbered), f"{folder}/steps")
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    nodes, _ = write_and_reload(trie_nodes(steps, ids), f"{folder}/nodes")

    heaviest = nodes.agg(F.max("weight").alias("weight"), F.max("depth").alias("depth")).first()
    bounds = level_bounds(heaviest.weight or 0, heaviest.depth or 0)
    level = lambda weight: reduce(lambda n, bound: n + (F.col(weight) > bound).cast("int"), bounds[:-1], F.lit(0))
    above = nodes.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT)), F.col("conv_id").alias("parent_conv_id"), level("weight").alias("parent_level"))
    placed = nodes.withColumn("level", level("weight")).join(above, PARENT, "left")
    is_top = F.col("parent_level").isNull() | (F.col("parent_level") > F.col("level"))
    placed, _ = write_and_reload(placed.withColumn("is_top", is_top), f"{folder}/placed")

    # A node lies in the component whose top its smallest member passed on that level.
    tops = placed.where(F.col("is_top") & (F.col("depth") > 0)).select(*KEY, "level")
    passed = steps.select("conv_id", *KEY).join(tops, KEY).select("conv_id", "level", F.xxhash64("a", "b").alias("component"))
    grouped = placed.join(passed, ["conv_id", "level"], "left")
    finished = []
    for number, count in sorted((r.level, r["count"]) for r in placed.groupBy("level").count().collect()):  # one row a level
        own = grouped.where(F.col("level") == number)
        leaves, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
        if finished:
            below = reduce(DataFrame.union, finished).where(F.col("is_top") & (F.col("parent_level") == number))
            handed = below.groupBy(*(F.col(p).alias(k) for k, p in zip(KEY, PARENT))).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            own = own.join(handed, KEY, "left")
            leaves, saved = leaves + F.coalesce("more_leaves", F.lit(0)), saved + F.coalesce("more_saved", F.lit(0))
        own = own.withColumns({"n_leaves": leaves, "saved_tokens": saved, "task": F.pmod(F.coalesce("component", F.lit(0)), F.lit(1 + count // COMPONENT))})
        totals = own.select("task", "a", "b", *PARENT, "weight", "parent_level", "is_top", *NODE).groupBy("task").applyInArrow(total_components, TOTALS)
        finished.append(write_and_reload(totals, f"{folder}/totals-{number}")[0])
    return reduce(DataFrame.union, finished).select(*NODE) if finished else spark.createDataFrame([], TOTALS).select(*NODE)
