"""Weakly and strongly connected components, each named by its smallest vertex id.

Weak components come from merging neighbours until no link is left.  Strong
ones rest on ``min_label_propagation``: every vertex
holds the smallest id known to reach it; a round takes the minimum over its
in-neighbours' labels (hooking) and then the label of its label (pointer
jumping).  A label is always a vertex that reaches the vertex, so jumping
stays valid on directed edges and halves the length of chains each round.
The loop stops at the first round that changes no label, which is exact.

Rounds write their labels to the shared folder (cutting the plan and
surviving executor loss); the number of changed labels is observed on that
same write.  Edges are persisted once, hash-partitioned by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from follownet.operators import paths
from follownet.operators.edges import reverse_edges
from follownet.operators.edges import vertices as edge_vertices
from follownet.operators.links import StoredLinks, both_ways
from follownet.operators.numbering import number_rows
from follownet.session import new_run_folder, partition_count, write_and_reload


def min_label_propagation(edges: DataFrame, labels: DataFrame, folder: str, size: int | None = None) -> DataFrame:
    """Smallest label reaching each vertex along ``edges`` (src → dst), to a fixed point.

    ``labels`` has ``vertex, label`` with label <= vertex, each label being a
    vertex that reaches it (initially the vertex itself).  Only labels that
    changed are offered again.  ``size``, if known, is the number of edges.
    """
    spark = edges.sparkSession
    links = StoredLinks(edges, size=size)
    current, _ = write_and_reload(labels.select("vertex", "label", F.lit(True).alias("changed")), f"{folder}/round=0")
    step = 0
    try:
        while True:
            step += 1
            offers = (
                links.follow(current.where("changed").select("vertex", "label"))
                .groupBy(F.col("dst").alias("vertex"))
                .agg(F.min("label").alias("offer"))
            )
            hooked = current.join(offers, "vertex", "left").select(
                "vertex",
                F.col("label").alias("previous"),
                F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            )
            parents = hooked.select(F.col("vertex").alias("label"), F.col("label").alias("root"))
            jumped = hooked.join(parents, "label", "left").select(
                "vertex", "previous", F.coalesce(F.col("root"), F.col("label")).alias("label")
            )
            observation = Observation()
            path = f"{folder}/round={step}"
            changed = (F.col("label") != F.col("previous")).alias("changed")
            jumped.select("vertex", "label", changed).observe(observation, F.count_if("changed").alias("changed")).write.mode("overwrite").parquet(path)
            current = spark.read.parquet(path)
            if int(observation.get.get("changed", 0) or 0) == 0:
                break
    finally:
        links.release()
    return current.select("vertex", "label")


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest id connected to the vertex ignoring direction.

    Each round merges every vertex into the first of itself and its neighbours
    in a random order, and keeps the links between merged vertices.  That leaves
    a fraction of the vertices, whatever the graph's shape, so all rounds
    together cost little more than the first.  Then the groups' names are handed
    back, round by round, to the vertices merged into them.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "wcc")
    low, high = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    everyone = edge_vertices(edges)
    links, left = write_and_reload(edges.where("src != dst").select(low, high).distinct(), f"{folder}/links=0")
    merged: list[DataFrame] = []
    while left:
        step = len(merged) + 1
        own, other = (F.struct(F.xxhash64(end, F.lit(step)).alias("turn"), F.col(end).alias("into")) for end in ("src", "dst"))
        first = both_ways(links).groupBy(F.col("src").alias("vertex")).agg(F.min(F.least(own, other)).alias("first"))
        into = first.select("vertex", "first.into")
        into, _ = write_and_reload(into, f"{folder}/merged={step}")
        merged.append(into)
        for end in ("src", "dst"):
            links = links.join(into.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("into", end)
        links, left = write_and_reload(links.where("src != dst").select(low, high).distinct(), f"{folder}/links={step}")
    if not merged:
        return everyone.select("vertex", F.col("vertex").alias("component"))
    groups = merged[-1].withColumnRenamed("into", "group")
    for step in range(len(merged) - 1, 0, -1):
        above = groups.withColumnRenamed("vertex", "into")
        group = F.coalesce("group", "into").alias("group")
        groups = merged[step - 1].join(above, "into", "left").select("vertex", group)
        if step % 4 == 1:
            groups, _ = write_and_reload(groups, f"{folder}/groups={step}")
    names = groups.groupBy("group").agg(F.min("vertex").alias("component"))
    named = groups.join(names, "group").select("vertex", "component")
    return everyone.join(named, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _random_numbers(links: DataFrame, folder: str) -> DataFrame:
    """``vertex, number`` for the vertices with links both ways, in random order.

    The best linked one comes first, as it most likely lies in the largest component.
    """
    outward = links.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out"))
    inward = links.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("into"))
    able, count = write_and_reload(outward.join(inward, "vertex").select("vertex", F.least("out", "into").alias("links")), f"{folder}/able")
    hub = able.orderBy(F.desc("links"), "vertex").first().vertex if count else None
    turn = F.when(F.col("vertex") == F.lit(hub), F.lit(-(2**63))).otherwise(F.xxhash64("vertex")).alias("turn")
    ordered = able.select(turn, "vertex").repartitionByRange(partition_count(links.sparkSession), "turn", "vertex")
    return number_rows(ordered, f"{folder}/numbers")[0].select("vertex", "number")


def _on_both_sides(links: DataFrame) -> DataFrame:
    """The links whose source is linked to and whose target links on: others lie on no cycle."""
    entered = links.select(F.col("dst").alias("src")).distinct()
    left = links.select(F.col("src").alias("dst")).distinct()
    return links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest id of the vertices that reach it and that it reaches.

    Vertices get random numbers.  Each phase colours every vertex with the
    smallest number reaching it; per colour, the vertices that reach the
    colour's own vertex (a backward search on links within the colour) form its
    component.  Links of these and links between colours then go.  As the order
    is random, that splits even long chains into short ones in few phases.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "scc")
    everyone = edge_vertices(edges)
    links, left = write_and_reload(edges.where("src != dst").select("src", "dst").distinct(), f"{folder}/links=0")
    numbers = _random_numbers(links, folder)
    for end in ("src", "dst"):
        links = links.join(numbers.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("number", end)
    settled: list[str] = []
    phase = 0
    while left:
        phase += 1
        inner, left = write_and_reload(_on_both_sides(links), f"{folder}/phase={phase}/inner")
        if not left:
            break
        start = both_ways(inner).select(F.col("src").alias("vertex")).distinct()
        colours = min_label_propagation(inner, start.withColumn("label", F.col("vertex")), f"{folder}/phase={phase}/colour", left)
        ends = [colours.toDF(end, f"{end}_colour") for end in ("src", "dst")]
        within = inner.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour").select("src", "dst", F.col("src_colour").alias("colour"))
        links, left = write_and_reload(within, f"{folder}/phase={phase}/within")
        # A colour's own vertex lies on a cycle exactly if a vertex of its colour links to it.
        roots = links.where("dst = colour").select(F.col("dst").alias("vertex"), F.lit(0).cast("bigint").alias(paths.DISTANCE)).distinct()
        roots, cycles = write_and_reload(roots, f"{folder}/phase={phase}/roots")
        if cycles:
            marked = paths.frontier_search(reverse_edges(links), roots, paths.DISTANCE).select("vertex")
            found, _ = write_and_reload(colours.join(marked, "vertex", "left_semi"), f"{folder}/phase={phase}/found")
            settled.append(f"{folder}/phase={phase}/found")
            for end in ("src", "dst"):
                links = links.join(found.select(F.col("vertex").alias(end)), end, "left_anti")
    if not settled:
        return everyone.select("vertex", F.col("vertex").alias("component"))
    members = spark.read.schema("vertex long, label long").parquet(*settled).toDF("number", "group").join(numbers, "number").select("vertex", "group")
    names = members.groupBy("group").agg(F.min("vertex").alias("component"))
    named = members.join(names, "group").select("vertex", "component")
    return everyone.join(named, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))
