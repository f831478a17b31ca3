"""Unweighted single-source (and multi-source) shortest paths.

The search expands only the vertices reached in the previous round (the
frontier) instead of re-sending every known distance each round:

* the graph is reduced once to distinct non-loop edges, partitioned by ``src``
  and persisted, so each round shuffles only the frontier;
* rounds carry at most one id per vertex; whole paths are joined from
  predecessors at the end;
* offers are aggregated per target vertex (partially, before the shuffle),
  then vertices already visited are removed with anti-joins;
* every new level is written to the shared checkpoint folder (or a job's own
  round folder), which cuts the plan and survives executor loss;
* once the frontier shrinks, links to reached vertices are dropped for good, so
  the many rounds along deep chains handle only what is left of the graph.

The loop stops only when a round reaches no new vertex, so the result is
exact for any depth.  The driver only ever sees one row count per round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet import storage
from follownet.operators.edges import vertices as edge_vertices
from follownet.operators.links import StoredLinks
from follownet.session import new_run_folder, write_and_reload

DISTANCE = "distance"
ORIGIN = "origin"
PREDECESSOR = "predecessor"
PATH = "path"

# Batches found since links to reached vertices were last dropped, at most.
PRUNE_EVERY = 12


def _offers(level: DataFrame, graph: StoredLinks, mode: str) -> DataFrame:
    """Aggregate the next level's offers per reached vertex."""
    grouped = graph.follow(level).groupBy(F.col("dst").alias("vertex"))
    if mode == DISTANCE:
        return grouped.agg((F.min(DISTANCE) + 1).alias(DISTANCE))
    if mode == ORIGIN:
        return grouped.agg((F.min(DISTANCE) + 1).alias(DISTANCE), F.min(ORIGIN).alias(ORIGIN))
    return grouped.agg((F.min(DISTANCE) + 1).alias(DISTANCE), F.min("src").alias(PREDECESSOR))


# Hops expanded by one job once the frontier no longer grows.
TAIL_HOPS = 3


class LevelFolders:
    """Search levels stored as ``folder/batch=b/level=d``: one folder for each distance d.

    A batch holds the levels that one job found and is named by the deepest.
    Batches already complete in ``folder`` are picked up.
    """

    def __init__(self, folder: str, seeds: DataFrame):
        self.spark, self.folder = seeds.sparkSession, folder.rstrip("/")
        self.columns = seeds.columns
        self.schema = T.StructType([*seeds.schema.fields, T.StructField("level", T.LongType())])
        self.batches = storage.numbered_children(self.spark, self.folder, "batch=")

    def read(self, batches: Sequence[int]) -> DataFrame:
        """Several batches in one scan."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*[f"{self.folder}/batch={b:05d}" for b in batches]).select(self.columns)

    def write(self, df: DataFrame, level: int) -> tuple[DataFrame, int, int]:
        """Store the batch whose deepest level is ``level``; returns it with its rows in all and at that level.

        Both counts are observed on the job that writes the rows.
        """
        observation = Observation()
        df.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(DISTANCE) == F.lit(level), 1)).alias("deepest"),
        ).withColumn("level", F.col(DISTANCE)).write.mode("overwrite").partitionBy("level").parquet(f"{self.folder}/batch={level:05d}")
        metrics = observation.get
        self.batches.append(level)
        return self.read([level]), int(metrics.get("rows") or 0), int(metrics.get("deepest") or 0)


def _payload(mode: str) -> list[str]:
    return {DISTANCE: [], ORIGIN: [ORIGIN], PREDECESSOR: [PREDECESSOR]}[mode]


def _expand(frontier: DataFrame, graph: StoredLinks, mode: str, hops: int, visited: DataFrame | None) -> DataFrame:
    """The vertices first reached 1..``hops`` hops beyond ``frontier``, one row each.

    Every hop drops vertices already ``visited``, if the links lead to any.  A
    vertex reached at several hops keeps its smallest distance; its
    predecessors at that hop all lie exactly one level closer, so origins and
    predecessors stay exact.
    """
    current = frontier
    reached = []
    for _ in range(hops):
        current = _offers(current, graph, mode)
        if visited is not None:
            current = current.join(visited, "vertex", "left_anti")
        reached.append(current)
    if hops == 1:
        return reached[0]
    payload = _payload(mode)
    best = (
        reduce(DataFrame.unionByName, reached)
        .groupBy("vertex")
        .agg(F.min(F.struct(F.col(DISTANCE), *[F.col(c) for c in payload])).alias("best"))
    )
    return best.select("vertex", *[F.col("best").getField(c).alias(c) for c in [DISTANCE, *payload]])


def frontier_search(
    edges: DataFrame,
    seeds: DataFrame,
    mode: str = DISTANCE,
    max_rounds: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Breadth-first levels from ``seeds`` (vertex, distance=0[, origin | predecessor]).

    Returns every reached vertex once with its level's columns; ``max_rounds``
    bounds the depth.  Levels are stored in ``folder`` (default: a fresh one
    under the shared checkpoint folder); a search resumes from the complete
    batches it finds there.

    While the frontier grows, each job expands one hop.  Once it does not, only
    links to vertices not yet reached are kept, and a job expands several hops.
    """
    spark = edges.sparkSession
    run_folder = new_run_folder(spark, "search")
    levels = LevelFolders(folder or f"{run_folder}/levels", seeds)
    graph = StoredLinks(edges)
    if levels.batches:
        stored = levels.read(levels.batches)
        depth = int(stored.agg(F.max(DISTANCE)).first()[0] or 0)
        frontier = stored.where(F.col(DISTANCE) == F.lit(depth))
        frontier_size = frontier.count()
    else:
        frontier, frontier_size, _ = levels.write(seeds, 0)
        depth = 0
    previous_size = frontier_size
    recent = list(levels.batches)  # batches with vertices to which the kept links may lead
    pruned = False
    try:
        while frontier_size > 0 and (max_rounds is None or depth < max_rounds):
            tail = depth > 0 and frontier_size <= previous_size
            if tail and (not pruned or len(recent) >= PRUNE_EVERY):
                reached = levels.read(recent).select(F.col("vertex").alias("dst"))
                onward = graph.table.join(reached, "dst", "left_anti").select("src", "dst")
                onward, left = write_and_reload(onward, f"{run_folder}/links={depth:05d}")
                if not left:
                    break
                graph.release()
                graph, recent, pruned = StoredLinks(onward, size=left), [], True
            hops = TAIL_HOPS if tail else 1
            if max_rounds is not None:
                hops = min(hops, max_rounds - depth)
            visited = levels.read(recent).select("vertex") if recent else None
            batch, rows, deepest = levels.write(_expand(frontier, graph, mode, hops, visited), depth + hops)
            depth += hops
            if rows == 0:
                break
            recent.append(depth)
            previous_size, frontier_size = frontier_size, deepest
            frontier = batch if hops == 1 else batch.where(F.col(DISTANCE) == F.lit(depth))
    finally:
        graph.release()
    return levels.read(levels.batches)


def _seed_frame(edges: DataFrame, sources: Sequence[int], mode: str) -> DataFrame:
    spark = edges.sparkSession
    rows = [(int(s),) for s in sorted(set(sources))]
    seeds = spark.createDataFrame(rows, "vertex long").select(
        "vertex", F.lit(0).cast("bigint").alias(DISTANCE)
    )
    if mode == ORIGIN:
        seeds = seeds.withColumn(ORIGIN, F.col("vertex"))
    if mode == PREDECESSOR:
        seeds = seeds.withColumn(PREDECESSOR, F.lit(None).cast("bigint"))
    return seeds


def all_vertices(edges: DataFrame, extra: Sequence[int] = ()) -> DataFrame:
    """Ids on either end of an edge plus ``extra`` ids."""
    found = edge_vertices(edges)
    if extra:
        spark = edges.sparkSession
        found = found.unionByName(spark.createDataFrame([(int(v),) for v in extra], "vertex long")).distinct()
    return found


def shortest_distances(edges: DataFrame, source: int = 1, max_rounds: int | None = None) -> DataFrame:
    """Fewest hops from ``source`` to every vertex; NULL when unreachable."""
    reached = frontier_search(edges, _seed_frame(edges, [source], DISTANCE), DISTANCE, max_rounds)
    return all_vertices(edges, [source]).join(reached, "vertex", "left").select("vertex", DISTANCE)


def reached_within(edges: DataFrame, source: int, hops: int) -> DataFrame:
    """Only the vertices within ``hops`` of ``source``, with their distance."""
    return frontier_search(edges, _seed_frame(edges, [source], DISTANCE), DISTANCE, max_rounds=hops)


def join_paths(reached: DataFrame) -> DataFrame:
    """``vertex, distance, path`` from the predecessors of a search with one source.

    A path lists predecessors, nearest first; the source's is itself.  Each
    round appends to every unfinished path the one of the vertex where it
    stops, which doubles its length.
    """
    folder = new_run_folder(reached.sparkSession, "paths")
    start = F.when(F.col(DISTANCE) == 0, F.col("vertex")).otherwise(F.col(PREDECESSOR))
    rest = F.when(F.col(DISTANCE) > 1, F.col(PREDECESSOR)).alias("rest")
    current, _ = write_and_reload(reached.select("vertex", DISTANCE, F.array(start).alias(PATH), rest), f"{folder}/length=1")
    depth, length = current.agg(F.max(DISTANCE)).first()[0] or 0, 1
    while length < depth:
        length *= 2
        onward = current.select(F.col("vertex").alias("rest"), F.col(PATH).alias("onward"), F.col("rest").alias("next"))
        longer = current.join(onward, "rest").select("vertex", DISTANCE, F.concat(PATH, "onward").alias(PATH), F.col("next").alias("rest"))
        current, _ = write_and_reload(current.where("rest is null").unionByName(longer), f"{folder}/length={length}")
    return current.drop("rest")


def paths_within(edges: DataFrame, source: int, hops: int | None = None, folder: str | None = None) -> DataFrame:
    """The vertices within ``hops`` of ``source`` with their distance and one shortest path, ties going to the smallest predecessor."""
    return join_paths(frontier_search(edges, _seed_frame(edges, [source], PREDECESSOR), PREDECESSOR, hops, folder))


def shortest_paths(edges: DataFrame, source: int = 1, max_rounds: int | None = None, folder: str | None = None) -> DataFrame:
    """Fewest hops and one shortest path per vertex (predecessors nearest first).

    Ties go to the smallest predecessor id; the source's path is ``[source]``.
    """
    reached = paths_within(edges, source, max_rounds, folder)
    return all_vertices(edges, [source]).join(reached, "vertex", "left").select("vertex", DISTANCE, PATH)


def multi_source_distances(edges: DataFrame, sources: Sequence[int]) -> DataFrame:
    """Fewest hops from the nearest source, and the smallest source achieving it."""
    reached = frontier_search(edges, _seed_frame(edges, sources, ORIGIN), ORIGIN)
    return (
        all_vertices(edges, sources)
        .join(reached, "vertex", "left")
        .select("vertex", DISTANCE, F.col(ORIGIN).alias("nearest_source"))
    )


def distances_to(edges: DataFrame, target: int = 1) -> DataFrame:
    """Fewest hops from every vertex to ``target`` (search over reversed edges)."""
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return shortest_distances(reversed_edges, target)


def level_sizes(distances: DataFrame) -> DataFrame:
    """How many vertices lie at each distance; the NULL row counts unreachable ones."""
    return distances.groupBy(DISTANCE).agg(F.count(F.lit(1)).alias("vertices"))


# ----------------------------------------------------------------- single steps


def init_distances(edges: DataFrame, source: int = 1) -> DataFrame:
    """Search start: the source at 0, every other vertex unreached (NULL)."""
    return all_vertices(edges, [source]).select(
        "vertex", F.when(F.col("vertex") == F.lit(source), F.lit(0)).cast("bigint").alias(DISTANCE)
    )


def propagate_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Offer ``distance + 1`` along every edge row leaving a reached vertex."""
    reached = distances.where(F.col(DISTANCE).isNotNull())
    return reached.join(edges, reached["vertex"] == edges["src"]).select(
        F.col("dst").alias("vertex"), (F.col(DISTANCE) + 1).alias(DISTANCE)
    )


def merge_distances(current: DataFrame, offers: DataFrame) -> DataFrame:
    """Known and offered distances as one set without repeats."""
    return current.select("vertex", DISTANCE).unionByName(offers.select("vertex", DISTANCE)).distinct()


def min_distances(candidates: DataFrame) -> DataFrame:
    """Smallest candidate distance per vertex."""
    return candidates.groupBy("vertex").agg(F.min(DISTANCE).alias(DISTANCE))


def attach_adjacency(adjacency: DataFrame, state: DataFrame) -> DataFrame:
    """Every state row with its vertex's neighbour list; empty when it follows nobody."""
    return adjacency.join(state, "vertex", "right").select(
        "vertex", DISTANCE, F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")).alias("neighbors")
    )


def changed_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vertices whose distance differs between two snapshots (NULL differs from a value)."""
    before = old.select("vertex", F.col(DISTANCE).alias("old_distance"))
    after = new.select("vertex", F.col(DISTANCE).alias("new_distance"))
    return before.join(after, "vertex", "full").where(
        ~F.col("old_distance").eqNullSafe(F.col("new_distance"))
    ).select("vertex", "old_distance", "new_distance")


def best_paths(candidates: DataFrame) -> DataFrame:
    """Per vertex the smallest distance and, among its paths, the one with the smallest first id.

    Unreached candidates are masked first, because NULL sorts first inside a struct.
    """
    best = (
        candidates.where(F.col(DISTANCE).isNotNull())
        .groupBy("vertex")
        .agg(F.min(F.struct(F.col(DISTANCE), F.col(PATH))).alias("best"))
    )
    return best.select("vertex", F.col("best").getField(DISTANCE).alias(DISTANCE), F.col("best").getField(PATH).alias(PATH))


def path_offers(edges: DataFrame, state: DataFrame, source: int) -> DataFrame:
    """Offers ``(v, d(u) + 1, [u] + path(u))`` along every edge row leaving a reached vertex."""
    reached = state.where(F.col(DISTANCE).isNotNull())
    internal = F.when(F.col("vertex") == F.lit(source), F.array().cast("array<bigint>")).otherwise(F.col(PATH))
    reached = reached.select("vertex", DISTANCE, internal.alias(PATH))
    return reached.join(edges, reached["vertex"] == edges["src"]).select(
        F.col("dst").alias("vertex"),
        (F.col(DISTANCE) + 1).alias(DISTANCE),
        F.concat(F.array(F.col("src")), F.col(PATH)).alias(PATH),
    )
