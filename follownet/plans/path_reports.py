"""Shortest-distance and shortest-path queries, and the single search steps.

The single-step queries start from the state a search reaches after two
rounds from account 1 (every vertex within two hops, with its distance), so
that each step has real work to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import edges as edge_ops
from follownet.operators import paths
from follownet.sources.tables import load_edges

SOURCE = 1


def _distance_cte(seed_rows: str) -> str:
    """SQL: usable edges ``e``, search graph ``g``, first-reached levels ``r`` and vertices ``v``."""
    return f"""
e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
g AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
r(vertex, distance, origin) USING KEY (vertex) AS (
  {seed_rows}
  UNION
  SELECT g.dst, min(r.distance) + 1, min(r.origin) FROM r JOIN g ON g.src = r.vertex
  WHERE g.dst NOT IN (SELECT vertex FROM recurring.r) GROUP BY g.dst)"""


SOURCE_SEED = f"SELECT {SOURCE}::BIGINT, 0::BIGINT, {SOURCE}::BIGINT"
DISTANCES_FROM_SOURCE = _distance_cte(SOURCE_SEED)
VERTICES_WITH_SOURCE = f"v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e UNION SELECT {SOURCE}::BIGINT)"
VERTICES = "v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e)"
PARENT_AND_PATHS = f"""
par AS (SELECT g.dst AS vertex, min(g.src) AS pred FROM g JOIN r a ON a.vertex = g.src
        JOIN r b ON b.vertex = g.dst WHERE b.distance = a.distance + 1 GROUP BY g.dst),
p(vertex, path) AS (
  SELECT {SOURCE}::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT par.vertex, list_prepend(p.vertex, p.path) FROM p JOIN par ON par.pred = p.vertex)"""


def shortest_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest hops from account 1 to every account, run to a fixed point."""
    return paths.shortest_distances(load_edges(spark, folder), SOURCE)


SHORTEST_DISTANCES_SQL = f"""
WITH RECURSIVE {DISTANCES_FROM_SOURCE}, {VERTICES_WITH_SOURCE}
SELECT v.vertex, r.distance::BIGINT AS distance FROM v LEFT JOIN r USING (vertex)
"""


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest hops from account 1 plus one shortest path per account."""
    return paths.shortest_paths(load_edges(spark, folder), SOURCE)


SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {DISTANCES_FROM_SOURCE}, {VERTICES_WITH_SOURCE}, {PARENT_AND_PATHS}
SELECT v.vertex, r.distance::BIGINT AS distance,
       CASE WHEN v.vertex = {SOURCE} THEN [{SOURCE}::BIGINT] ELSE p.path END AS path
FROM v LEFT JOIN r USING (vertex) LEFT JOIN p USING (vertex)
"""

MULTI_SOURCES = (0, 1, 2)


def multi_source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest hops from the nearest of accounts 0, 1 and 2, with that source."""
    return paths.multi_source_distances(load_edges(spark, folder), MULTI_SOURCES)


MULTI_SOURCE_DISTANCES_SQL = f"""
WITH RECURSIVE {_distance_cte(" UNION ".join(f"SELECT {s}::BIGINT, 0::BIGINT, {s}::BIGINT" for s in MULTI_SOURCES))},
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e
      {"".join(f" UNION SELECT {s}::BIGINT" for s in MULTI_SOURCES)})
SELECT v.vertex, r.distance::BIGINT AS distance, r.origin::BIGINT AS nearest_source
FROM v LEFT JOIN r USING (vertex)
"""


def distances_to_account(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest hops from every account to account 1 along follow edges."""
    return paths.distances_to(load_edges(spark, folder), SOURCE)


DISTANCES_TO_ACCOUNT_SQL = f"""
WITH RECURSIVE e AS (SELECT dst AS src, src AS dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
g AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
r(vertex, distance) USING KEY (vertex) AS (
  SELECT {SOURCE}::BIGINT, 0::BIGINT
  UNION
  SELECT g.dst, min(r.distance) + 1 FROM r JOIN g ON g.src = r.vertex
  WHERE g.dst NOT IN (SELECT vertex FROM recurring.r) GROUP BY g.dst),
{VERTICES_WITH_SOURCE}
SELECT v.vertex, r.distance::BIGINT AS distance FROM v LEFT JOIN r USING (vertex)
"""


def bfs_level_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts lie at each distance from account 1, and how many are unreachable."""
    return paths.level_sizes(paths.shortest_distances(load_edges(spark, folder), SOURCE))


BFS_LEVEL_SIZES_SQL = f"""
WITH RECURSIVE {DISTANCES_FROM_SOURCE}, {VERTICES_WITH_SOURCE}
SELECT r.distance::BIGINT AS distance, count(*)::BIGINT AS vertices
FROM v LEFT JOIN r USING (vertex) GROUP BY r.distance
"""

# ------------------------------------------------------------ single steps

# Search state after two rounds: vertices within two hops of the source.
STATE_SQL = f"{DISTANCES_FROM_SOURCE}, s AS (SELECT vertex, distance FROM r WHERE distance <= 2)"


def _two_round_state(edges: DataFrame) -> DataFrame:
    return paths.reached_within(edges, SOURCE, 2).select("vertex", paths.DISTANCE)


def init_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Search start from account 1: the source at 0, all other accounts unreached."""
    return paths.init_distances(load_edges(spark, folder), SOURCE)


INIT_DISTANCES_SQL = f"""
WITH e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL), {VERTICES_WITH_SOURCE}
SELECT vertex, CASE WHEN vertex = {SOURCE} THEN 0 END::BIGINT AS distance FROM v
"""


def propagate_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Offers one hop beyond the two-round state, one per edge row."""
    edges = load_edges(spark, folder)
    return paths.propagate_distances(edges, _two_round_state(edges))


PROPAGATE_DISTANCES_SQL = f"""
WITH RECURSIVE {STATE_SQL}
SELECT e.dst AS vertex, (s.distance + 1)::BIGINT AS distance FROM s JOIN e ON e.src = s.vertex
"""


def merge_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Known and offered distances after two rounds, without repeats."""
    edges = load_edges(spark, folder)
    state = _two_round_state(edges)
    return paths.merge_distances(state, paths.propagate_distances(edges, state))


MERGE_DISTANCES_SQL = f"""
WITH RECURSIVE {STATE_SQL}
SELECT vertex, distance::BIGINT AS distance FROM s
UNION
SELECT e.dst, (s.distance + 1)::BIGINT FROM s JOIN e ON e.src = s.vertex
"""


def min_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest of the known and offered distances per account after two rounds."""
    edges = load_edges(spark, folder)
    state = _two_round_state(edges)
    return paths.min_distances(state.unionByName(paths.propagate_distances(edges, state)))


MIN_DISTANCES_SQL = f"""
WITH RECURSIVE {STATE_SQL},
c AS (SELECT vertex, distance FROM s UNION ALL SELECT e.dst, s.distance + 1 FROM s JOIN e ON e.src = s.vertex)
SELECT vertex, min(distance)::BIGINT AS distance FROM c GROUP BY vertex
"""


def attach_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """The two-round search state of every account with its followed-account list."""
    edges = load_edges(spark, folder)
    state = paths.all_vertices(edges).join(_two_round_state(edges), "vertex", "left")
    return paths.attach_adjacency(edge_ops.adjacency_lists(edges), state)


ATTACH_ADJACENCY_SQL = f"""
WITH RECURSIVE {STATE_SQL}, {VERTICES},
a AS (SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src)
SELECT v.vertex, s.distance::BIGINT AS distance, coalesce(a.neighbors, []::BIGINT[]) AS neighbors
FROM v LEFT JOIN s USING (vertex) LEFT JOIN a USING (vertex)
"""


def changed_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose distance changes between the two- and three-round snapshots."""
    edges = load_edges(spark, folder)
    three = paths.reached_within(edges, SOURCE, 3).select("vertex", paths.DISTANCE)
    everyone = paths.all_vertices(edges)
    old = everyone.join(three.where(F.col(paths.DISTANCE) <= 2), "vertex", "left")
    new = everyone.join(three, "vertex", "left")
    return paths.changed_distances(old, new)


CHANGED_DISTANCES_SQL = f"""
WITH RECURSIVE {DISTANCES_FROM_SOURCE}, {VERTICES}
SELECT v.vertex, NULL::BIGINT AS old_distance, r.distance::BIGINT AS new_distance
FROM v JOIN r USING (vertex) WHERE r.distance = 3
"""


def best_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Best distance and path per account from the two-round state and its offers."""
    edges = load_edges(spark, folder)
    state = paths.paths_within(edges, SOURCE, 2)
    offers = paths.path_offers(edges, state, SOURCE)
    return paths.best_paths(state.select("vertex", paths.DISTANCE, paths.PATH).unionByName(offers))


BEST_PATHS_SQL = f"""
WITH RECURSIVE {DISTANCES_FROM_SOURCE}, {VERTICES_WITH_SOURCE}, {PARENT_AND_PATHS}
SELECT v.vertex, r.distance::BIGINT AS distance,
       CASE WHEN v.vertex = {SOURCE} THEN [{SOURCE}::BIGINT] ELSE p.path END AS path
FROM v JOIN r USING (vertex) LEFT JOIN p USING (vertex) WHERE r.distance <= 3
"""
