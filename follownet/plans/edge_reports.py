"""Reports over the edge table: counts, degrees, rankings and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import edges as ops
from follownet.sources.tables import load_edges, raw_edges

# The usable edges as a SQL view body, shared by the SQL below.
EDGES_CTE = "e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many followers each followed account has."""
    return ops.follower_counts(load_edges(spark, folder))


FOLLOWER_COUNTS_SQL = f"""
WITH {EDGES_CTE}
SELECT dst AS vertex, count(*)::BIGINT AS followers FROM e GROUP BY dst
"""


def following_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts each account follows."""
    return ops.following_counts(load_edges(spark, folder))


FOLLOWING_COUNTS_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS vertex, count(*)::BIGINT AS following FROM e GROUP BY src
"""


def follower_count_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest follower count."""
    return ops.follower_count_range(ops.follower_counts(load_edges(spark, folder)))


FOLLOWER_COUNT_RANGE_SQL = f"""
WITH {EDGES_CTE}, c AS (SELECT dst, count(*) AS n FROM e GROUP BY dst)
SELECT min(n)::BIGINT AS min_followers, max(n)::BIGINT AS max_followers FROM c
"""


def follower_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts have each follower count."""
    return ops.follower_count_histogram(ops.follower_counts(load_edges(spark, folder)))


FOLLOWER_COUNT_HISTOGRAM_SQL = f"""
WITH {EDGES_CTE}, c AS (SELECT dst, count(*) AS n FROM e GROUP BY dst)
SELECT n::BIGINT AS followers, count(*)::BIGINT AS accounts FROM c GROUP BY n
"""


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's followed accounts as one sorted list."""
    return ops.adjacency_lists(load_edges(spark, folder))


ADJACENCY_LISTS_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src
"""


def source_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts that follow someone."""
    return ops.source_vertices(load_edges(spark, folder))


SOURCE_VERTICES_SQL = f"""
WITH {EDGES_CTE}
SELECT DISTINCT src AS vertex FROM e
"""


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge row with its ends swapped, NULL ends included."""
    return ops.reverse_edges(raw_edges(spark, folder))


REVERSE_EDGES_SQL = """
SELECT dst AS src, src AS dst FROM follow_edges
"""


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated edges collapsed into one weighted edge."""
    return ops.distinct_edges(load_edges(spark, folder))


DISTINCT_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst, count(*)::BIGINT AS multiplicity FROM e GROUP BY src, dst
"""


def sink_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Followed accounts that follow nobody, with follower counts."""
    return ops.sink_vertices(load_edges(spark, folder))


SINK_VERTICES_SQL = f"""
WITH {EDGES_CTE}
SELECT dst AS vertex, count(*)::BIGINT AS followers FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""


def self_loop_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that follow themselves, with the number of such rows."""
    return ops.self_loop_accounts(load_edges(spark, folder))


SELF_LOOP_ACCOUNTS_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS vertex, count(*)::BIGINT AS loops FROM e WHERE src = dst GROUP BY src
"""


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that follow each other."""
    return ops.mutual_follows(load_edges(spark, folder))


MUTUAL_FOLLOWS_SQL = f"""
WITH {EDGES_CTE}
SELECT DISTINCT x.src AS a, x.dst AS b FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""


def degree_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per account degrees, distinct degrees and mutual follows."""
    return ops.degree_table(load_edges(spark, folder))


DEGREE_TABLE_SQL = f"""
WITH {EDGES_CTE},
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS vertex, count(*) AS n, count(DISTINCT src) AS d FROM e GROUP BY dst),
o AS (SELECT src AS vertex, count(*) AS n, count(DISTINCT dst) AS d FROM e GROUP BY src),
m AS (SELECT x.src AS vertex, count(DISTINCT x.dst) AS n FROM e x JOIN e y
      ON x.src = y.dst AND x.dst = y.src WHERE x.src <> x.dst GROUP BY x.src)
SELECT v.vertex, coalesce(i.n, 0)::BIGINT AS followers, coalesce(o.n, 0)::BIGINT AS following,
       coalesce(i.d, 0)::BIGINT AS distinct_followers, coalesce(o.d, 0)::BIGINT AS distinct_following,
       coalesce(m.n, 0)::BIGINT AS mutual
FROM v LEFT JOIN i USING (vertex) LEFT JOIN o USING (vertex) LEFT JOIN m USING (vertex)
"""


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the edge table."""
    return ops.graph_stats(raw_edges(spark, folder))


GRAPH_STATS_SQL = """
WITH e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM follow_edges)::BIGINT AS rows,
       (SELECT count(*) FROM follow_edges WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_rows,
       (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e))::BIGINT AS distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_loops,
       (SELECT count(*) FROM v)::BIGINT AS vertices,
       (SELECT count(DISTINCT dst) FROM e)::BIGINT AS followed,
       (SELECT count(DISTINCT src) FROM e)::BIGINT AS sources,
       (SELECT count(*) FROM v WHERE vertex NOT IN (SELECT src FROM e))::BIGINT AS sinks
"""


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most followed accounts with their positions."""
    return ops.top_followed(load_edges(spark, folder), n=100)


TOP_FOLLOWED_ACCOUNTS_SQL = f"""
WITH {EDGES_CTE}, c AS (SELECT dst AS vertex, count(*) AS followers FROM e GROUP BY dst)
SELECT (row_number() OVER (ORDER BY followers DESC, vertex))::INTEGER AS position,
       vertex, followers::BIGINT AS followers
FROM c ORDER BY followers DESC, vertex LIMIT 100
"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most followed accounts, in a repeatable order."""
    counts = ops.follower_counts(load_edges(spark, folder))
    return ops.preview(counts, [F.col("followers").desc(), F.col("vertex").asc()], n=20)


PREVIEW_SQL = f"""
WITH {EDGES_CTE}
SELECT dst AS vertex, count(*)::BIGINT AS followers FROM e GROUP BY dst
ORDER BY followers DESC, vertex LIMIT 20
"""
