"""Loading the stored tables of a follower graph from a folder of Parquet files.

The folder holds one Parquet table per name (``follow_edges.parquet`` and so
on).  Readers select only the columns a job needs so the scan prunes the rest,
and the NULL filter on edge ends is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the edge table, including rows with a NULL end."""
    return read_table(spark, folder, "follow_edges").select("src", "dst")


def usable_edges(edges: DataFrame) -> DataFrame:
    """Edge rows with both ends present; repeats and self-loops are kept."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def load_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The usable edges (src follows dst) of the edge table in ``folder``."""
    return usable_edges(raw_edges(spark, folder))


def load_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct initial centroids of the centroid table in ``folder``."""
    return read_table(spark, folder, "initial_centroids").select("centroid").distinct()
