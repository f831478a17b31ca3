"""Generated graphs, built as distributed ranges rather than lists on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chain_graph(spark: SparkSession, k: int = 100, dummy: bool = False) -> DataFrame:
    """``k`` disjoint chains over ids 1..k^2: x → x+1 unless x is a multiple of k.

    With ``dummy``, each chain end points to vertex 0 instead of having no
    out-edge.
    """
    ids = spark.range(1, k * k + 1).select(F.col("id").alias("src"))
    step = ids.where(F.col("src") % k != 0).select("src", (F.col("src") + 1).alias("dst"))
    if not dummy:
        return step
    ends = ids.where(F.col("src") % k == 0).select("src", F.lit(0).cast("bigint").alias("dst"))
    return step.unionByName(ends)
