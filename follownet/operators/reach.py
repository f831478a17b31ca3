"""Choosing accounts that together reach many different followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import write_and_reload


def choose_accounts(edges: DataFrame, out: str, n: int = 20) -> DataFrame:
    """Up to ``n`` accounts, each adding the most followers that none before has; ties go to the smaller id.

    ``out/reached/position=i`` lists the followers that account i added, so
    each is written once.  A round keeps only follows of accounts not reached yet.
    """
    spark = edges.sparkSession
    follows, left = write_and_reload(edges.select("src", "dst").distinct(), f"{out}/follows")
    open_follows, chosen, reached = follows, [], 0
    while left and len(chosen) < n:
        position = len(chosen) + 1
        counts = open_follows.groupBy("dst").agg(F.count(F.lit(1)).alias("new"))
        best = counts.orderBy(F.desc("new"), "dst").first()
        own = open_follows.where(F.col("dst") == best.dst).select("src", F.col("dst").alias("vertex"))
        added, _ = write_and_reload(own, f"{out}/reached/position={position}")
        reached += best.new
        chosen.append((position, best.dst, best.new, reached))
        open_follows, left = write_and_reload(open_follows.join(added, "src", "left_anti"), f"{out}/open/after={position}")
    picked = spark.createDataFrame(chosen, "position int, vertex long, new_followers long, reached long")
    followers = follows.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("followers"))
    return followers.join(F.broadcast(picked), "vertex").select("position", "vertex", "followers", "new_followers", "reached")
