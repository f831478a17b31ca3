"""How soon word spreads through timed follows: paths whose events come one after the other.

An account hears from one that it newly follows, if that one knew before.  A
round passes the news on from accounts that have just heard it earlier than
known so far, until nobody does.  Hops are counted at the end, along the events
that brought the news first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import new_run_folder, write_and_reload

START = -(2**63)  # the source knows from the start


def earliest_arrivals(events: DataFrame, source: int = 1) -> DataFrame:
    """``vertex, reached_at, event_id, hops`` for every account in ``events`` and the source.

    ``events`` has ``event_id, src, dst, event_time``; word passes from ``dst``
    to ``src``.  Of events that bring it at the same instant the smallest id
    counts.  Accounts that never hear have nulls.
    """
    spark = events.sparkSession
    folder = new_run_folder(spark, "arrivals")
    timed = events.where("src != dst and event_time is not null").select("event_id", "src", "dst", F.unix_micros("event_time").alias("at"))
    timed, _ = write_and_reload(timed, f"{folder}/events")
    known, _ = write_and_reload(spark.createDataFrame([(source, START)], "vertex long, at long"), f"{folder}/known-0")
    news, count, step = known, 1, 0
    passing = lambda heard: timed.join(heard.select(F.col("vertex").alias("dst"), F.col("at").alias("heard")), "dst").where("at > heard")
    while count:
        step += 1
        offers = passing(news).groupBy(F.col("src").alias("vertex")).agg(F.min("at").alias("offer"))
        earlier = offers.join(known, "vertex", "left").where("at is null or offer < at").select("vertex", F.col("offer").alias("at"))
        news, count = write_and_reload(earlier, f"{folder}/news-{step}")
        if count:
            known, _ = write_and_reload(known.unionByName(news).groupBy("vertex").agg(F.min("at").alias("at")), f"{folder}/known-{step}")

    first = passing(known).join(known.withColumnRenamed("vertex", "src"), ["src", "at"])
    tree = first.groupBy(F.col("src").alias("vertex"), "at").agg(F.min_by(F.struct("event_id", "dst"), "event_id").alias("by"))
    # Hops double in each round: from an account to the one that it heard from, then on from there.
    counted, _ = write_and_reload(tree.select("vertex", "at", "by.event_id", F.lit(1).cast("long").alias("hops"), F.col("by.dst").alias("from")), f"{folder}/hops-0")
    step = 0
    while counted.where(F.col("from") != source).limit(1).count():
        step += 1
        onward = counted.select(F.col("vertex").alias("from"), F.col("hops").alias("more"), F.col("from").alias("next"))
        longer = counted.join(onward, "from").select("vertex", "at", "event_id", (F.col("hops") + F.col("more")).alias("hops"), F.col("next").alias("from"))
        counted, _ = write_and_reload(counted.where(F.col("from") == source).unionByName(longer), f"{folder}/hops-{step}")
    start = spark.createDataFrame([(source, 0)], "vertex long, hops long")
    reached = counted.select("vertex", F.timestamp_micros("at").alias("reached_at"), "event_id", "hops").unionByName(start, allowMissingColumns=True)
    everyone = events.select(F.explode(F.array("src", "dst")).alias("vertex")).union(start.select("vertex")).distinct()
    return everyone.join(reached, "vertex", "left").select("vertex", "reached_at", "event_id", "hops")
