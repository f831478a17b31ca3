"""Bursts of new followers, found in the follow log as a stream.

A run is a chain of follows of one account, each soon after the one before.  Time
is cut into slots as long as the greatest gap, so all follows in a slot belong
to one run, and runs are chains of slots: short lists even for the most popular
account.  At the end of each stream run, bursts that can no longer change are
emitted; the follows of runs still open are carried over to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet import storage
from follownet.streaming.follow_log import FOLLOW, PROGRESS_SCHEMA, BatchFolders, clean_events, run_stream

MICROS = 1_000_000
HOUR = 3600
FOLLOWS = T.StructType([T.StructField(name, T.LongType()) for name in ("dst", "src", "event_id", "at")])
BURSTS = T.StructType([
    T.StructField("dst", T.LongType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("follows", T.LongType()), T.StructField("followers", T.LongType()),
])


def label_runs(follows: DataFrame, gap: int) -> DataFrame:
    """Add ``run_start`` and ``run_end`` (micros) to follows ``dst, src, event_id, at``."""
    slotted = follows.withColumn("slot", F.floor(F.col("at") / (gap * MICROS)))
    slots = slotted.groupBy("dst", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("dst").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap * MICROS, F.lit(True))
    runs = slots.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    whole = Window.partitionBy("dst", "run")
    return slotted.join(
        runs.select("dst", "slot", F.min("first").over(whole).alias("run_start"), F.max("last").over(whole).alias("run_end")), ["dst", "slot"]
    ).drop("slot")


def bursts_of(runs: DataFrame, least: int) -> DataFrame:
    """The runs with at least ``least`` different followers."""
    by_follower = runs.groupBy("dst", "run_start", "run_end", "src").agg(F.count(F.lit(1)).alias("follows"))
    return (
        by_follower.groupBy("dst", "run_start", "run_end")
        .agg(F.sum("follows").alias("follows"), F.count(F.lit(1)).alias("followers"))
        .where(F.col("followers") >= least)
        .select("dst", F.timestamp_micros("run_start").alias("started_at"), F.timestamp_micros("run_end").alias("ended_at"), "follows", "followers")
    )


def follower_bursts(spark: SparkSession, log_folder: str, out: str, gap: int = HOUR, least: int = 5, lateness: int = HOUR,
                    pattern: str = "follow_log*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """All bursts of the log read so far, those of runs still open included.

    Follows that arrive ``lateness`` seconds or more after they happened are
    left out.  ``out/final`` holds the bursts emitted, each once.
    """
    tables = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("event_time")
        counted = clean_events(batch).where((F.col("action") == FOLLOW) & (F.unix_micros("ingest_time") < at + lateness * MICROS))
        tables.write(counted.select("dst", "src", "event_id", at.alias("at")), "follows", batch_id)
        tables.write(batch.agg(F.max("ingest_time").alias("ingested_until")), "progress", batch_id)

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    batches = storage.numbered_children(spark, tables.path("follows"), "batch=")
    if not batches:
        return spark.createDataFrame([], BURSTS)
    last = batches[-1]
    carried = storage.numbered_children(spark, tables.path("open"), "batch=")
    if last not in carried:  # written last, so an emission that was cut off is made again in full
        rows = [spark.read.schema(FOLLOWS).parquet(f"{tables.path('follows')}/batch={b}") for b in batches if not carried or b > carried[-1]]
        rows += [spark.read.schema(FOLLOWS).parquet(f"{tables.path('open')}/batch={b}") for b in carried[-1:]]
        follows = rows[0]
        for more in rows[1:]:
            follows = follows.unionByName(more)
        until = tables.read(spark, "progress", PROGRESS_SCHEMA).agg(F.unix_micros(F.max("ingested_until")).alias("until")).first()["until"]
        runs = label_runs(follows, gap).persist()
        closed = F.col("run_end") + (gap + lateness) * MICROS <= F.lit(until)
        tables.write(bursts_of(runs.where(closed), least), "final", last)
        tables.write(runs.where(F.coalesce(~closed, F.lit(True))).select(*FOLLOWS.fieldNames()), "open", last)
        runs.unpersist()
    still_open = spark.read.schema(FOLLOWS).parquet(f"{tables.path('open')}/batch={last}")
    return emitted_bursts(spark, out).unionByName(bursts_of(label_runs(still_open, gap), least))


def emitted_bursts(spark: SparkSession, out: str) -> DataFrame:
    """Bursts that can no longer change."""
    return BatchFolders(out).read(spark, "final", BURSTS)
