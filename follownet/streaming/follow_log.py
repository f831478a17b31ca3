"""Streaming jobs over the follow log: clean events, activity windows, live follower state.

Every job reads the log as a file stream and hands each micro-batch to
``foreachBatch``.  Redelivered events, which share their event id and ingest
time, are dropped exactly: the ids seen are stored by ingest day, and a batch
is compared with those of its own days.  Files may therefore arrive in any
order and however late.  Each batch's results go into folders named by the
batch id:

* a restart replays at most the last unfinished batch, whose folder is
  overwritten with the same rows, so nothing is lost or counted twice;
* additive results (counts per account, window or day) are stored as
  per-batch deltas and summed when read, so a batch only writes its own
  rows, however large the totals grow;
* the follow state is versioned per batch (version = batch id + 1),
  each version derived from the previous one, so replays are idempotent.

Hour windows are UTC hours of event time.  An event counts in its window
only if it was ingested before the window end plus one hour.  Totals hold all
such events, in whatever order the files arrive.  A window is also emitted
once, at the end of a run that has seen an ingest time at or past that
deadline.  All files then available have been read, in whatever order.

All time arithmetic is done on epoch values, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet import storage
from follownet.functions.ids import trim_blank
from follownet.sources.tables import usable_edges

LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# The two actions of the log, after trimming and lower-casing.
FOLLOW = "follow"
UNFOLLOW = "unfollow"

HOUR = 3600
ALLOWED_LATENESS = HOUR

EVENT_COLUMNS = ["event_id", "src", "dst", "action", "event_time", "ingest_time"]


# ------------------------------------------------------------------ reading


def read_log_stream(
    spark: SparkSession, folder: str, pattern: str = "follow_log*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The follow log in ``folder`` as a stream: files, or folders of part files, whose names match ``pattern``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def normalised_action() -> Column:
    return F.lower(trim_blank(F.col("action")))


def with_usability(events: DataFrame) -> DataFrame:
    """Events plus ``clean_action`` and ``usable`` (a known action and an event time)."""
    action = normalised_action()
    return events.select(
        "*",
        action.alias("clean_action"),
        (action.isin(FOLLOW, UNFOLLOW) & F.col("event_time").isNotNull()).alias("usable"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Usable events with the normalised action, in the log's columns."""
    return events.where("usable").select(
        "event_id", "src", "dst", F.col("clean_action").alias("action"), "event_time", "ingest_time"
    )


def hour_window(events: DataFrame) -> DataFrame:
    """Events plus ``window_start`` (UTC hour of event time) and ``counted``."""
    start = F.floor(F.unix_seconds(F.col("event_time")) / HOUR) * HOUR
    deadline_micros = (start + HOUR + ALLOWED_LATENESS) * F.lit(1_000_000)
    return events.select(
        "*",
        F.timestamp_seconds(start).alias("window_start"),
        (F.unix_micros(F.col("ingest_time")) < deadline_micros).alias("counted"),
        F.timestamp_seconds(start + HOUR + ALLOWED_LATENESS).alias("deadline"),
    )


def utc_day(col: str = "event_time") -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


# ------------------------------------------------------------------ batch folders


class BatchFolders:
    """Tables stored as one sub-folder per micro-batch: ``root/name/batch=N``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All batches of table ``name``, or only those with a batch id below ``before``."""
        if not storage.exists(spark, self.path(name)):
            return spark.createDataFrame([], schema)
        with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        rows = spark.read.schema(with_batch).parquet(self.path(name))
        if before is not None:
            rows = rows.where(F.col("batch") < F.lit(before))
        return rows.select(*schema.fieldNames())


def new_events(spark: SparkSession, batch: DataFrame, tables: BatchFolders, batch_id: int) -> DataFrame:
    """The events of a batch that no earlier batch had, one row per event id; records their ids.

    Ids are stored by ingest day, then by batch, so only the days of this
    batch are opened, however long the log has been running.
    """
    root = tables.path("seen")
    day = F.coalesce(F.floor(F.unix_seconds("ingest_time") / 86400).cast("int"), F.lit(-1))
    dated = batch.withColumn("ingest_day", day)
    days = [f"{root}/ingest_day={r['ingest_day']}" for r in dated.select("ingest_day").distinct().collect()]
    stored = [path for path in days if storage.exists(spark, path)]
    fresh = dated.dropDuplicates(["event_id"])
    if stored:
        seen = spark.read.schema("event_id long, ingest_day int, batch long").option("basePath", root).parquet(*stored)
        fresh = dated.join(seen.where(F.col("batch") < batch_id), ["event_id", "ingest_day"], "left_anti").dropDuplicates(["event_id"])
    fresh = fresh.persist()
    fresh.select("event_id", "ingest_day", F.lit(batch_id).alias("batch")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "ingest_day", "batch"
    ).parquet(root)
    return fresh


def run_stream(
    spark: SparkSession, log_folder: str, pattern: str, max_files: int | None, tables: BatchFolders, handler: Callable[[DataFrame, int], None]
) -> None:
    """Run ``handler`` on the new events of every micro-batch available now, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(spark, batch, tables, batch_id)
        try:
            handler(with_usability(fresh.select(*EVENT_COLUMNS)), batch_id)
        finally:
            fresh.unpersist()

    query = (
        read_log_stream(spark, log_folder, pattern, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{tables.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ clean-event ingest

QUARANTINE_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("reason", T.StringType())])
CLEAN_SCHEMA = LOG_SCHEMA


def ingest_follow_log(spark: SparkSession, log_folder: str, out: str, pattern: str = "follow_log*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append clean events to ``out/events`` and unusable ones to ``out/quarantine``."""
    tables = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write(clean_events(batch), "events", batch_id)
        reason = F.when(F.col("event_time").isNull(), F.lit("missing_event_time")).otherwise(F.lit("unknown_action"))
        unusable = batch.where(~F.coalesce("usable", F.lit(False)))
        tables.write(unusable.select(*EVENT_COLUMNS, reason.alias("reason")), "quarantine", batch_id)

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    return tables.read(spark, "events", CLEAN_SCHEMA)


def quarantined_events(spark: SparkSession, out: str) -> DataFrame:
    return BatchFolders(out).read(spark, "quarantine", QUARANTINE_SCHEMA)


# ------------------------------------------------------------------ net change per account

NET_SCHEMA = T.StructType([
    T.StructField("dst", T.LongType()), T.StructField("follows", T.LongType()), T.StructField("unfollows", T.LongType())
])


def net_follower_change(spark: SparkSession, log_folder: str, out: str, pattern: str = "follow_log*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per followed account: follows, unfollows and their difference over the whole log.

    ``out/totals/v=k`` holds the totals after batch k-1; each version is made
    from the one before, so a batch that is run again gives the same table.
    """
    tables = BatchFolders(out)
    root = f"{out}/totals"

    def stored(upto: int | None = None) -> DataFrame:
        versions = [v for v in storage.numbered_children(spark, root, "v=") if upto is None or v <= upto]
        return spark.read.schema(NET_SCHEMA).parquet(f"{root}/v={versions[-1]}") if versions else spark.createDataFrame([], NET_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = clean_events(batch).select(
            "dst", (F.col("action") == FOLLOW).cast("bigint").alias("follows"), (F.col("action") == UNFOLLOW).cast("bigint").alias("unfollows")
        )
        totals = stored(batch_id).unionByName(changes).groupBy("dst").agg(F.sum("follows").alias("follows"), F.sum("unfollows").alias("unfollows"))
        totals.write.mode("overwrite").parquet(f"{root}/v={batch_id + 1}")

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    return stored().select("dst", "follows", "unfollows", (F.col("follows") - F.col("unfollows")).alias("net"))


# ------------------------------------------------------------------ daily activity

DAY_EVENTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("events", T.LongType())])
DAY_ACCOUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("src", T.LongType())])


def daily_active_accounts(spark: SparkSession, log_folder: str, out: str, pattern: str = "follow_log*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day: usable events and distinct acting accounts."""
    tables = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = clean_events(batch).select(utc_day().alias("day"), "src").persist()
        try:
            tables.write(events.groupBy("day").agg(F.count(F.lit(1)).alias("events")), "day_events", batch_id)
            tables.write(events.distinct(), "day_accounts", batch_id)
        finally:
            events.unpersist()

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    counts = tables.read(spark, "day_events", DAY_EVENTS_SCHEMA).groupBy("day").agg(
        F.sum("events").cast("bigint").alias("events")
    )
    accounts = tables.read(spark, "day_accounts", DAY_ACCOUNTS_SCHEMA).distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("active_accounts")
    )
    return counts.join(accounts, "day").select("day", "events", "active_accounts")


# ------------------------------------------------------------------ hourly windows and late events

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("follows", T.LongType()),
    T.StructField("unfollows", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("delay_seconds", T.DoubleType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("ingested_until", T.TimestampType())])
PAIR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("dst", T.LongType()), T.StructField("src", T.LongType())
])


def _sum_windows(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("window_start").agg(
        F.sum("follows").cast("bigint").alias("follows"), F.sum("unfollows").cast("bigint").alias("unfollows")
    )


def hourly_activity(spark: SparkSession, log_folder: str, out: str, pattern: str = "follow_log*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Follows and unfollows per event-time hour with one hour of allowed lateness.

    Writes per-batch window deltas, events too late for their hour
    (``out/late``), the ingest progress, and windows emitted once final
    (``out/final``).  Returns the totals of every window over the log read.
    """
    tables = BatchFolders(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = hour_window(clean_events(batch)).persist()
        try:
            counted = events.where("counted")
            tables.write(
                counted.groupBy("window_start").agg(
                    F.count(F.when(F.col("action") == FOLLOW, 1)).alias("follows"),
                    F.count(F.when(F.col("action") == UNFOLLOW, 1)).alias("unfollows"),
                ),
                "deltas",
                batch_id,
            )
            tables.write(
                counted.where(F.col("action") == FOLLOW).select("window_start", "dst", "src").distinct(),
                "follow_pairs",
                batch_id,
            )
            late = events.where(~F.col("counted")).select(
                "event_id",
                "event_time",
                "ingest_time",
                ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)).alias("delay_seconds"),
            )
            tables.write(late, "late", batch_id)
            tables.write(batch.agg(F.max("ingest_time").alias("ingested_until")), "progress", batch_id)
        finally:
            events.unpersist()

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    _emit_final_windows(spark, tables)
    return _sum_windows(tables.read(spark, "deltas", WINDOW_SCHEMA))


def _emit_final_windows(spark: SparkSession, tables: BatchFolders) -> None:
    """Append windows whose deadline the stream has passed and that were not emitted before.

    They are filed under the last batch read, so an emission that was cut off
    is replaced, and a run without new files emits the same windows again in
    the same place.
    """
    batches = [int(name.removeprefix("batch=")) for name in storage.child_names(spark, tables.path("progress"))]
    if not batches:
        return
    last = max(batches)
    until = tables.read(spark, "progress", PROGRESS_SCHEMA).agg(F.max("ingested_until").alias("until")).first()["until"]
    deadline = F.col("window_start") + F.expr(f"INTERVAL {HOUR + ALLOWED_LATENESS} SECONDS")
    emitted = tables.read(spark, "final", WINDOW_SCHEMA, before=last).select("window_start")
    still_open = tables.read(spark, "deltas", WINDOW_SCHEMA).where(deadline <= F.lit(until)).join(emitted, "window_start", "left_anti")
    tables.write(_sum_windows(still_open), "final", last)


def final_windows(spark: SparkSession, out: str) -> DataFrame:
    """Windows emitted by ``hourly_activity`` once they could no longer change."""
    return BatchFolders(out).read(spark, "final", WINDOW_SCHEMA)


def late_events(spark: SparkSession, out: str) -> DataFrame:
    """Usable events that arrived too late for their hour, from ``hourly_activity``."""
    return BatchFolders(out).read(spark, "late", LATE_SCHEMA)


def top_gainers(spark: SparkSession, out: str, n: int = 10) -> DataFrame:
    """Per hour, the ``n`` accounts with the most distinct new followers (counted follows)."""
    pairs = BatchFolders(out).read(spark, "follow_pairs", PAIR_SCHEMA).distinct()
    gains = pairs.groupBy("window_start", "dst").agg(F.count(F.lit(1)).alias("new_followers"))
    order = Window.partitionBy("window_start").orderBy(F.col("new_followers").desc(), F.col("dst").asc())
    return (
        gains.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .select("window_start", F.col("position").cast("int").alias("position"), "dst",
                F.col("new_followers").cast("bigint").alias("new_followers"))
    )


# ------------------------------------------------------------------ follows returned

FIRST_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_id", T.LongType()),
])


def follow_backs(spark: SparkSession, log_folder: str, out: str, pattern: str = "follow_log*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs of accounts that followed each other: who was first, when the follow came back, and the delay.

    Each batch stores its first follow of every pair.  Matches are made from
    the earliest of these, so an event that arrives late corrects its match.
    """
    tables = BatchFolders(out)
    event = F.struct("event_time", "event_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        follows = clean_events(batch).where((F.col("action") == FOLLOW) & (F.col("src") != F.col("dst")))
        first = follows.groupBy("src", "dst").agg(F.min(event).alias("e"))
        tables.write(first.select("src", "dst", "e.event_time", "e.event_id"), "first_follows", batch_id)

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    upwards = F.col("src") < F.col("dst")
    pairs = (
        tables.read(spark, "first_follows", FIRST_SCHEMA)
        .groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
        .agg(F.min(F.when(upwards, event)).alias("up"), F.min(F.when(~upwards, event)).alias("down"))
        .where("up is not null and down is not null")
    )
    up_first = F.col("up") < F.col("down")
    return pairs.select(
        F.when(up_first, F.col("low")).otherwise(F.col("high")).alias("src"),
        F.when(up_first, F.col("high")).otherwise(F.col("low")).alias("dst"),
        F.least("up.event_time", "down.event_time").alias("followed_at"),
        F.greatest("up.event_time", "down.event_time").alias("returned_at"),
    ).withColumn("delay_seconds", (F.unix_micros("returned_at") - F.unix_micros("followed_at")) / F.lit(1e6))


# ------------------------------------------------------------------ follow state

STATE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("decided_time", T.TimestampType()),
    T.StructField("decided_id", T.LongType()),
])
COUNT_DELTA_SCHEMA = T.StructType([T.StructField("dst", T.LongType()), T.StructField("change", T.LongType())])


def initial_state(edges: DataFrame) -> DataFrame:
    """Every distinct pair of the edge table, active and not yet decided by an event."""
    return usable_edges(edges).select("src", "dst").distinct().select(
        "src", "dst", F.lit(True).alias("active"),
        F.lit(None).cast("timestamp").alias("decided_time"), F.lit(None).cast("bigint").alias("decided_id"),
    )


def latest_per_pair(events: DataFrame) -> DataFrame:
    """For each pair, its event with the greatest (event_time, event_id)."""
    order = F.struct("event_time", "event_id")
    return events.groupBy("src", "dst").agg(F.max_by(F.struct("action", "event_time", "event_id"), order).alias("e")).select(
        "src", "dst", F.col("e.action").alias("action"), F.col("e.event_time").alias("event_time"), F.col("e.event_id").alias("event_id")
    )


def apply_events(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest events into the state; an unfollow keeps its pair as an inactive tombstone.

    Tombstones keep the deciding (time, id) so an older event arriving late
    cannot bring an unfollowed pair back.  Applying the same events again
    changes nothing.
    """
    joined = state.join(latest, ["src", "dst"], "full")
    newer = F.col("event_time").isNotNull() & (
        F.col("decided_time").isNull()
        | (F.struct(F.col("event_time"), F.col("event_id")) > F.struct(F.col("decided_time"), F.col("decided_id")))
    )
    return joined.select(
        "src",
        "dst",
        F.when(newer, F.col("action") == FOLLOW).otherwise(F.coalesce(F.col("active"), F.lit(False))).alias("active"),
        F.when(newer, F.col("event_time")).otherwise(F.col("decided_time")).alias("decided_time"),
        F.when(newer, F.col("event_id")).otherwise(F.col("decided_id")).alias("decided_id"),
    )


def merge_follow_log(spark: SparkSession, edges: DataFrame, log_folder: str, out: str,
                     pattern: str = "follow_log*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the follow log to the follow relation, keeping follower counts in step.

    ``out/state/v=k`` is the state after batch k-1 (v=0 from the edge table);
    ``out/count_changes`` holds per-batch follower-count changes on top of
    ``out/count_base``.  Returns the latest state.
    """
    tables = BatchFolders(out)
    state_root = f"{out}/state"
    if not storage.is_complete(spark, f"{state_root}/v=0"):
        initial_state(edges).write.mode("overwrite").parquet(f"{state_root}/v=0")
    if not storage.is_complete(spark, f"{out}/count_base"):
        base = spark.read.parquet(f"{state_root}/v=0").groupBy("dst").agg(F.count(F.lit(1)).alias("change"))
        base.write.mode("overwrite").parquet(f"{out}/count_base")

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = [v for v in storage.numbered_children(spark, state_root, "v=") if v <= batch_id]
        previous = spark.read.schema(STATE_SCHEMA).parquet(f"{state_root}/v={versions[-1]}")
        latest = latest_per_pair(clean_events(batch))
        new_state = apply_events(previous, latest)
        target = f"{state_root}/v={batch_id + 1}"
        new_state.write.mode("overwrite").parquet(target)
        stored = spark.read.schema(STATE_SCHEMA).parquet(target)
        touched = latest.select("src", "dst")
        before = previous.join(touched, ["src", "dst"], "left_semi").select("src", "dst", F.col("active").alias("was"))
        after = stored.join(touched, ["src", "dst"], "left_semi").select("src", "dst", F.col("active").alias("now"))
        change = (
            after.join(before, ["src", "dst"], "left")
            .select("dst", (F.col("now").cast("int") - F.coalesce(F.col("was").cast("int"), F.lit(0))).alias("change"))
            .where(F.col("change") != 0)
            .groupBy("dst")
            .agg(F.sum("change").cast("bigint").alias("change"))
        )
        tables.write(change, "count_changes", batch_id)

    run_stream(spark, log_folder, pattern, max_files_per_trigger, tables, handle)
    return current_state(spark, out)


def current_state(spark: SparkSession, out: str) -> DataFrame:
    versions = storage.numbered_children(spark, f"{out}/state", "v=")
    return spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/v={versions[-1]}")


def active_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The current follow relation: active pairs only."""
    return current_state(spark, out).where("active").select("src", "dst")


def live_follower_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current follower counts: the base counts plus every batch's changes."""
    base = spark.read.schema(COUNT_DELTA_SCHEMA).parquet(f"{out}/count_base")
    changes = BatchFolders(out).read(spark, "count_changes", COUNT_DELTA_SCHEMA)
    return (
        base.unionByName(changes)
        .groupBy("dst")
        .agg(F.sum("change").cast("bigint").alias("followers"))
        .where(F.col("followers") > 0)
    )
