"""Streaming jobs: final results against SQL, and restarts that neither lose nor repeat events."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from follownet.plans import stream_reports as q
from follownet.sources.tables import raw_edges
from follownet.streaming import bursts
from follownet.streaming import follow_log as fl
from tests.helpers import assert_same_as_sql, bag, duck_rows

CASES = [
    (q.follow_log_stream_ingest_job, q.FOLLOW_LOG_STREAM_INGEST_JOB_SQL),
    (q.stream_net_follower_change, q.STREAM_NET_FOLLOWER_CHANGE_SQL),
    (q.stream_daily_active_accounts, q.STREAM_DAILY_ACTIVE_ACCOUNTS_SQL),
    (q.stream_follow_activity_hourly, q.STREAM_FOLLOW_ACTIVITY_HOURLY_SQL),
    (q.stream_late_events, q.STREAM_LATE_EVENTS_SQL),
    (q.stream_top_gainers_hourly, q.STREAM_TOP_GAINERS_HOURLY_SQL),
    (q.stream_live_follower_counts, q.STREAM_LIVE_FOLLOWER_COUNTS_SQL),
    (q.follow_state_merge_job, q.FOLLOW_STATE_MERGE_JOB_SQL),
    (q.stream_follow_backs, q.STREAM_FOLLOW_BACKS_SQL),
    (q.stream_follower_bursts, q.STREAM_FOLLOWER_BURSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, folder), sql, folder)


def split_log(spark, folder, target, parts, order=("ingest_time", "event_id")):
    """Copy the log into ``parts`` files, in arrival order unless told otherwise."""
    log = spark.read.parquet(os.path.join(folder, "follow_log.parquet")).orderBy(*order)
    rows = log.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, fl.LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    return [os.path.join(target, f"part{i}") for i in range(parts)]


def stage(source_parts, folder, upto):
    """Expose the first ``upto`` log files in ``folder`` under the log's file-name pattern."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(source_parts[:upto]):
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        link = os.path.join(folder, f"follow_log-{i:03d}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(part, name), link)


def test_restart_neither_loses_nor_repeats(spark, sf_small, scratch):
    parts = split_log(spark, sf_small, os.path.join(scratch, "parts"), 4)
    log_folder = os.path.join(scratch, "log")
    whole = os.path.join(scratch, "whole")
    stage(parts, log_folder, 4)
    expected_net = sorted(fl.net_follower_change(spark, log_folder, whole).collect())
    expected_hourly = sorted(fl.hourly_activity(spark, log_folder, whole + "-h").collect())
    expected_state = sorted(fl.merge_follow_log(spark, raw_edges(spark, sf_small), log_folder, whole + "-s").where("active").select("src", "dst").collect())

    log2 = os.path.join(scratch, "log2")
    out = os.path.join(scratch, "restarted")
    stage(parts, log2, 2)
    fl.net_follower_change(spark, log2, out)
    fl.hourly_activity(spark, log2, out + "-h")
    fl.merge_follow_log(spark, raw_edges(spark, sf_small), log2, out + "-s")
    stage(parts, log2, 4)
    assert sorted(fl.net_follower_change(spark, log2, out).collect()) == expected_net
    assert sorted(fl.hourly_activity(spark, log2, out + "-h").collect()) == expected_hourly
    state = fl.merge_follow_log(spark, raw_edges(spark, sf_small), log2, out + "-s")
    assert sorted(state.where("active").select("src", "dst").collect()) == expected_state
    # A window is emitted once at most, and only with its final totals.
    final = fl.final_windows(spark, out + "-h").collect()
    assert len({r.window_start for r in final}) == len(final)
    totals = {r.window_start: (r.follows, r.unfollows) for r in expected_hourly}
    assert all(totals[r.window_start] == (r.follows, r.unfollows) for r in final)


def test_emitted_windows_hold_all_files_in_any_order(spark, sf_small, scratch):
    parts = split_log(spark, sf_small, os.path.join(scratch, "parts"), 3, order=(F.xxhash64("event_id", "src"), "ingest_time"))
    log_folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    stage(parts, log_folder, 3)
    for _ in range(2):  # a run without new files changes nothing
        totals = {tuple(r) for r in fl.hourly_activity(spark, log_folder, out, max_files_per_trigger=1).collect()}
        final = [tuple(r) for r in fl.final_windows(spark, out).collect()]
        assert len(final) == len(set(final)) > 0.9 * len(totals) and set(final) <= totals


def test_follow_state_stopped_between_its_first_writes(spark, sf_small, scratch):
    out, edges = os.path.join(scratch, "state"), raw_edges(spark, sf_small)
    fl.initial_state(edges).write.parquet(f"{out}/state/v=0")
    fl.merge_follow_log(spark, edges, sf_small, out)
    assert_same_as_sql(fl.live_follower_counts(spark, out), q.STREAM_LIVE_FOLLOWER_COUNTS_SQL, sf_small)


def test_bursts_are_emitted_once(spark, sf_small, scratch):
    """Runs of the stream over ever more files, one of them repeated and one cut off after its emission."""
    parts = split_log(spark, sf_small, os.path.join(scratch, "parts"), 4)
    log_folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    for upto in (1, 2, 2, 3, 4):
        stage(parts, log_folder, upto)
        found = bursts.follower_bursts(spark, log_folder, out, least=2).collect()
        if upto == 3:
            last = max(int(name[6:]) for name in os.listdir(f"{out}/open"))
            os.rename(f"{out}/open/batch={last}", f"{out}/cut-off")
    sql = q.STREAM_FOLLOWER_BURSTS_SQL.replace(">= 5", ">= 2")
    assert bag(map(tuple, found)) == bag(duck_rows(sql, sf_small)[1])
    emitted = bag(map(tuple, bursts.emitted_bursts(spark, out).collect()))
    assert len(emitted) > 0.8 * len(found) and max(emitted.values()) == 1 and not emitted - bag(map(tuple, found))


def test_matches_survive_a_restart(spark, sf_small, scratch):
    parts = split_log(spark, sf_small, os.path.join(scratch, "parts"), 4)
    log_folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    stage(parts, log_folder, 2)
    fl.follow_backs(spark, log_folder, out)
    stage(parts, log_folder, 4)
    assert_same_as_sql(fl.follow_backs(spark, log_folder, out), q.STREAM_FOLLOW_BACKS_SQL, sf_small)


def test_replaying_events_leaves_state_unchanged(spark, sf_small, scratch):
    edges = raw_edges(spark, sf_small)
    log = spark.read.parquet(os.path.join(sf_small, "follow_log.parquet"))
    events = fl.clean_events(fl.with_usability(log.dropDuplicates(["event_id"])))
    state = fl.apply_events(fl.initial_state(edges), fl.latest_per_pair(events))
    again = fl.apply_events(state, fl.latest_per_pair(events))
    assert sorted(state.collect()) == sorted(again.collect())


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_and_layout_of_files_do_not_matter(spark, sf_small, scratch, monkeypatch, query, sql):
    """The log as a folder of part files that each span the whole period, read one file at a time."""
    parts = split_log(spark, sf_small, os.path.join(scratch, "parts"), 4, order=(F.xxhash64("event_id", "src"), "ingest_time"))
    folder = os.path.join(scratch, "tables")
    stage(parts, os.path.join(folder, "follow_log.parquet"), 4)
    os.symlink(os.path.join(sf_small, "follow_edges.parquet"), os.path.join(folder, "follow_edges.parquet"))
    read = fl.read_log_stream
    monkeypatch.setattr(fl, "read_log_stream", lambda spark, folder, pattern, _: read(spark, folder, pattern, 1))
    result = query(spark, folder)
    names, expected = duck_rows(sql, sf_small)
    assert result.columns == names and bag(map(tuple, result.collect())) == bag(expected)
