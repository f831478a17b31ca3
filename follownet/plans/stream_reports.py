"""Streaming queries over the stored follow log, each run to the end of the available log.

Each function streams the log files of ``folder`` into a fresh run folder
under the shared checkpoint folder (stream checkpoint included) and returns
the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.session import new_run_folder
from follownet.sources.tables import raw_edges
from follownet.streaming import bursts
from follownet.streaming import follow_log as fl

USABLE_EVENTS_CTE = r"""
ev AS (SELECT DISTINCT event_id, src, dst,
              lower(regexp_replace(action, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS action,
              event_time AT TIME ZONE 'UTC' AS event_time, ingest_time AT TIME ZONE 'UTC' AS ingest_time
       FROM follow_log),
u AS (SELECT * FROM ev WHERE action IN ('follow', 'unfollow') AND event_time IS NOT NULL),
w AS (SELECT *, date_trunc('hour', event_time) AS window_start,
             ingest_time < date_trunc('hour', event_time) + INTERVAL 2 HOUR AS counted FROM u)"""


def follow_log_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, de-duplicated follow events appended from the log stream."""
    return fl.ingest_follow_log(spark, folder, new_run_folder(spark, "log-ingest"))


FOLLOW_LOG_STREAM_INGEST_JOB_SQL = f"""
WITH {USABLE_EVENTS_CTE}
SELECT event_id, src, dst, action, event_time, ingest_time FROM u
"""


def stream_net_follower_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per followed account: follows, unfollows and net change over the log."""
    return fl.net_follower_change(spark, folder, new_run_folder(spark, "net-change"))


STREAM_NET_FOLLOWER_CHANGE_SQL = f"""
WITH {USABLE_EVENTS_CTE}
SELECT dst, count(*) FILTER (WHERE action = 'follow')::BIGINT AS follows,
       count(*) FILTER (WHERE action = 'unfollow')::BIGINT AS unfollows,
       (count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow'))::BIGINT AS net
FROM u GROUP BY dst
"""


def stream_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: usable events and distinct acting accounts."""
    return fl.daily_active_accounts(spark, folder, new_run_folder(spark, "daily-active"))


STREAM_DAILY_ACTIVE_ACCOUNTS_SQL = f"""
WITH {USABLE_EVENTS_CTE}
SELECT event_time::DATE AS day, count(*)::BIGINT AS events, count(DISTINCT src)::BIGINT AS active_accounts
FROM u GROUP BY event_time::DATE
"""


def stream_follow_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Follows and unfollows per event-time hour, with one hour of allowed lateness."""
    return fl.hourly_activity(spark, folder, new_run_folder(spark, "hourly"))


STREAM_FOLLOW_ACTIVITY_HOURLY_SQL = f"""
WITH {USABLE_EVENTS_CTE}
SELECT window_start, count(*) FILTER (WHERE action = 'follow')::BIGINT AS follows,
       count(*) FILTER (WHERE action = 'unfollow')::BIGINT AS unfollows
FROM w WHERE counted GROUP BY window_start
"""


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Usable events that arrived too late for their event-time hour."""
    out = new_run_folder(spark, "late-events")
    fl.hourly_activity(spark, folder, out)
    return fl.late_events(spark, out)


STREAM_LATE_EVENTS_SQL = f"""
WITH {USABLE_EVENTS_CTE}
SELECT event_id, event_time, ingest_time, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM w WHERE NOT counted
"""


def stream_top_gainers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time hour, the 10 accounts gaining the most distinct new followers."""
    out = new_run_folder(spark, "top-gainers")
    fl.hourly_activity(spark, folder, out)
    return fl.top_gainers(spark, out, n=10)


STREAM_TOP_GAINERS_HOURLY_SQL = f"""
WITH {USABLE_EVENTS_CTE},
g AS (SELECT window_start, dst, count(DISTINCT src) AS new_followers FROM w
      WHERE counted AND action = 'follow' GROUP BY window_start, dst),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY new_followers DESC, dst) AS position FROM g)
SELECT window_start, position::INTEGER AS position, dst, new_followers::BIGINT AS new_followers
FROM r WHERE position <= 10
"""


def stream_live_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current follower counts after applying the log to the edge table."""
    out = new_run_folder(spark, "live-counts")
    fl.merge_follow_log(spark, raw_edges(spark, folder), folder, out)
    return fl.live_follower_counts(spark, out)


FOLLOW_STATE_CTE = f"""
{USABLE_EVENTS_CTE},
base AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
latest AS (SELECT src, dst, arg_max(action, (event_time, event_id)) AS action FROM u GROUP BY src, dst),
state AS (SELECT coalesce(b.src, l.src) AS src, coalesce(b.dst, l.dst) AS dst,
                 CASE WHEN l.action IS NULL THEN true ELSE l.action = 'follow' END AS active
          FROM base b FULL JOIN latest l ON b.src = l.src AND b.dst = l.dst)"""

STREAM_LIVE_FOLLOWER_COUNTS_SQL = f"""
WITH {FOLLOW_STATE_CTE}
SELECT dst, count(*)::BIGINT AS followers FROM state WHERE active GROUP BY dst
"""


def follow_state_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The follow relation after upserting the log into the distinct edge pairs."""
    out = new_run_folder(spark, "follow-state")
    fl.merge_follow_log(spark, raw_edges(spark, folder), folder, out)
    return fl.active_pairs(spark, out)


FOLLOW_STATE_MERGE_JOB_SQL = f"""
WITH {FOLLOW_STATE_CTE}
SELECT src, dst FROM state WHERE active
"""


def stream_follow_backs(spark: SparkSession, folder: str) -> DataFrame:
    """Follows that were returned, and how long that took."""
    return fl.follow_backs(spark, folder, new_run_folder(spark, "follow-backs"))


STREAM_FOLLOW_BACKS_SQL = f"""
WITH {USABLE_EVENTS_CTE},
f AS (SELECT src, dst, event_time, event_id FROM u WHERE action = 'follow' AND src <> dst
      QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time, event_id) = 1)
SELECT a.src, a.dst, a.event_time AS followed_at, b.event_time AS returned_at,
       (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS delay_seconds
FROM f a JOIN f b ON a.src = b.dst AND a.dst = b.src
WHERE a.event_time < b.event_time OR (a.event_time = b.event_time AND a.event_id < b.event_id)
"""


def stream_follower_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of follows in quick succession, by at least five accounts, per followed account."""
    return bursts.follower_bursts(spark, folder, new_run_folder(spark, "bursts"))


STREAM_FOLLOWER_BURSTS_SQL = f"""
WITH {USABLE_EVENTS_CTE},
c AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 1 HOUR, true) AS starts
      FROM u WHERE action = 'follow' AND ingest_time < event_time + INTERVAL 1 HOUR WINDOW w AS (PARTITION BY dst ORDER BY event_time, event_id)),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY dst ORDER BY event_time, event_id) AS run FROM c)
SELECT dst, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS follows, count(DISTINCT src) AS followers
FROM r GROUP BY dst, run HAVING count(DISTINCT src) >= 5
"""
