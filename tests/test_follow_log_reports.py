"""Word spreading through the log, and recommendations tested on it, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from follownet.operators import arrival

START = dt.datetime(2026, 3, 1)


def plain_arrivals(events, source):
    """Goes through the events by time; those of one instant do not see each other."""
    heard = {source: (None, None, 0)}
    by_time = defaultdict(list)
    for event in events:
        by_time[event[3]].append(event)
    for time in sorted(by_time):
        before = dict(heard)
        for event_id, src, dst, _ in sorted(by_time[time]):
            if dst in before and src not in heard:
                heard[src] = (time, event_id, before[dst][2] + 1)
    return sorted((v, *heard.get(v, (None, None, None))) for v in {x for e in events for x in e[1:3]} | {source})


def test_arrivals_equal_a_search_by_time(spark):
    pick = random.Random(2)
    events = [(i, pick.randrange(40), pick.randrange(40), START + dt.timedelta(seconds=pick.randrange(60))) for i in range(250)]
    events += [(1000 + v, v + 1, v, START + dt.timedelta(hours=v)) for v in range(100, 130)] + [(999, 100, 1, START)]  # a long chain
    table = spark.createDataFrame(events, "event_id long, src long, dst long, event_time timestamp").repartition(5)
    found = [(r.vertex, r.reached_at, r.event_id, r.hops) for r in arrival.earliest_arrivals(table).collect()]
    assert sorted(found) == plain_arrivals(events, 1)
    assert max(r[3] for r in found if r[3]) >= 30
    assert [tuple(r) for r in arrival.earliest_arrivals(table.limit(0), 7).collect()] == [(7, None, None, 0)]
