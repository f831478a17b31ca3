"""Bridges against removing each link in turn, betweenness against counting all shortest paths."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from follownet.operators.bridges import bridge_links
from tests.test_paths import edges_of


def reached(links, start):
    seen, todo = {start}, [start]
    while todo:
        for v in links[todo.pop()] - seen:
            seen.add(v)
            todo.append(v)
    return seen


def test_bridges(spark):
    pick = random.Random(1)
    edges = [(pick.randrange(70), pick.randrange(70)) for _ in range(75)] + [(5, 5), (200, 201), (201, 200), (300, 300)]
    edges += [(v, v + 1) for v in range(100, 120)] + [(120, 100), (120, 3), (110, 400), (401, 400)] + edges[:20]
    links = defaultdict(set)
    for a, b in edges:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    expected = []
    for a in sorted(links):
        for b in sorted(links[a]):
            if a < b:
                links[a].remove(b), links[b].remove(a)
                sides = reached(links, a), reached(links, b)
                if b not in sides[0]:
                    expected.append((a, b, len(sides[0]), len(sides[1])))
                links[a].add(b), links[b].add(a)
    assert sorted(map(tuple, bridge_links(edges_of(spark, edges)).collect())) == expected and len(expected) > 20
    assert bridge_links(edges_of(spark, [(3, 3)])).count() == 0


def plain_betweenness(edges):
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    ids = sorted({v for e in edges for v in e})
    far, ways = {}, {}
    for s in ids:
        far[s], ways[s], frontier = {s: 0}, defaultdict(int, {s: 1}), [s]
        while frontier:
            following = []
            for u in frontier:
                for v in out[u]:
                    if v not in far[s]:
                        far[s][v] = far[s][u] + 1
                        following.append(v)
                    if far[s][v] == far[s][u] + 1:
                        ways[s][v] += ways[s][u]
            frontier = following
    return {
        v: sum(
            ways[s][v] * ways[v][t] / ways[s][t]
            for s in ids if s != v and v in far[s] for t in far[s] if t not in (s, v) and t in far[v] and far[s][v] + far[v][t] == far[s][t]
        )
        for v in ids
    }
