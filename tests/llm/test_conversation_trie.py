"""The trie of conversation openings on made-up turns, and its centroid decomposition on random forests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from follownet.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(built: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members[tuple(built[c][:d])].append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.append((
            own[0], len(node), members[node[:-1]][0] if node else -1, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(str(c) for c in own if len(built[c]) == len(node)).encode()).hexdigest(),
        ))
    return sorted(rows)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.fillna({"parent_conv_id": -1}).collect()))


@pytest.mark.parametrize("shape", ["random", "chain", "star", "caterpillar"])
def test_subtree_totals(shape):
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 300):
        parent = np.array([-1, *({"random": rng.integers(0, i), "chain": i - 1, "star": 0, "caterpillar": i - 1 - i % 2 if i > 1 else 0}[shape] for i in range(1, n))])
        parent[rng.random(n) < 0.02] = -1
        values, weight = rng.integers(0, 99, (n, 2)), rng.integers(1, 5, n)
        sums = values.copy()
        for i in range(n - 1, 0, -1):
            if parent[i] >= 0:
                sums[parent[i]] += sums[i]
                weight[parent[i]] += weight[i]
        mixed = rng.permutation(n)
        place = np.append(np.argsort(mixed), -1)
        assert np.array_equal(trie.subtree_totals(place[parent[mixed]], weight[mixed], values[mixed]), sums[mixed])


@pytest.mark.parametrize("component", [10_000, 12])
def test_odd_conversations(spark, monkeypatch, component):
    monkeypatch.setattr(trie, "COMPONENT", component)
    rng = random.Random(6)
    texts = ["", "a", "b", "é🙂", "long " * 50]
    built = {c: [(rng.choice(["user", ""]), rng.choice(texts[:3])) for _ in range(rng.randint(1, 6))] for c in range(-3, 60)}
    built |= {c: [("user", "hello"), ("bot", "long " * 50)] for c in range(100, 180)}  # copies
    built[70_000] = [("user", "go on")] * 150  # over several ranges
    built[70_001] = [*built[70_000][:120], ("user", "é🙂")]
    rows = [(c, None if d == 0 else d, role or None, text or None) for c, own in built.items() for d, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id")], TURNS).selectExpr("*", "'mine' as depth")
    built[999] = []
    ids = spark.createDataFrame([(c,) for c in built], "conv_id long")
    assert found(trie.prefix_trie(turns, ids)) == plain_trie(built)


def test_ends_of_more_ids_than_one_string_holds(spark):
    ends = spark.range(-70_000, 70_000).selectExpr("id as conv_id", "0L as depth", "0L as a", "0L as b")
    expected = hashlib.sha256(",".join(map(str, range(-70_000, 70_000))).encode()).hexdigest()
    assert [r.ends_sha256 for r in trie.digest_ends(ends).collect()] == [expected]


def test_no_conversations(spark):
    assert found(trie.prefix_trie(spark.createDataFrame([], TURNS))) == []
