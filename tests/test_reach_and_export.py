"""Similar audiences, accounts chosen for reach, compact ids and pairs within hops, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict



from follownet.operators import reach
from tests.test_paths import edges_of


def followers_of(edges):
    found = defaultdict(set)
    for src, dst in edges:
        found[dst].add(src)
    return found


def test_accounts_chosen_for_reach(spark, scratch):
    pick = random.Random(2)
    edges = [(int(pick.random() ** 2 * 60), int(pick.random() ** 2 * 12)) for _ in range(250)]
    left, expected, reached = followers_of(edges), [], set()
    sizes = {v: len(s) for v, s in left.items()}
    while len(expected) < 8:
        best = min(left, key=lambda v: (-len(left[v] - reached), v))
        new = left[best] - reached
        if not new:
            break
        reached |= new
        expected.append((len(expected) + 1, best, sizes[best], len(new), len(reached)))
    assert sorted(map(tuple, reach.choose_accounts(edges_of(spark, edges), scratch, n=8).collect())) == expected
    written = spark.read.parquet(f"{scratch}/reached").collect()
    assert len(written) == len(reached) and {r.src for r in written} == reached
    assert all((r.src, r.vertex) in edges for r in written)
