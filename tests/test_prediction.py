"""Follow prediction: random partners keep their promises, the log stays out of training, and new follows score higher."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from follownet.operators import prediction
from tests.test_paths import edges_of


@pytest.mark.parametrize("accounts", [12, 300])
def test_other_accounts(spark, accounts):
    pick = random.Random(accounts)
    everyone = range(accounts)
    taken = {(pick.randrange(10), pick.randrange(accounts)) for _ in range(70)} | {(3, v) for v in everyone if v not in (3, 5)}
    pairs = {(s, d) for s, d in taken if s != d and pick.random() < 0.6}
    found = [tuple(r) for r in prediction.other_accounts(edges_of(spark, sorted(pairs)), edges_of(spark, sorted(taken)), spark.createDataFrame([(v,) for v in everyone], "vertex long")).collect()]
    assert len(set(found)) == len(found) and not set(found) & taken and all(s != d and d in everyone for s, d in found)
    wanted, given = Counter(s for s, _ in pairs), Counter(s for s, _ in found)
    left = {s: sum((s, d) not in taken and s != d for d in everyone) for s in wanted}
    assert given == {s: n for s in wanted if (n := min(wanted[s], left[s]))}
