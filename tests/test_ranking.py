"""Distributed ranks and exact medians against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from tessera.operators.ranking import exact_median, rank_descending


def _brute_rank(rows):
    out = {}
    for g, k, v in rows:
        peers = [x for (h, _, x) in rows if h == g]
        if v is None:
            out[k] = sum(1 for x in peers if x is not None) + 1
        else:
            out[k] = 1 + sum(1 for x in peers if x is not None and x > v)
    return out


def _brute_median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    n = len(vals)
    return (vals[(n + 1) // 2 - 1] + vals[n // 2]) / 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_descending_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up rows: few distinct values so ties are common, some NULLs.
    rows = [
        (rnd.choice(["a", "b", "c"]), i, rnd.choice([None, *range(12)]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    grouped = rank_descending(df, "v", ["g"], "r", buckets=4).collect()
    assert {r["k"]: r["r"] for r in grouped} == _brute_rank(rows)
    flat_rows = [("all", k, v) for _, k, v in rows]
    flat = rank_descending(df, "v", (), "r", buckets=4).collect()
    assert {r["k"]: r["r"] for r in flat} == _brute_rank(flat_rows)


@pytest.mark.parametrize("n", [1, 2, 7, 50])
def test_exact_median_of_decimals(spark, n):
    rnd = random.Random(n)
    vals = [Decimal(rnd.randint(-500, 500)) / 100 for _ in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(38,4)")
    got = exact_median(df, "v", (), buckets=3).collect()[0]["median"]
    assert Decimal(got) == _brute_median(vals)


def test_exact_median_per_group(spark):
    rows = [("x", 1), ("x", 3), ("x", 10), ("y", 4), ("y", 8), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"], buckets=2).collect()}
    assert got == {"x": 3, "y": 6}
