"""Customer clusters against a brute-force union-find."""

from __future__ import annotations

import re

from tessera.plans import sales
from tessera.sources.orders import customers


def _norm(name):
    if name is None:
        return None
    return re.sub(r"\s+", " ", name.strip(" ")).lower()


def test_clusters_match_union_find(spark, odd_dir):
    people = customers(spark, odd_dir).select("customer_id", "name", "phone").collect()
    parent = {p["customer_id"]: p["customer_id"] for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for p in people:
        for key in [("n", _norm(p["name"])), ("p", p["phone"])]:
            if key[1] is None:
                continue
            if key in first_by_key:
                union(first_by_key[key], p["customer_id"])
            else:
                first_by_key[key] = p["customer_id"]
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    expected = {}
    for ids in members.values():
        for cid in ids:
            expected[cid] = (min(ids), len(ids))
    got = {
        r["customer_id"]: (r["cluster_id"], r["cluster_size"])
        for r in sales.customer_clusters(spark, odd_dir).collect()
    }
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_long_chains_settle_and_match_union_find(spark):
    """Chains need many rounds; each round must plan as fast as the first."""
    import random

    from tessera.operators.clusters import connected_by_keys

    rng = random.Random(7)
    ids = list(range(1, 1201))
    rng.shuffle(ids)
    links = []
    # Three chains of 400 records each: neighbours share one key, so the
    # smallest id sits somewhere in the middle of a long path.
    for c in range(3):
        chain = ids[c * 400 : (c + 1) * 400]
        for i in range(len(chain) - 1):
            links.append((chain[i], f"c{c}-{i}"))
            links.append((chain[i + 1], f"c{c}-{i}"))
    # A hub key shared by many records, records with only NULL keys, and a
    # repeated link.
    links += [(5000 + i, "hub") for i in range(50)]
    links += [(6000, None), (6001, None), (5000, "hub")]
    node_ids = sorted({n for n, _ in links})
    nodes = spark.createDataFrame([(n,) for n in node_ids], "id long")
    edges = spark.createDataFrame(links, "id long, key string")
    got = {
        r["id"]: r["cluster_id"]
        for r in connected_by_keys(nodes, edges, "id", "key").collect()
    }

    parent = {n: n for n in node_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, k in links:
        if k is None:
            continue
        if k in first:
            a, b = find(first[k]), find(n)
            parent[max(a, b)] = min(a, b)
        else:
            first[k] = n
    assert got == {n: find(n) for n in node_ids}
    assert len(set(got.values())) == 3 + 1 + 2


def test_spark_splits_a_key_that_most_records_share(spark):
    from tessera.operators.clusters import key_offers

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(0, 40_000, numPartitions=8).selectExpr(
            "id AS node", "if(id % 10 < 7, 'shared', concat('own', id)) AS key"
        )
        offers = key_offers(edges, edges.selectExpr("node", "node AS label"))
        assert offers.where("offered = 0").count() == 28_000
        offers.collect()
        assert "skew=true" in offers._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
