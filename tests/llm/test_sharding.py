"""Shards keep their records when their number changes, and number them without gaps."""

from __future__ import annotations

from collections import defaultdict

from tessera.llm.sharding import assign_shards


def test_slots_and_growth(docs, no_docs):
    found = assign_shards(docs, ["doc_id"], [1.0] * 5, grown_by=1.0).collect()
    grown = {r["doc_id"]: r["shard"] for r in assign_shards(docs, ["doc_id"], [1.0] * 6).collect()}
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert grown[r["doc_id"]] == r["grown_shard"]
        assert r["grown_shard"] in (r["shard"], 5)
    assert len(found) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(no_docs, ["doc_id"], [1.0] * 5).count() == 0


def test_weights_share_out_records(spark):
    records = spark.range(30_000).withColumnRenamed("id", "doc_id")
    sizes = {r["shard"]: r["count"] for r in assign_shards(records, ["doc_id"], [1, 2, 3]).groupBy("shard").count().collect()}
    assert all(abs(sizes[n] - 5000 * (n + 1)) < 400 for n in range(3))


def test_null_and_repeated_keys(spark):
    records = spark.createDataFrame([(None,), (None,), (3,), (3,)], "doc_id long")
    found = assign_shards(records, ["doc_id"], [1.0] * 3).collect()
    assert len({(r["shard"], r["slot"]) for r in found}) == 4
    assert len({(r["doc_id"], r["shard"]) for r in found}) == 2
