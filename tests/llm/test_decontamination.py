"""Benchmark passages, against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from tessera.llm.decontamination import benchmark_passages, without_benchmark


def _shingles(words: list[str], size: int) -> Counter:
    return Counter(tuple(words[n : n + size]) for n in range(len(words) - size + 1))


def _best(doc: list[str], item: list[str]) -> float:
    size = min(5, len(item))
    window, wanted = min(len(item), len(doc)), _shingles(item, size)
    best = 0.0
    for at in range(len(doc) - window + 1):
        own = _shingles(doc[at : at + window], size)
        both = (own & wanted).total()
        best = max(best, both / (own.total() + wanted.total() - both))
    return best


def test_passages_match_all_windows(spark, no_docs):
    pick = random.Random(1)
    words = [f"w{n}" for n in range(2000)]
    items = [(n, " ".join(pick.choices(words, k=pick.choice([3, 8, 30, 49, 60])))) for n in range(25)]
    docs = []
    for n in range(80):
        passage = pick.choice(items)[1].split()
        for _ in range(pick.choice([0, 1, 1, 2])):
            passage[pick.randrange(len(passage))] = "changed"
        before, after = (pick.choices(words, k=pick.choice([0, 20])) for _ in range(2))
        docs.append((n, " ".join(before + passage + after).upper()))
    docs += [(900, None), (901, ""), (902, " \n"), (None, items[1][1]), (903, items[2][1]), (903, items[2][1])]
    wanted = Counter()
    for doc_id, text in docs:
        for item_id, item in items:
            doc = (text or "").lower().split()
            if doc and (best := _best(doc, item.split())) >= 0.8:
                wanted[doc_id, item_id, round(best, 6)] += 1
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = benchmark_passages(table, benchmark).collect()
    assert Counter((r["doc_id"], r["item_id"], round(r["similarity"], 6)) for r in found) == wanted

    clean = {r["doc_id"] for r in without_benchmark(table, benchmark).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _, _ in wanted if i is not None}
    assert benchmark_passages(no_docs, benchmark).count() == 0
    assert benchmark_passages(table, benchmark.where("false")).count() == 0
