"""Groups of similar documents, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import re

import numpy as np

from tessera.llm.ngram_join import close_groups, one_of_each_group, signatures, similar_components
from tessera.llm.prefix_tree import linked_groups


def _set(text: str | None) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", folded)
    return {tuple(words[n : n + 4]) for n in range(max(1, len(words) - 3))} if words else set()


def _components(texts) -> dict[int, tuple[int, int]]:
    sets = {i: _set(t) for i, t in texts}
    top = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = {i: low if t == high else t for i, t in top.items()}
    return {i: (len(sets[i]), top[i]) for i in sets}


def test_components_match_all_pairs(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_components(docs).collect()}
    assert got == _components(texts)


def test_one_of_each_group_stays(docs, texts):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {top for _, top in _components(texts).values()}


def test_repeated_rows_null_ids_and_empty_tables(spark, no_docs):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "A b c d e")]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert similar_components(no_docs).count() == 0


def test_prefix_tree_finds_all_links():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(30):
        base = draw.choice(5000, 60, replace=False)
        for _ in range(4):
            sets.append(np.unique(np.append(np.delete(base, draw.integers(0, 60, 4)), draw.integers(0, 5000, 3))))
    sets = [np.array(s, dtype=np.uint64) for s in {tuple(s.tolist()) for s in sets}]
    group = linked_groups(sets, 85)
    top = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            top = [top[a] if t == top[b] else t for t in top]
    pairs = list(itertools.combinations(range(len(sets)), 2))
    assert [group[a] == group[b] for a, b in pairs] == [top[a] == top[b] for a, b in pairs]


def test_signatures_part_sets_that_only_share_some_elements():
    draw = np.random.default_rng(6)
    shared = draw.integers(0, 2**64, 5000, dtype=np.uint64)
    sets = []
    for size in draw.integers(20, 3000, 60):
        # Half of every set is common to all; each has a near copy of its own.
        own = np.append(shared[: size // 2], draw.integers(0, 2**64, size - size // 2, dtype=np.uint64))
        sets += [own, np.append(own[size // 20 :], draw.integers(0, 2**64, size // 30, dtype=np.uint64))]
    sets.sort(key=len)
    firsts = np.cumsum([0] + [len(s) for s in sets])
    group = close_groups(np.diff(firsts), signatures(np.concatenate(sets), firsts), 85)
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            assert group[a] == group[b]
    assert np.unique(group, return_counts=True)[1].max() <= 8
