"""The manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import manifest
from tessera.llm.manifest import build_manifest, document_manifest, root_of

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, path string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root, and per leaf the (before, after) on each level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)
                for leaf in under[i]:
                    paths[leaf].append(sides)
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def _expected(rows):
    sources = defaultdict(list)
    for row in sorted(rows):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in sources[s]]) for s in names}
    root, tops = _tree([trees[s][0] for s in names])
    for s, top in zip(names, tops, strict=True):
        for row, path in zip(sources[s], trees[s][1], strict=True):
            seen = list(row)
            if zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                seen[4] = row[4].replace("\n", "")
            node = _leaf(seen)
            for before, after in path + top:
                node = _hash(before, node, after)
            proof = _hash(*(b + a for b, a in path + top))
            yield row[0], _leaf(row), trees[s][0], root, proof, node, node == root


def _made_up_rows():
    rows = [(n * 7 % 3001, "big", "de", n, f"line {n}\nä" * (n % 3)) for n in range(3001)]
    sizes = {"Z": 1, "a": 2, "É": 3, "": 4, "~": 10, "m": 730, None: 28}
    for number, (source, n) in enumerate(sizes.items(), 1):
        rows += [(10_000 * number + i, source, None, None, None if i % 2 else "x\n") for i in range(n)]
    return rows


def test_matches_trees_built_in_python(spark, tmp_path):
    rows = _made_up_rows()
    spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(_expected(rows))
    assert {r[6] for r in found} == {True, False}


def test_more_levels_than_one_block_holds(spark, monkeypatch):
    # Blocks of one level each, so that trees of every size span several rounds.
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "WIDTH", 3)
    for size in (1, 3, 4, 10, 28):
        leaves = [_hash(str(n)) for n in range(size)]
        rows = spark.createDataFrame(list(enumerate(leaves)), "order long, leaf string")
        found = build_manifest(rows.select(F.lit("s").alias("source"), "*", F.struct("order").alias("record"))).collect()
        root, paths = _tree(leaves)
        assert {(r["record"]["order"], r["root"], tuple(map(tuple, r["path"]))) for r in found} == {
            (n, root, tuple(path)) for n, path in enumerate(paths)
        }


def test_repeated_rows_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "order long, leaf string")
    rows = rows.select(F.lit(None).cast("string").alias("source"), "*", F.lit(1).alias("record"))
    found = build_manifest(rows)
    assert found.where(root_of(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
    assert found.where("source is null and root = subroot").count() == 3
    assert build_manifest(rows.where("false")).count() == 0
