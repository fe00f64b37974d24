"""Fingerprints against exact sets of shingles, and edited copies against Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm.fingerprints import (
    containment,
    distinct_shingles,
    fingerprint,
    merged,
    resemblance,
    with_edited_copies,
)


def test_estimates_are_near_the_exact_figures(spark):
    words = [f"w{n}" for n in range(6000)]
    # 5996 shingles of which the second text lacks a third.
    table = spark.createDataFrame([(" ".join(words), " ".join(words[2000:]))], "a string, b string")
    a, b = fingerprint(F.col("a"), 512), fingerprint(F.col("b"), 512)
    row = table.select(
        resemblance(a, b, 512), containment(a, b, 512), distinct_shingles(a, 512), merged(a, b, 512) == a
    ).first()
    assert row[0] == pytest.approx(3996 / 5996, abs=0.07)
    assert row[1] == pytest.approx(3996 / 5996, abs=0.12)
    assert row[2] == pytest.approx(5996, rel=0.15)
    assert row[3]


def test_short_texts_are_exact(spark):
    table = spark.createDataFrame([("a b c d e f g", "b c d e f g h"), ("a b", "a b"), (None, "x")], "a string, b string")
    rows = table.select(resemblance(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    assert [r[0] for r in rows] == [pytest.approx(2 / 4), 1.0, 0.0]


def test_edited_copies(docs, texts, no_docs):
    ordered = sorted((i, t or "") for i, t in texts)
    wanted = {}
    for at, (i, text) in enumerate(ordered):
        following, n = ordered[(at + 1) % len(ordered)][1], len(text) // 4
        wanted[i] = text[: len(text) - n] + following[:n]
    found = with_edited_copies(docs).collect()
    assert {r["doc_id"]: r["edited_text"] for r in found} == wanted
    assert with_edited_copies(no_docs).count() == 0


def test_repeated_and_null_ids(spark):
    rows = [(1, "a a a a"), (2, "cccc"), (2, "bbbb"), (None, "dddd")]
    found = with_edited_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["edited_text"]) for r in found) == [
        (0, "ddd"), (1, "a a a b"), (2, "bbba"), (2, "ccca"),
    ]
