"""The classifier sees no labels; the labelled documents measure it."""

from __future__ import annotations

from support import data_root
from tessera.llm.quality import NO_TEXT, good_documents, score_quality


def test_labelled_documents_are_told_apart(spark):
    folder = data_root() / "sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    rows = score_quality(docs).join(labels, "doc_id").select("quality", "label").collect()
    good = [r["quality"] > 0 for r in rows if r["label"] == 1]
    bad = [r["quality"] <= 0 for r in rows if r["label"] == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) >= 0.9 * len(bad)


def test_odd_rows_and_columns(docs, no_docs):
    scored = {r["doc_id"]: r["quality"] for r in score_quality(docs).collect()}
    assert len(scored) == docs.count()
    assert all(scored[i] == NO_TEXT for i in (300, 301, 302, 303))
    assert good_documents(docs).columns == docs.columns
    assert score_quality(no_docs).count() == good_documents(no_docs).count() == 0
