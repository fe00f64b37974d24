"""All stages over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = stage(spark, before, small_dir).checkpoint()
        assert kept.columns == docs.columns
        assert 0.7 * before.count() <= kept.count() <= before.count(), name
    good = docs.join(labels, "doc_id", "left_semi").count()
    assert kept.join(labels, "doc_id", "left_semi").count() >= 0.8 * good


def test_whole_run_packs_what_is_left(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
    assert pieces.select("doc_id").distinct().count() > 100


def test_copy_with_four_fifths_of_the_five_word_runs_goes(spark):
    words = [f"w{n}" for n in range(50)]
    # One changed word of 50 leaves 41 of 51 runs of five words, 80.4 %, but only 84.3 % of those of four.
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]]), " ".join(words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_no_copy_and_no_empty_text_is_left_to_pack(spark, small_dir):
    """Copies of the table's texts, whole or with a changed word, go. The few exceptions are copies of
    documents that lost many lines to others themselves."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("char_length(text) > 300")
    copies = docs.selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "n_chars")
    near = docs.selectExpr("doc_id + 2000000 as doc_id", "regexp_replace(text, '[^ ]+$', 'other')", "lang", "source", "n_chars")
    kept = docs.union(copies).union(near)
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, small_dir).checkpoint()
    assert kept.where("trim(text) = '' or text is null").count() == 0
    assert kept.where("doc_id >= 1000000").count() <= 0.02 * 2 * docs.count()
    assert kept.count() > 100


def test_odd_tables(spark, docs, no_docs, small_dir):
    wide = docs.selectExpr("*", "'de' as lang", "'s' as source", "cast(null as bigint) as n_chars")
    kept, none = wide, wide.where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept, none = (stage(spark, t, small_dir).checkpoint() for t in (kept, none))
        assert kept.columns == none.columns == wide.columns and none.count() == 0
    assert kept.where("text is null or text = ''").count() == 0
