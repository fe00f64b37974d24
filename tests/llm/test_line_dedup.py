"""Lines that stay, against a count in Python."""

from __future__ import annotations

from collections import defaultdict

from tessera.llm.line_dedup import drop_shared_lines

FOLD = {n: n + 32 for n in range(65, 91)}


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)


def test_shared_lines_stay_in_the_smallest_id(docs, texts):
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(i)
    wanted = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or min(holders[_key(x)]) == i]
        wanted[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == wanted
    assert any(dropped for _, _, dropped in wanted.values())


def test_rows_without_id_and_repeated_rows(spark, no_docs):
    rows = [(None, "the same long line"), (4, "the same long line"), (4, "the same long line"), (5, "the same long line")]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in found) == [(0, 0), (4, 0), (4, 0), (5, 1)]
    assert drop_shared_lines(no_docs).count() == 0


def test_whole_copies_keep_their_lines(spark):
    a, b = ([f"{name} has line {n}" for n in range(5)] for name in "ab")
    texts = [a, b, [*a[:4], "changed here", "", "x"], [*a[:2], *b[:2], "the last is own"]]
    docs = spark.createDataFrame([(n, "\n".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_shared_lines(docs, whole_copies=0.6).collect()}
    assert found[2] == ("\n".join(texts[2]), 0) and found[3] == ("the last is own", 4)


def test_equal_documents_of_very_many_lines(spark):
    text = "\n".join(f"line number {n}" for n in range(100_000))
    rows = drop_shared_lines(spark.createDataFrame([(1, text), (2, text + "\nmore")], "doc_id long, text string"))
    assert {r["doc_id"]: (len(r["text"]), r["n_dropped"]) for r in rows.collect()} == {1: (len(text), 0), 2: (4, 100_000)}


def test_very_common_line_is_split_over_tasks(spark):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    rows = spark.range(40_000).selectExpr("id as doc_id", "concat('own line number ', id, '\n', 'a very common line') as text")
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        found = drop_shared_lines(rows.repartition(16))
        assert found.where("n_dropped = 1").count() == 39_999
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
