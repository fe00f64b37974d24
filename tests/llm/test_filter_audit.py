"""Every order of the filters, applied one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tessera.llm.filter_audit import audit_orders, document_filter_audit


def _made_up_documents():
    pick = random.Random(11)
    rows = []
    for n in range(160):
        words = [f"w{pick.randrange(200 if n % 3 else 12)}" for _ in range(pick.choice([3, 49, 50, 80]))]
        text = pick.choice([" ", "\n", "\t "]).join(words)
        rows.append((n, text.upper() if n % 7 == 0 else text + "#" * (n % 5 == 0), pick.choice(["a", "b", "Ä", None])))
    texts = [t for _, t, _ in rows]
    rows += [(1000 - n, pick.choice(texts[:20]), pick.choice(["a", "b"])) for n in range(60)]
    rows += [(2000, None, "a"), (2001, "", "b"), (2002, " ", "b"), (2003, "x" * 100_000, "only"), (2004, "", "")]
    return rows


def _fails(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        yield i, source or "", failed + "E" * (first[text] < i)


def test_matches_applying_the_filters_one_by_one(spark, tmp_path):
    rows = _made_up_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 3]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}

    wanted, shapley = {}, Counter()
    documents = list(_fails(rows))
    for part in {source for _, source, _ in documents}:
        own = [(i, failed) for i, source, failed in documents if source == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                fails = sum(letter in failed for _, failed in own)
                alone = sum(letter == failed for _, failed in own)
                shapley[part, letter] += len(gone)
                wanted[part, order, step] = (
                    len(left), len(gone), fails - len(gone), alone, len(good & set(gone)), len(toxic & set(gone))
                )
    found = document_filter_audit(spark, str(tmp_path))
    assert found.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    ]
    got = found.collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == wanted and len(got) == len(wanted)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in got)


def test_ids_that_repeat_or_are_missing(spark, tmp_path):
    rows = [(None, "#"), (1, "#"), (1, "#"), (2, "$"), (2, "$"), (3, "$")]
    spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    steps = document_filter_audit(spark, str(tmp_path)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"], r["good_lost"]) for r in steps] == [(3, 3, 0)]


def test_no_documents_and_other_filters(spark):
    schema = "part string, failed int, documents long"
    assert audit_orders(spark.createDataFrame([], schema), "XY").count() == 0
    rows = audit_orders(spark.createDataFrame([(None, 3, 4), ("", 1, 2), ("", 0, 5)], schema), "XY").collect()
    got = {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["shapley"]) for r in rows}
    assert got == {("XY", 1): (5, 6, 0, 8), ("XY", 2): (5, 0, 4, 4), ("YX", 1): (7, 4, 0, 4), ("YX", 2): (5, 2, 4, 8)}
