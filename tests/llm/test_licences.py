"""Licence notices against a plain search through the words."""

from __future__ import annotations

import random
import re

from tessera.llm.licences import NOTICES, REFERENCES, Notice, document_licences, find_licences

FOLD = {n: n + 32 for n in range(65, 91)}


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def _places(words, phrase):
    wanted = phrase.split()
    return [at for at in range(len(words)) if words[at : at + len(wanted)] == wanted]


def _texts():
    pick = random.Random(3)
    parts = [n.phrase for n in NOTICES] + "the license mit cc by nc version 2 3 gnu Ärger x".split()
    out = ["".join(pick.choice(parts) + pick.choice([" ", ", ", "\n", "-", " é "]) for _ in range(n % 40)) for n in range(120)]
    out += [None, "", "--", "Under THE Mit License", "under the mİt license", "cc-by-nc cc by nc", "nc by cc"]
    out += ["mit " * 20_000, "word " * 50_000 + "Apache License, Version 2.0"]
    return out


def test_every_place_of_every_phrase_is_found(spark):
    texts = _texts()
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(3, texts[3], "n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string, `a.b` int").repartition(3)
    found = find_licences(docs)
    assert found.columns == ["doc_id", "a.b", "n_words", "notices"]
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        words = _words(texts[row["doc_id"]])
        assert row["n_words"] == len(words)
        wanted = sorted((at, n.label, n.phrase) for n in NOTICES for at in _places(words, n.phrase))
        assert [(n["start"], n["label"], n["phrase"]) for n in row["notices"]] == wanted


def test_share_counts_the_words_that_usually_follow(spark):
    text = "Permission is hereby granted, free of charge, to any person obtaining one copy"
    rows = find_licences(spark.createDataFrame([(text,)], "text string")).collect()
    assert rows[0]["notices"][0]["share"] == 12 / 16


def test_columns_of_the_report(spark, tmp_path):
    texts = _texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_licences(spark, str(tmp_path)).collect():
        words = _words(texts[row["doc_id"]])
        short = [(at, r.label) for r in REFERENCES for at in _places(words, r.phrase)]
        starts = [at for at, _ in short]
        assert (row["n_words"], row["n_base"]) == (len(words), len(short))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in short}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == (row["labels"] != "")


def test_only_letters_of_ascii_are_folded(spark):
    texts = ["ASK first", "as\u212a first"]  # the second holds the Kelvin sign, no k
    found = find_licences(spark.createDataFrame([(t,) for t in texts], "text string"), [Notice("own", "ask first")])
    assert sorted(len(r["notices"]) for r in found.collect()) == [0, 1]


def test_no_documents(no_docs):
    assert find_licences(no_docs).count() == 0
