"""Packed ids against the vocabulary's own encoder, and cuts against all choices."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import best_cuts, pack, packed_documents
from tessera.llm.tokens import default_vocabulary, encoder


def test_every_id_is_in_one_piece(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, 256, 1, default_vocabulary()).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["length"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = encoder(default_vocabulary()).encode_ordinary
    for i, text in texts:
        ids = np.array([*encode(text or ""), 1], dtype="<u4")
        parts = sorted(pieces[i])
        assert b"".join(p[1] for p in parts) == ids.tobytes()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[2] for p in parts[:-1])]).tolist()
        assert {p[3] for p in parts} == {len(ids)}
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(n for held in sequences.values() for _, n in held)
    assert total >= 0.95 * 256 * len(sequences)


def test_ids_are_those_of_the_published_tokenizer(spark, docs, texts, tmp_path):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*texts[:90], (900, "one<|endoftext|> two<|endoftext|"), (901, "<|endoftext|>"), (902, " \n\n  it's 3.5% ñ")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    wanted = {i: [*whole.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts}
    for r in packed_documents(spark, str(tmp_path)).collect():
        part = wanted[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r["doc_tokens"] == len(wanted[r["doc_id"]])


def test_cuts_cost_the_least():
    draw = np.random.default_rng(2)
    for _ in range(30):
        places = np.unique(np.append(np.cumsum(draw.integers(1, 5, 25)), 0))
        costs = draw.integers(0, 6, len(places))
        least = [0.0]
        for j in range(1, len(places)):
            options = [i for i in range(j) if places[j] - places[i] <= 10]
            least.append(min(least[i] + 10 - (places[j] - places[i]) for i in options) + costs[j])
        cuts = best_cuts(places, costs, 10)
        steps = np.diff(cuts)
        assert steps.max() <= 10
        assert (10 - steps).sum() + costs[np.isin(places, cuts[1:])].sum() == least[-1]


def test_empty_table(no_docs):
    assert pack(no_docs, 256, 1, default_vocabulary()).count() == 0
