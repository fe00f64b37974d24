"""Lengths of documents in flat id files written by the test."""

from __future__ import annotations

import numpy as np

from tessera.llm.token_counts import document_lengths


def test_lengths_across_blocks(spark, tmp_path):
    draw = np.random.default_rng(4)
    wanted = {}
    for name in ("a", "b", "c"):
        ids = draw.integers(0, 6, 500).astype("<u2")
        ids = np.append(ids, [0, 0, 3] if name == "a" else [2, 0]).astype("<u2")
        (tmp_path / name).write_bytes(ids.tobytes() + (b"x" if name == "c" else b""))
        ends = np.flatnonzero(ids == 0).tolist()
        closed = [True] * len(ends)
        if ends[-1] + 1 < len(ids):
            ends, closed = [*ends, len(ids)], [*closed, False]
        firsts = [0, *(e + 1 for e in ends[:-1])]
        for n, (first, end, whole) in enumerate(zip(firsts, ends, closed, strict=True)):
            wanted[name, n] = (first, end - first, whole)
    (tmp_path / "none").write_bytes(b"")
    (tmp_path / "open").write_bytes(np.ones(100, "<u2").tobytes())
    wanted["open", 0] = (0, 100, False)
    for block in (7, 64, 1 << 20):
        found = document_lengths(spark, str(tmp_path), 0, block_bytes=block).collect()
        got = {(r["path"].rsplit("/")[-1], r["document"]): (r["first"], r["n_tokens"], r["closed"]) for r in found}
        assert got == wanted and len(found) == len(wanted)
