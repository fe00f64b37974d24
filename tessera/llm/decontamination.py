"""Passages of benchmark items in documents, found by fingerprints of windows.

A window as long as an item slides over every text. It gets a 128-bit SimHash:
each of its shingles votes on every bit as often as it occurs. Items are kept in
eight tables, one for each block of 16 bits, under every value that differs from
theirs in up to three bits. Two fingerprints within 31 bits of each other agree
that closely in at least one block, so a look at the eight tables misses none of
them. Finally the shingles themselves are compared.

Only windows with enough shingles of any item to be similar to one at all get a
fingerprint. Items travel to the tasks in blocks of bounded size, and each block
is one pass over the documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, shingle_hashes, text_slices, word_hashes

#: Items and characters of them that one pass compares with.
PASS_ITEMS = 2_000
PASS_CHARS = 8 << 20

BLOCKS = 8
BLOCK_BITS = 16
#: Any block may differ by this many bits: 8 * (3 + 1) - 1 = 31 in total.
BLOCK_RADIUS = 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1

#: Shingles whose votes are held at once, and windows compared at once.
STRETCH = 1 << 15

_U = np.uint64
_FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _votes(shingles: np.ndarray) -> np.ndarray:
    """A row of 128 votes, each 1 or -1, per shingle hash."""
    halves = np.stack([mix(shingles + _U(1)), mix(shingles + _U(2))], axis=1)
    bits = np.unpackbits(halves.view(np.uint8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Eight 16-bit blocks for each run of ``length`` shingles from ``starts``."""
    sums = np.zeros((len(shingles) + 1, BLOCKS * BLOCK_BITS), dtype=np.int32)
    np.cumsum(_votes(shingles), axis=0, out=sums[1:])
    bits = sums[starts + length] - sums[starts] > 0
    return np.packbits(bits, axis=1).view(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs of shingles, by their occurrences."""
    values, counts_a = np.unique(a, return_counts=True)
    others, counts_b = np.unique(b, return_counts=True)
    _, at, of = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts_a[at], counts_b[of]).sum())
    return shared / (len(a) + len(b) - shared)


class _Items:
    """The items of one pass: their shingles of ``words`` words, and the eight tables.

    Only items of exactly or, with ``longer``, at least so many words are held.
    """

    def __init__(self, ids: tuple[int | None, ...], texts: tuple[str, ...], words: int, longer: bool, least: float):
        self.words, self.least = words, least
        self.ids, self.shingles, sizes = [], [], []
        first = 0
        for _, end, data, offsets in text_slices(pa.array(texts, pa.string())):
            hashes, bounds = word_hashes(data, offsets)
            grams, firsts = shingle_hashes(hashes, bounds, words)
            for i in range(end - first):
                n = int(bounds[i + 1] - bounds[i])
                if n == words or (longer and n > words):
                    self.ids.append(ids[first + i])
                    self.shingles.append(grams[firsts[i] : firsts[i + 1]])
                    sizes.append(n)
            first = end
        self.sizes = np.array(sizes, dtype=np.int64)
        self.known = np.unique(np.concatenate([np.zeros(0, _U), *self.shingles]))
        # Most shingles of a text are told apart by 20 bits alone.
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.known >> _U(44)] = True
        blocks = [fingerprints(s, np.zeros(1, np.int64), len(s)) for s in self.shingles]
        self.prints = np.concatenate([np.zeros((0, BLOCKS), np.uint16), *blocks])
        near = [0]
        for n in range(1, BLOCK_RADIUS + 1):
            near += [sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), n)]
        flips = np.array(near, dtype=np.uint16)
        self.tables = []
        for b in range(BLOCKS):
            values = (self.prints[:, b, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))
            self.tables.append((starts, (order // len(flips)).astype(np.int32)))

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which of these shingles any item has."""
        out = self.hint[shingles >> _U(44)]
        at = np.flatnonzero(out)
        out[at] = np.isin(shingles[at], self.known)
        return out

    def near(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs within the radius, of items with ``size`` words."""
        pairs = []
        for b, (starts, items) in enumerate(self.tables):
            first, end = starts[prints[:, b]], starts[prints[:, b].astype(np.int64) + 1]
            counts = end - first
            window = np.repeat(np.arange(len(prints)), counts)
            item = items[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)]
            right = self.sizes[item] == size
            pairs.append(window[right] * len(self.ids) + item[right])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return window[apart <= RADIUS], item[apart <= RADIUS]

    def search(self, shingles: np.ndarray, n_words: int) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item."""
        held = np.concatenate([[0], np.cumsum(self.holds(shingles))])
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(self.sizes).tolist():
            # A text shorter than the item is a window as a whole.
            window_words = min(size, n_words)
            length = max(window_words - self.words + 1, 1)
            wanted = size - self.words + 1
            # Sharing s of a and b shingles, they are no more alike than s / (a + b - s).
            needed = self.least * (length + wanted) / (1 + self.least)
            starts = np.flatnonzero(held[length:] - held[:-length] >= needed - 1e-9)
            while len(starts):
                end = int(np.searchsorted(starts, starts[0] + STRETCH))
                part, starts = starts[:end], starts[end:]
                run = shingles[part[0] : part[-1] + length]
                window, item = self.near(fingerprints(run, part - part[0], length), size)
                for w, i in zip(part[window].tolist(), item.tolist(), strict=True):
                    like = similarity(shingles[w : w + length], self.shingles[i])
                    if like >= self.least and (i not in best or like > best[i][0]):
                        best[i] = (like, w, window_words)
        for i, (like, w, n) in best.items():
            yield i, w, n, like


@lru_cache(maxsize=2)
def _items(ids: tuple, texts: tuple, words: int, least: float) -> list[_Items]:
    """The items by the length of their shingles: those of fewer words are one each."""
    all_lengths = [_Items(ids, texts, n, n == words, least) for n in range(1, words + 1)]
    return [items for items in all_lengths if items.ids]


def _scan(ids: tuple, texts: tuple, words: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = _items(ids, texts, words, least)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for first, end, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = word_hashes(data, offsets)
                for items in by_length:
                    grams, firsts = shingle_hashes(hashes, bounds, items.words)
                    held = np.concatenate([[0], np.cumsum(items.holds(grams))])
                    for i in np.flatnonzero(held[firsts[1:]] > held[firsts[:-1]]).tolist():
                        found = items.search(grams[firsts[i] : firsts[i + 1]], int(bounds[i + 1] - bounds[i]))
                        rows += [(doc_ids[first + i], items.ids[k], w, n, like) for k, w, n, like in found]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"), r, strict=True)) for r in rows],
                schema=_ARROW,
            )

    return run


_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
        ("similarity", pa.float64()),
    ]
)


def _passes(items: DataFrame) -> Iterator[tuple[tuple[int | None, ...], tuple[str, ...]]]:
    """The items in blocks that hold no more than a pass may compare with."""
    rows = items.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, 1)):
        size = len(block[0]["text"])
        while len(block) < PASS_ITEMS and size < PASS_CHARS and (more := next(rows, None)):
            block.append(more)
            size += len(more["text"])
        yield tuple(r["item_id"] for r in block), tuple(r["text"] for r in block)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8
) -> DataFrame:
    """Which documents hold passages of which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; ids
    are whole numbers, and other columns are ignored. Returns a row per document
    and item with the place and ``similarity`` of the window that is most like the
    item, the first of equals. Similarity is the weighted Jaccard similarity of
    shingles of ``words`` words; an item of fewer words is one shingle. Null, empty and
    wordless texts match nothing, and repeated rows are reported once each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for ids, texts in _passes(items):
        found = found.union(docs.mapInArrow(_scan(ids, texts, words, least), _FOUND))
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item.

    Rows with a null id stay, as their matches can't be told apart.
    """
    found = benchmark_passages(docs, items, words, least).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in the ``documents`` table."""
    return benchmark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
