"""Token sequences of bounded length, packed in document order.

Documents are joined into one stream of ids, each followed by an end id, and the
stream is cut into sequences. Dynamic programming chooses the cuts: ends of
documents cost nothing, ends of sentences little, other places more, and every
id by which a sequence falls short of the full length costs one. The best cut
before each candidate comes from a queue that keeps only candidates which can
still win, so the work is in proportion to the number of candidates.

Each task packs the rows it reads in the order it reads them and carries what is
left from one stretch of the stream to the next, so memory does not grow with
the input, and only its last sequence is left short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import default_vocabulary, encoder

#: Ids that are cut together, and the places offered where no sentence ends.
STRETCH = 1 << 20
PLAIN_GAP = 24

#: What a cut costs, in ids of padding.
SENTENCE_COST = 2
PLAIN_COST = 8

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """The cheapest cuts of a stream into sequences of at most ``length`` ids.

    ``places`` ascend from 0 to the end of the stream, at most ``length`` apart;
    ``costs`` holds what a cut at each costs. Returns the chosen places, 0 and the
    end included.
    """
    where, price = places.tolist(), costs.tolist()
    before = [0] * len(where)
    # (least cost up to a place + the place, number of the place): ascending.
    waiting = deque([(0, 0)])
    for j in range(1, len(where)):
        at = where[j]
        while at - where[waiting[0][1]] > length:
            waiting.popleft()
        least, before[j] = waiting[0]
        total = least + length + price[j]
        while waiting and waiting[-1][0] >= total:
            waiting.pop()
        waiting.append((total, j))
    path, j = [len(where) - 1], len(where) - 1
    while j:
        j = before[j]
        path.append(j)
    return places[np.array(path[::-1])]


def candidates(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and their costs.

    ``sentence_end`` says for every id whether its text ends a sentence.
    """
    soft = np.union1d(np.flatnonzero(sentence_end[ids]) + 1, np.append(doc_ends, [0, len(ids)]))
    gaps = np.diff(soft)
    wide = np.flatnonzero(gaps > PLAIN_GAP)
    extra = (gaps[wide] - 1) // PLAIN_GAP
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    plain = np.repeat(soft[wide], extra) + steps * PLAIN_GAP
    places = np.union1d(soft, plain)
    costs = np.full(len(places), SENTENCE_COST)
    costs[np.searchsorted(places, plain)] = PLAIN_COST
    costs[np.searchsorted(places, doc_ends)] = 0
    return places, costs


class _Stream:
    """Documents whose ids are not yet in a finished sequence."""

    def __init__(self, length: int, end_id: int, vocabulary: str, first_sequence: int):
        self.length, self.end_id = length, end_id
        self.encoder = encoder(vocabulary)
        last = [token[-1:] for token in map(self.encoder.decode_single_token_bytes, range(self.encoder.n_vocab))]
        self.sentence_end = np.isin(np.array(last), [b".", b"!", b"?", b"\n"])
        self.sentence_end = np.append(self.sentence_end, np.zeros(max(0, end_id + 1 - len(last)), bool))
        self.sequence = first_sequence
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, ids before the rest, all ids
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        ids = self.encoder.encode_to_numpy(text or "", allowed_special="all").astype(np.uint32)
        ids = np.append(ids, np.uint32(self.end_id))
        self.parts.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.size += len(ids)

    def cut(self, last: bool) -> pa.RecordBatch:
        """The pieces of all finished sequences; without ``last``, the end of the
        stream is kept to be cut again with what follows."""
        ids = np.concatenate(self.parts)
        starts = np.array([d[1] for d in self.docs])
        totals = np.array([d[2] for d in self.docs])
        doc_ends = np.cumsum(totals - starts)
        cuts = best_cuts(*candidates(ids, doc_ends, self.sentence_end), self.length)
        if not last:
            cuts = cuts[: max(len(cuts) - 4, 2)]
        done = int(cuts[-1])
        doc_firsts = np.append(0, doc_ends[:-1])
        edges = np.union1d(cuts, doc_ends[doc_ends < done])
        begins, ends = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_ends, begins, side="right")
        sequence = np.searchsorted(cuts, begins, side="right") - 1
        names = [self.docs[i][0] for i in doc]
        offsets = pa.py_buffer((edges * 4).astype(np.int64))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(ids)]
        ).cast(pa.binary())
        out = pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.int64()),
                pa.array(starts[doc] + begins - doc_firsts[doc]),
                pa.array(ends - begins),
                pieces,
                pa.array(totals[doc]),
                pa.array(self.sequence + sequence),
                pa.array(begins - cuts[sequence]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts) - 1
        open_docs = int(np.searchsorted(doc_ends, done, side="right"))
        rest = self.docs[open_docs:]
        if rest:
            doc_id, start, total = rest[0]
            rest[0] = (doc_id, start + max(0, done - int(doc_firsts[open_docs])), total)
        self.docs, self.parts, self.size = rest, [ids[done:]], len(ids) - done
        return out


def pack(docs: DataFrame, length: int, end_id: int, vocabulary: str) -> DataFrame:
    """Every document as pieces of packed sequences of at most ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty, so just the end id); other
    columns are ignored. A piece holds ``length`` ids of one document after its
    first ``start``, at ``offset`` of sequence ``sequence_id``; ``ids`` are unsigned
    32-bit little-endian. A special token's string in a text becomes its id. Every id is in exactly one piece. ``doc_tokens`` counts
    the document's ids with the end id. Repeated rows are packed once each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(length, end_id, vocabulary, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                stream.add(doc_id.as_py(), text.as_py())
                if stream.size >= STRETCH:
                    yield stream.cut(last=False)
        if stream.size:
            yield stream.cut(last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def packed_documents(
    spark: SparkSession, data_dir: str, length: int = 2048, end_id: int = 1
) -> DataFrame:
    """The pieces of the ``documents`` table in sequences of 2048 ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack(docs, length, end_id, default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
