"""A quality classifier that needs no labels: rules vote, and a scorer learns from them.

Six overlapping rules look at a text's symbols, capitals, repeated words (at once and
at short distance), word endings and function words, and each votes for it, against it or not at all. Expectation-
maximisation over all documents estimates how often each rule is right. That
gives every combination of votes a probability, from which a logistic scorer of
hashed features learns: the text's runs of three bytes, and how far each rule's
measure went. The scorer then judges every document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.columns import map_batches
from tessera.llm.words import mix, text_slices, word_hashes, word_starts

#: Documents from which the scorer learns, at most.
SAMPLE = 4_000

#: Numbers that hashed features share.
BUCKETS = 1 << 11

#: Votes are written as one number in base 3: 0 against, 1 none, 2 for.
RULES = ("symbols", "capitals", "repeats", "echoes", "endings", "function words")

#: Frequent words without meaning of their own: English, German, French, Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it with as was on are be this from or an by at not"
    " der die das und ist ein eine zu den dem des von mit sich nicht auf für als auch im"
    " le la les et un une du de en est que qui dans pour par sur au pas ce se"
    " el los las del y una con no su para es por lo"
).split()

#: Score of a text without words.
NO_TEXT = -30.0

_U = np.uint64
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SYMBOL = np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~"))
_ODD_END = ~_LETTER & ~np.isin(_BYTES, list(b"0123456789.,;:?'\")"))


def _word_values(words: Sequence[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.unique(word_hashes(data, np.array([0, len(data)]))[0])


_FUNCTION = _word_values(FUNCTION_WORDS)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of words, a share from 0 to 1 for each rule) of the texts of a slice."""
    starts = word_starts(data, offsets)
    hashes, bounds = word_hashes(data, offsets)
    n = np.diff(bounds)
    # A word ends before white space, or where its text does.
    solid = ~np.isin(data, list(b" \t\n\x0b\x0c\r"))
    ends = np.flatnonzero(solid & ~np.append(solid[1:], False))
    if len(ends) < len(starts):
        last = np.unique(offsets[1:][offsets[1:] > offsets[:-1]]) - 1
        ends = np.union1d(ends, last[solid[last]])
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], n)
    again, echo = np.zeros((2, len(hashes)), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (place[1:] > 0)
    echo[2:] = (hashes[2:] == hashes[:-2]) & (place[2:] > 1)
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(_per_text(_LETTER[data], offsets), 1)
    words = np.maximum(n, 1)
    shares = [
        _per_text(_SYMBOL[data], offsets) / size,
        _per_text(_CAPITAL[data], offsets) / letters,
        _per_text(again, bounds) / words,
        _per_text(echo, bounds) / words,
        _per_text(_ODD_END[data[ends]], bounds) / words,
        _per_text(np.isin(hashes, _FUNCTION) & ~again, bounds) / words,
    ]
    return n, np.stack(shares, axis=1)


def votes(n: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A vote for each text and rule: 0 against, 1 none, 2 for."""
    some, many = n >= 5, n >= 20
    symbols, capitals, repeats, echoes, endings, function = shares.T
    return np.stack(
        [
            np.where(symbols > 0.03, 0, np.where(symbols < 0.01, 2, 1)),
            np.where(some, np.where(capitals > 0.3, 0, np.where(capitals < 0.15, 2, 1)), 1),
            np.where(some, np.where(repeats > 0.2, 0, np.where(repeats < 0.05, 2, 1)), 1),
            np.where(some, np.where(echoes > 0.2, 0, np.where(echoes < 0.1, 2, 1)), 1),
            np.where(endings > 0.2, 0, np.where(endings < 0.05, 2, 1)),
            np.where(function > 0.05, 2, np.where(many & (function < 0.01), 0, 1)),
        ],
        axis=1,
    )


def _code(cast: np.ndarray) -> np.ndarray:
    return cast @ 3 ** np.arange(len(RULES))


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            n, shares = measures(data, offsets)
            codes, counts = np.unique(_code(votes(n, shares))[n > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["votes", "n"])


def estimate_quality(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """The probability of good text for each of all possible codes of votes.

    Rules err independently given the truth. They start as right in 8 of 10 votes,
    which counts as much as ten documents.
    """
    cast = np.arange(3 ** len(RULES))[:, None] // 3 ** np.arange(len(RULES)) % 3
    n = np.zeros(len(cast))
    n[list(counts)] = list(counts.values())
    against, for_it = (cast == 0).astype(float), (cast == 2).astype(float)
    # Chance of a vote for the text, by its truth: bad, good.
    praise, share = np.tile([[0.2], [0.8]], len(RULES)), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + for_it @ np.log(praise[1] / praise[0])
        odds += against @ np.log((1 - praise[1]) / (1 - praise[0]))
        good = 1 / (1 + np.exp(-odds))
        for truth, chance in enumerate((1 - good, good)):
            weight = n * chance
            votes_for, all_votes = weight @ for_it, weight @ (for_it + against)
            praise[truth] = (votes_for + (2, 8)[truth]) / (all_votes + 10)
        share = (n @ good + 1) / (n.sum() + 2)
    return good


def _levels(n: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A hashed feature for each rule: which eighth-like range its measure is in."""
    level = np.searchsorted([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7], shares).astype(_U)
    level += np.arange(len(RULES), dtype=_U) * _U(8) + _U(64) * (n >= 20).astype(_U)[:, None]
    return (mix(level + _U(1)) >> _U(53)).astype(np.int64)


def _runs(data: np.ndarray) -> np.ndarray:
    """A hashed feature for every run of three bytes."""
    d = data.astype(np.uint32)
    value = (d[:-2] << np.uint32(16)) + (d[1:-1] << np.uint32(8)) + d[2:]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(21)


def _run_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each text's runs; a text of one or two bytes has none."""
    return offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])


def _learnable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes and features of each text: share per bucket, as 32-bit floats."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            n, shares = measures(data, offsets)
            codes, levels = _code(votes(n, shares)), _levels(n, shares)
            runs = _runs(data) if len(data) > 2 else np.zeros(0, np.uint32)
            rows = []
            for i, (a, b) in enumerate(zip(*_run_bounds(offsets), strict=True)):
                row = np.bincount(runs[a:b], minlength=BUCKETS) / max(b - a, 1)
                np.add.at(row, levels[i], 1.0)
                rows.append(row.astype("<f4").tobytes())
            chosen = np.flatnonzero(n > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[chosen]), pa.array([rows[i] for i in chosen], pa.binary())],
                names=["votes", "features"],
            )


def fit_scorer(features: np.ndarray, wanted: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic scorer for these probabilities."""
    if not len(features):
        return np.zeros(BUCKETS), 0.0
    scale = 1 / (features.std(axis=0) + 1e-3)
    middle = features.mean(axis=0)
    x = ((features - middle) * scale).astype(np.float32)
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    pace, bias_pace = np.full(x.shape[1], 1e-8, np.float32), 1e-8
    for _ in range(rounds):
        miss = (wanted - 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))).astype(np.float32)
        slope = miss @ x / np.float32(len(x)) - np.float32(1e-3) * weights
        pace += slope**2
        weights += np.float32(0.05) * slope / np.sqrt(pace)
        bias_pace += miss.mean() ** 2
        bias += 0.05 * miss.mean() / np.sqrt(bias_pace)
    raw = weights * scale
    return raw, float(bias - middle @ raw)


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The log-odds of good text; ``NO_TEXT`` where there are no words."""
    out = [np.zeros(0)]
    for _, _, data, offsets in text_slices(texts):
        n, shares = measures(data, offsets)
        runs = _runs(data) if len(data) > 2 else np.zeros(0, np.uint32)
        first, end = _run_bounds(offsets)
        sums = np.concatenate([[0.0], np.cumsum(weights[runs])])
        first, end = np.minimum(first, len(runs)), np.minimum(end, len(runs))
        own = (sums[end] - sums[first]) / np.maximum(end - first, 1)
        out.append(np.where(n > 0, own + weights[_levels(n, shares)].sum(axis=1) + bias, NO_TEXT))
    return np.concatenate(out)


def fit_to(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """The scorer's weights and intercept for the texts of ``docs``.

    The rules' reliabilities come from all documents and the weights from at most
    ``sample``, picked by a hash of their text.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_votes, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    counts = {r["votes"]: r["n"] for r in counted.collect()}  # one row for each of 729 codes at most
    good = estimate_quality(counts)

    # A little less than the limit, so that which texts are picked doesn't depend on how they are
    # stored: only copies of one text, which are picked together, can exceed it.
    share = min(1.0, 0.95 * sample / max(sum(counts.values()), 1))
    spread = (F.shiftrightunsigned(F.xxhash64("text"), 11).cast("double") / float(1 << 53)) < share
    rows = texts.where(spread).mapInArrow(_learnable, "votes long, features binary").limit(sample).collect()
    features = np.frombuffer(b"".join(bytes(r["features"]) for r in rows), "<f4").reshape(-1, BUCKETS)
    return fit_scorer(features, good[[r["votes"] for r in rows]] if rows else np.zeros(0))


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a ``quality`` column: the log-odds that a text is good prose.

    ``docs`` needs ``text``; a column called ``quality`` is replaced and all others
    stay. A null text is empty, and a text without words gets the lowest score.
    Equal texts get equal scores.
    """
    weights, bias = fit_to(docs, sample)
    others = [c for c in docs.columns if c != "quality"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column("text"), weights, bias)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(scores)], names=[*others, "quality"]
            )

    kept = docs.select(*(F.col(f"`{c}`") for c in others))
    return map_batches(kept, run, StructType([*kept.schema, StructField("quality", DoubleType())]))


def good_documents(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without those that the classifier takes for bad text, or that have no words."""
    weights, bias = fit_to(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column("text"), weights, bias) > 0))

    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table's scores, and which documents to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality", (F.col("quality") > 0).alias("keep"))
