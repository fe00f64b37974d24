"""Word and shingle hashes of whole batches of texts, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes are 64-bit, equal on every
machine and in every run, so tables of them can be stored and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(29))
    h = h * _U(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U(32))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte; 0 for white space, A-Z as a-z."""
    values = mix((np.arange(256, dtype=_U) + _U(1)) * _STEP)
    values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


_VALUES = _byte_values()
_BASE = _U(0x8CB92BA72F3D8DD7)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_SHORT_POWERS = _powers(1 << 12)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, bytes, offsets) of runs of texts of about SLICE_BYTES.

    A null text is empty. A single longer text comes whole, as its own slice.
    """
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    n = len(texts)
    if n == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin; a text's start also ends the word before."""
    solid = _VALUES[data] != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1]
    edges = edges[edges < len(data)]
    begins[edges] = solid[edges]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash per word, first word of each text and the end) of one slice."""
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, _U), bounds
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = _VALUES[data[starts[0] :]]
    top = int(spans.max())
    powers = _SHORT_POWERS if top <= len(_SHORT_POWERS) else _powers(top)
    return mix(np.add.reduceat(values * powers[place], starts - starts[0])), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash per run of ``size`` words, first shingle of each text and the end).

    A text of fewer words, but at least one, is a single shingle of all of them.
    """
    counts = np.diff(bounds)
    full = np.zeros(max(len(words) - size + 1, 0), dtype=_U)
    for j in range(size):
        full = full * _BASE + words[j : j + len(full)]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(per_text)])
    # The shingle that starts at each text's i-th word, for every text in turn.
    at = np.arange(firsts[-1]) - np.repeat(firsts[:-1], per_text) + np.repeat(bounds[:-1], per_text)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(full):
        out = full[np.minimum(at, len(full) - 1)]
    else:
        out = np.zeros(len(at), dtype=_U)
    for i in short:
        value = _U(0)
        for word in words[bounds[i] : bounds[i + 1]]:
            value = np.add(np.multiply(value, _BASE), word)
        out[firsts[i]] = np.add(value, _U(int(counts[i])))
    return mix(out), firsts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, _, data, offsets in text_slices(texts):
        shingles, firsts = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(shingles[a:b])
