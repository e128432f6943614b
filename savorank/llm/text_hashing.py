"""Vectorised words, word hashes and word shingles over the text buffers of Arrow columns.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. Everything works on
the UTF-8 bytes of a whole Arrow batch with NumPy, so no Python object is made for a word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RANDOM = np.random.default_rng(20240229)
#: A random 64-bit value for each byte, and the same with A-Z valued as a-z.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser, a bijection)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never crosses from one text into the next."""
    inner = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inner[:-1]
    starts = np.flatnonzero(inner & (before | cut[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~inner[1:]
    ends = np.flatnonzero(inner & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte span; starts and ends must both ascend. Works in blocks of bounded size."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        a = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, a + _BLOCK, "right")))
        length = int(ends[last - 1]) - a
        up, down = _powers(max(_BLOCK, 1 << length.bit_length()) + 1)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(values[data[a:a + length]] * up[:length], out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of the texts' words among them."""
    data, offsets = text_buffer(column)
    starts, ends, texts = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, FOLDED_VALUES if fold_case else BYTE_VALUES)
    return hashes, np.searchsorted(texts, np.arange(len(offsets)))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words (runs may cross texts; callers leave those out)."""
    n = max(0, len(words) - width + 1)
    total = np.full(n, width, np.uint64)
    for place in range(width):
        total += words[place:place + n] * _PLACES[place]
    return mix(total)


def shingle_sets(column: pa.Array, width: int, fold_case: bool = True) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; without words the set is empty.
    """
    words, offsets = word_hashes(column, fold_case)
    windows = window_hashes(words, width)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(windows[a:b - width + 1]))
        else:
            sets.append(window_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets
