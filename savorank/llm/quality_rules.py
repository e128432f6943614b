"""Quality rules for documents: simple counts, and repetition measured with a suffix array.

The suffix array of a text's words gives, by common-prefix intervals, every maximal repeated run of
words. The runs' spans are united. A text fails when they cover too much of it or when one run is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savorank.llm.suffix_array import suffix_array
from savorank.llm.text_hashing import mix, span_hashes, text_buffer, window_hashes, word_spans
from savorank.llm.text_hashing import BYTE_VALUES

#: A repeated run of words counts from this length on.
REPEAT_WORDS = 5
#: Limits: percent of the words that repeated runs may cover, and words in the longest one.
MOST_COVERED, LONGEST_REPEAT = 40, 100

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]
_CHUNK = 1 << 19


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have a key that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def text_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``MEASURES`` of each text, as arrays."""
    starts, ends, texts = word_spans(data, offsets)
    words = np.searchsorted(texts, np.arange(len(offsets)))
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    chars = in_word & ((data & 0xC0) != 0x80)

    opens = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    opens = opens[opens < len(data)]
    closes = np.append(opens[1:], len(data))
    closes = closes - ((data[closes - 1] == 10) if len(closes) else 0)
    worded = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    opens, closes = opens[worded], closes[worded]
    line_text = np.searchsorted(offsets, opens, "right") - 1
    lines = span_hashes(data, opens, closes) ^ mix(line_text.astype(np.uint64))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True

    own = span_hashes(data, starts, ends, BYTE_VALUES) ^ mix(texts.astype(np.uint64))
    windows = np.flatnonzero(texts[2:] == texts[:-2]) if len(texts) > 2 else np.zeros(0, np.int64)
    windows = windows[_repeated(window_hashes(own, 3)[windows])] if len(windows) else windows
    repeat_words = _covered(windows, np.full(len(windows), 3), len(own))

    array, shared = suffix_array(own, words)  # own differs between texts, so repeats lie within one text
    deepest = np.maximum(shared, np.append(shared[1:], 0))  # the deeper of the two intervals around a suffix
    deep = deepest >= REPEAT_WORDS
    longest = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(longest, texts[array[deep]], deepest[deep])
    covered = _covered(array[deep], deepest[deep], len(own))
    return [np.diff(words), _per_text(chars, offsets), _per_text(SYMBOLS[data], offsets),
            np.bincount(line_text[~first], minlength=len(offsets) - 1), _per_text(repeat_words, words),
            _per_text(covered, words), longest]


def _measure(position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(position))
            first = 0
            while first < batch.num_rows:  # pieces of bounded size, or one longer text
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
                piece = text_measures(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                measures = pa.StructArray.from_arrays([pa.array(m, pa.int64()) for m in piece], MEASURES)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, measures], [*rows.schema.names, "measures"])
                first = last
    return run


def judge_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row with two more columns: ``measures`` (a struct of ``MEASURES``) and ``kept``.

    A text is kept when it has at least 50 words, three-word windows that occur again hold at most half
    of its words, repeated runs of five or more words cover at most ``MOST_COVERED`` percent, and the
    longest run is at most ``LONGEST_REPEAT`` words. Null counts as an empty text, which isn't kept.
    Existing columns named measures, base_failed or kept are replaced.
    """
    rows = documents.drop("measures", "base_failed", "kept")
    fields = [*rows.schema.fields, T.StructField("measures", T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))]
    judged = rows.mapInArrow(_measure(rows.columns.index(text_column)), T.StructType(fields))
    m = F.col("measures")
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    fine = (100 * m.n_covered_words <= MOST_COVERED * m.n_words) & (m.longest_repeat <= LONGEST_REPEAT)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
