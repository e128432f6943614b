"""Spelling variants of words: groups of words that differ by one letter, led by their most frequent member.

Comparing all words with each other is out of reach, and so is listing every string one edit away from a word. So
letters are hashed to a few symbols. Reduced words have short neighbourhoods: every deletion, and every
other symbol at each place. Words whose reduced forms meet in a join are then compared letter by letter. The number of symbols
grows slowly with the vocabulary, so that few unrelated words share a reduced form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.session import fresh_dir
from savorank.sources.storage import materialize

#: Letters that make up words: basic Latin and the Latin-1 block from U+00C0 on.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
MOST_COUNTED = 200_000
#: Factor of the rolling hash of reduced words: any large odd number.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def _count(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(f"[{LETTERS}]{{{least_length},}}").findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(lower_ascii(text.as_py() or "")))
                if len(counts) >= MOST_COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])
    return run


def count_words(documents: DataFrame, least_length: int = 6, text_column: str = "text") -> DataFrame:
    """(word, n): how often each run of at least ``least_length`` letters occurs, A-Z counted as a-z.

    Null texts have no words.
    """
    counted = documents.select(text_column).mapInArrow(_count(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: list[str], length: int, symbols: int) -> np.ndarray:
    """One row of symbols for each word, all of ``length`` letters."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)
    return (letters * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def neighbourhoods(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of equal length: (row numbers, keys) of their reduced forms, first their own, then all one edit away.

    A pair of words needs to meet once only. So neighbours hold deletions, which are the other word's insertions,
    and replacements by a greater symbol.
    """
    length = len(words[0])
    reduced = _symbols(words, length, symbols)
    powers = np.cumprod(np.append(np.uint64(1), np.full(length, _FACTOR)), dtype=np.uint64)
    ahead = np.zeros((len(words), length + 1), np.uint64)  # hash of the symbols before each place
    np.cumsum(reduced * powers[:length], axis=1, out=ahead[:, 1:])
    after = np.zeros((len(words), length + 1), np.uint64)  # hash of those from each place on, moved down by one
    after[:, 1:length] = np.cumsum((reduced[:, 1:] * powers[:length - 1])[:, ::-1], axis=1)[:, ::-1]
    rows, own, steps = np.arange(len(words)), ahead[:, -1], np.arange(symbols, dtype=np.uint64)
    yield rows, own
    for place in range(length):
        if place + 1 < length:  # in a run of equal symbols any deletion gives the same
            chosen = np.flatnonzero(reduced[:, place] != reduced[:, place + 1])
        else:
            chosen = rows
        yield chosen, ahead[chosen, place] + after[chosen, place + 1]
        for step, moved in zip(steps[1:], steps[1:] * powers[place]):
            chosen = np.flatnonzero(reduced[:, place] + step <= symbols)
            yield chosen, own[chosen] + moved


def _reduce(symbols: int, with_neighbours: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            lengths = np.array([len(w) for w in words])
            for length in np.unique(lengths[lengths > 0]).tolist():
                at = np.flatnonzero(lengths == length)
                for i, (rows, keys) in enumerate(neighbourhoods(words[at].tolist(), symbols)):
                    if i == 0 or with_neighbours:
                        found = batch.take(pa.array(at[rows]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), *found.columns, pa.array(np.full(len(rows), i == 0))],
                            ["key", "word", "n", "own"])
    return run


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n): each pair of words one inserted, deleted or replaced letter apart, in both directions."""
    schema = "key long, word string, n long, own boolean"
    asked = words.mapInArrow(_reduce(symbols, True), schema)
    known = words.mapInArrow(_reduce(symbols, False), schema).select(
        "key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = asked.join(known, "key").where("(not own or word < near) and levenshtein(word, near, 1) = 1")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that forms lead to. Each round doubles the steps taken."""
    spark = forms.sparkSession
    roots = materialize(forms.select("word", F.col("form").alias("root")), fresh_dir(spark, "roots"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            fresh_dir(spark, "roots"))


def group_variants(words: DataFrame, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that occurs ``least_count`` times or more.

    ``words`` holds (word, n), each word once. ``n_near`` counts the words one letter away. ``form`` is the most frequent of them
    (ties: the first by code points), if it occurs at least ``times`` (2 or more) times as often; else it is null. ``root`` is where
    forms lead in the end, the word itself if it has none. Null and empty words and null counts are left out.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in circles")
    spark = words.sparkSession
    words = words.select("word", F.col("n").cast("long").alias("n")).where(f"word != '' and n >= {int(least_count)}")
    words = materialize(words, fresh_dir(spark, "words"))
    symbols = max(4, round(words.count() ** (1 / 6)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, symbols).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.n") >= times * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(led, F.col("best.word")).alias("form"),
                                   F.when(led, -F.col("best.n")).alias("form_n")), fresh_dir(spark, "near-words"))
    roots = _follow(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
