"""Find benchmark items in training documents: BM25 retrieval from an inverted index, then word overlap.

The items form the index, and every passage of every document is a query. A passage's score for an item is a share
of the score that the item gets for its own text, and all items above a threshold are retrieved. Upper
bounds per word, then per word and block of items, rule out most passages before anything is scored, as in
block-max WAND. A hit counts if the passage holds most words of the item's question and of its answer, and most of its
words next to each other as in the item. Items of a few words say nothing that only a copy would say; they aren't searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from savorank.llm.text_hashing import FOLDED_VALUES, WHITE, span_hashes, text_buffer, word_spans

K1, B = 1.2, 0.75
#: Items that share upper bounds.
BLOCK_ITEMS = 16
#: Bytes of item text in one index, which is sent to every task; more items make more indexes.
INDEX_BYTES = 64 << 20
#: Items with fewer words are never found.
LEAST_WORDS = 5
#: Share of an item's pairs of neighbouring words that a passage must hold.
LEAST_PAIRS = 0.6
_CHUNK = 1 << 19

#: ASCII punctuation parts words here, so a copied question is found whatever marks surround its words.
SEPARATORS = WHITE.copy()
SEPARATORS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True

LEAKS = "leaks array<struct<item_id:{kind},score:double,question_overlap:double,answer_overlap:double>>"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(column)
    starts, ends, texts = word_spans(data, offsets, SEPARATORS)
    return span_hashes(data, starts, ends, FOLDED_VALUES), np.searchsorted(texts, np.arange(len(offsets)))


def _expand(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges that start at ``first``: the number of each entry's range, and the entry."""
    owner = np.repeat(np.arange(len(first)), counts)
    return owner, np.arange(len(owner)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _pairs(words: np.ndarray) -> np.ndarray:
    """The different pairs of neighbouring words."""
    return np.unique(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


class ItemIndex:
    """Postings of items of similar length, by word and block, with impacts as shares of the retrieval threshold."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], reach: int, idf: Callable[[np.ndarray], np.ndarray],
                 mean: float, threshold: float):
        rows = []
        for number, (question, answer) in enumerate(items):
            own, counts = np.unique(np.concatenate([question, answer]), return_counts=True)
            tf = counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean))
            impact = idf(own) * tf
            rows.append((own, np.full(len(own), number), impact / (threshold * impact.sum()),
                         np.isin(own, question), np.isin(own, answer)))
        words, item, impact, asked, answered = (np.concatenate(c) for c in zip(*rows))
        order = np.lexsort((item, words))
        self.item, self.impact, self.asked, self.answered = (x[order] for x in (item, impact, asked, answered))
        self.words, first = np.unique(words[order], return_index=True)
        word_of = np.repeat(np.arange(len(self.words)), np.diff(first, append=len(order)))
        block = self.item // BLOCK_ITEMS
        self.block_first = np.flatnonzero((np.diff(word_of, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.block_size = np.diff(self.block_first, append=len(order))
        self.block = block[self.block_first]
        self.block_most = np.maximum.reduceat(self.impact, self.block_first)
        self.word_first = np.searchsorted(word_of[self.block_first], np.arange(len(self.words)))
        self.word_size = np.diff(self.word_first, append=len(self.block_first))
        self.word_most = np.maximum.reduceat(self.block_most, self.word_first)
        self.threshold, self.size = threshold, len(items)
        self.questions = np.bincount(self.item, self.asked, self.size)
        self.answers = np.bincount(self.item, self.answered, self.size)
        self.reach = reach
        self.pairs = [_pairs(np.concatenate(item)) for item in items]

    def search(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, item, score, question overlap, answer overlap) of all passages and items above the threshold.

        A passage is at least twice as long as the longest item and overlaps the next by half, so it holds any copy whole.
        """
        found = np.searchsorted(self.words, words)
        found[found == len(self.words)] = 0
        at = np.flatnonzero(self.words[found] == words)
        text = np.searchsorted(offsets, at, "right") - 1
        steps = -(-np.diff(offsets) // self.reach) + 1
        base = np.cumsum(steps) - steps
        passage = base[text] + (at - offsets[text]) // self.reach
        key = np.unique(np.concatenate([passage, passage + 1]) * len(self.words) + np.tile(found[at], 2))
        passage, word = key // len(self.words), key % len(self.words)

        near = np.bincount(passage, self.word_most[word], int(steps.sum()) + 1) >= 1
        passage, word = passage[near[passage]], word[near[passage]]
        owner, entry = _expand(self.word_first[word], self.word_size[word])
        pair, pair_at = np.unique(passage[owner] * (self.size // BLOCK_ITEMS + 1) + self.block[entry], return_inverse=True)
        near = (np.bincount(pair_at, self.block_most[entry], len(pair)) >= 1)[pair_at]
        owner, entry = owner[near], entry[near]
        inner, posting = _expand(self.block_first[entry], self.block_size[entry])
        pair, pair_at = np.unique(passage[owner[inner]] * self.size + self.item[posting], return_inverse=True)
        sums = [np.bincount(pair_at, x[posting], len(pair)) for x in (self.impact, self.asked, self.answered)]
        hit = np.flatnonzero(sums[0] >= 1)
        ordered = []
        for number in pair[hit].tolist():
            passage, item = divmod(number, self.size)
            text = int(np.searchsorted(base, passage, "right")) - 1
            end = offsets[text] + (passage - base[text] + 1) * self.reach
            near = _pairs(words[max(offsets[text], end - 2 * self.reach):min(offsets[text + 1], end)])
            ordered.append(np.isin(self.pairs[item], near).mean() >= LEAST_PAIRS)
        hit = hit[np.array(ordered, bool)]
        passage, item = pair[hit] // self.size, pair[hit] % self.size
        share = lambda part, whole: np.where(whole[item] > 0, part[hit] / np.maximum(whole[item], 1), 1.0)
        return (np.searchsorted(base, passage, "right") - 1, item, sums[0][hit] * self.threshold,
                share(sums[1], self.questions), share(sums[2], self.answers))


def _split_answer(text: str) -> tuple[str, str]:
    """The last sentence or line is the answer, if something comes before it."""
    body = text.rstrip()
    cut = max(body.rfind(mark, 0, -1) for mark in (". ", "? ", "! ", "\n", ".\n"))
    return (body[:cut + 1], body[cut + 1:]) if cut > 0 else (body, "")


class Statistics:
    """How many items hold each word, over a whole benchmark: 16 bytes for each different word."""

    def __init__(self):
        self.words, self.counts, self.items, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0

    def add(self, items: list[tuple[np.ndarray, np.ndarray]]) -> None:
        own = [np.unique(np.concatenate(i)) for i in items]
        words = np.concatenate([self.words, *own])
        counts = np.concatenate([self.counts, np.ones(len(words) - len(self.words), np.int64)])
        self.words, place = np.unique(words, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.words)).astype(np.int64)
        self.items += sum(len(o) > 0 for o in own)
        self.length += sum(len(q) + len(a) for q, a in items)

    def idf(self, words: np.ndarray) -> np.ndarray:
        counts = self.counts[np.searchsorted(self.words, words)]
        return np.log1p((self.items - counts + 0.5) / (counts + 0.5))


def item_words(items: list[tuple[object, str, str]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of each item's question and answer."""
    (questions, bounds), (answers, limits) = (_words(pa.array([i[c] for i in items], pa.string())) for c in (1, 2))
    return [(questions[bounds[i]:bounds[i + 1]], answers[limits[i]:limits[i + 1]]) for i in range(len(items))]


def build_indexes(items: list[tuple[object, str, str]], threshold: float, known: Statistics) -> list[tuple[list, ItemIndex]]:
    """Indexes over (id, question, answer), one for each doubling of length."""
    parts, classes = item_words(items), {}
    for i, (question, answer) in enumerate(parts):
        if len(question) + len(answer) >= LEAST_WORDS:
            classes.setdefault(max(5, (len(question) + len(answer)).bit_length()), []).append(i)
    return [([items[i][0] for i in own], ItemIndex([parts[i] for i in own], 1 << bits, known.idf, known.length / known.items, threshold))
            for bits, own in classes.items()]


def _find(position: int, indexes: list, overlap: float, leaks_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, first = batch.column(position), 0
            _, offsets = text_buffer(column)
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
                words, bounds = _words(column.slice(first, last - first))
                leaks: list[dict] = [{} for _ in range(last - first)]
                for ids, index in indexes if len(words) else []:
                    for text, item, score, asked, answered in zip(*(x.tolist() for x in index.search(words, bounds))):
                        if min(asked, answered) >= overlap and score > leaks[text].get(ids[item], (0,))[0]:
                            leaks[text][ids[item]] = (score, asked, answered)
                lists = pa.array([[{"item_id": i, "score": s, "question_overlap": q, "answer_overlap": a}
                                   for i, (s, q, a) in x.items()] for x in leaks], leaks_type)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "leaks"])
                first = last
    return run


def find_leaks(documents: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
               question_column: str = "text", answer_column: str | None = None, threshold: float = 0.6,
               overlap: float = 0.8) -> DataFrame:
    """Every document with ``leaks``: the benchmark items found in it, with score and overlaps, by item.

    ``threshold`` is the share of an item's own BM25 score that a passage must reach, ``overlap`` the share of
    its distinct question words and answer words that the passage must hold. Without an answer column the last
    sentence of the text counts as the answer. Null and blank texts hold nothing, and items of fewer than ``LEAST_WORDS``
    words are never found. An existing column named leaks is replaced.

    The index is sent to the tasks. Benchmarks over ``INDEX_BYTES`` are searched in several passes that find the same.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = items.select(F.col(item_column).alias("id"), F.col(question_column).alias("question"), answer.alias("answer"))
    kind = items.schema["id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    passes = 1 + size // INDEX_BYTES
    rows = documents.drop("leaks")
    leaks = T.StructType.fromDDL(LEAKS.format(kind=kind))["leaks"]

    def part(number: int) -> list[tuple[object, str, str]]:  # about INDEX_BYTES
        chosen = items.where(F.pmod(F.xxhash64("question"), F.lit(passes)) == number).collect()
        return [(r.id, r.question or "", r.answer or "") if answer_column else (r.id, *_split_answer(r.question or ""))
                for r in chosen]

    known, found = Statistics(), rows
    for number in range(passes):
        known.add(item_words(part(number)))
    for number in range(passes):
        indexes = build_indexes(part(number), threshold, known)
        schema = T.StructType([*found.schema.fields, leaks])
        search = _find(found.columns.index(text_column), indexes, overlap, to_arrow_type(leaks.dataType))
        found = found.mapInArrow(search, schema)
        if passes > 1:
            found = found.withColumnRenamed("leaks", f"_leaks_{number}")
    if passes > 1:
        parts = [f"_leaks_{n}" for n in range(passes)]
        found = found.withColumn("leaks", F.concat(*parts)).drop(*parts)
    return found.withColumn("leaks", F.array_sort("leaks"))
