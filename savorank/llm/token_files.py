"""Documents as token ids in Parquet files that can be read selectively.

Rows ascend by document id from file to file. Token ids are a list column with dictionary or delta
encoding, row groups and pages have set sizes, and the writer adds page indexes. So a reader of one id range
opens few pages, and a reader of lengths or positions never touches the tokens.
"""

from __future__ import annotations

import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Version 2 pages bring delta encoding where a dictionary doesn't pay.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
#: Words that each Python worker remembers, at about 150 bytes each. Fewer take less memory and more time.
MOST_WORDS = 1_000_000
#: Longer words, such as sentences without spaces or encoded data, aren't remembered: they seldom occur again.
LONGEST_WORD = 40
#: Text that is encoded at once. A longer text is encoded alone.
PIECE_BYTES = 4_000_000


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit integers, worked out once and then looked up.

    For tokenizers that lower-case, drop white space and split letters from punctuation: the ids of a text
    are then those of its words in turn. When half the memory is full, it becomes the older half, from which words
    that occur again are taken back; the rest is forgotten at the next turn.
    """

    def __init__(self, spec: str, most_words: int = MOST_WORDS):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.most_words = most_words
        self.older: dict[str, bytes] = {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        #: How byte-level models spell bytes that have no printable character.
        self.spelling = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}

    def _library(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
        return array("i", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _work_out(self, word: str) -> bytes:
        if not word.isalpha() or not word.isascii() and (
                "Σ" in word or "İ" in word or not unicodedata.is_normalized("NFC", word)):
            return self._library(word) if word else b""
        return self._letters(word.lower())

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            core = word.rstrip(string.punctuation)
            if core.isascii() and core.isalpha() and (core != word or not core.islower()):
                # Put together from words that are remembered, so it needs no place of its own.
                return self[core.lower()] + (self[word[len(core):]] if core != word else b"")
            ids = self._work_out(word)
        if len(word) > LONGEST_WORD:
            return ids
        if len(self) >= self.most_words // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in one array, and the n + 1 offsets of the texts in it. Each different word is looked up once."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = [self[w] for w in coded.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        by_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        tokens = by_word.take(coded.indices)
        starts = np.append(0, np.cumsum(pc.list_value_length(tokens).to_numpy(), dtype=np.int64))
        return tokens.flatten().to_numpy(), starts[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64))]


@lru_cache(maxsize=1)
def _word_encoder(spec: str, most_words: int) -> WordEncoder:
    """One for each Python worker, which serves many tasks."""
    return WordEncoder(spec, most_words)


def forget_words() -> None:
    """Free the words that this Python worker remembers, for stages after the last one that encodes."""
    _word_encoder.cache_clear()


def encode_rows(batches: Iterator[pa.RecordBatch], spec: str, end_id: int, by_word: bool,
                most_words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode the texts in column 1, null as empty: some rows, all their token ids, and the n + 1 offsets of the rows in them.

    ``end_id`` follows each text. Rows come in pieces of about ``PIECE_BYTES`` of text.
    """
    from tokenizers import Tokenizer

    if by_word:
        encode = _word_encoder(spec, most_words).encode
    else:
        tokenizer = Tokenizer.from_str(spec)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        piece = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PIECE_BYTES
        cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=-1)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            tokens, offsets = encode(texts.slice(start, end - start))
            tokens = np.insert(tokens, offsets[1:], end_id)
            yield batch.slice(start, end - start), tokens, offsets + np.arange(len(offsets))
            pa.default_memory_pool().release_unused()  # else two workers keep 150 MB of an executor


def _encode(spec: str, end_id: int, by_word: bool, most_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for rows, tokens, offsets in encode_rows(batches, spec, end_id, by_word, most_words):
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(before + offsets[:-1]),
                pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32())),
            ], ["id", "part", "part_start", "n_tokens", "tokens"])
            before += int(offsets[-1])
    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", by_word: bool = False, most_words: int = MOST_WORDS) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending id order to ``path``.

    The tokenizer file is read here and sent along, so executors need no copy. ``by_word`` looks words up
    instead of encoding whole texts; see ``WordEncoder`` for the tokenizers that allow it. ``most_words`` bounds what
    each Python worker remembers. Null texts count as
    empty. Rows without an id come first; rows that repeat an id lie together, ordered by text.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(_encode(Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word, most_words),
                 f"id {kind}, part int, part_start long, n_tokens long, tokens array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document; start is the number of tokens in all documents before it.

    Without the tokens column only ids and lengths are read.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    # One row of 12 bytes per file, so a million files take 12 MB.
    return rows.join(F.broadcast(parts), "part").select(
        "id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "tokens")
