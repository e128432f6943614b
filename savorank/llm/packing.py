"""Packing documents into sequences of equal length: concatenate, then cut.

All documents' tokens form one long run that is cut every ``length`` tokens, so only the very last sequence is
shorter. Where a document lies in the run takes two passes: tasks write their documents' tokens with running
sums, then the tasks' totals, one small row each, give the sums before them. Each reader cuts the stretch it holds.
Sequences that lie in one stretch are finished there. The first and last of a stretch may be fragments, which
alone are shuffled to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savorank.llm.token_files import MOST_WORDS, encode_rows, forget_words
from savorank.session import fresh_dir
from savorank.sources.storage import materialize

TOKEN_BYTES = 4
#: Documents that a task cuts before it passes on their sequences.
HELD = 256


def _encode(spec: str, end_id: int, by_word: bool, most_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for rows, tokens, offsets in encode_rows(batches, spec, end_id, by_word, most_words):
            ends = pa.array(offsets * TOKEN_BYTES, pa.int32())
            data = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, ends.buffers()[1], pa.py_buffer(tokens.astype("<i4"))])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(before + offsets[:-1]),
                 pa.array(before + offsets[1:]), data], ["id", "part", "part_start", "part_end", "tokens"])
            before += int(offsets[-1])
    return run


def _cut(length: int, kind: pa.DataType, whole: bool):
    """Cut stretches of documents into sequences: the finished ones if ``whole``, else the fragments."""
    piece = pa.struct([("id", kind), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                       ("offset", pa.int64())])
    schema = pa.schema([("sequence_id", pa.int64()), ("first", pa.int64()), ("tokens", pa.binary()),
                        ("pieces", pa.list_(piece))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        place, first, tokens, pieces, rows = -1, 0, [], [], []

        def close():
            """End the sequence at hand before token ``place`` of the long run."""
            if pieces and (place - first == length) == whole:
                rows.append({"sequence_id": first // length, "first": first % length, "tokens": b"".join(tokens),
                             "pieces": pieces[:]})
            tokens.clear()
            pieces.clear()

        for batch in (b.slice(at, HELD) for b in batches for at in range(0, b.num_rows, HELD)):
            for i, start, data in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if start != place:  # not the next document of the run
                    close()
                    place = first = start
                size, done = len(data) // TOKEN_BYTES, 0
                while done < size:
                    end = min(size, done + length - place % length)
                    pieces.append({"id": i, "start": done, "length": end - done, "doc_tokens": size,
                                   "offset": place % length})
                    tokens.append(data[done * TOKEN_BYTES:end * TOKEN_BYTES])
                    place, done = place + end - done, end
                    if place % length == 0:
                        close()
                        first = place
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
                pa.default_memory_pool().release_unused()
        close()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text", by_word: bool = False,
                   most_words: int = MOST_WORDS) -> DataFrame:
    """(sequence_id, tokens, pieces): sequences of ``length`` tokens, numbered from 0; only the last may be shorter.

    ``tokens`` holds little-endian 32-bit ids. ``pieces`` tells in order which part of which document they are: id,
    start and length in the document, the document's number of tokens (``end_id`` included), and the offset in
    the sequence. Null texts count as empty and are ``end_id`` alone. Rows without an id and rows that repeat one
    are documents of their own. Without documents there are no sequences. ``by_word`` and ``most_words`` are
    those of ``token_files.write_tokens``.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    encoded = materialize(rows.mapInArrow(_encode(spec, end_id, by_word, most_words),
                                          f"id {kind.simpleString()}, part int, part_start long, part_end long, tokens binary"),
                          fresh_dir(spark, "packing"))
    sizes = encoded.groupBy("part").agg(F.max("part_end").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long").alias("before"))
    # One row of 12 bytes per file, so a million files take 12 MB.
    placed = encoded.join(F.broadcast(sizes), "part").select("id", F.col("before") + F.col("part_start"), "tokens")

    arrow_kind = spark.createDataFrame([], rows.select("id").schema).toArrow().schema.field(0).type
    piece = f"struct<id:{kind.simpleString()},start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>"
    schema = f"sequence_id long, first long, tokens binary, pieces array<{piece}>"
    whole = placed.mapInArrow(_cut(length, arrow_kind, True), schema).select("sequence_id", "tokens", "pieces")
    fragments = placed.mapInArrow(_cut(length, arrow_kind, False), schema)
    parts = F.array_sort(F.collect_list(F.struct("first", "tokens", "pieces")))
    joined = fragments.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.tokens", F.lit(b""), lambda a, b: F.concat(a, b)).alias("tokens"),
        F.flatten("parts.pieces").alias("pieces"))
    return whole.unionByName(joined)
