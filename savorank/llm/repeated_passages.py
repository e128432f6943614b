"""Remove passages that repeat across documents or within one, found with enhanced suffix arrays.

All suffixes of a large corpus can't be sorted in one place. But two equal 100-byte strings choose the same anchor
inside them: the 20-byte piece with the least hash. So every string belongs to one anchor, and only anchors that
occur again matter.

1. Whole copies of a text are removed at once; the first one stands for them.
2. Each anchor has a context: the stretch of text whose strings belong to it. Of equal contexts all but the first are
   removed. This is a plain aggregation, so a passage shared by very many documents stays cheap.
3. Different contexts of one anchor are the ends of passages. Their suffix array's common-prefix intervals,
   tested for different left neighbours, give the maximal repeats with all occurrences; all but the first go.
4. The spans of each document are united and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.llm.suffix_array import maximal_repeats
from savorank.llm.text_hashing import mix, span_hashes, text_buffer
from savorank.session import fresh_dir
from savorank.sources.storage import materialize

#: Bytes of a repeat, and of the pieces that anchors are chosen from.
LEAST, PIECE = 100, 20
_CHUNK = 1 << 18
_ARRAY_BYTES = 1 << 20


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by minima from both ends of blocks of that width."""
    size = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    after = np.minimum.accumulate(grid, axis=1).ravel()
    before = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:size], after[width - 1:width - 1 + size])


def anchors(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, context hash, first string, last string) for each anchor of a text, by position."""
    found = []
    for start in range(0, len(text) - LEAST + 1, _CHUNK):  # strings that start in this chunk
        data = text[start:start + _CHUNK + LEAST - 1]
        pieces = np.arange(len(data) - PIECE + 1)
        hashes = span_hashes(data, pieces, pieces + PIECE)
        place = np.uint64(20)  # the low bits hold the position, so the first of equal pieces wins
        least = _window_minima((hashes >> place << place) | pieces.astype(np.uint64), LEAST - PIECE + 1)
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        at = anchor[first]
        context = span_hashes(data, first, last + LEAST) ^ mix((at - first).astype(np.uint64))
        found.append((hashes[at], context, first + start, last + start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        rows, held = [], 0
        for i in range(batch.num_rows):
            own = anchors(data[offsets[i]:offsets[i + 1]])
            rows.append((np.full(len(own[0]), i), *own))
            held += len(own[0])
            if held > 100_000 or i == batch.num_rows - 1:
                at, anchor, context, first, last = (np.concatenate(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array((last - first).astype(np.int16))],
                    ["id", "anchor", "context", "first", "more"])
                rows, held = [], 0


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, contexts) to one row for each context with its bytes."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for i, contexts in enumerate(batch.column(2)):
            anchor, first, more = (x.to_numpy() for x in contexts.values.flatten())
            text = data[offsets[i]:offsets[i + 1]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column(0).take(pa.array(np.full(len(anchor), i))), pa.array(first),
                 pa.array([text[a:a + m + LEAST] for a, m in zip(first.tolist(), more.tolist())], pa.binary())],
                ["anchor", "id", "first", "bytes"])


def _repeats(rows: list[tuple]) -> Iterator[tuple]:
    """(id, start, end) of what later occurrences of maximal repeats cover, among contexts of the same anchor."""
    _, group = np.unique([r[0] for r in rows], return_inverse=True)
    sizes = np.array([len(r[3]) for r in rows])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).astype(np.int64) + np.repeat(group * 256, sizes)
    _, document = np.unique(np.array([r[1] for r in rows]), return_inverse=True)
    first = np.array([r[2] for r in rows], np.int64)
    places = np.repeat((document << 32) + first - offsets[:-1], sizes) + np.arange(offsets[-1])
    edges = np.zeros(len(symbols) + 1, np.int64)
    for length, starts in maximal_repeats(symbols, offsets, LEAST):
        later = np.delete(starts, np.argmin(places[starts]))
        edges[later] += 1
        edges[later + length] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    opens = covered & ~np.append(False, covered[:-1])
    opens[offsets[:-1]] = covered[offsets[:-1]]
    closes = np.append(covered[:-1] & ~covered[1:], covered[-1])
    closes[offsets[1:] - 1] = covered[offsets[1:] - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    for row, start, end in zip((np.searchsorted(offsets, opens, "right") - 1).tolist(), opens.tolist(), closes.tolist()):
        shift = rows[row][2] - int(offsets[row])
        yield rows[row][1], start + shift, end + shift


def _search_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts sorted by anchor; many anchors share one suffix array, in which their symbols differ."""
    held, size = [], 0
    schema = None

    def search(rows: list[tuple]) -> pa.RecordBatch:
        spans = list(_repeats(rows))
        columns = [[s[i] for s in spans] for i in range(3)]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], schema.field("id").type), pa.array(columns[1], pa.int32()),
                                           pa.array(columns[2], pa.int32())], ["id", "start", "end"])

    for batch in batches:
        schema = batch.schema
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > _ARRAY_BYTES and row[0] != held[-1][0]:
                yield search(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield search(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the union of their spans."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        sizes, removed, counts, kept_texts = [], [], [], []
        for i, spans in enumerate(batch.column(2)):
            text = data[offsets[i]:offsets[i + 1]]
            cut = np.zeros(len(text) + 1, np.int64)
            if spans.is_valid and len(spans):
                start, end = (x.to_numpy() for x in spans.values.flatten())
                np.add.at(cut, start, 1)
                np.add.at(cut, np.minimum(end, len(text)), -1)
            gone = np.cumsum(cut[:-1]) > 0
            kept = text[~gone].tobytes()
            sizes.append(len(text))
            removed.append(int(gone.sum()))
            counts.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept_texts.append(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()),
             pa.array(kept_texts, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` is what remains of the text's UTF-8 bytes.

    Each byte goes that is covered by a 100-byte string which also starts earlier, in a document with a smaller id
    or before in the same one. Null texts count as empty. Rows that repeat an id and text count as one document.
    Rows without an id, and rows whose id comes with different texts, stay whole and are compared with nothing.
    """
    folder = fresh_dir(documents.sparkSession, "passages")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    long = texts.where(F.octet_length("text") >= LEAST)
    digests = long.select("id", F.md5("text").alias("digest"))
    versions = texts.where("id is not null").groupBy("id").agg(F.min(F.md5("text")).alias("a"), F.max(F.md5("text")).alias("b"))
    versions = materialize(versions.where("a != b").select("id"), f"{folder}/versions")
    copies = digests.where("id is not null").join(versions, "id", "left_anti").groupBy("digest") \
        .agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = materialize(copies, f"{folder}/copies")
    later = digests.join(copies, "digest").where("id != original").select("id")
    later = materialize(later.join(versions, "id", "left_anti").distinct(), f"{folder}/later")
    single = long.where("id is not null").join(versions, "id", "left_anti").join(later, "id", "left_anti")

    rows = materialize(single.mapInArrow(_anchor_rows, f"id {kind}, anchor long, context long, first int, more short"),
                       f"{folder}/anchors")
    again = materialize(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                        f"{folder}/again")
    rows = materialize(rows.join(again, "anchor"), f"{folder}/repeated")
    contexts = rows.groupBy("anchor", "context").agg(
        F.min(F.struct("id", "first", "more")).alias("origin"), F.count(F.lit(1)).alias("n"))
    contexts = materialize(contexts, f"{folder}/contexts")
    end = (F.col("first") + F.col("more") + LEAST).cast("int")
    equal = rows.join(contexts.where("n > 1").select("anchor", "context", "origin"), ["anchor", "context"]) \
        .where("id != origin.id or first != origin.first").select("id", F.col("first").alias("start"), end.alias("end"))

    mixed = materialize(contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                        f"{folder}/mixed")
    wanted = contexts.join(mixed, "anchor").select("anchor", "origin.*").groupBy("id") \
        .agg(F.collect_list(F.struct("anchor", "first", "more")).alias("contexts"))  # parts of one text
    cut = single.join(wanted, "id").select("id", "text", "contexts") \
        .mapInArrow(_cut_contexts, f"anchor long, id {kind}, first int, bytes binary")
    ends = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search_contexts, f"id {kind}, start int, end int")
    spans = equal.unionByName(ends).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = materialize(spans, f"{folder}/spans")

    # A later copy goes as a whole. The rest have the spans found, and one join brings all texts their spans.
    everything = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")))
    spans = spans.unionByName(later.select("id", everything.alias("spans")))
    result = texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)
