"""Near-duplicate documents by one-permutation MinHash over word shingles.

1. One hash per shingle fills the bins of a signature; empty bins copy a non-empty bin picked by a
   fixed random order (optimal densification). Bands of the signature name buckets.
2. Documents with equal shingle sets form one class, of which only the first enters the buckets, so
   thousands of copies cost no pairs.
3. Each bucket pairs its members with one hub only (a star). Pairs are confirmed on the full shingle
   sets. Buckets whose members still lie in different components choose new hubs for as long as that
   closes many of them. The rest are documents that share passages but seldom link. Their pairs come from an
   exact join on the rarest shingles, so no link in a bucket is lost.
4. Links are followed to connected components by alternating star contractions.

All steps are Spark jobs over tables written to the shared folder; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savorank.llm.text_hashing import mix, shingle_sets
from savorank.session import fresh_dir
from savorank.sources.storage import materialize

BINS = 256
#: Ids of candidate documents are broadcast up to this size.
BROADCAST_BYTES = 32 << 20
#: 42 bands of 6 bins: a pair at similarity 0.8 is missed with probability 3e-6, one at 0.9 with 2e-14.
BANDS, ROWS = 42, 6

_RANDOM = np.random.default_rng(7)
#: For each bin the order in which it looks at the others while it is empty.
_BIN_ORDER = np.argsort(_RANDOM.random((BINS, BINS)), axis=1).astype(np.int16)
_BAND_PLACES = _RANDOM.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin from sorted distinct shingle hashes: the least hash whose top bits name the bin."""
    bins = (shingles >> np.uint64(64 - 8)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full, values = bins[first], np.zeros(BINS, np.uint64)
    values[full] = shingles[first]
    if len(full) < BINS:
        empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
        values[empty] = values[full[_BIN_ORDER[empty][:, full].argmin(axis=1)]]
    return values


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column(1), width)
                signatures = np.array([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets])
                bands = mix((signatures[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS) * _BAND_PLACES).sum(axis=2))
                sums = [(int(s.sum()), int(mix(s ^ np.uint64(77)).sum())) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([f"{a:016x}{b:016x}" if len(s) else None for s, (a, b) in zip(sets, sums)], pa.string()),
                    pa.ListArray.from_arrays(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32),
                                             pa.array(bands.ravel().view(np.int64))),
                ], ["id", "n_shingles", "set_key", "bands"])
    return run


def _confirm(width: int, percent: int):
    """Keep the pairs (a, b, text_a, text_b) with 100 * intersection >= percent * union of their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keep = []
                for x, y in zip(shingle_sets(part.column(2), width), shingle_sets(part.column(3), width)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common) and common > 0)
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component): the least id reachable over ``links`` (columns a and b), for every id with a link.

    Alternates two contractions until nothing changes: each node hands its larger, then its smaller,
    neighbours on to its least neighbour. Hot nodes are summed up before the shuffle and joined from a
    written table, whose large partitions Spark splits.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, step = materialize(edges, f"{folder}/edges-0"), 0
    before, now = None, _checksum(edges)
    while now != before:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")), f"{folder}/least-{step}")
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        wide = materialize(wide, f"{folder}/wide-{step}")
        least = wide.groupBy("a").agg(F.min("b").alias("m"))  # the larger end: few rows for each
        narrow = wide.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b"))
        edges = materialize(narrow.distinct(), f"{folder}/edges-{step}")
        before, now = now, _checksum(edges)
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    kind = texts.schema["id"].dataType.simpleString()
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(shingle_words, percent), f"a {kind}, b {kind}"))


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = shingle_sets(part.column(2), width)
                rows = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), sizes.take(rows), pa.array(hashes.view(np.int64))],
                    ["id", "component", "size", "shingle"])
    return run


def _prefix_pairs(documents: DataFrame, texts: DataFrame, shingle_words: int, percent: int, folder: str) -> DataFrame:
    """All pairs of ``documents`` (id, component) in different components that can be similar enough.

    Of two similar sets, one's rarest shingles can't all be missing from the other: they share one of the first
    n - ceil(n * percent / 100) + 1 in order of frequency. Shared lines are frequent, so they make no pairs.
    """
    kind = texts.schema["id"].dataType.simpleString()
    rows = materialize(documents.join(texts, "id").select("id", "component", "text").mapInArrow(
        _shingle_rows(shingle_words), f"id {kind}, component {kind}, size long, shingle long"), f"{folder}/shingles")
    frequent = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("id").orderBy("n", "shingle")  # one document's shingles
    ranked = rows.join(frequent, "shingle").withColumn("place", F.row_number().over(order))
    prefix = ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).where("n > 1")
    prefix = prefix.select("shingle", "id", "component", "size", (F.col("size") - F.col("place") + 1).alias("left"))
    prefix = materialize(prefix, f"{folder}/prefixes")
    other = prefix.toDF("shingle", "a", "other", "other_size", "other_left")
    # At the first shingle that two similar sets share, both still have as many as they must have in common.
    near = F.least("left", "other_left") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    return prefix.join(other, "shingle").where("id > a and component != other").where(near).select("a", F.col("id").alias("b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id_column, n_shingles, component_id) for every row: the least id that similar documents lead to.

    Two documents are linked when their sets of distinct lower-cased (A-Z) shingles have a Jaccard
    similarity of at least ``percent``. A text with fewer words than a shingle is one shingle as a whole.
    Null, empty and blank texts have no shingle and stay alone. Rows that repeat an id count as
    versions of one document. A row without an id keeps a null component and links nothing.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(
        _sketch(shingle_words), f"id {kind}, n_shingles long, set_key string, bands array<long>"), f"{folder}/sketches")

    known = sketches.where("id is not null and set_key is not null")
    copies = materialize(known.groupBy("set_key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("set_key", "first"), f"{folder}/copies")
    classes = known.join(copies, "set_key", "left").where("first is null or id = first")
    rows = classes.select("id", F.posexplode("bands").alias("band", "value")) \
        .select(F.xxhash64("band", "value").alias("bucket"), "id")
    shared = rows.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    shared = materialize(shared.select("bucket"), f"{folder}/shared")
    members = materialize(rows.join(shared, "bucket").select("bucket", "id", F.col("id").alias("component")),
                          f"{folder}/members-0")

    sought = materialize(members.select("id").distinct(), f"{folder}/sought")
    if sought.count() * 16 <= BROADCAST_BYTES:  # larger tables are joined by a shuffle
        sought = F.broadcast(sought)
    texts = materialize(texts.join(sought, "id", "left_semi"), f"{folder}/texts")

    links = components = None
    step, open_before = 0, None
    while True:
        # The hub is the member with the most open buckets: the text that the others were copied from has more.
        weight = members.groupBy("id").agg(F.count(F.lit(1)).alias("weight"))
        weighed = members.join(weight, "id").select("bucket", "id", "component", (-F.col("weight")).alias("weight"))
        hubs = weighed.groupBy("bucket").agg(F.min(F.struct("weight", "id", "component")).alias("hub"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
        hubs = materialize(hubs.where("low != high").select("bucket", "hub.id", "hub.component"), f"{folder}/hubs-{step}")
        hubs = hubs.toDF("bucket", "hub", "hub_component")
        rest = materialize(members.join(hubs, "bucket"), f"{folder}/rest-{step}")
        open_rows = rest.count()
        if not open_rows:
            break
        last = open_before is not None and open_rows > open_before / 2
        if last:  # what is left seldom links: documents that share a passage but not enough else
            pairs = _prefix_pairs(rest.select("id", "component").distinct(), texts, shingle_words, percent, folder)
        else:
            pairs = rest.where("id != hub and component != hub_component").select(F.col("hub").alias("a"), F.col("id").alias("b"))
        pairs = materialize(pairs.distinct(), f"{folder}/pairs-{step}")
        found = _confirmed(pairs, texts, shingle_words, percent)
        components = connected_components(found if links is None else found.unionByName(links),
                                          f"{folder}/components-{step}")
        if last:
            break
        links = components.select(F.col("component").alias("a"), F.col("id").alias("b"))
        rest = rest.where("id != hub").select("bucket", "id").join(components, "id", "left")
        members = materialize(rest.select("bucket", "id", F.coalesce("component", "id").alias("component")),
                              f"{folder}/members-{step + 1}")
        step, open_before = step + 1, open_rows

    result = sketches.join(copies, "set_key", "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
    if components is not None:
        result = result.join(components.withColumnRenamed("id", "first"), "first", "left") \
            .withColumn("first", F.coalesce("component", "first"))
    return result.select(F.col("id").alias(id_column), "n_shingles", F.col("first").alias("component_id"))
