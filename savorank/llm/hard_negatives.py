"""Hard negatives for contrastive training, found by a vertical scan over vector components (BOND).

For an anchor the rows' components are read column by column, those first in which the anchor is largest. After
each step the least and greatest values of the unread columns bound what the rest can add to a score. Rows that can no
longer be among the answers leave the candidates, so few rows are read to the end. The scan runs twice: for
the anchor's nearest rows with its label, and for the best rows with other labels inside the score windows
that these set.

Anchors and rows are dealt into groups of bounded size, and each pair of groups is one task's work. Only the
best rows of each group are shuffled on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savorank.session import fresh_dir
from savorank.sources.storage import materialize

#: Rows and anchors that one task compares at most, on average.
GROUP_ROWS, GROUP_ANCHORS = 32_768, 4096
#: Smaller tables are still dealt to this many tasks, in groups of at least SMALL_ROWS.
TASKS, SMALL_ROWS = 16, 2048
#: Columns read between two looks at the bounds.
STEP = 8
#: Scaled components count as at most this, so that scores fit 64 bits.
LARGEST = 2.0**28


def _scaled(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = lists.flatten().cast(pa.float64())
            numbers = values.to_numpy(zero_copy_only=False)  # null becomes nan
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            fine = (bad[ends] == bad[starts]) & lists.is_valid().to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.clip(np.floor(numbers * scale), -LARGEST, LARGEST)
            whole = np.where(np.isfinite(whole), whole, 0).astype("<i4")
            vectors = [whole[a:b].tobytes() if ok else None for a, b, ok in zip(starts, ends, fine)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary())],
                                             ["id", "label", "vector"])
    return run


def _matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per component, one column per vector; missing components are 0."""
    data = [np.frombuffer(v, "<i4") for v in vectors.to_pylist()]
    width = max(map(len, data), default=0) if width is None else width
    if all(len(v) == width for v in data):
        return np.ascontiguousarray(np.array(data, np.int64).reshape(len(data), width).T)
    out = np.zeros((width, len(data)), np.int64)
    for i, v in enumerate(data):
        out[:min(width, len(v)), i] = v[:width]
    return out


class Columns:
    """Vectors stored by component, with each component's least and greatest value."""

    def __init__(self, vectors: pa.ChunkedArray):
        self.values = _matrix(vectors)
        self.least = self.values.min(1, initial=0)
        self.greatest = self.values.max(1, initial=0)
        #: Sums below 2**53 are exact in doubles, whose products are faster.
        self.reach = np.maximum(-self.least, self.greatest).astype(float)
        self.doubles = self.values.astype(float) if self.reach.max(initial=0) < 2**26 else None

    def scan(self, anchor: np.ndarray, rows: np.ndarray,
             keep: Callable[[np.ndarray, int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay candidates to the end, and their inner products with ``anchor``.

        ``keep(sums, down, up)`` tells which rows may still be answers if the unread columns add ``down`` to ``up``.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        exact = self.doubles is not None and np.abs(anchor) @ self.reach < 2**53
        values = self.doubles if exact else self.values
        ends = np.stack([weights * self.least[order], weights * self.greatest[order]])
        down = np.append(np.cumsum(ends.min(0)[::-1])[::-1], 0)
        up = np.append(np.cumsum(ends.max(0)[::-1])[::-1], 0)
        sums = np.zeros(len(rows), values.dtype)
        every = len(rows) == values.shape[1]
        for at in range(0, len(order), STEP):
            columns = order[at:at + STEP]
            part = values[columns] if every else values[columns[:, None], rows]
            sums = sums + weights[at:at + STEP].astype(values.dtype) @ part
            kept = keep(sums, down[min(at + STEP, len(order))], up[min(at + STEP, len(order))])
            if not kept.all():
                rows, sums, every = rows[kept], sums[kept], False
            if not len(rows):
                break
        return rows, sums.astype(np.int64)


def _best(k: int):
    def keep(sums: np.ndarray, down: int, up: int) -> np.ndarray:
        if len(sums) <= k:
            return np.ones(len(sums), bool)
        return sums + up >= np.partition(sums, len(sums) - k)[len(sums) - k] + down
    return keep


def _best_in_windows(windows: np.ndarray, k: int):
    """For score windows (least, greatest): rows that may be among the ``k`` best of one."""
    def keep(sums: np.ndarray, down: int, up: int) -> np.ndarray:
        kept, ordered = np.zeros(len(sums), bool), np.sort(sums)
        for least, greatest in windows:
            inside = np.searchsorted(ordered, greatest - up, "right")  # surely not above the window
            if inside >= k:
                least = max(least, ordered[inside - k] + down)
            kept |= (sums + up >= least) & (sums + down <= greatest)
        return kept
    return keep


def _take(ids: np.ndarray, numbers: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((numbers[rows], ids[rows], -scores))[:k]


def _positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        columns = Columns(rows["vector"])
        ids, labels, numbers = (rows[c].to_numpy() for c in ("id", "label", "number"))
        out = []
        for anchor, label, vector in zip(anchors["number"].to_pylist(), anchors["label"].to_pylist(),
                                         _matrix(anchors["vector"], len(columns.values)).T):
            others = np.flatnonzero((labels == label) & (numbers != anchor))
            found, scores = columns.scan(vector, others, _best(k))
            first = _take(ids, numbers, found, scores, k)
            out.append((np.full(len(first), anchor), numbers[found[first]], ids[found[first]], scores[first]))
        return pa.table([np.concatenate([o[c] for o in out] or [np.zeros(0, np.int64)]) for c in range(4)],
                        ["anchor", "number", "id", "score"])
    return run


def _negatives(k: int, least_percent: int, most_percent: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        columns = Columns(rows["vector"])
        ids, labels, numbers = (rows[c].to_numpy() for c in ("id", "label", "number"))
        out = []
        for anchor, label, positives, vector in zip(anchors["number"].to_pylist(), anchors["label"].to_pylist(),
                                                    anchors["scores"].to_pylist(),
                                                    _matrix(anchors["vector"], len(columns.values)).T):
            windows = {p: (-(-least_percent * p // 100), most_percent * p // 100) for p in positives}
            open_windows = [w for w in windows.values() if w[0] <= w[1]]
            if not open_windows:
                continue
            found, scores = columns.scan(vector, np.flatnonzero(labels != label), _best_in_windows(open_windows, k))
            for positive, (least, greatest) in windows.items():
                inside = np.flatnonzero((scores >= least) & (scores <= greatest))
                first = inside[_take(ids, numbers, found[inside], scores[inside], k)]
                out.append((np.full(len(first), anchor), np.full(len(first), positive), numbers[found[first]],
                            ids[found[first]], scores[first]))
        return pa.table([np.concatenate([o[c] for o in out] or [np.zeros(0, np.int64)]) for c in range(5)],
                        ["anchor", "positive_score", "number", "id", "score"])
    return run


def _compare(rows: DataFrame, anchors: DataFrame, run: Callable, schema: str, row_groups: int,
             anchor_groups: int) -> DataFrame:
    """Run ``run`` once for each group of rows and group of anchors."""
    def deal(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.withColumn(own, F.pmod(F.xxhash64("number"), F.lit(count)).cast("int")).withColumn(other, copies)

    rows = deal(rows, "r", row_groups, "a", anchor_groups)
    anchors = deal(anchors, "a", anchor_groups, "r", row_groups)
    anchors = anchors.toDF(*anchors.columns)  # new column identities, since both sides come from one table
    return rows.groupBy("r", "a").cogroup(anchors.groupBy("r", "a")).applyInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256.0, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    A score is the inner product of two vectors whose components are floor(scale * x). Higher scores come first,
    ties by smaller id. An anchor (``is_anchor`` is an SQL condition on the input's columns) has as positives its
    ``positives`` best other rows of the same label. Its negatives for one of them are the ``negatives`` best rows
    of other labels that score from ``window[0]`` to ``window[1]`` percent of the positive.

    Ids and labels are integers. Rows with a null id or label, a null vector, or a null or non-finite component
    take no part. Shorter vectors count as filled up with 0. Rows that repeat an id are rows of their own, also as positives of each other.
    Without anchors, positives or rows in a window there is no result.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                            F.col(vector_column).alias("vector"), F.expr(is_anchor).alias("anchor"))
    chosen = chosen.where("id is not null and label is not null and vector is not null")

    def scaled(anchor: bool) -> DataFrame:
        part = chosen.where(F.coalesce("anchor", F.lit(False)) == anchor).select("id", "label", "vector")
        return part.mapInArrow(_scaled(scale), "id long, label long, vector binary").withColumn("anchor", F.lit(anchor))

    both = scaled(False).unionByName(scaled(True))
    rows = materialize(both.where("vector is not null").withColumn("number", F.monotonically_increasing_id()),
                       fresh_dir(spark, "vectors"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    groups = (max(1, -(-n_rows // GROUP_ROWS), min(TASKS, n_rows // SMALL_ROWS)),
              max(1, -(-n_anchors // GROUP_ANCHORS)))
    rows, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    near = _compare(rows, anchors, _positives(positives), "anchor long, number long, id long, score long", *groups)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "number")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = materialize(near, fresh_dir(spark, "positives"))

    scores = near.groupBy("anchor").agg(F.collect_set("score").alias("scores"))
    asked = anchors.join(scores, anchors["number"] == scores["anchor"]).drop("anchor")
    far = _compare(rows, asked, _negatives(negatives, *window),
                   "anchor long, positive_score long, number long, id long, score long", *groups)
    order = Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "id", "number")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)

    pairs = near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.join(pairs, ["anchor", "positive_score"])
            .join(anchors.select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
