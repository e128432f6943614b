"""Document quality and toxicity by co-training two views: a text's words, and its metadata.

Each view has a classifier of its own. Over several rounds each labels the unlabelled documents that it is sure
about, and the other learns from them too. The views' scores are then calibrated and combined on labelled
documents that neither was trained on. The combined model scores every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.llm.decontamination import SEPARATORS
from savorank.llm.text_hashing import FOLDED_VALUES, mix, span_hashes, text_buffer, word_spans

#: Labelled and unlabelled documents that a model is fitted on, picked by a hash of their ids.
LABELLED, UNLABELLED = 8000, 4000
ROUNDS = 3
#: A view labels a document for the other one if it is at least this sure.
SURE = 0.98
#: Every so many labelled documents one is kept for calibration.
CALIBRATION = 4
_CHUNK = 1 << 21


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words of each text (case and punctuation aside), and the texts' offsets among them."""
    data, offsets = text_buffer(column)
    starts, ends, texts = word_spans(data, offsets, SEPARATORS)
    words = span_hashes(data, starts, ends, FOLDED_VALUES)
    order = np.lexsort((words, texts))
    words, texts = words[order], texts[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])
    return words[new], np.searchsorted(texts[new], np.arange(len(offsets)))


def metadata_features(column: pa.Array, *metadata: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's metadata values and of its size and make-up in coarse steps."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / np.maximum(size, 1)
    steps = [np.log2(size + 1.0), *(np.log2(share(f) + 1e-4) * 2 for f in (
        (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), np.isin(data, list(b"#*$%&|<>!")), data == 10, data == 32))]
    values = [mix(np.round(s).astype(np.int64).astype(np.uint64) + np.uint64(1000 * (i + 1))) for i, s in enumerate(steps)]
    for i, extra in enumerate(metadata):
        names, bounds = text_buffer(extra.cast(pa.string()))
        values.append(mix(span_hashes(names, bounds[:-1], bounds[1:]) + np.uint64(i)))
    return np.stack(values, axis=1).ravel(), np.arange(len(offsets)) * len(values)


@dataclass
class LinearModel:
    """A logistic model over hashed yes/no features; features it hasn't seen count nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.features, values), max(len(self.features) - 1, 0))
        own = np.where(self.features[at] == values, self.weights[at], 0.0) if len(self.features) else np.zeros(len(values))
        return np.diff(np.concatenate([[0.0], np.cumsum(own)])[offsets]) + self.bias


def fit_linear(values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 120) -> LinearModel:
    """Logistic regression on features scaled by their log-count ratio between the classes (NB-SVM).

    The ratio keeps the many words that say nothing about the class near zero.
    """
    rows = np.repeat(np.arange(len(labels)), np.diff(offsets))
    features, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    keep = counts >= 3
    place = np.cumsum(keep) - 1
    use = keep[column]
    features, column, rows = features[keep], place[column[use]], rows[use]
    if not len(features) or labels.min() == labels.max():
        odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        return LinearModel(features[:0], np.zeros(0), float(np.log(odds)))
    up = np.bincount(column, labels[rows], len(features)) + 0.5
    down = np.bincount(column, 1 - labels[rows], len(features)) + 0.5
    ratio = np.log(up / (labels.sum() + 1)) - np.log(down / (len(labels) - labels.sum() + 1))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 1.5 / np.sqrt(np.minimum(counts[keep], 50)), 0)
    weights, bias, pace, bias_pace = np.full(len(features), 0.5), 0.0, np.full(len(features), 1e-6), 1e-6
    for _ in range(steps):
        margin = np.bincount(rows, (ratio * weights)[column], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = ratio * np.bincount(column, error[rows], len(features)) + 1e-6 * weights
        pace, bias_pace = pace + slope**2, bias_pace + error.sum()**2
        weights, bias = weights - 0.2 * slope / np.sqrt(pace), bias - 0.2 * error.sum() / np.sqrt(bias_pace)
    return LinearModel(features, ratio * weights, float(bias))


def _take(view: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = view
    sizes = np.diff(offsets)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(offsets[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def co_train(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[list[LinearModel], np.ndarray]:
    """Fit one model per view, and the weights (bias first) that combine their scores. Label -1 means unlabelled."""
    known, unknown = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    held = known[::CALIBRATION]
    base = np.setdiff1d(known, held)
    learned = [(base, labels[base]) for _ in views]
    for turn in range(ROUNDS):
        models = [fit_linear(*_take(view, rows), own) for view, (rows, own) in zip(views, learned)]
        if turn == ROUNDS - 1 or not len(unknown):
            break
        guesses = [1 / (1 + np.exp(-np.clip(m.score(*_take(v, unknown)), -30, 30))) for m, v in zip(models, views)]
        for view in range(len(views)):
            other = guesses[1 - view]
            sure = np.maximum(other, 1 - other) >= SURE
            learned[view] = (np.concatenate([base, unknown[sure]]),
                             np.concatenate([labels[base], (other[sure] > 0.5).astype(labels.dtype)]))
    inputs = np.stack([np.ones(len(held)), *(np.clip(m.score(*_take(v, held)), -20, 20) for m, v in zip(models, views))], 1)
    mixed = np.array([0.0] + [0.5] * len(views))
    for _ in range(100):  # short Newton steps of a small logistic regression
        chance = 1 / (1 + np.exp(-np.clip(inputs @ mixed, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.05 * np.eye(len(mixed))
        step = np.linalg.solve(curve, inputs.T @ (chance - labels[held]) + 0.05 * (mixed - [0, 0.5, 0.5]))
        mixed = mixed - step * min(1.0, 0.2 / max(np.abs(step).max(), 1e-12))
    return models, mixed


def _score(text_at: int, metadata_at: list[int], fitted: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(text_at))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
                rows = batch.slice(first, last - first)
                views = _views(rows.column(text_at), [rows.column(i) for i in metadata_at])
                chances = []
                for models, mixed in fitted.values():
                    parts = [np.clip(m.score(*v), -20, 20) for m, v in zip(models, views)]
                    chances.append(pa.array(1 / (1 + np.exp(-np.clip(mixed[0] + mixed[1] * parts[0] + mixed[2] * parts[1], -30, 30)))))
                yield pa.RecordBatch.from_arrays([*rows.columns, *chances], [*rows.schema.names, *fitted])
                first = last
    return run


def _views(text: pa.Array, metadata: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [word_features(text), metadata_features(text, *metadata)]


def classify_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       metadata: tuple[str, ...] = ("source", "lang"), targets: tuple[str, ...] = ("quality", "toxic"),
                       ) -> DataFrame:
    """Every document with a probability for each of the ``targets``, which are 0/1 columns of ``labels``.

    Models are fitted on up to ``LABELLED`` labelled and ``UNLABELLED`` other documents. Null labels count as
    missing. Null and blank texts are scored by their metadata alone. Without any label a probability is 0.5.
    Existing columns named like a target are replaced.
    """
    rows = documents.drop(*targets)
    order = F.xxhash64(F.lit(3), id_column)
    fields = [id_column, text_column, *metadata]
    labels = labels.groupBy(id_column).agg(*[F.max(t).alias(t) for t in targets])
    first = labels.orderBy(order).limit(LABELLED)
    known = rows.select(fields).join(F.broadcast(first), id_column)  # at most LABELLED rows
    others = rows.select(*fields, *[F.lit(None).cast(labels.schema[t].dataType).alias(t) for t in targets]) \
        .join(labels.select(id_column), id_column, "left_anti")
    share = min(1.0, 2 * UNLABELLED / max(rows.count(), 1))
    others = others.where(F.pmod(order, F.lit(1 << 20)) < int(share * (1 << 20))).orderBy(order).limit(UNLABELLED)
    views, given = [], []
    for sample in (known, others):
        for batch in sample.repartition(1 + LABELLED // 500).mapInArrow(_sample_views(len(metadata), len(targets)),
                                          "words array<long>, marks array<long>, given array<double>").toLocalIterator():
            views.append((np.array(batch.words, np.int64).view(np.uint64), np.array(batch.marks, np.int64).view(np.uint64)))
            given.append(batch.given)
    joined = [(np.concatenate([v[i] for v in views]) if views else np.zeros(0, np.uint64),
               np.concatenate([[0], np.cumsum([len(v[i]) for v in views])]).astype(np.int64)) for i in range(2)]
    fitted = {}
    for i, target in enumerate(targets):
        known_labels = np.array([-1 if g[i] is None else int(g[i]) for g in given], np.int64)
        if (known_labels >= 0).any():
            fitted[target] = co_train(joined, known_labels)
        else:
            fitted[target] = ([LinearModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)] * 2, np.zeros(3))
    schema = rows.select("*", *[F.lit(0.5).alias(t) for t in targets]).schema
    return rows.mapInArrow(_score(rows.columns.index(text_column), [rows.columns.index(m) for m in metadata], fitted), schema)


def _sample_views(metadata: int, targets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = _views(batch.column(1), [batch.column(2 + i) for i in range(metadata)])
            lists = [pa.ListArray.from_arrays(o.astype(np.int32), pa.array(v.view(np.int64))) for v, o in views]
            given = list(zip(*(batch.column(2 + metadata + i).cast(pa.float64()).to_pylist() for i in range(targets))))
            yield pa.RecordBatch.from_arrays([*lists, pa.array([list(g) for g in given], pa.list_(pa.float64()))],
                                             ["words", "marks", "given"])
    return run
