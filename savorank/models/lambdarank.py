"""LambdaMART: boosted regression trees trained with LambdaRank gradients.

Each round computes every row's NDCG-weighted pairwise gradient and hessian within its query group, then grows one tree
whose leaves hold the Newton step (sum of gradients over sum of hessians); see ``trees``. Scores move by the
learning rate times the tree's output.

The training set is kept as one record per query group: labels, binned features and scores. Groups are small (mining
gives each user 15 rows at most), so a group's gradients need no shuffle. A round is one pass over the records for
each depth that its tree reaches.

When a tree cannot split, its single leaf is sum(gradient) / sum(hessian) = 0 (gradients cancel within each
group), so all later trees would be the same and training stops.
"""

from __future__ import annotations

import json
import sys
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savorank.models.trees import MOST_BINS, Tree, grow, histograms
from savorank.operators.features import CATEGORICAL, RANKER_FEATURES, USER_FEATURES
from savorank.session import fresh_dir
from savorank.sources import storage

#: Training rows that one task handles; the sums of more than one task are added up on the executors.
TASK_ROWS = 50_000
#: Rounds after which the scores are written, so that a lost executor repeats no more than these.
WRITE_EVERY = 10

cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _rho(d):
    return 1.0 / (1.0 + F.exp(d))


def lambda_gradients(rows: DataFrame, score_col: str | None = None, group: str = "user_id",
                     keys: tuple = ("business_id", "source")) -> DataFrame:
    """Add ``gradient`` and ``hessian`` to every row (needs ``label`` and, optionally, scores).

    Within a group, rows are ranked by score descending, ties by ``keys``. For a positive i and a
    negative j: rho = 1 / (1 + exp(s_i - s_j)), delta = |1/log2(1+r_i) - 1/log2(1+r_j)| / IDCG;
    lambda_i += rho delta, lambda_j -= rho delta, both hessians += rho (1 - rho) delta.
    """
    score = F.col(score_col).cast("double") if score_col else F.lit(0.0)
    own = F.struct(F.col("label").cast("int").alias("label"), F.col("_s").alias("s"), F.col("_disc").alias("disc"))
    ranked = Window.partitionBy(group).orderBy(-F.col("_s"), *keys)
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = (rows.withColumn("_s", score)
               .withColumn("_disc", 1.0 / F.log2(F.row_number().over(ranked) + 1.0))
               .withColumn("_own", own).withColumn("_e", F.collect_list("_own").over(whole)))
    n_pos = F.size(F.filter("_e", lambda e: e["label"] == 1))
    idcg = F.aggregate(F.sequence(F.lit(1), F.greatest(n_pos, F.lit(1))), F.lit(0.0),
                       lambda acc, r: acc + 1.0 / F.log2(r + 1.0))
    grouped = grouped.withColumn("_inv", F.when(n_pos > 0, 1.0 / idcg).otherwise(0.0))

    def pair_sum(e, hess: bool):
        def add(acc, o):
            delta = F.abs(e["disc"] - o["disc"]) * F.col("_inv")
            as_pos = _rho(e["s"] - o["s"])
            as_neg = _rho(o["s"] - e["s"])
            if hess:
                term = (F.when((e["label"] == 1) & (o["label"] == 0), as_pos * (1.0 - as_pos) * delta)
                        .when((e["label"] == 0) & (o["label"] == 1), as_neg * (1.0 - as_neg) * delta)
                        .otherwise(0.0))
            else:
                term = (F.when((e["label"] == 1) & (o["label"] == 0), as_pos * delta)
                        .when((e["label"] == 0) & (o["label"] == 1), -as_neg * delta)
                        .otherwise(0.0))
            return acc + term
        return F.aggregate("_e", F.lit(0.0), add)

    return grouped.select(*rows.columns, pair_sum(F.col("_own"), False).alias("gradient"),
                          pair_sum(F.col("_own"), True).alias("hessian"))


def group_gradients(labels: np.ndarray, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients and hessians of rows that lie group by group, each group in key order: ``lambda_gradients`` in NumPy."""
    gradients, hessians = np.zeros(len(labels)), np.zeros(len(labels))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        groups, room = starts[sizes == size], max(1, 2_000_000 // size**2)
        for at in range(0, len(groups), room):
            rows = groups[at:at + room, None] + np.arange(size)
            y, s = labels[rows] == 1, scores[rows]
            place = np.argsort(np.argsort(-s, axis=1, kind="stable"), axis=1)
            discount = 1 / np.log2(place + 2)
            ideal = np.append(0, np.cumsum(1 / np.log2(np.arange(size) + 2)))[y.sum(1)]
            worth = np.abs(discount[:, :, None] - discount[:, None]) / np.maximum(ideal, 1)[:, None, None]
            worth *= y[:, :, None] & ~y[:, None]
            rho = 1 / (1 + np.exp(np.clip(s[:, :, None] - s[:, None], -500, 500)))
            push, bend = rho * worth, rho * (1 - rho) * worth
            gradients[rows] = push.sum(2) - push.sum(1)
            hessians[rows] = bend.sum(2) + bend.sum(1)
    return gradients, hessians


class RankerModel:
    """A trained tree ensemble: score = learning rate * sum of tree outputs. Without trees, every score is 0.

    ``nodes`` has one row per tree and node: feature (null in leaves), threshold, left, right, value, gain, hessian. Rows go left
    if the feature is null or at most the threshold. Text features count as the place of their level in ``levels``.
    """

    def __init__(self, nodes: pd.DataFrame, levels: dict[str, list[str]], learning_rate: float):
        self.nodes = nodes
        self.levels = levels
        self.learning_rate = learning_rate

    NODE_SCHEMA = ("tree int, node int, feature string, threshold double, left int, right int, value double, "
                   "gain double, hessian double")

    @classmethod
    def of_trees(cls, trees: list[Tree], edges: np.ndarray, levels: dict, learning_rate: float) -> "RankerModel":
        rows = [(t, i, RANKER_FEATURES[n.feature] if n.feature >= 0 else None,
                 float(edges[n.feature][n.bin]) if n.feature >= 0 else None, n.left, n.right, n.value, n.gain, n.hessian)
                for t, tree in enumerate(trees) for i, n in enumerate(tree.nodes)]
        return cls(pd.DataFrame(rows, columns=[c.split()[0] for c in cls.NODE_SCHEMA.split(", ")]), levels, learning_rate)

    @property
    def n_trees(self) -> int:
        return self.nodes["tree"].nunique()

    def transform(self, df: DataFrame, out: str = "score") -> DataFrame:
        """Add ``out`` to rows carrying the ranker features (nulls allowed)."""
        if not self.n_trees:
            return df.withColumn(out, F.lit(0.0))
        places = {f: i for i, f in enumerate(RANKER_FEATURES)}
        trees = []
        for _, nodes in self.nodes.groupby("tree"):
            feature = np.array([places.get(f, -1) for f in nodes["feature"]])
            trees.append((feature, *(nodes[c].to_numpy() for c in ("threshold", "left", "right", "value"))))
        rate = self.learning_rate

        def score(*columns: pd.Series) -> pd.Series:
            values = np.stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns], 1)
            values[np.isnan(values)] = -np.inf
            total = np.zeros(len(values))
            for feature, threshold, left, right, value in trees:
                at = np.zeros(len(values), np.int64)
                for node in np.flatnonzero(feature >= 0).tolist():
                    here = np.flatnonzero(at == node)
                    at[here] = np.where(values[here, feature[node]] <= threshold[node], left[node], right[node])
                total += value[at]
            return pd.Series(rate * total)

        return df.withColumn(out, F.pandas_udf(score, "double")(*numeric_features(self.levels)))

    def gains(self, spark: SparkSession) -> DataFrame:
        """(feature, side, n_splits, total_gain) for every ranker feature, also those that no tree uses."""
        used = self.nodes.dropna(subset=["feature"]).groupby("feature")["gain"].agg(["size", "sum"])
        side = {"friend_visited": "social", **dict.fromkeys(USER_FEATURES, "user")}
        rows = [(f, side.get(f, "restaurant"), *((int(used["size"][f]), float(used["sum"][f])) if f in used.index else (0, 0.0)))
                for f in RANKER_FEATURES]
        return spark.createDataFrame(rows, "feature string, side string, n_splits long, total_gain double")

    def save(self, spark: SparkSession, path: str) -> None:
        nodes = self.nodes.astype(object).where(self.nodes.notna(), None)
        rows = [tuple(r) for r in nodes.itertuples(index=False)]
        storage.write_table(spark.createDataFrame(rows, self.NODE_SCHEMA).coalesce(1), f"{path}/trees")
        storage.write_text_atomic(spark, f"{path}/params.json",
                                  json.dumps({"levels": self.levels, "learning_rate": self.learning_rate}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RankerModel":
        params = json.loads(storage.read_text(spark, f"{path}/params.json"))
        nodes = spark.read.schema(cls.NODE_SCHEMA).parquet(f"{path}/trees").orderBy("tree", "node").toPandas()
        return cls(nodes, params["levels"], params["learning_rate"])


def fit_levels(df: DataFrame) -> dict[str, list[str]]:
    """Sorted level lists of the categorical features (a handful of levels each)."""
    levels = {}
    for c in CATEGORICAL:
        found = df.select(c).where(F.col(c).isNotNull()).distinct()
        n = found.count()
        if n > 10_000:
            raise ValueError(f"{c} has {n} levels; index it with a dictionary table instead")
        levels[c] = [r[0] for r in found.orderBy(c).collect()]
    return levels


def numeric_features(levels: dict[str, list[str]]) -> list[Column]:
    """The ranker features as doubles: text as the place of its level, 0 if unseen."""
    columns = []
    for c in RANKER_FEATURES:
        if c in levels:
            place = F.array_position(F.array(*map(F.lit, levels[c])), F.col(c)) if levels[c] else F.lit(0)
            columns.append(F.when(F.col(c).isNotNull(), place).cast("double").alias(c))
        else:
            columns.append(F.col(c).cast("double").alias(c))
    return columns


def bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """For each feature the greatest value of every bin but the last. The first bin is for nulls."""
    shares = [i / (MOST_BINS - 2) for i in range(MOST_BINS - 1)]
    found = rows.agg(*[F.percentile_approx(F.nanvl(c, F.lit(None)), shares, 10_000).alias(c) for c in RANKER_FEATURES]).first()
    return [np.array([-np.inf, *sorted(set(found[c] or []))[:MOST_BINS - 2]]) for c in RANKER_FEATURES]


def _bin(edges: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.zeros((batch.num_rows, len(edges)), np.uint8)
            for f, edge in enumerate(edges):
                values = batch.column(4 + f).to_numpy(zero_copy_only=False).astype(float)
                bins[:, f] = np.searchsorted(edge, np.where(np.isnan(values), -np.inf, values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([b.tobytes() for b in bins], pa.binary())],
                                             ["user_id", "business_id", "source", "label", "bins"])
    return run


GROUP_SCHEMA = "labels array<int>, bins array<binary>, scores array<double>, gradients array<double>, hessians array<double>"


def _matrix(bins: pa.Array) -> np.ndarray:
    """The bins of all rows, one row each, without a copy."""
    rows, width = bins.flatten().cast(pa.binary()), len(RANKER_FEATURES)
    if not len(rows):
        return np.zeros((0, width), np.uint8)
    _, starts, data = rows.buffers()
    return np.frombuffer(data, np.uint8, len(rows) * width, np.frombuffer(starts, np.int32)[rows.offset]).reshape(-1, width)


def _advance(tree: Tree | None, learning_rate: float):
    """Add a tree's output to the scores and work out the gradients there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = batch.column(0), batch.column(2).flatten().to_numpy()
            sizes = pc.list_value_length(labels).to_numpy()
            if tree:
                scores = scores + learning_rate * np.array([n.value for n in tree.nodes])[tree.leaves(_matrix(batch.column(1)))]
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            numbers = (scores, *group_gradients(labels.flatten().to_numpy(), scores, sizes))
            yield pa.RecordBatch.from_arrays([labels, batch.column(1), *(pa.ListArray.from_arrays(offsets, pa.array(n)) for n in numbers)],
                                             ["labels", "bins", "scores", "gradients", "hessians"])
    return run


def _measure(tree: Tree, wanted: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(wanted), len(RANKER_FEATURES), MOST_BINS, 3))
        for batch in batches:
            bins = _matrix(batch.column(0))
            sums += histograms(bins, *(batch.column(c).flatten().to_numpy() for c in (1, 2)), tree.leaves(bins), wanted)
        cells = np.flatnonzero(sums[..., 2])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *(pa.array(sums.reshape(-1, 3)[cells, i]) for i in range(3))],
                                         ["cell", "g", "h", "n"])
    return run


def fit_ranker(dataset: DataFrame, rounds: int = 100, learning_rate: float = 0.1, num_leaves: int = 50,
               min_data_in_leaf: int = 20, min_sum_hessian_in_leaf: float = 1.0) -> RankerModel:
    """Train LambdaMART on ``dataset`` (source, user_id, business_id, label, ranker features).

    If no split leaves enough rows and hessian on both sides, the model has no trees, scores every row 0, and a warning says so.
    """
    spark = dataset.sparkSession
    run_dir = fresh_dir(spark, "ranker-training")
    columns = ["user_id", "business_id", "source", F.col("label").cast("int").alias("label")]
    dataset = storage.materialize(dataset.select(*columns, *RANKER_FEATURES), f"{run_dir}/dataset")
    levels = fit_levels(dataset)
    rows = dataset.select(*columns, *numeric_features(levels))
    edges, tasks = bin_edges(rows), max(1, -(-rows.count() // TASK_ROWS))
    binned = rows.mapInArrow(_bin(edges), "user_id string, business_id string, source string, label int, bins binary")
    members = F.array_sort(F.collect_list(F.struct("business_id", "source", "label", "bins")))
    groups = binned.groupBy("user_id").agg(members.alias("m")).select(
        F.col("m.label").alias("labels"), F.col("m.bins").alias("bins"),
        F.transform("m.label", lambda _: F.lit(0.0)).alias("scores")).repartition(tasks)
    groups = storage.materialize(groups, f"{run_dir}/groups")

    trees: list[Tree] = []
    for n in range(rounds):
        scored = groups.mapInArrow(_advance(trees[-1] if trees else None, learning_rate), GROUP_SCHEMA)
        scored = storage.materialize(scored, f"{run_dir}/round-{n}") if n % WRITE_EVERY == WRITE_EVERY - 1 else scored.persist()

        def measure(tree: Tree, wanted: list[int]) -> np.ndarray:
            sums = scored.select("bins", "gradients", "hessians").mapInArrow(_measure(tree, wanted), "cell long, g double, h double, n double")
            if tasks > 1:
                sums = sums.groupBy("cell").agg(*[F.sum(c).alias(c) for c in "ghn"])
            # At most num_leaves * features * bins cells.
            cells = sums.toArrow()
            out = np.zeros((len(wanted) * len(RANKER_FEATURES) * MOST_BINS, 3))
            for i, c in enumerate("ghn"):
                np.add.at(out[:, i], cells["cell"].to_numpy(), cells[c].to_numpy())
            return out.reshape(len(wanted), len(RANKER_FEATURES), MOST_BINS, 3)

        tree = grow(measure, num_leaves, min_data_in_leaf, min_sum_hessian_in_leaf)
        groups.unpersist()
        groups = scored
        if len(tree.nodes) == 1:
            break
        trees.append(tree)
    groups.unpersist()
    if not trees:
        warnings.warn("the ranking set is too small for any split, so the ranker has no trees", stacklevel=2)
    return RankerModel.of_trees(trees, edges, levels, learning_rate)
