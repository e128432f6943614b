"""The learners: the factor model and the ranker learn planted tastes; saved ones load back unchanged."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from savorank.models import lambdarank, trees
from savorank.operators import metrics
from savorank.operators.features import CATEGORICAL, RANKER_FEATURES
from savorank.session import fresh_dir
from savorank.sources import storage


def planted(seed: int = 3):
    """Users and items fall in two taste groups; users like items of their own group only."""
    rng = np.random.default_rng(seed)
    n_users, n_items = 40, 30
    train, held = [], []
    for u in range(n_users):
        own = [i for i in range(n_items) if i % 2 == u % 2]
        other = [i for i in range(n_items) if i % 2 != u % 2]
        liked = rng.permutation(own)
        disliked = rng.permutation(other)
        train += [(u, int(i), 1) for i in liked[:9]] + [(u, int(i), 0) for i in disliked[:3]]
        held += [(u, int(i), 1) for i in liked[9:12]] + [(u, int(i), 0) for i in disliked[3:6]]
    return n_users, n_items, train, held


def test_materialize_reads_back_what_it_wrote(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    path = fresh_dir(spark, "materialize") + "/t"
    back = storage.materialize(df, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def ranking_set(spark, users: int):
    """Made up for the test: each user has six pairs and likes the three venues with more stars."""
    rng = np.random.default_rng(7)
    rows = []
    for u in range(users):
        stars = rng.permutation(6)
        rows += [("train2", f"u{u}", f"b{i}", int(stars[i] >= 3), float(stars[i]), float(rng.integers(9)),
                  "full_bar" if i % 2 else None) for i in range(6)]
    df = spark.createDataFrame(rows, "source string, user_id string, business_id string, label int, "
                                     "business_stars double, fans double, alcohol string")
    missing = [c for c in RANKER_FEATURES if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string" if c in CATEGORICAL else "double") for c in missing})


def plain_tree(bins, g, h, most_leaves, least_rows, least_hessian):
    """The splits (rows, feature, bin, gain) of a tree grown one best leaf at a time by trying every split."""
    def best(rows):
        found = []
        part = lambda r: g[r].sum() ** 2 / h[r].sum()
        for f in range(bins.shape[1]):
            for cut in np.unique(bins[rows, f])[:-1]:
                a, b = rows[bins[rows, f] <= cut], rows[bins[rows, f] > cut]
                if min(len(a), len(b)) >= least_rows and min(h[a].sum(), h[b].sum()) >= least_hessian:
                    found.append((part(a) + part(b) - part(rows), f, cut, a, b))
        return max(found, key=lambda s: s[0], default=None)

    leaves, splits = [np.arange(len(g))], []
    while len(leaves) < most_leaves:
        options = [(s, i) for i, rows in enumerate(leaves) if (s := best(rows))]
        if not options:
            break
        (gain, f, cut, a, b), i = max(options, key=lambda o: o[0][0])
        splits.append((len(leaves[i]), f, int(cut), round(gain, 8)))
        leaves[i:i + 1] = [a, b]
    return sorted(splits), sorted(map(len, leaves))


@pytest.mark.parametrize("most_leaves", [2, 7, 40])
def test_tree_equals_one_grown_leaf_by_leaf(most_leaves):
    rng = np.random.default_rng(most_leaves)
    bins = rng.integers(0, 9, (400, 3)).astype(np.uint8)
    g, h = rng.normal(size=400) + (bins[:, 0] > 4) * (bins[:, 1] > 3), rng.uniform(0.05, 0.3, 400)

    def measure(tree, wanted):
        halves = [trees.histograms(bins[s], g[s], h[s], tree.leaves(bins[s]), wanted) for s in (slice(150), slice(150, 400))]
        return sum(halves)

    tree = trees.grow(measure, most_leaves, 8, 1.0)
    splits = [(int(n.rows), n.feature, n.bin, round(n.gain, 8)) for n in tree.nodes if n.feature >= 0]
    sizes = sorted(int(n.rows) for n in tree.nodes if n.feature < 0)
    assert (sorted(splits), sizes) == plain_tree(bins, g, h, most_leaves, 8, 1.0)
    assert sorted(np.bincount(tree.leaves(bins))[np.unique(tree.leaves(bins))].tolist()) == sizes


def test_group_gradients_equal_those_of_the_query(spark):
    rng = np.random.default_rng(2)
    sizes = np.array([1, 5, 15, 3, 5])
    rows = [(f"u{u}", f"b{i:02}", "train2", int(rng.integers(2)), float(rng.integers(4)) / 2) for u, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, source string, label int, score double")
    expected = [(r.gradient, r.hessian) for r in lambdarank.lambda_gradients(df, "score").orderBy("user_id", "business_id").collect()]
    found = lambdarank.group_gradients(np.array([r[3] for r in rows]), np.array([r[4] for r in rows]), sizes)
    assert np.allclose(np.array(expected), np.stack(found, 1))


def test_ranker_learns_and_loads_back(spark):
    rows = ranking_set(spark, 60)
    ranker = lambdarank.fit_ranker(rows, rounds=3)
    assert ranker.n_trees == 3
    scored = ranker.transform(rows).select("user_id", "business_id", "label", "score")
    assert metrics.mean_auc(metrics.auc_per_user(scored)).first().mean_auc > 0.95
    root = f"{fresh_dir(spark, 'ranker')}/saved"
    ranker.save(spark, root)
    again = lambdarank.RankerModel.load(spark, root).transform(rows).select("user_id", "business_id", "label", "score")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_ranker_reads_its_dataset_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(label: int) -> int:
        read.add(1)
        return label

    rows = ranking_set(spark, 60)
    lambdarank.fit_ranker(rows.withColumn("label", F.udf(counted, "int")("label")), rounds=1)
    assert read.value == rows.count()


def test_text_features_split_by_level(spark):
    """An interaction that was made up for the test: quiet bars and loud places without a bar are liked."""
    rng = np.random.default_rng(11)
    rows = [(f"u{u}", f"b{i}", int(bar == quiet), "full_bar" if bar else "none", "quiet" if quiet else None)
            for u in range(60) for i, (bar, quiet) in enumerate(rng.integers(0, 2, (8, 2)).tolist())]
    df = spark.createDataFrame(rows, "user_id string, business_id string, label int, alcohol string, noise_level string")
    df = df.withColumns({"source": F.lit("train2"), **{c: F.lit(None).cast("double") for c in RANKER_FEATURES if c not in df.columns}})
    ranker = lambdarank.fit_ranker(df, rounds=5)
    scored = ranker.transform(df.withColumn("wifi", F.lit("free")))
    assert metrics.mean_auc(metrics.auc_per_user(scored)).first().mean_auc == 1.0
    gains = {r.feature: r for r in ranker.gains(spark).collect()}
    assert set(gains) == set(RANKER_FEATURES)
    assert {f for f, r in gains.items() if r.n_splits} == {"alcohol", "noise_level"}
    assert all(r.total_gain > 0 if r.n_splits else r.total_gain == 0 for r in gains.values())


def test_ranker_warns_when_no_tree_can_split(spark):
    rows = ranking_set(spark, 1)
    with pytest.warns(UserWarning, match="no trees"):
        ranker = lambdarank.fit_ranker(rows, rounds=3)
    assert {r.score for r in ranker.transform(rows).collect()} == {0.0}
