"""Hand-sized cases and properties of the operators, each against a brute-force calculation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from savorank.functions import text
from savorank.models.lambdarank import lambda_gradients
from savorank.operators import encoding, metrics, ranking, scoring, splits


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def scored_frame(spark, data):
    return spark.createDataFrame(
        [Row(user_id=u, business_id=b, label=y, score=s) for u, b, y, s in data],
        "user_id string, business_id string, label int, score double")


# Three users: ties across classes, a one-class user (no AUC), and a mixed user.
SCORED = [
    ("u1", "a", 1, 0.9), ("u1", "b", 0, 0.9), ("u1", "c", 0, 0.1), ("u1", "d", 1, 0.5),
    ("u2", "a", 1, 0.3), ("u2", "b", 1, 0.2),
    ("u3", "a", 0, 2.0), ("u3", "b", 1, 1.0), ("u3", "c", 0, 1.0), ("u3", "d", 1, -1.0), ("u3", "e", 0, 0.0),
]


def test_auc_matches_pairwise_count(spark):
    got = {r.user_id: r.auc for r in metrics.auc_per_user(scored_frame(spark, SCORED)).collect()}
    want = {}
    for user, group in itertools.groupby(sorted(SCORED), key=lambda r: r[0]):
        rows = [(s, y) for _, _, y, s in group]
        if {y for _, y in rows} == {0, 1}:
            want[user] = brute_auc(rows)
    assert got.keys() == want.keys()
    for user in want:
        assert got[user] == pytest.approx(want[user])


def test_negated_scores_give_one_minus_auc(spark):
    df = scored_frame(spark, SCORED)
    plain = {r.user_id: r.auc for r in metrics.auc_per_user(df).collect()}
    flipped = {r.user_id: r.auc for r in metrics.auc_per_user(df.withColumn("score", -F.col("score"))).collect()}
    for user in plain:
        assert flipped[user] == pytest.approx(1 - plain[user])


def test_users_with_both_classes(spark):
    got = sorted(r.user_id for r in metrics.users_with_both_classes(scored_frame(spark, SCORED)).collect())
    assert got == ["u1", "u3"]


def test_lambda_gradients_sum_to_zero_per_user(spark):
    rows = [Row(source="train2", user_id=u, business_id=b, label=y, score=s) for u, b, y, s in SCORED]
    df = spark.createDataFrame(rows, "source string, user_id string, business_id string, label int, score double")
    out = lambda_gradients(df, "score")
    sums = out.groupBy("user_id").agg(F.sum("gradient").alias("g"), F.min("hessian").alias("h")).collect()
    for r in sums:
        assert abs(r.g) < 1e-9
        assert r.h >= 0


def test_running_total_survives_a_hot_group(spark):
    # One group holds most rows and is cut across several range partitions.
    data = [("hot", i, 1.0) for i in range(300)] + [(f"g{i % 7}", i, float(i % 3)) for i in range(70)]
    df = spark.createDataFrame(data, "g string, k int, v double")
    got = ranking.running_total(df, ["g"], ["k"], "v", "cum", partitions=6)
    want = {}
    for g, group in itertools.groupby(sorted(data), key=lambda r: r[0]):
        total = 0.0
        for _, k, v in sorted(group, key=lambda r: r[1]):
            total += v
            want[(g, k)] = total
    rows = got.collect()
    assert len(rows) == len(data)
    assert all(want[(r.g, r.k)] == pytest.approx(r.cum) for r in rows)


def test_global_rank_is_dense_and_ordered(spark):
    ids = [f"id{i:03d}" for i in range(200)][::-1]
    df = spark.createDataFrame([(x,) for x in ids] + [(None,), ("id007",)], "user_id string")
    dictionary = encoding.fit_dictionary(df, "user_id").collect()
    mapping = {r.id: r.idx for r in dictionary}
    assert sorted(mapping.values()) == list(range(len(set(ids))))
    assert [k for k, _ in sorted(mapping.items(), key=lambda kv: kv[1])] == sorted(set(ids))


PAIRS = [(f"u{u}", f"b{b}") for u in range(6) for b in range(u * 3 + 1)]


def pairs_frame(spark):
    return spark.createDataFrame(PAIRS, "user_id string, business_id string")


def test_sample_per_user_takes_exact_share(spark):
    got = splits.sample_per_user(pairs_frame(spark), frac=0.35, seed=3).collect()
    per_user = {}
    for r in got:
        per_user[r.user_id] = per_user.get(r.user_id, 0) + 1
    for u in range(6):
        n = u * 3 + 1
        assert per_user.get(f"u{u}", 0) == round(0.35 * n)
    assert len({(r.user_id, r.business_id) for r in got}) == len(got)


def test_top_k_catalog_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    users = {f"u{i}": rng.normal(size=4).tolist() for i in range(9)}
    items = {f"b{j:02d}": rng.normal(size=4).tolist() for j in range(23)}
    items["b99"] = items["b00"]  # an exact tie, broken by the smaller business_id
    exclude = [("u0", "b01"), ("u3", "b05")]
    udf = spark.createDataFrame(list(users.items()), "user_id string, vec array<double>")
    idf = spark.createDataFrame(list(items.items()), "business_id string, vec array<double>")
    edf = spark.createDataFrame(exclude, "user_id string, business_id string")
    got = scoring.top_k_catalog(udf, idf, k=5, exclude=edf, user_block=4, item_block=7).collect()
    for user, p in users.items():
        ranked = sorted(((-float(np.dot(p, q)), b) for b, q in items.items() if (user, b) not in exclude))[:5]
        mine = sorted((r for r in got if r.user_id == user), key=lambda r: r.rank)
        assert [r.business_id for r in mine] == [b for _, b in ranked]
        assert [r.score for r in mine] == pytest.approx([-s for s, _ in ranked])


def test_ambience_parsing_of_odd_literals(spark):
    # Made-up attribute texts in the dump's style, including a truncated one.
    cases = [
        ("{'romantic': False, 'casual': True}", {"romantic": False, "casual": True}),
        ("{}", {}),
        ("None", None),
        (None, None),
        ("{'romantic': False, 'casual': Tr", None),
        ("{'divey': None, 'divey': True}", {"divey": True}),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "a string")
    got = [r.m for r in df.select(text.parse_dict(F.col("a")).alias("m")).collect()]
    for (_, want), have in zip(cases, got):
        assert have == want


def test_unquote_and_flags(spark):
    df = spark.createDataFrame([("u'full_bar'",), ("'quiet'",), ("None",), (None,), ("True",), ("",)], "a string")
    rows = df.select(text.unquote(F.col("a")).alias("u"), text.true_flag(F.col("a")).alias("t"),
                     text.truthy_flag(F.col("a")).alias("y")).collect()
    assert [r.u for r in rows] == ["full_bar", "quiet", None, None, None, None]
    assert [r.t for r in rows] == [0, 0, 0, 0, 1, 0]
    assert [r.y for r in rows] == [1, 1, 1, 0, 1, 0]


def test_precision_ceiling_brute_force(spark):
    data = SCORED + [("u4", "a", 0, 0.0), ("u5", "a", 1, 0.0), ("u5", "b", 1, 1.0), ("u5", "c", 1, 2.0),
            ("u6", "a", 1, 0.0), ("u6", "b", 0, 1.0)]
    out = metrics.precision_ceiling(scored_frame(spark, data), k=2).collect()
    per_user = {}
    for u, _, y, _ in data:
        per_user.setdefault(u, []).append(y)
    ceilings = [min(sum(ys), 2) / 2 for ys in per_user.values() if sum(ys) > 0]
    assert out[0].n_users == len(ceilings)
    assert out[0].mean_ceiling == pytest.approx(np.mean(ceilings))


def brute_gini(counts):
    xs = sorted(counts)
    n, total = len(xs), sum(xs)
    return 2.0 * sum((i + 1) * x for i, x in enumerate(xs)) / (n * total) - (n + 1.0) / n


def test_catalog_coverage_matches_brute_force(spark):
    # Items b0..b7 in the catalog; b9 is recommended but not in the catalog and is ignored.
    recs = [("u1", "b0"), ("u2", "b0"), ("u3", "b0"), ("u1", "b1"), ("u2", "b2"), ("u3", "b2"), ("u1", "b9")]
    catalog = [(f"b{i}",) for i in range(8)] + [("b0",)]
    rdf = spark.createDataFrame(recs, "user_id string, business_id string")
    cdf = spark.createDataFrame(catalog, "business_id string")
    row = metrics.catalog_coverage(rdf, cdf).collect()[0]
    counts = [sum(1 for _, b in recs if b == f"b{i}") for i in range(8)]
    assert row.n_catalog == 8
    assert row.n_recommended == 3
    assert row.coverage == pytest.approx(3 / 8)
    assert row.gini == pytest.approx(brute_gini(counts))


def test_catalog_coverage_without_recommendations(spark):
    rdf = spark.createDataFrame([], "user_id string, business_id string")
    cdf = spark.createDataFrame([("b0",), ("b1",)], "business_id string")
    row = metrics.catalog_coverage(rdf, cdf).collect()[0]
    assert (row.n_catalog, row.n_recommended, row.coverage, row.gini) == (2, 0, 0.0, None)


def test_recall_at_k_brute_force(spark):
    recs = [("u1", 1, "a"), ("u1", 2, "b"), ("u1", 3, "c"), ("u2", 1, "a"), ("u2", 2, "d")]
    truth = [("u1", "c"), ("u1", "z"), ("u2", "d"), ("u2", "d"), ("u3", "a")]
    rdf = spark.createDataFrame(recs, "user_id string, rank int, business_id string")
    tdf = spark.createDataFrame(truth, "user_id string, business_id string")
    row = metrics.recall_at_k(rdf, tdf, 2).collect()[0]
    # Top 2: u1 finds neither c (rank 3) nor z; u2 finds d; u3 has no recommendations.
    assert row.n_users == 3
    assert row.mean_recall == pytest.approx((0.0 + 1.0 + 0.0) / 3)


def test_auc_by_activity_buckets(spark):
    per_user = spark.createDataFrame([("u1", 0.5), ("u2", 1.0), ("u3", 0.25)], "user_id string, auc double")
    pairs = spark.createDataFrame([("u1", f"b{i}") for i in range(3)] + [("u2", f"b{i}") for i in range(12)]
                                  + [("u3", f"b{i}") for i in range(10)], "user_id string, business_id string")
    got = {r.bucket_min: (r.n_users, r.mean_auc) for r in metrics.auc_by_activity(per_user, pairs).collect()}
    assert got == {1: (1, 0.5), 10: (2, pytest.approx(0.625))}
