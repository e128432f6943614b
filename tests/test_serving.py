"""Recommendation lists, friend picks and similar restaurants against brute force; choosing and comparing models."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from savorank import jobs
from savorank.operators import scoring, social, vector_index
from savorank.plans import new_restaurants, serving
from savorank.session import fresh_dir
from savorank.sources import storage


def numbered(ranked: list, k: int) -> list:
    return [(n, *r) for n, r in enumerate(ranked[:k], 1)]


@pytest.fixture(scope="module")
def tables(spark):
    """Users u0 to u29 and venues b00 to b39, made up for the test. u1 has seen the whole top, u2 everything."""
    rng = random.Random(4)
    users, venues = [f"u{i}" for i in range(30)], [f"b{i:02}" for i in range(40)]
    seen = {(rng.choice(users), rng.choice(venues)) for _ in range(300)} | {("u2", b) for b in venues} | {("nobody", "b01")}
    seen |= {("u1", b) for b in venues[:25]}
    likes = {p for p in seen if rng.random() < 0.6}
    vectors = {i: [float(rng.randrange(-2, 3)) for _ in range(4)] for i in [*users[::2], *venues[:36]]}
    vectors["b05"] = [0.0] * 4
    frame = lambda rows: spark.createDataFrame(sorted(rows), "user_id string, business_id string")
    model = lambda ids, name: spark.createDataFrame([(i, 0.5, vectors[i]) for i in ids if i in vectors],
                                                    f"{name} string, bias double, factors array<double>")
    return users, venues, seen, likes, vectors, frame, model


@pytest.mark.parametrize("limit", [scoring.CATALOG_LIMIT_BYTES, 0])
def test_recommendations_equal_brute_force(spark, tables, monkeypatch, limit):
    monkeypatch.setattr(scoring, "CATALOG_LIMIT_BYTES", limit)  # 0: the way for large catalogs
    monkeypatch.setattr(scoring, "ITEMS_AT_ONCE", 7)
    users, venues, seen, likes, vectors, frame, model = tables
    catalog = venues[3:]
    popular = Counter(b for _, b in likes)
    expected = set()
    for user in users:
        left = [b for b in catalog if (user, b) not in seen]
        if user in vectors:
            score = lambda b: sum((x + 0.5) * (y + 0.5) for x, y in zip(vectors[user], vectors[b]))
            left = [b for b in left if b in vectors]
        else:
            score = lambda b: float(popular[b])
        ranked = sorted((-score(b), b) for b in left)
        expected |= {(user, n, b, -s, "factors" if user in vectors else "popularity") for n, s, b in numbered(ranked, 10)}
    profiles = spark.createDataFrame([(u,) for u in users], "user_id string")
    found = serving.recommendations(profiles, spark.createDataFrame([(b,) for b in catalog], "business_id string"),
                                    model(users, "user_id"), model(venues, "business_id"), frame(likes), frame(seen))
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(expected) and set(rows) == expected
    assert not any(r[0] == "u2" for r in rows)


def test_publishing_replaces_the_lists(spark, small_dir, monkeypatch):
    root = fresh_dir(spark, "lists")
    first = jobs.publish_recommendations(spark, small_dir, root)
    before = sorted(map(tuple, first.collect()))
    assert before and {r[4] for r in before} == {"factors", "popularity"}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_text_atomic", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.publish_recommendations(spark, small_dir, root)
    assert sorted(map(tuple, storage.read_committed(spark, root, "recommendations").collect())) == before
    assert sorted(map(tuple, jobs.publish_recommendations(spark, small_dir, root).collect())) == before


def test_friend_picks_equal_brute_force(spark, tables, monkeypatch):
    monkeypatch.setattr(social, "FRIEND_SHARE", 4)  # u3, whom everybody lists, is dealt into shares
    users, venues, seen, likes, _, frame, _ = tables
    rng = random.Random(8)
    edges = [(u, f) for u in users for f in [*rng.sample(users, 4), "u3", "nobody", u]]
    expected = set()
    for user in users:
        friends = {f for u, f in edges if u == user} - {user}
        counts = Counter(b for f in friends for b in venues if (f, b) in likes and (user, b) not in seen)
        expected |= {(user, n, b, -c) for n, c, b in numbered(sorted((-c, b) for b, c in counts.items()), 10)}
    found = social.friend_picks(spark.createDataFrame(edges + edges[:9], "user_id string, friend_id string"),
                                frame(likes).unionByName(frame(likes)), frame(seen))
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(expected) and set(rows) == expected


def test_similar_items_equal_brute_force(spark, tables):
    _, venues, _, _, vectors, _, model = tables
    known = {b: np.array(vectors[b]) for b in venues if b in vectors and any(vectors[b])}
    found = {}
    for r in scoring.similar_items(model(venues, "business_id")).collect():
        found.setdefault(r.business_id, []).append((r["rank"], r.similar_id, r.similarity))
    assert found.keys() == known.keys()
    for b, rows in found.items():
        cosine = {o: float(known[b] @ v) / math.sqrt(known[b] @ known[b]) / math.sqrt(v @ v) for o, v in known.items() if o != b}
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[1] for r in rows}) == 10
        assert np.allclose([r[2] for r in rows], sorted(cosine.values(), reverse=True)[:10])
        assert all(abs(cosine[o] - s) < 1e-9 for _, o, s in rows)


def test_labels_of_new_restaurants_change_no_score(spark, data_root):
    inp = jobs.Inputs(spark, f"{data_root}/sf0.01")
    new = new_restaurants.newest_restaurants(inp.rated_reviews).withColumn("new", F.lit(True))
    pairs = inp.pairs.join(new, "business_id", "left")
    flipped = pairs.withColumn("label", F.when(F.col("new"), 1 - F.col("label")).otherwise(F.col("label")))
    run = lambda p: new_restaurants.score_new(spark, p, inp.rated_reviews, inp.profiles, inp.restaurants,
                                              fresh_dir(spark, "new"), rank=4, epochs=2)
    first, second = run(pairs), run(flipped)
    scores = lambda df: {(r.user_id, r.business_id): r.score for r in df.collect()}
    assert scores(first) == scores(second)
    assert len(scores(first)) == pairs.where("new").count() == first.count()
    assert all(map(math.isfinite, scores(first).values()))
    assert first.where("label = 0").count() == second.where("label = 1").count()


def test_comparison_repeats_the_single_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r.model: r for r in jobs.compare_models(spark, folder, rounds=2).collect()}
    assert set(rows) == {"popularity", "first_level", "two_level"}
    assert rows["first_level"].mean_auc == pytest.approx(jobs.mean_auc(spark, folder).first().mean_auc)
    assert rows["first_level"].map == pytest.approx(jobs.map_at_10_heldout(spark, folder).first()[0])
    assert len({(r.n_auc_users, r.n_map_users) for r in rows.values()}) == 1


def test_index_search_is_exact_with_all_lists(spark, tables):
    users, venues, _, _, vectors, _, model = tables
    users = scoring.folded_vectors(model(users, "user_id"), "user_id")
    items = scoring.folded_vectors(model(venues, "business_id"), "business_id")
    index = vector_index.build_index(items, 6)
    exact = sorted(map(tuple, scoring.top_k_catalog(users, items, 10).collect()))
    assert sorted(map(tuple, vector_index.search(users, index, 10, 6).collect())) == exact
    few = vector_index.search(users, index, 30, 1).groupBy("user_id").count().collect()
    assert {r["count"] for r in few} == {30}  # more lists are searched where one is too short
    assert vector_index.search(users, vector_index.build_index(items.limit(0)), 10).count() == 0


def test_index_search_sends_a_user_once_for_all_lists(spark, tables, monkeypatch):
    users, venues, _, _, _, _, model = tables
    users = scoring.folded_vectors(model(users, "user_id"), "user_id")
    index = vector_index.build_index(scoring.folded_vectors(model(venues, "business_id"), "business_id"), 6)
    written, write = [], vector_index.storage.materialize
    monkeypatch.setattr(vector_index.storage, "materialize", lambda df, path: written.append(write(df, path)) or written[-1])
    found = vector_index.search(users, index, 10, 5)
    assert found.count() == 10 * users.count() and sum(df.count() for df in written) == users.count()


def test_approximate_lists_are_nearly_the_exact_ones(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact, found = ({(r.user_id, r.business_id): r.score for r in f(spark, folder).collect()}
                    for f in (jobs.recommend_top10, jobs.recommend_top10_approx))
    assert len(found) == len(exact) and len(found.keys() & exact.keys()) >= 0.9 * len(exact)
    assert all(found[p] == pytest.approx(exact[p]) for p in found.keys() & exact.keys())
