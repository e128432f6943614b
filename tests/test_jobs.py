"""Whole jobs: outputs that are replaced or resumed, split sizes, and the error of approximate results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from savorank import jobs
from savorank.operators import social, splits
from savorank.plans import ingest, two_level
from savorank.session import fresh_dir
from savorank.sources import storage
from savorank.sources.tables import read_csv


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_json_lines_give_the_same_clean_tables(spark, small_dir, tmp_path):
    for name in ("venues", "reviewers", "venue_reviews"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.json(f"{tmp_path}/{name}.json")
    first, second = fresh_dir(spark, "clean"), fresh_dir(spark, "clean")
    counts = jobs.raw_to_clean_tables(spark, small_dir, first)
    assert rows(jobs.raw_to_clean_tables(spark, str(tmp_path), second, "json")) == rows(counts)
    for name in ingest.TABLES:
        table = ingest.read_clean_table(spark, first, name)
        assert table.count() > 0
        assert rows(ingest.read_clean_table(spark, second, name)) == rows(table)


def test_rerun_replaces_the_clean_tables(spark, small_dir):
    root = fresh_dir(spark, "clean")
    counts = rows(jobs.raw_to_clean_tables(spark, small_dir, root))
    before = storage.latest_commit(spark, root)
    assert rows(jobs.raw_to_clean_tables(spark, small_dir, root)) == counts
    after = storage.latest_commit(spark, root)
    assert after["tables"]["ratings"]["path"] != before["tables"]["ratings"]["path"]
    assert ingest.read_clean_table(spark, root, "ratings").count() == after["tables"]["ratings"]["rows"]


def test_csv_reader_keeps_quotes_and_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([(1, 'say "hi", twice'), (2, "two\nlines")], "n int, note string")
    storage.write_table(df, f"{tmp_path}/notes", "csv")
    assert rows(read_csv(spark, f"{tmp_path}/notes", df.schema)) == rows(df)


def test_quarantine_is_written_apart_from_usable_reviews(spark):
    reviews = spark.createDataFrame(
        [("r1", "u1", "b1", 4.0), ("r1", "u1", "b1", 4.0), ("r2", "u1", "b1", None), ("r3", "u9", "b9", 7.0)],
        "review_id string, user_id string, business_id string, stars double")
    venues = spark.createDataFrame([("b1",), ("b1",)], "business_id string")
    users = spark.createDataFrame([("u1",)], "user_id string")
    root = fresh_dir(spark, "reviews")
    found = ingest.quarantine_reviews(spark, reviews, venues, users, root)
    assert sorted(map(tuple, found.collect())) == [
        ("r2", "null_stars"), ("r3", "bad_stars"), ("r3", "unknown_user"), ("r3", "unknown_venue")]
    assert [r.review_id for r in storage.read_committed(spark, root, "usable").collect()] == ["r1"]


def test_friend_ids_lose_all_white_space_around_them(spark):
    users = spark.createDataFrame([("u1", "u2,\tu3\n, u2 ,,"), ("u2", "None"), ("u3", None)], "user_id string, friends string")
    assert sorted(map(tuple, social.friend_edges(users).collect())) == [("u1", "u2", True), ("u1", "u3", True)]


@pytest.mark.parametrize("pairs_each, train2, test", [(10, 4, 1), (90, 31, 9)])
def test_three_way_split_takes_exact_shares(spark, pairs_each, train2, test):
    pairs = spark.range(8 * pairs_each).select(
        F.concat(F.lit("u"), F.col("id") % 8).alias("user_id"), F.concat(F.lit("b"), F.floor(F.col("id") / 8)).alias("business_id"),
        F.lit(4.0).alias("rating"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    profiles = pairs.select("user_id").distinct().where("user_id != 'u7'")
    split = splits.three_way_split(pairs, profiles)
    sizes = split.groupBy("user_id").pivot("split", ["train1", "train2", "test"]).count().collect()
    assert {r.user_id for r in sizes} == {f"u{i}" for i in range(7)}
    assert {(r.train1, r.train2, r.test) for r in sizes} == {(pairs_each - train2 - test, train2, test)}
    flipped = splits.three_way_split(pairs.withColumn("label", 1 - F.col("label")), profiles)
    assert rows(flipped.drop("label")) == rows(split.drop("label"))


def test_holdout_takes_an_exact_share_of_supported_pairs(spark):
    pairs = spark.range(625).select(F.concat(F.lit("u"), F.col("id") % 25).alias("user_id"),
                                    F.concat(F.lit("b"), F.floor(F.col("id") / 25)).alias("business_id"))
    rare = spark.createDataFrame([("lone", "b1")], pairs.schema)
    split = splits.holdout_split(pairs.unionByName(rare))
    assert split.count() == 626
    assert split.where("split = 'test'").count() == 94  # 15 % of 625
    assert split.where("user_id = 'lone'").first().split == "train"


def test_two_level_job_resumes_after_a_stop(spark, small_dir, monkeypatch):
    root, options = fresh_dir(spark, "run"), {"rank": 4, "epochs": 1, "rounds": 1}
    stages = ["prepare", "first_level"]

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(two_level, "first_level", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.two_level_job(spark, small_dir, stages, root, **options)
    split = rows(storage.read_committed(spark, f"{root}/prepare", "split"))
    assert storage.latest_commit(spark, f"{root}/first_level") is None
    report = jobs.two_level_job(spark, small_dir, stages, root, **options).collect()
    assert [(r.stage, r.status) for r in report] == [("prepare", "skipped"), ("first_level", "ran")]
    assert rows(storage.read_committed(spark, f"{root}/prepare", "split")) == split
    report = jobs.two_level_job(spark, small_dir, stages, root, **options).collect()
    assert [r.status for r in report] == ["skipped", "skipped"]
    with pytest.raises(ValueError, match="unknown stages"):
        jobs.two_level_job(spark, small_dir, ["prepar"], root)


def test_approximate_visitor_counts_stay_near(spark, small_dir):
    exact = {r.business_id: r.n_visitors for r in jobs.visitors_by_venue(spark, small_dir).collect()}
    exact[None] = jobs.extract_ratings(spark, small_dir).select("user_id").distinct().count()  # the whole table
    counts = {r[0]: r[1] for r in jobs.approx_visitor_counts(spark, small_dir).collect()}
    assert counts.keys() == exact.keys()
    assert all(abs(counts[b] - n) <= max(1, 0.05 * n) for b, n in exact.items())


def test_second_level_reports_its_ranker(spark, data_root):
    metrics = jobs.second_level_job(spark, f"{data_root}/sf0.01", rank=8, epochs=1, rounds=3).collect()
    assert len(metrics) == 1 and metrics[0].n_users > 0
    assert all(0 <= metrics[0][c] <= 1 for c in ("mean_auc", "map", "mean_ceiling"))
    assert metrics[0].map <= 1 and metrics[0].mean_auc > 0


def test_ranker_scores_each_test_pair_once(spark, data_root):
    inp = jobs.Inputs(spark, f"{data_root}/sf0.01")
    ranker = jobs._trained_ranker(inp, rounds=3)
    test = jobs._pair_features(inp).where("split = 'test'")
    scored = ranker.transform(test)
    assert ranker.n_trees == 3
    assert scored.count() == test.count() == scored.select("user_id", "business_id").distinct().count()
    assert scored.where("score is null or isnan(score)").count() == 0
    inputs = [c for c in test.columns if c not in ("user_id", "business_id", "split", "label")]
    assert scored.groupBy(*inputs).agg(F.count_distinct("score").alias("n")).where("n > 1").count() == 0


def test_a_bad_json_line_stops_the_ingest_and_leaves_earlier_tables(spark, small_dir, tmp_path):
    for name in ("venues", "reviewers", "venue_reviews"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.json(f"{tmp_path}/{name}.json")
    root = fresh_dir(spark, "clean")
    profiles = rows(jobs.ingest_json_lines(spark, str(tmp_path), root))
    assert profiles == rows(jobs.extract_profiles(spark, small_dir))
    (tmp_path / "reviewers.json" / "part-broken.json").write_text('{"user_id": "cut off')  # deliberately broken
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        jobs.ingest_json_lines(spark, str(tmp_path), root)
    assert rows(ingest.read_clean_table(spark, root, "profiles")) == profiles


def test_single_level_job_leaves_its_split(spark, small_dir):
    root = fresh_dir(spark, "single")
    report = jobs.single_level_job(spark, small_dir, root, rank=4, epochs=1).collect()
    assert len(report) == 1
    split = storage.read_committed(spark, f"{root}/split", "split")
    pairs = jobs.pair_ratings(spark, small_dir)
    assert rows(split.select("user_id", "business_id", "label")) == rows(pairs.select("user_id", "business_id", "label"))
    expected = splits.holdout_split(pairs, seed=11)
    assert rows(split.select("user_id", "business_id", "split")) == rows(expected.select("user_id", "business_id", "split"))
