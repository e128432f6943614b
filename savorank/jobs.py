"""Runnable jobs over a folder of dumps.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet dumps ``venues``,
``reviewers``, ``venue_reviews``, ``reviewer_vectors`` and ``venue_vectors``, and returns the job's
result as a DataFrame. They compose the operators of ``savorank.operators`` over whole tables; the
shared intermediate steps (clean restaurants, ratings, pair table, splits) are built by ``Inputs``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.functions.vectors import fold_bias
from savorank.models import lambdarank, warp
from savorank.operators import (candidates, cleaning, encoding, features, metrics, ratings, scoring, social, splits,
                                vector_index)
from savorank.operators.ratings import PAIR
from savorank.plans import ingest, model_selection, new_restaurants, serving, single_level, two_level
from savorank.session import fresh_dir, output_dir
from savorank.sources import storage
from savorank.sources.tables import read_capped, read_dump
from savorank.streaming import ratings as streaming


class Inputs:
    """The dumps of one folder and the derived tables most jobs start from (built lazily).

    The clean restaurants, the ratings and the per-pair aggregates feed several branches of one
    job (features, splits, social flags). With ``stage=True`` each is written once to a fresh
    folder under the shared folder when first used and read back, so the review dump is scanned
    once per derived table rather than once per branch, and a lost executor recomputes nothing
    upstream of them. ``dump_format`` is parquet or json (JSON Lines).
    """

    def __init__(self, spark: SparkSession, data_dir: str, stage: bool = True, dump_format: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.stage = stage
        self.dump_format = dump_format

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        if not self.stage:
            return df
        return storage.materialize(df, f"{fresh_dir(self.spark, 'inputs')}/{name}")

    def dump(self, name: str) -> DataFrame:
        return read_dump(self.spark, self.data_dir, name, self.dump_format)

    @cached_property
    def venues(self) -> DataFrame:
        return self.dump("venues")

    @cached_property
    def reviewers(self) -> DataFrame:
        return self.dump("reviewers")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.dump("venue_reviews")

    @cached_property
    def reviewer_vectors(self) -> DataFrame:
        return self.dump("reviewer_vectors")

    @cached_property
    def venue_vectors(self) -> DataFrame:
        return self.dump("venue_vectors")

    @cached_property
    def selected(self) -> DataFrame:
        return cleaning.select_restaurants(self.venues)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._staged(cleaning.clean_restaurants(self.selected), "clean_restaurants")

    @cached_property
    def rated_reviews(self) -> DataFrame:
        return ratings.reviews_of(self.reviews, self.restaurants)

    @cached_property
    def ratings(self) -> DataFrame:
        return self._staged(ratings.extract_ratings(self.reviews, self.restaurants), "ratings")

    @cached_property
    def profiles(self) -> DataFrame:
        return ratings.extract_profiles(self.reviewers, self.ratings)

    @cached_property
    def pair_aggs(self) -> DataFrame:
        return self._staged(ratings.pair_aggregates(self.rated_reviews), "pair_aggregates")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.pair_aggs.select(*PAIR, "rating", "n_reviews", "label")

    @cached_property
    def dated(self) -> DataFrame:
        return splits.dated_split(self.pair_aggs)

    @cached_property
    def pair_features(self) -> DataFrame:
        """The features of all pairs, for jobs that train on them and then score them."""
        return self._staged(_pair_features(self), "pair_features")


# ---------------------------------------------------------------- ingest and cleaning

def flatten_venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flatten_nested(Inputs(spark, data_dir).venues)


def select_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).selected


def clean_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, stage=False).restaurants


def parse_ambience(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_ambience(Inputs(spark, data_dir).venues)


def truthy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.truthy_flags(Inputs(spark, data_dir).selected)


def unquote_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unquote_levels(Inputs(spark, data_dir).venues)


def extract_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, stage=False).ratings


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, stage=False).profiles


def capped_review_read(spark: SparkSession, data_dir: str, cap: int = 10_000_000) -> DataFrame:
    reviews = Inputs(spark, data_dir).reviews.select(*ratings.RATING_COLUMNS)
    return read_capped(reviews, cap)


def review_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write usable and unusable reviews apart and return the unusable ones with their reasons."""
    inp = Inputs(spark, data_dir)
    return ingest.quarantine_reviews(spark, inp.reviews, inp.venues, inp.reviewers,
                                     out_root or output_dir(spark, "reviews", data_dir))


# ---------------------------------------------------------------- pairs and splits

def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, stage=False).pairs


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.pair_counts(Inputs(spark, data_dir, stage=False).pairs)


def min_support_pairs(spark: SparkSession, data_dir: str, support: int = 5) -> DataFrame:
    return ratings.min_support(Inputs(spark, data_dir, stage=False).pairs, support)


def dated_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, stage=False).dated


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, stage=False)
    return splits.holdout_split(inp.pairs).select(*PAIR, "rating", "label", "split")


def sample_per_user(spark: SparkSession, data_dir: str, frac: float = 0.35) -> DataFrame:
    return splits.sample_per_user(Inputs(spark, data_dir, stage=False).pairs, frac)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return splits.three_way_split(inp.pairs, inp.profiles).select(*PAIR, "rating", "label", "split")


def cold_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.cold_start_filter(Inputs(spark, data_dir, stage=False).dated).select(*PAIR, "label", "split")


def interaction_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.interaction_shape(Inputs(spark, data_dir, stage=False).dated)


# ---------------------------------------------------------------- encoding and features

def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = Inputs(spark, data_dir, stage=False).dated
    return encoding.id_dictionary(dated.where(F.col("split") == "train1"))


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = Inputs(spark, data_dir, stage=False).dated
    dictionary = encoding.id_dictionary(dated.where(F.col("split") == "train1"))
    return encoding.encode_interactions(dated, dictionary)


def persist_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary = id_dictionary(spark, data_dir)
    root = fresh_dir(spark, "id-dictionary")
    storage.commit_tables(spark, root, {"dictionary": dictionary})
    return storage.read_committed(spark, root, "dictionary")


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.friend_edges(Inputs(spark, data_dir).reviewers)


def visitors_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.visitors_by_venue(Inputs(spark, data_dir, stage=False).ratings)


def approx_visitor_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers per venue plus one whole-table row (business_id null)."""
    rated = Inputs(spark, data_dir).ratings
    return (rated.rollup("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_visitors")))


def _flagged(inp: Inputs) -> DataFrame:
    return social.friend_visited(inp.dated, social.friend_edges(inp.reviewers), inp.ratings)


def friend_visited_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(Inputs(spark, data_dir)).select(*PAIR, "split", "friend_visited")


def _pair_features(inp: Inputs) -> DataFrame:
    return features.pair_features(inp.dated.select(*PAIR, "split", "label"), inp.profiles, inp.restaurants,
                                  _flagged(inp))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pair_features(Inputs(spark, data_dir)).select(*PAIR, "split", "label", *features.PAIR_FEATURES)


def venue_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.one_hot_long(Inputs(spark, data_dir).restaurants,
                                 {"alcohol": "attributes_Alcohol", "noise_level": "attributes_NoiseLevel"})


def target_encode_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    levels = inp.restaurants.select("business_id", F.col("attributes_NoiseLevel").alias("noise_level"))
    train = (inp.dated.where(F.col("split") == "train1").select("business_id", "label")
             .join(levels, "business_id"))
    return encoding.target_encode(levels, "noise_level", train).select("business_id", "noise_level", "encoded")


def sparse_profile_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["review_count", "useful", "funny", "cool", "fans", "average_stars", "compliment_hot", "compliment_cool"]
    return encoding.sparse_entries(Inputs(spark, data_dir).profiles, "user_id", cols)


# ---------------------------------------------------------------- scoring with the saved model

def folded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    users = inp.reviewer_vectors.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                                        fold_bias(F.col("factors"), F.col("bias")).alias("folded"))
    venues = inp.venue_vectors.select(F.lit("venue").alias("side"), F.col("business_id").alias("id"),
                                      fold_bias(F.col("factors"), F.col("bias")).alias("folded"))
    return users.unionByName(venues)


def folded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scoring.score_pairs(inp.pairs.select(*PAIR, "label"), inp.reviewer_vectors, inp.venue_vectors)


def additive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scoring.score_pairs(inp.pairs.select(*PAIR, "label"), inp.reviewer_vectors, inp.venue_vectors,
                               mode="additive")


def persist_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    root = fresh_dir(spark, "factor-model")
    warp.save_factor_model(spark, root, inp.reviewer_vectors, inp.venue_vectors, {"source": "saved"})
    users, venues, _ = warp.load_factor_model(spark, root)
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias", "factors")
            .unionByName(venues.select(F.lit("venue").alias("side"), F.col("business_id").alias("id"),
                                       "bias", "factors")))


def _test_scored(inp: Inputs) -> DataFrame:
    test = inp.dated.where(F.col("split") == "test").select(*PAIR, "label")
    return scoring.score_pairs(test, inp.reviewer_vectors, inp.venue_vectors)


def users_with_both_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = Inputs(spark, data_dir, stage=False).dated
    return metrics.users_with_both_classes(dated.where(F.col("split") == "test"))


def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = Inputs(spark, data_dir, stage=False).dated
    return metrics.truth_lists(dated.where(F.col("split") == "test"))


def auc_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_per_user(_test_scored(Inputs(spark, data_dir)))


def mean_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_auc(metrics.auc_per_user(_test_scored(Inputs(spark, data_dir))))


def average_precision_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_test_scored(Inputs(spark, data_dir)), 10)


def map_at_10_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_average_precision(metrics.average_precision(_test_scored(Inputs(spark, data_dir)), 10))


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ndcg_at_k(_test_scored(Inputs(spark, data_dir)), (1, 3, 5, 10))


def precision_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_at_k(_test_scored(Inputs(spark, data_dir)), 10)


def precision_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = Inputs(spark, data_dir, stage=False).dated
    return metrics.precision_ceiling(dated.where(F.col("split") == "test"), 10)


def _folded_sides(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """The vectors of all test users and of the whole catalog, as they are multiplied."""
    test_users = inp.dated.where(F.col("split") == "test").select("user_id").distinct()
    return (scoring.folded_vectors(inp.reviewer_vectors.join(test_users, "user_id", "left_semi"), "user_id"),
            scoring.folded_vectors(inp.venue_vectors, "business_id"))


def _recommend(inp: Inputs, k: int = 10, exclude_train: bool = False) -> DataFrame:
    exclude = inp.dated.where(F.col("split") == "train1").select(*PAIR) if exclude_train else None
    return scoring.top_k_catalog(*_folded_sides(inp), k, exclude=exclude)


def recommend_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(Inputs(spark, data_dir))


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(Inputs(spark, data_dir), exclude_train=True)


def recommend_top10_approx(spark: SparkSession, data_dir: str, probes: int | None = None) -> DataFrame:
    """Nearly the lists of ``recommend_top10``, from a part of the catalog for each user; see ``vector_index.search``."""
    users, items = _folded_sides(Inputs(spark, data_dir))
    return vector_index.search(users, vector_index.build_index(items), 10, probes)


def auc_by_activity_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out AUC of the saved model per bucket of the user's number of rated pairs."""
    inp = Inputs(spark, data_dir)
    return metrics.auc_by_activity(metrics.auc_per_user(_test_scored(inp)), inp.dated)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalog in the test users' top-10 lists and the Gini index of item exposure."""
    inp = Inputs(spark, data_dir)
    return metrics.catalog_coverage(_recommend(inp), inp.venue_vectors)


def recall_at_50_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each test user's held-out liked restaurants among the saved model's 50 whole-catalog
    candidates, averaged over users: the most a reranker of those candidates can recover."""
    inp = Inputs(spark, data_dir)
    liked = inp.dated.where((F.col("split") == "test") & (F.col("label") == 1)).select(*PAIR)
    return metrics.recall_at_k(_recommend(inp, k=50), liked, 50)


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranked_lists(_recommend(Inputs(spark, data_dir)))


def map_at_10_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return metrics.map_at_k_catalog(_recommend(inp), inp.dated.where(F.col("split") == "test"), 10)


# ---------------------------------------------------------------- candidates and the ranker

def mine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return candidates.mine_candidates(inp.dated, inp.profiles, inp.reviewer_vectors, inp.venue_vectors)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.hard_negatives(mine_candidates(spark, data_dir))


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.label_candidates(mine_candidates(spark, data_dir))


def _ranking_dataset(inp: Inputs, pair_features: DataFrame) -> DataFrame:
    mined = candidates.mine_candidates(inp.dated, inp.profiles, inp.reviewer_vectors, inp.venue_vectors)
    return candidates.ranking_dataset(mined, pair_features)


def ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _ranking_dataset(inp, _pair_features(inp))


def query_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.query_group_sizes(candidates.ranking_rows(mine_candidates(spark, data_dir)))


def lambda_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    return lambdarank.lambda_gradients(candidates.ranking_rows(mine_candidates(spark, data_dir))) \
        .select("source", *PAIR, "label", "gradient", "hessian")


def _trained_ranker(inp: Inputs, rounds: int = 100) -> lambdarank.RankerModel:
    """Train on the ranking set, save to a fresh folder and load it back from there."""
    ranker = lambdarank.fit_ranker(_ranking_dataset(inp, inp.pair_features), rounds=rounds)
    root = fresh_dir(inp.spark, "ranker")
    ranker.save(inp.spark, root)
    return lambdarank.RankerModel.load(inp.spark, root)


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    ranker = _trained_ranker(inp)
    test = inp.pair_features.where(F.col("split") == "test")
    return ranker.transform(test).select(*PAIR, "label", "score")


def ranker_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the trained ranker: its splits and their total gain over all trees."""
    return _trained_ranker(Inputs(spark, data_dir)).gains(spark)


def score_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's features scored by a saved ranker: (user_id, business_id, split, label, score)."""
    inp = Inputs(spark, data_dir)
    ranker = _trained_ranker(inp)
    return ranker.transform(inp.pair_features).select(*PAIR, "split", "label", "score")


def retrieve_and_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    ranker = _trained_ranker(inp)
    test_users = inp.dated.where(F.col("split") == "test").select("user_id")
    return two_level.retrieve_and_rerank(inp.reviewer_vectors, inp.venue_vectors, test_users, ranker,
                                         inp.profiles, inp.restaurants, inp.reviewers, inp.ratings)


# ---------------------------------------------------------------- learners and whole jobs

def train_factor_model(spark: SparkSession, data_dir: str, rank: int = 50, epochs: int = 7,
                       learning_rate: float = 0.005) -> DataFrame:
    inp = Inputs(spark, data_dir)
    dated = inp.dated
    dictionary = encoding.id_dictionary(dated.where(F.col("split") == "train1")).checkpoint(eager=True)
    train = encoding.encode_interactions(dated.where(F.col("split") == "train1"), dictionary)
    n_users = dictionary.where("side = 'user'").count()
    n_items = dictionary.where("side = 'venue'").count()
    model = warp.fit_warp(train, n_users, n_items, rank=rank, epochs=epochs, learning_rate=learning_rate)
    users, venues = model.vectors(dictionary)
    root = fresh_dir(spark, "factor-model")
    warp.save_factor_model(spark, root, users, venues, model.params)
    users, venues, _ = warp.load_factor_model(spark, root)
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias", "factors")
            .unionByName(venues.select(F.lit("venue").alias("side"), F.col("business_id").alias("id"),
                                       "bias", "factors")))


def tune_factor_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Try factor model settings on validation pairs; save the best and test it."""
    return model_selection.tune_factor_model(spark, Inputs(spark, data_dir).dated, fresh_dir(spark, "tuning"), **options)


def score_new_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the newest restaurants by their features, with a model trained on the others."""
    inp = Inputs(spark, data_dir)
    return new_restaurants.score_new(spark, inp.pairs, inp.rated_reviews, inp.profiles, inp.restaurants,
                                     fresh_dir(spark, "new-restaurants"))


def compare_models(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Popularity, the saved factor model and the two-level model on the same held-out pairs: one row each."""
    inp = Inputs(spark, data_dir)
    first = storage.materialize(_test_scored(inp), f"{fresh_dir(spark, 'comparison')}/first-level")
    likes = inp.dated.where("split = 'train1'").groupBy("business_id").agg(F.sum("label").cast("double").alias("score"))
    features_of_test = inp.pair_features.join(first.select(*PAIR), PAIR, "left_semi")
    return model_selection.compare_models(first.select(*PAIR, "label"), {
        "popularity": first.select(*PAIR).join(likes, "business_id"), "first_level": first,
        "two_level": _trained_ranker(inp, rounds).transform(features_of_test)})


def raw_to_clean_tables(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        dump_format: str = "parquet") -> DataFrame:
    """Write the clean tables under ``out_root``, by default one folder per data_dir; a rerun replaces them."""
    inp = Inputs(spark, data_dir, dump_format=dump_format)
    return ingest.raw_to_clean_tables(spark, inp.venues, inp.reviews, inp.reviewers,
                                      out_root or output_dir(spark, "clean", data_dir))


def ingest_json_lines(spark: SparkSession, dump_dir: str, out_root: str) -> DataFrame:
    """Turn the three JSON Lines dumps of ``dump_dir`` into the clean tables under ``out_root``; returns the profiles.

    Each dump is a file or a folder of files. A line that isn't valid JSON stops the run, which leaves earlier tables whole.
    """
    raw_to_clean_tables(spark, dump_dir, out_root, "json")
    return ingest.read_clean_table(spark, out_root, "profiles")


def publish_recommendations(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write ten open, unrated restaurants for every profile where the site reads them; a rerun replaces the lists."""
    inp = Inputs(spark, data_dir)
    open_now = inp.restaurants.join(inp.venues.where("is_open = 1").select("business_id"), "business_id", "left_semi")
    lists = serving.recommendations(inp.reviewers, open_now, inp.reviewer_vectors, inp.venue_vectors,
                                    inp.pairs.where("label = 1"), inp.ratings)
    return serving.publish(spark, lists, out_root or output_dir(spark, "recommendations", data_dir))


def friend_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile the unrated restaurants that most friends liked."""
    inp = Inputs(spark, data_dir)
    return social.friend_picks(social.friend_edges(inp.reviewers), inp.pairs.where("label = 1"), inp.ratings)


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant the ten most similar ones by the saved factor model."""
    inp = Inputs(spark, data_dir)
    return scoring.similar_items(inp.venue_vectors.join(inp.restaurants, "business_id", "left_semi"))


def single_level_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, dictionary = single_level.prepare(splits.holdout_split(Inputs(spark, data_dir).pairs, seed=11))
    root = fresh_dir(spark, "single-level-prepare")
    storage.commit_tables(spark, root, {"encoded": encoded, "dictionary": dictionary})
    return storage.read_committed(spark, root, "encoded")


def single_level_job(spark: SparkSession, data_dir: str, run_root: str | None = None, **training) -> DataFrame:
    """Split, encode, train and evaluate; the split, encoded tables and model stay in ``run_root``, a new folder by default."""
    return single_level.run(spark, Inputs(spark, data_dir).pairs, run_root or fresh_dir(spark, "single-level"), **training)


def two_level_job(spark: SparkSession, data_dir: str, stages: list[str] | None = None, run_root: str | None = None,
                  resume: bool = True, **training) -> DataFrame:
    """Run the named stages (all by default) in ``run_root``, a new folder by default: one row per stage.

    The clean tables are written to the run folder first. With ``resume`` they and every stage that are complete
    there are left as they are. ``training`` goes to ``two_level.run`` (rank, epochs, rounds).
    """
    run_root = run_root or fresh_dir(spark, "two-level")
    clean = f"{run_root}/clean"
    if not resume or storage.latest_commit(spark, clean) is None:
        raw_to_clean_tables(spark, data_dir, clean)
    restaurants, rated, profiles = (ingest.read_clean_table(spark, clean, name) for name in ingest.TABLES)
    return two_level.run(spark, ratings.pair_ratings(rated), profiles, restaurants, Inputs(spark, data_dir).reviewers,
                         rated, run_root, stages, resume, **training)


def two_level_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "two-level")
    two_level_job(spark, data_dir, ["prepare"], root)
    split = storage.read_committed(spark, f"{root}/prepare", "split")
    feats = storage.read_committed(spark, f"{root}/prepare", "features")
    return split.select(*PAIR, "split", "label").join(feats.select(*PAIR, *features.PAIR_FEATURES), PAIR, "left")


def first_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "two-level")
    two_level_job(spark, data_dir, ["prepare", "first_level"], root)
    return storage.read_committed(spark, f"{root}/first_level", "candidates")


def second_level_job(spark: SparkSession, data_dir: str, **training) -> DataFrame:
    root = fresh_dir(spark, "two-level")
    two_level_job(spark, data_dir, run_root=root, **training)
    return storage.read_committed(spark, f"{root}/second_level", "metrics")


# ---------------------------------------------------------------- streaming

def streaming_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    root = fresh_dir(spark, "ratings-stream")
    query = streaming.ingest_ratings(streaming.review_stream(spark, data_dir), inp.restaurants,
                                     f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(inp.reviews.select(*ratings.RATING_COLUMNS).schema).parquet(f"{root}/table")


def streaming_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    root = fresh_dir(spark, "pair-stream")
    table = streaming.UpsertedTable(spark, f"{root}/table", PAIR, streaming.PAIR_SCHEMA)
    query = streaming.maintain_pair_ratings(streaming.review_stream(spark, data_dir), inp.restaurants, table,
                                            f"{root}/checkpoint")
    query.awaitTermination()
    return table.read()
