"""Two-level recommendation: a WARP factor model mines candidates, LambdaRank trees rerank them.

Stages, each publishing its tables as one committed set under the run folder:

* prepare: three-way split per user and every split pair's user, social and restaurant features.
* first_level: train the factor model on train1, report its test AUC and MAP at 10, mine the top
  5 train1 and top 10 train2 pairs per user as candidates; saves dictionaries and the model.
* second_level: build the ranking set (hard negatives and labelled candidates with features),
  train the ranker, save it, and report its AUC, MAP at 10 and precision ceiling on test.

``run`` executes the requested stages in order; with ``resume`` a stage whose committed outputs
exist is skipped, so a restart redoes only the unfinished stages. Stages read only committed
outputs of earlier stages, never a partial attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.models.lambdarank import RankerModel, fit_ranker
from savorank.models.warp import fit_warp, save_factor_model
from savorank.operators import candidates as cand
from savorank.operators import encoding, metrics, splits
from savorank.operators.features import pair_features
from savorank.operators.ranking import top_k
from savorank.operators.ratings import PAIR
from savorank.operators.scoring import folded_vectors, score_pairs, top_k_catalog
from savorank.operators.social import friend_edges, friend_visited
from savorank.session import fresh_dir
from savorank.sources import storage

STAGES = ["prepare", "first_level", "second_level"]


def features_for(pairs: DataFrame, profiles: DataFrame, restaurants: DataFrame, users: DataFrame,
                 ratings: DataFrame) -> DataFrame:
    """Pair features for ``pairs``; the friend flag looks at all ratings."""
    flagged = friend_visited(pairs.select(*PAIR), friend_edges(users), ratings)
    return pair_features(pairs, profiles, restaurants, flagged)


def prepare(pairs: DataFrame, profiles: DataFrame, restaurants: DataFrame, users: DataFrame,
            ratings: DataFrame, seed: int = 1) -> dict[str, DataFrame]:
    split = splits.three_way_split(pairs, profiles, seed=seed).select(*PAIR, "rating", "label", "split")
    feats = features_for(split.select(*PAIR), profiles, restaurants, users, ratings)
    return {"split": split, "features": feats}


def first_level(spark: SparkSession, split: DataFrame, profiles: DataFrame, rank: int = 50, epochs: int = 7,
                learning_rate: float = 0.005, out_root: str | None = None):
    """Returns (tables to publish, metrics dict)."""
    train1 = split.where(F.col("split") == "train1").join(profiles.select("user_id"), "user_id", "left_semi")
    kept = train1.unionByName(splits.cold_start_filter(split.where(F.col("split") != "train1").unionByName(train1)))
    dictionary = encoding.id_dictionary(train1).checkpoint(eager=True)
    encoded = encoding.encode_ids(kept, dictionary)
    n_users = dictionary.where("side = 'user'").count()
    n_items = dictionary.where("side = 'venue'").count()
    model = fit_warp(encoded.where(F.col("split") == "train1").select("user_idx", "item_idx", "label"),
                     n_users, n_items, rank=rank, epochs=epochs, learning_rate=learning_rate)
    user_vectors, venue_vectors = model.vectors(dictionary)
    if out_root:
        saved = save_factor_model(spark, f"{out_root}/model", user_vectors, venue_vectors, model.params)
        user_vectors = spark.read.parquet(saved["tables"]["users"]["path"])
        venue_vectors = spark.read.parquet(saved["tables"]["venues"]["path"])
    test = encoded.where(F.col("split") == "test").select(*PAIR, "label")
    scored = score_pairs(test, user_vectors, venue_vectors)
    auc = metrics.mean_auc(metrics.auc_per_user(scored)).first()
    users = folded_vectors(user_vectors.join(test.select("user_id").distinct(), "user_id", "left_semi"), "user_id")
    recs = top_k_catalog(users, folded_vectors(venue_vectors, "business_id"), 10)
    mapk = metrics.map_at_k_catalog(recs, test, 10).first()
    candidates = cand.mine_candidates(kept, profiles, user_vectors, venue_vectors)
    tables = {"dictionary": dictionary, "candidates": candidates}
    return tables, {"mean_auc": auc["mean_auc"], "map": mapk["map"], "n_users": auc["n_users"]}


def second_level(spark: SparkSession, split: DataFrame, features: DataFrame, candidates: DataFrame,
                 profiles: DataFrame, ranker_root: str, rounds: int = 100):
    """Train and save the ranker; return (scored test rows, one-row metrics DataFrame)."""
    dataset = cand.ranking_dataset(candidates, features)
    ranker = fit_ranker(dataset, rounds=rounds)
    ranker.save(spark, ranker_root)
    ranker = RankerModel.load(spark, ranker_root)
    test = (split.where(F.col("split") == "test").join(profiles.select("user_id"), "user_id", "left_semi")
            .select(*PAIR, "label").join(features.drop("label", "split"), PAIR, "left"))
    scored = ranker.transform(test).select(*PAIR, "label", "score")
    auc = metrics.mean_auc(metrics.auc_per_user(scored)).first()
    mapk = metrics.mean_average_precision(metrics.average_precision(scored, 10)).first()
    ceiling = metrics.precision_ceiling(scored, 10).first()
    row = spark.createDataFrame([(auc["mean_auc"], mapk["map"], ceiling["mean_ceiling"], auc["n_users"])],
                                "mean_auc double, map double, mean_ceiling double, n_users bigint")
    return scored, row


def run(spark: SparkSession, pairs: DataFrame, profiles: DataFrame, restaurants: DataFrame, users: DataFrame,
        ratings: DataFrame, run_root: str, stages: list[str] | None = None, resume: bool = True,
        rank: int = 50, epochs: int = 7, rounds: int = 100) -> DataFrame:
    """Run the requested stages (all by default) under ``run_root``; one row per stage:
    (stage, status ran|skipped, rows_written)."""
    wanted = stages or STAGES
    if unknown := set(wanted) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    report = []
    for stage in STAGES:
        if stage not in wanted:
            continue
        root = f"{run_root}/{stage}"
        done = storage.latest_commit(spark, root)
        if resume and done is not None:
            report.append((stage, "skipped", sum(t["rows"] for t in done["tables"].values())))
            continue
        if stage == "prepare":
            pairs = storage.materialize(pairs, f"{root}/pairs-{storage.fresh_name()}")
            record = storage.commit_tables(spark, root, prepare(pairs, profiles, restaurants, users, ratings))
        elif stage == "first_level":
            split = storage.read_committed(spark, f"{run_root}/prepare", "split")
            tables, summary = first_level(spark, split, profiles, rank=rank, epochs=epochs, out_root=root)
            record = storage.commit_tables(spark, root, tables, meta=summary)
        else:
            split = storage.read_committed(spark, f"{run_root}/prepare", "split")
            features = storage.read_committed(spark, f"{run_root}/prepare", "features")
            candidates = storage.read_committed(spark, f"{run_root}/first_level", "candidates")
            ranker_root = f"{root}/ranker-{storage.fresh_name()}"
            scored, row = second_level(spark, split, features, candidates, profiles, ranker_root, rounds=rounds)
            record = storage.commit_tables(spark, root, {"test_scores": scored, "metrics": row},
                                           meta={"ranker": ranker_root})
        report.append((stage, "ran", sum(t["rows"] for t in record["tables"].values())))
    return spark.createDataFrame(report, "stage string, status string, rows_written bigint")


def retrieve_and_rerank(user_vectors: DataFrame, venue_vectors: DataFrame, users_wanted: DataFrame,
                        ranker: RankerModel, profiles: DataFrame, restaurants: DataFrame, users: DataFrame,
                        ratings: DataFrame, pool: int = 50, k: int = 10) -> DataFrame:
    """The factor model retrieves ``pool`` venues per user from the whole catalog; the ranker
    reorders the pool and keeps ``k``: (user_id, rank, business_id, ranker_score)."""
    wanted = folded_vectors(user_vectors.join(users_wanted.select("user_id").distinct(), "user_id", "left_semi"),
                            "user_id")
    pooled = top_k_catalog(wanted, folded_vectors(venue_vectors, "business_id"), pool).select(*PAIR)
    # The features join the pool several times.
    pooled = storage.materialize(pooled, f"{fresh_dir(pooled.sparkSession, 'rerank')}/pool")
    feats = features_for(pooled, profiles, restaurants, users, ratings)
    scored = ranker.transform(feats, "ranker_score")
    best = top_k(scored, ["user_id"], [F.desc("ranker_score"), F.asc("business_id")], k)
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "ranker_score")
