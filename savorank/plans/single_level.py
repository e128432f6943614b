"""Single-level recommendation: a WARP factor model alone, evaluated on a global hold-out.

prepare: label pairs, hold out 15% of well-supported pairs, number the training ids, encode train
and the test rows whose ids were seen in training.
job: prepare, save the split and dictionaries, train, save the model, and report held-out AUC,
MAP at 10 over the whole training catalog, and the precision ceiling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.models.warp import fit_warp, save_factor_model
from savorank.operators import encoding, metrics, splits
from savorank.operators.ratings import PAIR
from savorank.operators.scoring import folded_vectors, score_pairs, top_k_catalog
from savorank.sources import storage


def prepare(split: DataFrame):
    """(encoded rows, dictionary): encoded has user_id, business_id, user_idx, item_idx, label, split."""
    train = split.where(F.col("split") == "train")
    dictionary = encoding.id_dictionary(train)
    encoded = encoding.encode_ids(split, dictionary).select(*PAIR, "user_idx", "item_idx", "label", "split")
    return encoded, dictionary


def evaluate(test: DataFrame, user_vectors: DataFrame, venue_vectors: DataFrame, k: int = 10) -> DataFrame:
    """One row: mean_auc, map (whole catalog), mean_ceiling, n_users (test users with both classes)."""
    spark = test.sparkSession
    scored = score_pairs(test.select(*PAIR, "label"), user_vectors, venue_vectors)
    auc = metrics.mean_auc(metrics.auc_per_user(scored)).first()
    users = folded_vectors(user_vectors.join(test.select("user_id").distinct(), "user_id", "left_semi"), "user_id")
    recs = top_k_catalog(users, folded_vectors(venue_vectors, "business_id"), k)
    mapk = metrics.map_at_k_catalog(recs, test, k).first()
    ceiling = metrics.precision_ceiling(test, k).first()
    return spark.createDataFrame([(auc["mean_auc"], mapk["map"], ceiling["mean_ceiling"], auc["n_users"])],
                                 "mean_auc double, map double, mean_ceiling double, n_users bigint")


def run(spark: SparkSession, pairs: DataFrame, out_root: str, rank: int = 50, epochs: int = 7,
        learning_rate: float = 0.005, seed: int = 11) -> DataFrame:
    storage.commit_tables(spark, f"{out_root}/split", {
        "split": splits.holdout_split(pairs, seed=seed).select(*PAIR, "rating", "label", "split")})
    encoded, dictionary = prepare(storage.read_committed(spark, f"{out_root}/split", "split"))
    prepared = storage.commit_tables(spark, f"{out_root}/prepare", {
        "train": encoded.where(F.col("split") == "train"),
        "test": encoded.where(F.col("split") == "test"),
        "dictionary": dictionary,
    })
    train = spark.read.parquet(prepared["tables"]["train"]["path"])
    test = spark.read.parquet(prepared["tables"]["test"]["path"])
    dictionary = spark.read.parquet(prepared["tables"]["dictionary"]["path"])
    n_users = dictionary.where("side = 'user'").count()
    n_items = dictionary.where("side = 'venue'").count()
    model = fit_warp(train.select("user_idx", "item_idx", "label"), n_users, n_items, rank=rank, epochs=epochs,
                     learning_rate=learning_rate)
    user_vectors, venue_vectors = model.vectors(dictionary)
    saved = save_factor_model(spark, f"{out_root}/model", user_vectors, venue_vectors, model.params)
    user_vectors = spark.read.parquet(saved["tables"]["users"]["path"])
    venue_vectors = spark.read.parquet(saved["tables"]["venues"]["path"])
    return evaluate(test, user_vectors, venue_vectors)
