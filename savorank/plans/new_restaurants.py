"""Scores for newly listed restaurants: a factor model over features instead of restaurant ids.

Nobody has rated a new restaurant, so the plain model has no vector for it. Here a restaurant is the sum of its features'
vectors, and a user the sum of theirs and of one of their own. What is learned on known restaurants then
carries over to any restaurant with known features.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.functions.vectors import additive_score
from savorank.models.warp import WarpTrainer
from savorank.operators import encoding
from savorank.operators.features import CATEGORICAL, USER_FEATURES, VENUE_FEATURES, user_side, venue_side
from savorank.operators.ranking import rank_within
from savorank.operators.ratings import PAIR
from savorank.sources import storage


def newest_restaurants(rated_reviews: DataFrame, share: float = 0.15) -> DataFrame:
    """The ``share`` of restaurants (halves to even) whose first review is the latest; ties to the smaller id."""
    first = rated_reviews.where("stars is not null").groupBy("business_id").agg(F.min("date").alias("first_date"))
    wanted = round(share * first.count())
    return rank_within(first, [], [F.desc("first_date"), "business_id"], "rank").where(F.col("rank") <= wanted).select("business_id")


def feature_values(rows: DataFrame, id_column: str, names: list[str]) -> tuple[DataFrame, list[str]]:
    """((id, values), labels): numbers on a log scale from -1 to 1, and a 0/1 value per level of a text. Nulls are 0."""
    numbers = [n for n in names if n not in CATEGORICAL]
    scaled = {n: F.signum(n) * F.log1p(F.abs(n)) for n in numbers}
    most = rows.agg(*[F.max(F.abs(scaled[n])).alias(n) for n in numbers]).first()
    values = [F.coalesce(scaled[n] / F.lit(most[n] or 1.0), F.lit(0.0)) for n in numbers]
    labels = numbers
    for name in (n for n in names if n in CATEGORICAL):
        for level in sorted(r[0] for r in rows.select(name).where(F.col(name).isNotNull()).distinct().collect()):
            values.append(F.coalesce((F.col(name) == level).cast("double"), F.lit(0.0)))
            labels = [*labels, f"{name}={level}"]
    return rows.select(id_column, F.array(*values).alias("values")), labels


def sum_of_features(rows: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Replace ``values`` by ``sum``: the features' vectors, each times its value."""
    times = F.pandas_udf(lambda values: pd.Series(list(np.stack(values) @ vectors)), "array<double>")
    return rows.withColumn("sum", times("values")).drop("values")


def score_by_features(pairs: DataFrame, own: DataFrame, user_values: DataFrame, restaurant_values: DataFrame,
                      user_features: np.ndarray, restaurant_features: np.ndarray) -> DataFrame:
    """Add ``score`` to pairs: the product of both vectors plus both biases. Unknown users and missing profiles add nothing.

    ``own`` has the users' own (user_id, bias, factors). The last column of the feature arrays is the bias.
    """
    rank = user_features.shape[1] - 1
    nothing = F.array_repeat(F.lit(0.0), rank + 1)
    users = (pairs.select("user_id").distinct().join(sum_of_features(user_values, user_features), "user_id", "left")
             .join(own.select("user_id", F.concat("factors", F.array("bias")).alias("own")), "user_id", "left")
             .select("user_id", F.zip_with(F.coalesce("sum", nothing), F.coalesce("own", nothing), lambda a, b: a + b).alias("p")))
    restaurants = sum_of_features(restaurant_values, restaurant_features).withColumnRenamed("sum", "q")
    score = additive_score(F.slice("p", 1, rank), F.element_at("p", -1), F.slice("q", 1, rank), F.element_at("q", -1))
    return pairs.join(users, "user_id").join(restaurants, "business_id").withColumn("score", score).drop("p", "q")


def score_new(spark: SparkSession, pairs: DataFrame, rated_reviews: DataFrame, profiles: DataFrame, restaurants: DataFrame,
              out_root: str, rank: int = 50, epochs: int = 7, learning_rate: float = 0.005) -> DataFrame:
    """Train on the pairs of known restaurants, save the feature vectors, and score the pairs of the new ones."""
    new = storage.materialize(newest_restaurants(rated_reviews), f"{out_root}/new-restaurants")
    train = pairs.join(new, "business_id", "left_anti")
    dictionary = storage.materialize(encoding.id_dictionary(train), f"{out_root}/dictionary")
    encoded = encoding.encode_ids(train, dictionary).select("user_idx", "item_idx", "label")
    sides = {"user": (*feature_values(user_side(profiles), "user_id", USER_FEATURES), "user_id", "user"),
             "item": (*feature_values(venue_side(restaurants), "business_id", VENUE_FEATURES), "business_id", "venue")}

    def indexed(side: str) -> DataFrame:
        values, _, column, name = sides[side]
        ids = dictionary.where(F.col("side") == name).select(F.col("id").alias(column), "idx")
        return ids.join(values, column).select("idx", "values")

    n = {r["side"]: r["n"] for r in dictionary.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    trainer = WarpTrainer(encoded, n.get("user", 0), n.get("venue", 0), rank=rank, learning_rate=learning_rate,
                          user_features=indexed("user"), item_features=indexed("item"), item_ids=False, foldable=False).train(epochs)

    learned = [(side, label, float(v[-1]), v[:-1].tolist()) for side, (_, labels, *_) in sides.items()
               for label, v in zip(labels, trainer.shared[side])]
    own = trainer.vectors_of("user", with_features=False).join(
        dictionary.where("side = 'user'").select("idx", F.col("id").alias("user_id")), "idx").select(
            "user_id", "bias", F.col("vec").alias("factors"))
    storage.commit_tables(spark, f"{out_root}/model", {
        "features": spark.createDataFrame(learned, "side string, feature string, bias double, factors array<double>"), "users": own})

    asked = pairs.join(new, "business_id", "left_semi").select(*PAIR, "label")
    saved = storage.read_committed(spark, f"{out_root}/model", "users")
    return score_by_features(asked, saved, sides["user"][0], sides["item"][0], trainer.shared["user"], trainer.shared["item"])
