"""Pair features for the ranker: user profile, social flag and restaurant attributes side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.operators.ratings import PAIR

USER_FEATURES = ["user_review_count", "useful", "funny", "cool", "fans", "average_stars",
                 "compliment_hot", "compliment_cool"]
VENUE_FEATURES = ["business_stars", "review_count_business", "price_range", "good_for_kids",
                  "romantic", "intimate", "classy", "hipster", "divey", "trendy", "upscale", "casual",
                  "alcohol", "noise_level"]
PAIR_FEATURES = [*USER_FEATURES, "friend_visited", *VENUE_FEATURES]
# The columns the ranker learns from: all of them. Text levels are numbered before training.
RANKER_FEATURES = PAIR_FEATURES
CATEGORICAL = ["alcohol", "noise_level"]


def user_side(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "user_id", F.col("review_count").alias("user_review_count"), "useful", "funny", "cool", "fans",
        "average_stars", "compliment_hot", "compliment_cool")


def venue_side(restaurants: DataFrame) -> DataFrame:
    return restaurants.select(
        "business_id",
        F.col("stars").alias("business_stars"),
        F.col("review_count").alias("review_count_business"),
        F.col("attributes_RestaurantsPriceRange2").alias("price_range"),
        F.col("attributes_GoodForKids").alias("good_for_kids"),
        "romantic", "intimate", "classy", "hipster", "divey", "trendy", "upscale", "casual",
        F.col("attributes_Alcohol").alias("alcohol"),
        F.col("attributes_NoiseLevel").alias("noise_level"))


def pair_features(pairs: DataFrame, profiles: DataFrame, restaurants: DataFrame, flagged: DataFrame) -> DataFrame:
    """``pairs`` plus user, social and restaurant features (left joins: missing sides give nulls).

    ``flagged`` carries (user_id, business_id, friend_visited) for every pair.
    """
    return (pairs
            .join(user_side(profiles), "user_id", "left")
            .join(flagged.select(*PAIR, "friend_visited"), PAIR, "left")
            .join(venue_side(restaurants), "business_id", "left"))
