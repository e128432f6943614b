"""Ratings: reviews of clean restaurants, profiles, per-pair means, counts and support filters.

Shuffle plan. Reviews are the largest table. The restaurant filter is a semi-join whose small side
(clean restaurant ids) is broadcast by AQE once its size is known. Per-pair aggregation repartitions
the reviews once on (user_id, business_id): duplicate review copies always share their pair, so the
review-level de-duplication and the pair aggregation run in that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "business_id"]
RATING_COLUMNS = ["review_id", "user_id", "business_id", "stars"]


def reviews_of(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Review rows (copies included) whose business_id is one of ``restaurants``; exact match."""
    return reviews.join(restaurants.select("business_id"), "business_id", "left_semi")


def extract_ratings(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per distinct review_id of a clean restaurant: review_id, user_id, business_id, stars.

    Copies delivered twice share every column, so any one copy stands for the review. Null stars,
    repeated reviews of a pair and reviews by users without a profile all stay.
    """
    return reviews_of(reviews, restaurants).select(*RATING_COLUMNS).dropDuplicates(["review_id"])


def extract_profiles(users: DataFrame, ratings: DataFrame, min_reviews: int = 30) -> DataFrame:
    """Profiles (unchanged) of users who rated a clean restaurant and claim more than ``min_reviews``."""
    return (users.where(F.col("review_count") > min_reviews)
            .join(ratings.select("user_id"), "user_id", "left_semi"))


def pair_aggregates(rated_reviews: DataFrame) -> DataFrame:
    """Per (user_id, business_id): mean stars, distinct reviews, like label and latest review date.

    Only rows with stars count. One hash exchange on the pair serves both the review de-duplication
    (copies share their pair) and the aggregation.
    """
    rows = rated_reviews.where(F.col("stars").isNotNull()).select(*PAIR, "review_id", "stars", "date")
    unique_reviews = rows.repartition(*PAIR).dropDuplicates([*PAIR, "review_id"])
    return (unique_reviews.groupBy(*PAIR)
            .agg(F.avg("stars").alias("rating"),
                 F.count(F.lit(1)).alias("n_reviews"),
                 F.max("date").alias("last_date"))
            .withColumn("label", (F.col("rating") >= 4).cast("int")))


def pair_ratings(rated_reviews: DataFrame) -> DataFrame:
    """One row per rated pair: rating (mean stars), n_reviews, label = rating >= 4. Needs no review dates."""
    undated = rated_reviews.withColumn("date", F.lit(None).cast("timestamp"))
    return pair_aggregates(undated).select(*PAIR, "rating", "n_reviews", "label")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Pairs and liked pairs per user (side user) and per venue (side venue).

    Both counts are partial aggregates, so the very popular venue is pre-summed in every task
    before the shuffle and never lands whole on one task.
    """
    def side(key: str, name: str) -> DataFrame:
        return (pairs.groupBy(key)
                .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("label").cast("long").alias("n_positive"))
                .select(F.lit(name).alias("side"), F.col(key).alias("id"), "n_pairs", "n_positive"))
    return side("user_id", "user").unionByName(side("business_id", "venue"))


def min_support(pairs: DataFrame, support: int = 5) -> DataFrame:
    """Pairs whose user and venue each have more than ``support`` pairs, counted once on all pairs.

    One pass on the unfiltered counts, not an iterated core. The count tables have one row per id
    and are joined back as semi-joins; AQE broadcasts them or splits the popular venue's partition.
    """
    users = pairs.groupBy("user_id").count().where(F.col("count") > support).select("user_id")
    venues = pairs.groupBy("business_id").count().where(F.col("count") > support).select("business_id")
    return pairs.join(users, "user_id", "left_semi").join(venues, "business_id", "left_semi")


def check_reviews(reviews: DataFrame, venues: DataFrame, users: DataFrame) -> DataFrame:
    """Each review once, with ``reasons``: why it cannot be used, an empty array for a usable one.

    Reasons: null_stars, bad_stars (not one of 1..5), unknown_venue, unknown_user. Id checks
    are left outer joins to the distinct ids.
    """
    known_venue = venues.select("business_id").distinct().withColumn("_venue_known", F.lit(True))
    known_user = users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    checked = (reviews.select(*RATING_COLUMNS).dropDuplicates(["review_id"])
               .join(known_venue, "business_id", "left")
               .join(known_user, "user_id", "left"))
    reasons = F.array(
        F.when(F.col("stars").isNull(), F.lit("null_stars")),
        F.when(F.col("stars").isNotNull() & ~F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit("bad_stars")),
        F.when(F.col("_venue_known").isNull(), F.lit("unknown_venue")),
        F.when(F.col("_user_known").isNull(), F.lit("unknown_user")),
    )
    return checked.select(*RATING_COLUMNS, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def review_quarantine(checked: DataFrame) -> DataFrame:
    """One row per review_id and reason, from ``check_reviews`` output."""
    return checked.select("review_id", F.explode("reasons").alias("reason"))


def usable_reviews(checked: DataFrame) -> DataFrame:
    """Reviews without a reason, from ``check_reviews`` output."""
    return checked.where(F.size("reasons") == 0).drop("reasons")
