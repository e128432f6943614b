"""The ingest job: venue, review and user dumps to clean restaurant, rating and profile tables.

Shuffles: none for the restaurants; one semi-join plus the review de-duplication for ratings; one
semi-join for profiles. The three tables are published together as one committed set, so a run
stopped part way leaves nothing a reader would pick up, and a rerun replaces the set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from savorank.operators import cleaning, ratings
from savorank.sources import storage

TABLES = ["clean_restaurants", "ratings", "profiles"]


def quarantine_reviews(spark: SparkSession, reviews: DataFrame, venues: DataFrame, users: DataFrame,
                       out_root: str) -> DataFrame:
    """Write ``usable`` reviews and the ``quarantine`` (review_id, reason) as two tables; return the second.

    The reviews are checked once; both tables are derived from the written ``checked`` table.
    """
    storage.commit_tables(spark, out_root, {
        "checked": ratings.check_reviews(reviews, venues, users),
        "usable": lambda written: ratings.usable_reviews(written["checked"]),
        "quarantine": lambda written: ratings.review_quarantine(written["checked"]),
    })
    return storage.read_committed(spark, out_root, "quarantine")


def raw_to_clean_tables(spark: SparkSession, venues: DataFrame, reviews: DataFrame, users: DataFrame,
                        out_root: str) -> DataFrame:
    """Write the three clean tables under ``out_root`` and return (table, row_count) per table."""
    # Each table is derived from the one written before it, so the venue cleaning and the review
    # scan run once each.
    staged = {
        "clean_restaurants": cleaning.clean_restaurants(cleaning.select_restaurants(venues)),
        "ratings": lambda written: ratings.extract_ratings(reviews, written["clean_restaurants"]),
        "profiles": lambda written: ratings.extract_profiles(users, written["ratings"]),
    }
    record = storage.commit_tables(spark, out_root, staged)
    rows = [(name, record["tables"][name]["rows"]) for name in TABLES]
    return spark.createDataFrame(rows, "table string, row_count bigint")


def read_clean_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One of ``TABLES`` as the newest complete run under ``out_root`` wrote it."""
    return storage.read_committed(spark, out_root, name)
