"""The serving table: ready recommendation lists for every profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.operators.ranking import rank_within
from savorank.operators.ratings import PAIR
from savorank.operators.scoring import fits_broadcast, folded_vectors, top_k_catalog
from savorank.session import fresh_dir
from savorank.sources import storage


def most_popular(users: DataFrame, catalog: DataFrame, likes: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """Each user's first ``k`` catalog venues by number of likes, without those seen: (user_id, rank, business_id, score).

    The catalog is ranked once. A user who has seen n of its venues needs no more than its first k + n, so the list is cut from
    those places and only then joined to the venues. Ties go to the smaller business_id.
    """
    counts = likes.groupBy("business_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
    ranked = catalog.select("business_id").join(counts, "business_id", "left").fillna(0.0, ["score"])
    ranked = storage.materialize(rank_within(ranked, [], [F.desc("score"), "business_id"], "place"), f"{fresh_dir(users.sparkSession, 'popularity')}/ranked")
    places = seen.select(*PAIR).distinct().join(ranked.select("business_id", "place"), "business_id")
    places = places.groupBy("user_id").agg(F.collect_list("place").alias("gone"))
    first = F.array_except(F.sequence(F.lit(1).cast("long"), F.size("gone") + F.lit(k).cast("long")), "gone")
    wanted = (users.select("user_id").join(places, "user_id", "left")
              .withColumn("gone", F.coalesce("gone", F.array().cast("array<bigint>")))
              .select("user_id", F.posexplode(F.slice(first, 1, k)).alias("rank", "place")))
    ranked = F.broadcast(ranked) if fits_broadcast(ranked) else ranked
    return wanted.join(ranked, "place").select("user_id", (F.col("rank") + 1).cast("int").alias("rank"), "business_id", "score")


def recommendations(users: DataFrame, catalog: DataFrame, user_vectors: DataFrame, venue_vectors: DataFrame, likes: DataFrame,
                    seen: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, business_id, score, source): up to ``k`` catalog venues that each user hasn't rated.

    Users with a vector get the model's best (source factors), all others the most liked (source popularity).
    """
    known = user_vectors.join(users.select("user_id"), "user_id", "left_semi")
    items = venue_vectors.join(catalog.select("business_id"), "business_id", "left_semi")
    personal = top_k_catalog(folded_vectors(known, "user_id"), folded_vectors(items, "business_id"), k, exclude=seen)
    others = users.select("user_id").join(user_vectors.select("user_id"), "user_id", "left_anti")
    return personal.withColumn("source", F.lit("factors")).unionByName(
        most_popular(others, catalog, likes, seen, k).withColumn("source", F.lit("popularity")))


def publish(spark: SparkSession, lists: DataFrame, out_root: str) -> DataFrame:
    """Write the lists under ``out_root`` and return them. Readers see the earlier lists until all new ones are there."""
    storage.commit_tables(spark, out_root, {"recommendations": lists})
    return storage.read_committed(spark, out_root, "recommendations")
