"""The social graph: friend edges, visitor lists and the friend-visited flag.

The flag is computed as joins on edges, never by copying a venue's visitor list to each of its
pairs: the popular venue's list holds a tenth of all users, and hub profiles list thousands of
friends. Edges whose friend rated nothing are dropped before the join that fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.functions.text import split_list
from savorank.operators.ranking import top_k
from savorank.operators.ratings import PAIR

#: Users who list the same friend and are handled by one task.
FRIEND_SHARE = 10_000


def friend_edges(users: DataFrame) -> DataFrame:
    """One directed edge (user_id, friend_id, has_profile) per distinct friend a profile lists.

    The friends text is split on commas and trimmed; ``None`` means no friends. ``has_profile`` is
    true when the friend is itself a profile.
    """
    edges = (users.select("user_id", F.explode(split_list(F.col("friends"))).alias("friend_id"))
             .dropDuplicates(["user_id", "friend_id"]))
    known = users.select(F.col("user_id").alias("friend_id")).distinct().withColumn("has_profile", F.lit(True))
    return (edges.join(known, "friend_id", "left")
            .select("user_id", "friend_id", F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile")))


def visitors_by_venue(ratings: DataFrame) -> DataFrame:
    """Per venue, the sorted array of distinct users who rated it, and its length.

    Users are de-duplicated per venue first (a distributed aggregation), so the final collect only
    gathers each venue's distinct visitors.
    """
    visits = ratings.select("business_id", "user_id").distinct()
    return (visits.groupBy("business_id")
            .agg(F.sort_array(F.collect_list("user_id")).alias("visitors"))
            .withColumn("n_visitors", F.size("visitors").cast("long")))


def friend_visited(pairs: DataFrame, edges: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``friend_visited``: 1 when some listed friend of the pair's user rated the same venue.

    Any rating counts, whatever its stars or date; users without a profile or friends give 0.
    Plan: keep edges whose user has a pair and whose friend rated something, join them to the
    friends' visits on friend_id, keep (user, venue) hits that are pairs of interest, and left-join
    the distinct hits back to the pairs.
    """
    visits = ratings.select(F.col("user_id").alias("friend_id"), "business_id").distinct()
    raters = visits.select("friend_id").distinct()
    askers = pairs.select("user_id").distinct()
    useful_edges = (edges.select("user_id", "friend_id")
                    .join(raters, "friend_id", "left_semi")
                    .join(askers, "user_id", "left_semi"))
    hits = (useful_edges.join(visits, "friend_id")
            .select(*PAIR)
            .join(pairs.select(*PAIR), PAIR, "left_semi")
            .distinct()
            .withColumn("_hit", F.lit(1)))
    return (pairs.join(hits, PAIR, "left")
            .withColumn("friend_visited", F.coalesce(F.col("_hit"), F.lit(0)))
            .drop("_hit"))


def friend_picks(edges: DataFrame, likes: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, business_id, n_friends): the ``k`` venues that most of a user's friends liked and the user never rated.

    ``edges`` has (user_id, friend_id), ``likes`` and ``seen`` (user_id, business_id). Nobody is their own friend, and repeated rows
    count once. Ties go to the smaller business_id.

    A friend whom very many users list would give one task all of their picks. So such a friend's edges are dealt into
    shares, and each share gets a copy of the friend's likes.
    """
    edges = edges.select("user_id", "friend_id").where("user_id != friend_id").distinct()
    shares = edges.groupBy("friend_id").agg(F.ceil(F.count(F.lit(1)) / FRIEND_SHARE).cast("int").alias("shares")).where("shares > 1")
    # At most one row per FRIEND_SHARE edges.
    shares = F.broadcast(shares)
    dealt = F.coalesce("shares", F.lit(1))
    edges = edges.join(shares, "friend_id", "left").select("user_id", "friend_id", F.pmod(F.xxhash64("user_id"), dealt).cast("int").alias("share"))
    liked = likes.select(F.col("user_id").alias("friend_id"), "business_id").distinct().join(shares, "friend_id", "left").select(
        "friend_id", "business_id", F.explode(F.sequence(F.lit(0), dealt - 1)).alias("share"))
    counted = edges.join(liked, ["friend_id", "share"]).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_friends"))
    fresh = counted.join(seen.select(*PAIR).distinct(), PAIR, "left_anti")
    best = top_k(fresh, ["user_id"], [F.desc("n_friends"), F.asc("business_id")], k)
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "n_friends")
