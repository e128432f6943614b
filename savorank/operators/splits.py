"""Train/test splits of rated pairs: by date, a global hold-out, exact per-user samples, three-way.

Random splits draw rows by a seeded hash of the pair, never by row order or label, so a rerun with
the same seed reproduces the split on any partitioning. Sizes are exact: ``round(frac * n)`` with
halves to even, computed on doubles (``rint``). Ranks come from ``rank_within``, which stays
balanced when one user holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.functions.hashing import seeded_hash
from savorank.operators.ranking import rank_within
from savorank.operators.ratings import PAIR, min_support

UTC = dt.timezone.utc
DATED_BOUNDS = (dt.datetime(2021, 1, 1, tzinfo=UTC), dt.datetime(2023, 1, 1, tzinfo=UTC))


def dated_split(pair_aggs: DataFrame, bounds=DATED_BOUNDS) -> DataFrame:
    """Split each pair by the date of its latest review: train1 before ``bounds[0]``, train2 before
    ``bounds[1]``, test after. Expects ``pair_aggregates`` output (with ``last_date``)."""
    first, second = bounds
    split = (F.when(F.col("last_date") < F.lit(first), "train1")
             .when(F.col("last_date") < F.lit(second), "train2")
             .otherwise("test"))
    return pair_aggs.select(*PAIR, "rating", "label", "last_date", split.alias("split"))


def sample_per_user(pairs: DataFrame, frac: float = 0.35, seed: int = 1) -> DataFrame:
    """Exactly ``round(frac * n)`` of each user's n pairs (halves to even), without repeats."""
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(pairs.withColumn("_h", seeded_hash(seed, *PAIR)), ["user_id"], ["_h", "business_id"], "_r")
    return (ranked.join(counts, "user_id")
            .where(F.col("_r") <= F.rint(F.lit(frac) * F.col("_n")))
            .drop("_h", "_r", "_n"))


def holdout_split(pairs: DataFrame, frac: float = 0.15, support: int = 20, seed: int = 11) -> DataFrame:
    """Single-level split: exactly ``round(frac * E)`` of the E well-supported pairs are test, chosen by
    hash; every other pair, eligible or not, is train. Adds a ``split`` column."""
    eligible = min_support(pairs, support).select(*PAIR)
    n_test = int(round(frac * eligible.count()))  # Python's round also rounds halves to even
    if n_test == 0:
        return pairs.withColumn("split", F.lit("train"))
    ranked = rank_within(eligible.withColumn("_h", seeded_hash(seed, *PAIR)), [], ["_h", *PAIR], "_r")
    test = ranked.where(F.col("_r") <= n_test).select(*PAIR, F.lit("test").alias("_test"))
    return (pairs.join(test, PAIR, "left")
            .withColumn("split", F.coalesce(F.col("_test"), F.lit("train")))
            .drop("_test"))


def three_way_split(pairs: DataFrame, profiles: DataFrame, fracs=(0.35, 0.15), support: int = 5,
                    seed: int = 1) -> DataFrame:
    """Two-level split. Per user with n supported pairs: ``a = round(0.35 n)`` go to train2 and
    ``b = round(0.15 (n - a))`` to test; all other pairs are train1. Users without a profile are
    dropped from all three. Adds a ``split`` column."""
    f2, ft = fracs
    eligible = min_support(pairs, support).select(*PAIR)
    counts = eligible.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(eligible.withColumn("_h", seeded_hash(seed, *PAIR)), ["user_id"], ["_h", "business_id"], "_r")
    a = F.rint(F.lit(f2) * F.col("_n"))
    b = F.rint(F.lit(ft) * (F.col("_n") - a))
    chosen = (ranked.join(counts, "user_id")
              .select(*PAIR, F.when(F.col("_r") <= a, "train2").when(F.col("_r") <= a + b, "test").alias("_s"))
              .where(F.col("_s").isNotNull()))
    return (pairs.join(profiles.select("user_id"), "user_id", "left_semi")
            .join(chosen, PAIR, "left")
            .withColumn("split", F.coalesce(F.col("_s"), F.lit("train1")))
            .drop("_s"))


def cold_start_filter(split: DataFrame, train_split: str = "train1") -> DataFrame:
    """Rows outside ``train_split`` whose user and venue both occur in some ``train_split`` row."""
    train = split.where(F.col("split") == train_split)
    users = train.select("user_id").distinct()
    venues = train.select("business_id").distinct()
    return (split.where(F.col("split") != train_split)
            .join(users, "user_id", "left_semi")
            .join(venues, "business_id", "left_semi"))
