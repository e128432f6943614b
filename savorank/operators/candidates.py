"""First-level candidate mining and the second-level ranking set.

Candidates are the best-scored observed pairs per user (top 5 of train1, top 10 of train2), so
every query group of the ranking set has at most 15 rows; the pairwise ranking gradients rely on
that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.operators.features import RANKER_FEATURES
from savorank.operators.ranking import top_k
from savorank.operators.ratings import PAIR
from savorank.operators.scoring import score_pairs
from savorank.operators.splits import cold_start_filter


def best_first() -> list:
    """Score descending, ties to the smaller business_id."""
    return [F.desc("score"), F.asc("business_id")]


def mine_candidates(split: DataFrame, profiles: DataFrame, user_vectors: DataFrame, venue_vectors: DataFrame,
                    k1: int = 5, k2: int = 10) -> DataFrame:
    """(pool, user_id, business_id, score, rank, label): each user's best-scored observed pairs.

    Pool train1: train1 pairs of profiled users, top ``k1``. Pool train2: cold-start-filtered train2
    pairs, top ``k2``. Pairs the model cannot score are dropped.
    """
    pool1 = split.where(F.col("split") == "train1").join(profiles.select("user_id"), "user_id", "left_semi")
    pool2 = cold_start_filter(split).where(F.col("split") == "train2")

    def mine(pool: DataFrame, name: str, k: int) -> DataFrame:
        scored = score_pairs(pool.select(*PAIR, "label"), user_vectors, venue_vectors)
        return top_k(scored, ["user_id"], best_first(), k).select(
            F.lit(name).alias("pool"), *PAIR, "score", F.col("rank").cast("int").alias("rank"), "label")
    return mine(pool1, "train1", k1).unionByName(mine(pool2, "train2", k2))


def hard_negatives(candidates: DataFrame) -> DataFrame:
    """train1 candidates the user did not like, labelled 0 (top-k first, then the filter)."""
    return (candidates.where((F.col("pool") == "train1") & (F.col("label") == 0))
            .select(*PAIR, "score", "rank", F.lit(0).alias("label")))


def label_candidates(candidates: DataFrame) -> DataFrame:
    """train2 candidates with their true labels (carried from the split by the pair)."""
    return candidates.where(F.col("pool") == "train2").select(*PAIR, "score", "rank", "label")


def ranking_rows(candidates: DataFrame) -> DataFrame:
    """Hard negatives (source train1) and labelled train2 candidates: source, pair and label."""
    return (hard_negatives(candidates).select(F.lit("train1").alias("source"), *PAIR, "label")
            .unionByName(label_candidates(candidates).select(F.lit("train2").alias("source"), *PAIR, "label")))


def ranking_dataset(candidates: DataFrame, features: DataFrame) -> DataFrame:
    """``ranking_rows`` with the pair's features.

    The query group is user_id; ids, source and the first-level score are not features.
    """
    feats = features.select(*PAIR, *RANKER_FEATURES)
    return ranking_rows(candidates).join(feats, PAIR, "left").select("source", *PAIR, "label", *RANKER_FEATURES)


def query_group_sizes(dataset: DataFrame) -> DataFrame:
    """Rows and liked rows per user in the ranking set."""
    return dataset.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.sum("label").cast("long").alias("n_positive"))
