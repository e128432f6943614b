"""Id dictionaries, integer-indexed interactions and categorical encodings.

Dictionaries number ids densely in byte order with the distributed ``rank_within`` (no driver-side
label list, unlike ``StringIndexer``). Encoding is a pair of joins against the dictionaries, which
AQE broadcasts when the dictionary is small and splits when a venue is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.operators.ranking import rank_within


def fit_dictionary(df: DataFrame, col: str, side: str | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in ascending byte order: (side?, id, idx)."""
    ids = df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    ranked = rank_within(ids, [], ["id"], "_r").select("id", (F.col("_r") - 1).alias("idx"))
    return ranked.select(F.lit(side).alias("side"), "id", "idx") if side else ranked


def id_dictionary(train: DataFrame) -> DataFrame:
    """Both dictionaries of a training table in one: (side user|venue, id, idx)."""
    return fit_dictionary(train, "user_id", "user").unionByName(fit_dictionary(train, "business_id", "venue"))


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add user_idx and item_idx; rows whose user or venue has no index are dropped."""
    users = dictionary.where(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    venues = dictionary.where(F.col("side") == "venue").select(F.col("id").alias("business_id"),
                                                               F.col("idx").alias("item_idx"))
    return df.join(users, "user_id").join(venues, "business_id")


def encode_interactions(split: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(split, user_idx, item_idx, label) for every row whose ids are both in the dictionary."""
    return encode_ids(split, dictionary).select("split", "user_idx", "item_idx", "label")


def interaction_shape(split: DataFrame) -> DataFrame:
    """Per split: distinct users, distinct venues, pairs and liked pairs (exact counts)."""
    return (split.groupBy("split")
            .agg(F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("business_id").alias("n_items"),
                 F.count(F.lit(1)).alias("n_pairs"),
                 F.sum("label").cast("long").alias("n_positive")))


def one_hot_long(restaurants: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """One row per restaurant, attribute and level seen for it: (business_id, feature, flag).

    ``attributes`` maps output attribute names to columns. Levels are the distinct values present;
    no level is dropped. The level list is tiny (a handful per attribute) and is broadcast after
    its size is checked; the restaurants are never shuffled.
    """
    long = None
    for name, col in attributes.items():
        part = restaurants.select("business_id", F.lit(name).alias("attribute"), F.col(col).alias("value"))
        long = part if long is None else long.unionByName(part)
    levels = long.where(F.col("value").isNotNull()).select("attribute", F.col("value").alias("level")).distinct()
    small = levels.count() <= 100_000
    return (long.join(F.broadcast(levels) if small else levels, "attribute")
            .select("business_id",
                    F.concat_ws("_", "attribute", "level").alias("feature"),
                    F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").alias("flag")))


def target_encode(df: DataFrame, col: str, train: DataFrame, target: str = "label") -> DataFrame:
    """Add ``encoded``: the unsmoothed mean ``target`` of ``train`` rows sharing ``df``'s ``col`` value.

    ``train`` must carry ``col``. Levels keep separate groups even when their means are equal.
    """
    means = train.groupBy(col).agg(F.avg(target).alias("encoded"))
    return df.join(means, col, "left")


def sparse_entries(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` to (id, feature, value double), keeping non-null, non-zero values only."""
    casted = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols])
    return (casted.unpivot([id_col], cols, "feature", "value")
            .where(F.col("value").isNotNull() & (F.col("value") != 0)))
