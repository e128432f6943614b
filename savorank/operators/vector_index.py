"""Approximate search for the greatest inner products with an inverted-file index.

Items are clustered by direction, and a user is compared only with the items of the few clusters whose centres suit them best. Clusters go by
distance, but inner products also grow with an item's length. So each item vector gets one more component that
makes all lengths equal (Bachrach et al., 2014); for a user it is 0. The nearest items then are those with the greatest products.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.functions.vectors import dot
from savorank.operators.scoring import TOP_K_SCHEMA, Catalog, matrix, top_k_of_blocks
from savorank.session import fresh_dir
from savorank.sources import storage

#: Items of each list, on average, that the clusters are fitted on. All items are put into lists.
FITTED_ITEMS = 256
#: Items that one task puts into lists.
TASK_ITEMS = 20_000
#: Users and items in a block at most, on average, and users in a block if there are few.
BLOCK_USERS, BLOCK_ITEMS, FEW_USERS = 100_000, 400_000, 5_000
#: Pairs of blocks that there are at least, if there are enough users.
LEAST_BLOCKS = 32
#: Products of users and centres that a task holds at once.
LISTS_AT_ONCE = 2_000_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class VectorIndex:
    """``items`` has (list, business_id, vec). ``centres`` and ``sizes`` tell each list's centre and number of items."""

    items: DataFrame
    centres: np.ndarray
    sizes: np.ndarray


def build_index(items: DataFrame, lists: int | None = None, seed: int = 7) -> VectorIndex:
    """Cluster (business_id, vec) into ``lists`` lists, by default the square root of the number of items."""
    spark = items.sparkSession
    squares = dot(F.col("vec"), F.col("vec"))
    count, longest = items.agg(F.count(F.lit(1)), F.max(squares)).first()
    if not count:
        return VectorIndex(items.withColumn("list", F.lit(0)), np.zeros((0, 0)), np.zeros(0, int))
    extra = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest) - squares))
    extended = items.withColumn("features", array_to_vector(F.concat("vec", F.array(extra))))
    if count > TASK_ITEMS:
        extended = extended.repartition(-(-count // TASK_ITEMS), "business_id")
    extended = storage.materialize(extended, f"{fresh_dir(spark, 'index')}/extended")
    lists = lists or max(1, round(count**0.5))
    fitted = extended
    if count > lists * FITTED_ITEMS:
        buckets = 1_000_000
        fitted = extended.where(F.pmod(F.xxhash64("business_id", F.lit(seed)), F.lit(buckets)) < lists * FITTED_ITEMS * buckets // count)
    model = KMeans(k=lists, seed=seed, predictionCol="list").fit(fitted) if lists > 1 else None
    found = model.transform(extended) if model else extended.withColumn("list", F.lit(0))
    found = storage.materialize(found.select("list", "business_id", "vec"), f"{fresh_dir(spark, 'index')}/lists")
    centres = np.array(model.clusterCenters())[:, :-1] if model else np.zeros((1, len(items.first()["vec"])))
    sizes = np.zeros(len(centres), int)
    for row in found.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    return VectorIndex(found, centres, sizes)


def _choose_lists(P: np.ndarray, centres: np.ndarray, sizes: np.ndarray, probes: int, k: int) -> np.ndarray:
    """For each row of ``P`` and list whether to search it: the ``probes`` best, and more if these have fewer than ``k`` items."""
    if probes >= len(sizes):
        return np.ones((len(P), len(sizes)), bool)
    fit = P @ centres.T
    chosen = fit >= np.partition(fit, -probes, axis=1)[:, -probes, None]
    short = np.flatnonzero(chosen @ sizes < k)
    order = np.argsort(-fit[short], axis=1, kind="stable")
    user, place = np.nonzero(np.cumsum(sizes[order], axis=1) - sizes[order] < k)
    chosen[short[user], order[user, place]] = True
    return chosen


def _search_block(centres: np.ndarray, sizes: np.ndarray, probes: int, k: int):
    """Compare a block of users with those items of a block whose lists suit them."""
    at_once = max(1, LISTS_AT_ONCE // len(sizes))

    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if users.num_rows and items.num_rows:
            items = items.sort_by("business_id")
            ids = items["business_id"].combine_chunks().cast(pa.string())
            catalog = Catalog(ids, matrix(items["vec"]), items["list"].to_numpy())
            for part in (users.slice(at, at_once) for at in range(0, users.num_rows, at_once)):
                P = matrix(part["vec"])
                row, rank, place, score = catalog.best(P, k, asked=_choose_lists(P, centres, sizes, probes, k))
                found.append(pa.table([part["user_id"].take(pa.array(row)), pa.array(rank + 1, pa.int32()), ids.take(pa.array(place)),
                                       pa.array(score)], schema=TOP_K_SCHEMA))
        return pa.concat_tables([TOP_K_SCHEMA.empty_table(), *found])
    return run


def search(users: DataFrame, index: VectorIndex, k: int = 10, probes: int | None = None) -> DataFrame:
    """(user_id, rank, business_id, score): for each of (user_id, vec) about the ``k`` greatest inner products, with exact scores.

    ``probes`` lists are searched for each user, by default a fifth of them and at least four. With as many as there are lists, the result is exact.
    Ties go to the smaller business_id.

    Users and items are dealt into large blocks, and a task picks each user's lists only when it has a block of both. So a user
    is sent once per block of items, however many lists suit them.
    """
    spark, lists = users.sparkSession, len(index.sizes)
    if not lists:
        return spark.createDataFrame([], "user_id string, rank int, business_id string, score double")
    users = storage.materialize(users.select("user_id", "vec"), f"{fresh_dir(spark, 'index-search')}/users")
    n_users, n_ib = users.count(), -(-int(index.sizes.sum()) // BLOCK_ITEMS)
    n_ub = max(1, -(-n_users // BLOCK_USERS), min(-(-n_users // FEW_USERS), -(-LEAST_BLOCKS // n_ib)))
    return top_k_of_blocks(users, index.items, n_ub, n_ib, k, _search_block(index.centres, index.sizes, probes or max(4, -(-lists // 5)), k))
