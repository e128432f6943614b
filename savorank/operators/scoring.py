"""Scoring with a factor model: observed pairs and whole-catalog top-k.

A factor model is two tables, (user_id, bias, factors) and (business_id, bias, factors).

Observed pairs are scored with JVM higher-order functions after two joins. The venue table is
broadcast only when its measured size (rows times vector width) is under a limit, so the popular
venue never concentrates a tenth of all pairs on one reducer; above the limit AQE's skew handling
splits that partition.

Whole-catalog top-k never materialises user x venue pairs as rows. A catalog whose measured size is under a limit
is sent to every executor once, and users stream past it. A larger one is dealt into blocks, as are the users, and every
user block meets every venue block once. NumPy scores them, and only the best ``k`` venues per user and block leave the task.
A per-user top-k over those few candidates finishes the job.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savorank.functions.vectors import additive_score, dot, fold_bias, folded_score
from savorank.operators.ranking import top_k
from savorank.session import fresh_dir
from savorank.sources import storage

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
#: Greatest catalog that each Python worker may hold, and users and venues that are scored at once.
CATALOG_LIMIT_BYTES = 64 * 1024 * 1024
USERS_AT_ONCE, ITEMS_AT_ONCE = 1024, 2048
#: Products of a user and an item that one task works out.
TASK_PRODUCTS = 5_000_000_000

# The block scorer runs in Python workers; shipping this module's functions by value means
# executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fits_broadcast(df: DataFrame, vector_col: str | None = None, limit: int = BROADCAST_LIMIT_BYTES,
                   id_bytes: int = 64) -> bool:
    """Measure ``df`` (rows, and vector width if given) and say whether it may be broadcast."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if vector_col:
        aggs.append(F.max(F.size(vector_col)).alias("w"))
    row = df.agg(*aggs).first()
    width = (row["w"] or 0) if vector_col else 0
    return row["n"] * (id_bytes + 8 * (width + 1)) <= limit


def model_sides(user_vectors: DataFrame, venue_vectors: DataFrame):
    users = user_vectors.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_p"))
    venues = venue_vectors.select("business_id", F.col("bias").alias("_bi"), F.col("factors").alias("_q"))
    return users, venues


def score_pairs(pairs: DataFrame, user_vectors: DataFrame, venue_vectors: DataFrame,
                mode: str = "folded", broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add ``score`` to pairs whose user and venue are both in the model; others are dropped.

    ``mode="folded"``: sum of (p_j + bu)(q_j + bi), how the saved model is used for ranking.
    ``mode="additive"``: p . q + bu + bi, the form the model is trained in.
    Venue vectors of up to ``broadcast_limit`` bytes are sent to every executor, which takes them through the driver.
    """
    users, venues = model_sides(user_vectors, venue_vectors)
    if fits_broadcast(venue_vectors, "factors", broadcast_limit):
        venues = F.broadcast(venues)
    joined = pairs.join(users, "user_id").join(venues, "business_id")
    fn = {"folded": folded_score, "additive": additive_score}[mode]
    return joined.withColumn("score", fn(F.col("_p"), F.col("_bu"), F.col("_q"), F.col("_bi"))) \
        .drop("_p", "_bu", "_q", "_bi")


def folded_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    """(id_col, vec): each id's factors with its bias added to every component."""
    return vectors.select(id_col, fold_bias(F.col("factors"), F.col("bias")).alias("vec"))


class Catalog:
    """Items that users are scored against. ``ids`` ascend; ``vectors`` has a row for each.

    Exact scores are only worked out where a product in single precision comes near a user's ``k``-th best so far. Items come
    with the longest vectors first, so a user is done as soon as no later item could be long enough.

    ``lists`` may give each item's list. Items then come list by list, and users meet only the lists that they ask for.
    """

    def __init__(self, ids: pa.Array, vectors: np.ndarray, lists: np.ndarray | None = None):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable") if lists is None else np.lexsort((-lengths, lists))
        order = order[np.isfinite(lengths[order])]
        starts = np.zeros(1, np.int64) if lists is None else np.flatnonzero(np.diff(lists[order], prepend=-1))
        #: (first item, item after the last, list) of the parts that are scored at once. The first item is the longest.
        self.parts = [(at, min(at + ITEMS_AT_ONCE, end), None if lists is None else lists[order[at]])
                      for start, end in zip(starts, np.append(starts[1:], len(order))) for at in range(start, end, ITEMS_AT_ONCE)]
        self.ids, self.places, self.vectors, self.lengths = ids, order, vectors[order], lengths[order]
        self.parts.sort(key=lambda part: -self.lengths[part[0]])
        self.positions = np.full(len(lengths), -1)
        self.positions[order] = np.arange(len(order))
        self.longest = self.lengths.max(initial=0.0) or 1.0
        self.rough = (self.vectors / self.longest).astype(np.float32)

    def best(self, P: np.ndarray, k: int, hidden: tuple[np.ndarray, np.ndarray] | None = None,
             asked: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """(row of ``P``, rank from 0, place in ``ids``, score) of the ``k`` greatest products; ties go to the smaller place.

        ``hidden`` has rows of ``P`` and the places that they never get. ``asked`` tells for each row of ``P`` and list whether they meet.
        """
        scores, places = np.full((len(P), k), -np.inf), np.full((len(P), k), len(self.ids))
        lengths = np.sqrt((P**2).sum(1))
        lengths[lengths == 0] = 1.0
        rough = (P / lengths[:, None]).astype(np.float32)
        margin = (P.shape[1] + 4) * 2.0**-23  # more than single precision is off by, for vectors no longer than 1
        owner, gone = (hidden[0], self.positions[hidden[1]]) if hidden else (np.zeros(0, np.int64),) * 2
        for at, end, part in self.parts:
            worst = scores[:, -1] / lengths / self.longest - margin
            near = worst <= self.lengths[at] / self.longest
            users = np.flatnonzero(near if asked is None else near & asked[:, part])
            if not len(users):
                continue
            S = rough[users] @ self.rough[at:end].T
            if len(gone):
                here = (gone >= at) & (gone < end) & np.isin(owner, users)
                S[np.searchsorted(users, owner[here]), gone[here] - at] = -np.inf
            limit = worst[users]
            new = np.isneginf(limit)
            if new.any() and S.shape[1] > k:
                limit[new] = np.partition(S if new.all() else S[new], -k, axis=1)[:, -k] - 2 * margin
            limit = np.maximum(limit, np.finfo(np.float32).min).astype(np.float32)
            row, column = np.divmod(np.flatnonzero(S >= limit[:, None]), S.shape[1])
            if len(row):
                self._merge(P, users, row, at + column, scores, places)
        row, rank = np.nonzero(scores > -np.inf)
        return row, rank, places[row, rank], scores[row, rank]

    def _merge(self, P: np.ndarray, users: np.ndarray, row: np.ndarray, item: np.ndarray, scores: np.ndarray, places: np.ndarray) -> None:
        """Put the exact scores of some users' items among their best."""
        score = np.zeros(len(row))
        for j in range(P.shape[1]):  # left to right, bit-identical to the JVM's ``dot``
            score += P[users, j][row] * self.vectors[item, j]
        score[~np.isfinite(score)] = -np.inf
        found, k = np.unique(row), scores.shape[1]
        who = np.concatenate([np.repeat(found, k), row])
        score = np.concatenate([scores[users[found]].ravel(), score])
        place = np.concatenate([places[users[found]].ravel(), self.places[item]])
        order = np.lexsort((place, -score, who))
        first = order[np.searchsorted(who[order], found)[:, None] + np.arange(k)]
        scores[users[found]], places[users[found]] = score[first], place[first]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def best_of(catalog: Catalog, users: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """(user_id, rank, business_id, score) for users (user_id, vec and, if some items are hidden from them, seen)."""
    for batch in users.to_batches():
        sizes, known = np.zeros(batch.num_rows, np.int64), np.zeros(0, np.int64)
        if "seen" in batch.schema.names:
            seen = batch.column("seen")
            sizes = pc.fill_null(pc.list_value_length(seen), 0).to_numpy()
            known = pc.fill_null(pc.index_in(seen.flatten(), value_set=catalog.ids), -1).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        for at in range(0, batch.num_rows, USERS_AT_ONCE):
            part = batch.slice(at, USERS_AT_ONCE)
            place = known[ends[at]:ends[at + part.num_rows]]
            owner = np.repeat(np.arange(part.num_rows), sizes[at:at + part.num_rows])
            row, rank, place, score = catalog.best(matrix(part.column("vec")), k, (owner[place >= 0], place[place >= 0]))
            yield pa.RecordBatch.from_arrays([part.column("user_id").take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                                              catalog.ids.take(pa.array(place)), pa.array(score)], schema=TOP_K_SCHEMA)


TOP_K_SCHEMA = pa.schema([("user_id", pa.string()), ("rank", pa.int32()), ("business_id", pa.string()), ("score", pa.float64())])


def _stream_top_k(ids: pa.Array, vectors: np.ndarray, k: int):
    """Score users (user_id, vec, seen) against a small catalog."""
    def run(batches):
        catalog = Catalog(ids, vectors)
        for batch in batches:
            yield from best_of(catalog, pa.Table.from_batches([batch]), k)
    return run


def block_top_k(k: int):
    """Score a block of users against a block of items."""
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        if not users.num_rows or not items.num_rows:
            return TOP_K_SCHEMA.empty_table()
        items = items.sort_by("business_id")
        catalog = Catalog(items["business_id"].combine_chunks().cast(pa.string()), matrix(items["vec"]))
        return pa.Table.from_batches(best_of(catalog, users, k), TOP_K_SCHEMA)
    return run


def top_k_catalog(users: DataFrame, items: DataFrame, k: int = 10, exclude: DataFrame | None = None,
                  user_block: int = 50_000, item_block: int = 400_000) -> DataFrame:
    """Per user, the ``k`` best catalog items by the inner product of their vectors.

    ``users``: (user_id, vec); ``items``: (business_id, vec), vectors already in the form to
    multiply. ``exclude``: optional (user_id, business_id) pairs never to recommend; the cut to
    ``k`` comes after the exclusion. Ties go to the smaller business_id. Returns
    (user_id, rank, business_id, score).
    """
    spark = users.sparkSession
    users = storage.materialize(users.select("user_id", "vec"), f"{fresh_dir(spark, 'top-k')}/users")
    n_users, n_items = users.count(), items.count()
    if exclude is not None:
        seen = exclude.groupBy("user_id").agg(F.collect_set("business_id").alias("seen"))
        users = users.join(seen, "user_id", "left")
    schema = "user_id string, rank int, business_id string, score double"
    if fits_broadcast(items, "vec", CATALOG_LIMIT_BYTES):
        catalog = items.select("business_id", "vec").orderBy("business_id").toArrow()
        if not catalog.num_rows:
            return spark.createDataFrame([], schema)
        ids = catalog["business_id"].combine_chunks().cast(pa.string())
        tasks = math.ceil(n_users * n_items / TASK_PRODUCTS)
        return users.repartition(max(1, tasks), "user_id").mapInArrow(_stream_top_k(ids, matrix(catalog["vec"]), k), schema)
    return top_k_of_blocks(users, items.select("business_id", "vec"), max(1, math.ceil(n_users / user_block)),
                           max(1, math.ceil(n_items / item_block)), k, block_top_k(k))


def top_k_of_blocks(users: DataFrame, items: DataFrame, n_ub: int, n_ib: int, k: int, search) -> DataFrame:
    """Deal users and items into blocks, let ``search`` find the best of each pair of blocks, and keep each user's ``k`` best."""
    # Every user is listed once per item block and vice versa, so each group is one pair of blocks.
    user_side = (users.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(n_ub)).cast("int"))
                 .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1)))))
    item_side = (items.withColumn("ib", F.pmod(F.xxhash64("business_id"), F.lit(n_ib)).cast("int"))
                 .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1)))))
    candidates = user_side.groupBy("ub", "ib").cogroup(item_side.groupBy("ub", "ib")).applyInArrow(
        search, "user_id string, rank int, business_id string, score double")
    if n_ib == 1:
        return candidates
    ranked = top_k(candidates.drop("rank"), ["user_id"], [F.desc("score"), F.asc("business_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "score")


def similar_items(vectors: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, rank, similar_id, similarity): for each venue the ``k`` others with the greatest cosine of factors.

    ``vectors`` has (business_id, factors). Ties go to the smaller similar_id. Venues whose factors are all zero take no part.
    """
    length = F.sqrt(dot(F.col("factors"), F.col("factors")))
    unit = vectors.withColumn("length", length).where("length > 0").select(
        "business_id", F.transform("factors", lambda x: x / F.col("length")).alias("vec"))
    itself = unit.select(F.col("business_id").alias("user_id"), "business_id")
    found = top_k_catalog(unit.withColumnRenamed("business_id", "user_id"), unit, k, exclude=itself)
    return found.select(F.col("user_id").alias("business_id"), "rank", F.col("business_id").alias("similar_id"),
                        F.col("score").alias("similarity"))
