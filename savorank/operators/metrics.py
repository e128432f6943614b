"""Ranking metrics over scored rows (user_id, business_id, label, score), one implementation for
both models.

Per-user AUC needs every negative below each positive. It is computed from per-(user, score) counts
(a partial aggregation) and a running total of negatives in score order (``running_total``), so a
user with a huge test set is spread over many tasks. Top-k metrics use ``top_k``, whose partial
group limit runs before the shuffle. Orders are total: score descending, ties to the smaller
business_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savorank.operators.ranking import running_total, top_k


def best_first() -> list:
    """Score descending, ties to the smaller business_id."""
    return [F.desc("score"), F.asc("business_id")]


def users_with_both_classes(rows: DataFrame) -> DataFrame:
    """Users with at least one liked and one disliked row: (user_id, n_positive, n_negative)."""
    return (rows.groupBy("user_id")
            .agg(F.sum("label").cast("long").alias("n_positive"),
                 F.sum(1 - F.col("label")).cast("long").alias("n_negative"))
            .where((F.col("n_positive") > 0) & (F.col("n_negative") > 0)))


def auc_per_user(scored: DataFrame) -> DataFrame:
    """ROC AUC of each user's own rows; a tie counts one half. Users with one class give no row.

    AUC = sum over positives of (negatives scored lower + half the negatives tied) / (R N).
    """
    by_score = (scored.groupBy("user_id", "score")
                .agg(F.sum("label").cast("long").alias("_pos"), F.sum(1 - F.col("label")).cast("long").alias("_neg")))
    cum = running_total(by_score, ["user_id"], ["score"], "_neg", "_neg_upto")
    credit = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + F.col("_neg") * 0.5)
    return (cum.groupBy("user_id")
            .agg(F.sum("_pos").cast("long").alias("n_positive"),
                 F.sum("_neg").cast("long").alias("n_negative"),
                 F.sum(credit).alias("_credit"))
            .where((F.col("n_positive") > 0) & (F.col("n_negative") > 0))
            .select("user_id", "n_positive", "n_negative",
                    (F.col("_credit") / (F.col("n_positive") * F.col("n_negative"))).alias("auc")))


def mean_auc(per_user: DataFrame) -> DataFrame:
    """One row: unweighted mean AUC over users and their number (null and 0 when there are none)."""
    return per_user.agg(F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("n_users"))


def _top_with_hits(scored: DataFrame, k: int) -> DataFrame:
    top = top_k(scored, ["user_id"], best_first(), k, "pos")
    upto = Window.partitionBy("user_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.withColumn("hits", F.sum("label").over(upto))


def _positives(scored: DataFrame) -> DataFrame:
    return scored.groupBy("user_id").agg(F.sum("label").cast("long").alias("n_positive"))


def average_precision(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per user with scored rows: AP at ``k`` ranking the user's own rows; 0 when R is 0.

    AP = sum over positions r <= k holding a positive of (positives in 1..r) / r, over min(R, k).
    """
    top = _top_with_hits(scored, k)
    sums = top.groupBy("user_id").agg(
        F.sum(F.when(F.col("label") == 1, F.col("hits") / F.col("pos")).otherwise(0.0)).alias("_sum"))
    return (_positives(scored).join(sums, "user_id")
            .select("user_id", "n_positive",
                    F.when(F.col("n_positive") > 0,
                           F.col("_sum") / F.least(F.col("n_positive"), F.lit(k))).otherwise(0.0).alias("ap")))


def mean_average_precision(per_user: DataFrame) -> DataFrame:
    return per_user.agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_users"))


def _ideal_dcg(n_pos, k: int):
    m = F.least(n_pos, F.lit(k))
    return F.when(m > 0, F.aggregate(F.sequence(F.lit(1), m.cast("int")), F.lit(0.0),
                                     lambda acc, r: acc + 1.0 / F.log2(r + 1.0))).otherwise(0.0)


def ndcg_at_k(scored: DataFrame, ks=(1, 3, 5, 10)) -> DataFrame:
    """One row per cutoff: mean NDCG over all users with scored rows (0 for users without positives)."""
    top = top_k(scored, ["user_id"], best_first(), max(ks), "pos")
    dcgs = top.groupBy("user_id").agg(*[
        F.sum(F.when(F.col("pos") <= k, F.col("label") / F.log2(F.col("pos") + 1.0)).otherwise(0.0)).alias(f"d{k}")
        for k in ks])
    per_user = _positives(scored).join(dcgs, "user_id")
    cols = [F.when(F.col("n_positive") > 0, F.col(f"d{k}") / _ideal_dcg(F.col("n_positive"), k))
            .otherwise(0.0).alias(f"n{k}") for k in ks]
    means = per_user.select(*cols).agg(*[F.avg(f"n{k}").alias(f"m{k}") for k in ks],
                                       F.count(F.lit(1)).alias("n_users"))
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"m{k}").alias("mean_ndcg")) for k in ks]))
    return means.select(stacked.alias("s"), "n_users").select("s.k", "s.mean_ndcg", "n_users")


def precision_at_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """One row: mean over users of (positives among the user's best ``k`` rows) / k."""
    top = top_k(scored, ["user_id"], best_first(), k, "pos")
    per_user = top.groupBy("user_id").agg((F.sum("label") / F.lit(float(k))).alias("p"))
    return per_user.agg(F.avg("p").alias("mean_precision"), F.count(F.lit(1)).alias("n_users"))


def precision_ceiling(rows: DataFrame, k: int = 10) -> DataFrame:
    """One row: mean of min(k, R) / k over users with R > 0 positives, and their number."""
    per_user = _positives(rows).where(F.col("n_positive") > 0)
    return per_user.agg(F.avg(F.least(F.col("n_positive"), F.lit(k)) / F.lit(float(k))).alias("mean_ceiling"),
                        F.count(F.lit(1)).alias("n_users"))


def truth_lists(rows: DataFrame) -> DataFrame:
    """Per user: (business_id, label) of all rows in byte order of business_id, and the liked ids."""
    items = F.sort_array(F.collect_list(F.struct("business_id", F.col("label").cast("int").alias("label"))))
    return (rows.groupBy("user_id").agg(items.alias("items"))
            .withColumn("relevant", F.transform(F.filter("items", lambda e: e["label"] == 1), lambda e: e["business_id"]))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("n_relevant", F.size("relevant").cast("long")))


def ranked_lists(recs: DataFrame) -> DataFrame:
    """Per user, the recommended business_ids as one array in rank order."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "business_id")))
    return recs.groupBy("user_id").agg(F.transform(ordered, lambda e: e["business_id"]).alias("ranked"))


def map_at_k_catalog(recs: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """One row: MAP at ``k`` of recommendations (user_id, rank, business_id) against the liked rows
    of ``truth`` (user_id, business_id, label); mean over all recommended users."""
    liked = truth.where(F.col("label") == 1).select("user_id", "business_id", F.lit(1).alias("_hit"))
    hits = (recs.where(F.col("rank") <= k).join(liked, ["user_id", "business_id"], "left")
            .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(0))))
    upto = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hits.withColumn("_hits", F.sum("_hit").over(upto))
    sums = hits.groupBy("user_id").agg(F.sum(F.when(F.col("_hit") == 1, F.col("_hits") / F.col("rank"))
                                             .otherwise(0.0)).alias("_sum"))
    n_pos = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_R"))
    per_user = (sums.join(n_pos, "user_id", "left")
                .select(F.when(F.col("_R") > 0, F.col("_sum") / F.least(F.col("_R"), F.lit(k))).otherwise(0.0).alias("ap")))
    return per_user.agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_users"))


def catalog_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: how much of the catalog the recommendations use, and how evenly.

    n_catalog is the number of distinct catalog items, n_recommended those in at least one list,
    coverage their share, and gini the Gini index of how often each catalog item is recommended
    (items never recommended count as zero; null when nothing is recommended). A Gini near 1 means
    a few popular items fill everyone's list.

    The Gini index needs items sorted by count. Items are grouped by their count first, so the
    sort runs over the distinct counts only, with a distributed running total for positions.
    """
    appearances = recs.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (catalog.select("business_id").distinct()
              .join(appearances, "business_id", "left")
              .select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    by_value = counts.groupBy("n").agg(F.count(F.lit(1)).alias("m"))
    cum = running_total(by_value, [], ["n"], "m", "upto")
    before = F.col("upto") - F.col("m")
    # Items with this count fill positions before+1 .. before+m of the ascending order.
    position_sum = F.col("m") * before + F.col("m") * (F.col("m") + 1) / 2.0
    totals = cum.agg(F.sum("m").alias("n_catalog"),
                     F.sum(F.when(F.col("n") > 0, F.col("m")).otherwise(0)).alias("n_recommended"),
                     F.sum(F.col("n") * F.col("m")).alias("_total"),
                     F.sum(F.col("n") * position_sum).alias("_weighted"))
    n_cat = F.col("n_catalog").cast("double")
    gini = F.when(F.col("_total") > 0,
                  2.0 * F.col("_weighted") / (n_cat * F.col("_total")) - (n_cat + 1.0) / n_cat)
    return totals.select(F.coalesce(F.col("n_catalog"), F.lit(0)).cast("long").alias("n_catalog"),
                         F.coalesce(F.col("n_recommended"), F.lit(0)).cast("long").alias("n_recommended"),
                         (F.col("n_recommended") / n_cat).alias("coverage"),
                         gini.alias("gini"))


def recall_at_k(recs: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """One row: mean over users of the share of their relevant items found in their top ``k``.

    ``recs``: (user_id, rank, business_id); ``truth``: (user_id, business_id) relevant pairs. Users
    with no relevant item are left out; a relevant user with no recommendations scores 0.
    """
    relevant = truth.select("user_id", "business_id").distinct()
    found = (recs.where(F.col("rank") <= k).select("user_id", "business_id")
             .join(relevant, ["user_id", "business_id"], "left_semi")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits")))
    per_user = (relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("_relevant"))
                .join(found, "user_id", "left")
                .select((F.coalesce(F.col("_hits"), F.lit(0)) / F.col("_relevant")).alias("recall")))
    return per_user.agg(F.avg("recall").alias("mean_recall"), F.count(F.lit(1)).alias("n_users"))


ACTIVITY_EDGES = (1, 5, 10, 20, 50)


def auc_by_activity(per_user: DataFrame, pairs: DataFrame, edges=ACTIVITY_EDGES) -> DataFrame:
    """Mean per-user AUC by activity bucket: (bucket_min, n_users, mean_auc).

    A user's activity is their number of rated pairs in ``pairs`` (every split); the bucket is the
    largest of ``edges`` not above it. Shows where users with little history lose ranking quality.
    """
    activity = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.lit(edges[0])
    for edge in edges[1:]:
        bucket = F.when(F.col("_n") >= edge, F.lit(edge)).otherwise(bucket)
    return (per_user.join(activity, "user_id")
            .groupBy(bucket.cast("long").alias("bucket_min"))
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("auc").alias("mean_auc")))
