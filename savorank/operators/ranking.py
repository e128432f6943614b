"""Ranks and running totals inside groups, safe against hot groups; per-group top-k.

``running_total`` (and ``rank_within``, its count form) never puts a whole group on one task. The
rows are range-partitioned on (group keys, order keys), so a group holding a third of the table is
cut across many partitions. Each partition computes local running totals for its slice of each
group; a second, tiny table carries, for the few groups that cross a partition boundary (at most
one per boundary, so fewer than the number of partitions), the totals of the earlier slices. That
table has a proven bound and is broadcast. The range-partitioned rows are checkpointed to the
shared folder first, so both passes see the same partition boundaries, also after a lost executor.

``top_k`` relies on Spark's WindowGroupLimit: each task keeps only the first ``k`` rows of every
group before the shuffle, so even a hot group sends at most ``k`` rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from savorank.session import ensure_checkpoint_dir


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def running_total(df: DataFrame, by: list[str], order: list, value: Column | str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group up to and including this
    one, in ``order``. ``order`` must be a total order within each group."""
    ensure_checkpoint_dir(df.sparkSession)
    value_col = F.col(value) if isinstance(value, str) else value
    order_cols = _cols(order)
    keys = _cols(by) + order_cols
    staged = df.withColumn("_value", value_col)
    ranged = staged.repartitionByRange(partitions, *keys) if partitions else staged.repartitionByRange(*keys)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    local_window = Window.partitionBy("_part", *by).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_value").over(local_window))

    slices = ranged.groupBy("_part", *by).agg(F.sum("_value").alias("_slice"))
    earlier = (Window.partitionBy(*by) if by else Window).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_offset", F.sum("_slice").over(earlier))
               .where(F.col("_offset").isNotNull() & (F.col("_offset") != 0))
               .select(F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in by], "_offset"))
    cond = reduce(lambda a, b: a & b,
                  [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by])
    joined = local.join(F.broadcast(offsets), cond, "left").drop("_o_part", *[f"_o_{c}" for c in by])
    return (joined.withColumn(out, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_value", "_part", "_local", "_offset"))


def rank_within(df: DataFrame, by: list[str], order: list, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based row number of each row within its group in ``order`` (a total order).

    With ``by=[]`` this is a global rank computed without an unpartitioned window.
    """
    return running_total(df, by, order, F.lit(1).cast("long"), out, partitions)


def top_k(df: DataFrame, by: list[str], order: list, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order), with their 1-based rank."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
