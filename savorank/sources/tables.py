"""Readers for the raw dumps: Parquet tables, JSON Lines and CSV files, and a bounded read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.sources.schemas import DUMPS


def read_dump(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read dump ``name`` (venues, reviewers, venue_reviews, ...) stored as ``<data_dir>/<name>.<fmt>``.

    ``fmt`` is parquet or json (JSON Lines). The declared schema is applied, so a changed dump fails at the scan.
    """
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "json":
        return read_jsonl(spark, path, DUMPS[name])
    return spark.read.schema(DUMPS[name]).parquet(path)


def read_jsonl(spark: SparkSession, path: str, schema=None, fail_fast: bool = True) -> DataFrame:
    """Read UTF-8 JSON Lines; without a schema, the schema is the union of all keys."""
    reader = spark.read.option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header line; types are inferred unless a schema is given."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_capped(df: DataFrame, cap: int) -> DataFrame:
    """Exactly ``min(cap, rows)`` unchanged rows of ``df``, without funnelling rows through one task.

    ``DataFrame.limit`` gathers its rows into a single partition. Here each input partition keeps a
    quota: the partition row counts (one small row per partition) give every partition the number
    of its leading rows to keep, so the cut is a filter that runs where the data lies. The input is
    read twice (count, then filter); file splits are deterministic, so both reads agree.
    """
    total = df.count()
    if total <= cap:
        return df
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    per_part = sorted(
        (r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    quotas, left = [], cap
    for pid, n in per_part:
        take = min(n, left)
        quotas.append((pid, take))
        left -= take
    quota_df = df.sparkSession.createDataFrame(quotas, "_pid int, _quota long")
    # The row number inside a partition is the low 33 bits of monotonically_increasing_id.
    local_row = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (tagged.join(F.broadcast(quota_df), "_pid")
            .where(local_row < F.col("_quota"))
            .drop("_pid", "_row", "_quota"))
