"""Session settings and the shared working folder.

Jobs that materialise intermediate results (checkpoints, stage tables, saved models) write them
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared
storage (HDFS, object store), so a lost executor never takes a materialised result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; applied by ``build_session`` and recommended for clusters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "savorank", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised data: ``spark.checkpoint.dir`` of the session.

    When the session names none, the warehouse folder (also shared storage on a cluster) is used
    and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_savorank"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/savorank-runs/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder under the shared folder where job ``name`` keeps its output for ``data_dir``, the same in every run."""
    return f"{shared_dir(spark)}/savorank-tables/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)
