"""Committed table sets: all-or-nothing outputs without ever deleting anything.

A job writes each table of a set into a fresh attempt folder, then publishes the set by writing one
small commit record (``_commits/<time>-<id>.json``) through a temporary name and an atomic rename.
Readers only follow the newest commit record, so an attempt stopped part way is never read, and a
rerun replaces the set by publishing a newer record. Nothing is removed: old attempts stay until
the owner of the folder expires them.

File-system access goes through the Hadoop FileSystem of the session, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commit_name() -> str:
    """A commit record name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"


def fresh_name() -> str:
    """A unique name for a new attempt or model folder."""
    return uuid.uuid4().hex


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see either nothing or the whole text."""
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text_atomic``."""
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a folder that must not exist yet (fails rather than overwrite)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], fmt: str = "parquet",
                  meta: dict | None = None) -> dict:
    """Write every table of the set into a fresh attempt folder under ``root`` and publish them.

    A value of ``tables`` may also be a function of the tables written so far (name -> DataFrame
    read back from the attempt folder), so a later table is derived from an earlier written one
    instead of recomputing it from the inputs.

    Returns the commit record: table name -> path and row count, plus ``meta``.
    """
    attempt = f"{root}/attempt-{uuid.uuid4().hex}"
    record = {"tables": {}, "format": fmt, "meta": meta or {}}
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table if isinstance(table, DataFrame) else table(written)
        path = f"{attempt}/{name}"
        write_table(df, path, fmt)
        written[name] = spark.read.format(fmt).load(path) if fmt != "csv" else \
            spark.read.option("header", True).csv(path)
        record["tables"][name] = {"path": path, "rows": written[name].count()}
    write_text_atomic(spark, f"{root}/_commits/{commit_name()}", json.dumps(record))
    return record


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest published commit record under ``root``, or None if nothing was published."""
    names = [n for n in list_names(spark, f"{root}/_commits") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{root}/_commits/{names[-1]}"))


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the newest commit under ``root``."""
    record = latest_commit(spark, root)
    if record is None or name not in record["tables"]:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    return spark.read.format(record["format"]).load(record["tables"][name]["path"])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a new folder in shared storage) and read it back.

    Used instead of ``checkpoint`` inside iterative jobs: a checkpoint keeps the size estimate of
    the plan it replaced, and estimates of joins multiply, so after many steps the optimizer's
    estimates explode. A table read back from files is estimated from its real size.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
