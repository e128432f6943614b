"""The corpus pipeline: from raw documents to token files, one stage after the other.

Each stage takes all documents that the one before kept, and its decisions take effect: rejected documents, later
copies and documents with benchmark items go, and the mix repeats or drops documents. Every row is a document of its
own, also if its doc_id is null or repeated. ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.llm import jobs
from savorank.llm.decontamination import find_leaks
from savorank.llm.near_duplicates import near_duplicates
from savorank.llm.quality_rules import judge_quality
from savorank.llm.source_mixing import repeat_documents
from savorank.session import fresh_dir
from savorank.sources.storage import materialize


#: Removed documents that are sent to all tasks at most. More are joined by a shuffle.
MOST_SENT = 2_000_000


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``number`` for each row, and columns renamed so that no stage's own can clash with them.

    Numbers follow the places of the rows in the table, so each scan of a stage's written table gives the same ones.
    """
    names = [c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names).withColumn("number", F.monotonically_increasing_id())


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(_numbered(docs).drop("number").columns).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, among them those without text."""
    return _restored(judge_quality(_numbered(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8 or more).

    The first has the least doc_id; null comes last. Of rows that repeat a doc_id only near copies go. Documents without text stay.
    """
    rows = _numbered(docs)
    copies = near_duplicates(rows, "number").where("number != component_id").select("number", "component_id")
    copies = materialize(copies, fresh_dir(spark, "copies"))
    members = copies.union(copies.select("component_id", "component_id").distinct())
    named = rows.select("number", "doc_id").join(members, "number")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first"))
    later = materialize(members.join(first.select("first.number"), "number", "left_anti").select("number"),
                        fresh_dir(spark, "later-copies"))
    later = F.broadcast(later) if later.count() <= MOST_SENT else later
    return _restored(rows.join(later, "number", "left_anti"), docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item. Documents without text hold none."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _restored(find_leaks(_numbered(docs), items).where(F.size("leaks") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents, so that the sources come near their target weights.

    Each row is repeated or dropped on its own, also one whose doc_id is null or repeated. Documents without text go.
    """
    return _restored(repeat_documents(_numbered(docs), "number"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return them: id, position of the first token, length and tokens."""
    # Python workers still hold memory of the stages before, so each remembers fewer words than it could alone.
    return jobs.write_and_read_tokens(spark, docs, most_words=250_000)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
