"""Runnable corpus jobs: each takes (spark, data_dir) and returns its result as a DataFrame.

``data_dir`` holds the Parquet tables documents, pages, benchmark and labels.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.llm import token_files, warc
from savorank.llm.decontamination import find_leaks
from savorank.llm.html_text import extract_text
from savorank.llm.near_duplicates import near_duplicates
from savorank.llm.packing import TOKEN_BYTES, pack_documents
from savorank.llm.quality_classifier import classify_documents
from savorank.llm.quality_rules import judge_quality
from savorank.llm.repeated_passages import remove_repeats
from savorank.llm.source_mixing import mix_sources
from savorank.llm.url_rules import apply_url_rules
from savorank.session import fresh_dir

#: Hosts and paths to block or allow; the longest fitting rule decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: A tokenizer file in the folder TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: Tokens of a training sequence, and the id that ends a document in one.
SEQUENCE_TOKENS, SEQUENCE_END_ID = 2048, 1
#: Words that a Python worker remembers while packing, which holds more data at once than writing token files.
PACKING_WORDS = 500_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return apply_url_rules(_table(spark, data_dir, "pages"), rules)


def _token_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        tokens = lists.flatten().to_numpy().astype("<u4")
        ends = np.cumsum(batch.column(2).to_numpy())
        sums = [crc32(tokens[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_and_read_tokens(spark: SparkSession, documents: DataFrame,
                          most_words: int = token_files.MOST_WORDS) -> DataFrame:
    """Write documents as token files to the shared folder and read them back."""
    path = f"{fresh_dir(spark, 'tokens')}/documents"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_tokens(documents, path, tokenizer, END_ID, by_word=True, most_words=most_words)
    return token_files.read_tokens(spark, path)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's tokens."""
    tokens = write_and_read_tokens(spark, _table(spark, data_dir, "documents"))
    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.mapInArrow(_token_checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def _piece_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column(2)
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy()).tolist()
        parts = pieces.flatten()
        ids, start, length, doc_tokens, offset = parts.flatten()
        offsets, lengths, first, sums = offset.to_pylist(), length.to_pylist(), 0, []
        for tokens, end in zip(batch.column(1), ends):
            data = memoryview(tokens.as_buffer())
            sums += [crc32(data[offsets[i] * TOKEN_BYTES:(offsets[i] + lengths[i]) * TOKEN_BYTES])
                     for i in range(first, end)]
            first = end
        sequence = batch.column(0).take(pc.list_parent_indices(pieces))
        yield pa.RecordBatch.from_arrays(
            [ids, start, length, pa.array(sums, pa.int64()), doc_tokens, sequence, offset],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and describe each piece of a document in them."""
    documents = _table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    sequences = pack_documents(documents, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS, by_word=True,
                               most_words=PACKING_WORDS)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return sequences.select("sequence_id", "tokens", "pieces").mapInArrow(
        _piece_checksums, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                          "sequence_id long, offset long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and describe each capture's payload."""
    path = f"{fresh_dir(spark, 'warc')}/pages"
    pages = _table(spark, data_dir, "pages")
    warc.write_warc(pages, path)
    captures = warc.assemble_captures(warc.read_warc(spark, path))
    kind = pages.schema["page_id"].dataType
    page = lambda name: F.regexp_extract(name, "^urn:capture:(.*)$", 1).try_cast(kind)
    stated = F.regexp_extract("metadata.fields", "payload-bytes: ([0-9]+)", 1).cast("long")
    return captures.select(page("record_id").alias("page_id"), F.coalesce("payload_bytes", stated).alias("payload_bytes"),
                           "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document is in, on shingles of two words; the first of each is kept."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and the benchmark item that it holds."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(documents, _table(spark, data_dir, "benchmark")).select("doc_id", "leaks")
    return leaks.select("doc_id", F.inline("leaks"))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality and of toxicity; good and harmless ones are kept."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = classify_documents(documents, _table(spark, data_dir, "labels")).select("doc_id", "quality", "toxic")
    return scored.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and repetition measures of each document, and whether the quality rules keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that start earlier in the corpus."""
    rest = remove_repeats(_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
