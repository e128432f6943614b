"""Pipeline stages on made-up documents whose ids are null or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
#: Columns of the caller whose names stages use themselves.
CLASHING = "kept string, measures string, leaks string, number long, size string, copy string, column_3 string"


def words(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


def test_near_copies_go_by_row(spark):
    rows = [(5, words(1), "a"), (5, words(2), "a"), (1, words(1), "a"), (None, words(3), "a"), (None, words(2), "a"),
            (7, words(4), "a"), (7, words(4), "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], rows[2], rows[3], rows[5]])


def test_mix_repeats_each_row_on_its_own(spark):
    """A source at its limit is taken twice as a whole."""
    small = [(1, words(1, 100), "a"), (1, words(1, 100), "a"), (None, words(2, 100), "a"), (None, words(3, 100), "a")]
    large = [(i, words(i, 100), "b") for i in range(10, 30)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(small + large, SCHEMA), "").collect()
    assert Counter(tuple(r) for r in mixed if r.source == "a") == Counter(small * 2)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_all_columns_as_they_are(spark, tmp_path, stage):
    spark.createDataFrame([("q1", words(90, 12) + ". " + words(91, 3) + "."), ("q2", None)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, words(i, 200), "a", "mine", "m", "l", 7, "s", "c", "x") for i in [*range(12), None]]
    odd = [(20, None, "a", *rows[0][3:]), (21, "", None, *rows[0][3:])]
    docs = spark.createDataFrame(rows + odd, f"{SCHEMA}, {CLASHING}")
    kept = stage(spark, docs, str(tmp_path))
    assert kept.schema.names == docs.schema.names
    found = Counter(map(tuple, kept.collect()))
    assert set(rows) <= set(found) <= set(rows + odd)
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = words(90, 12) + ". " + words(91, 3) + "."
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, words(1), "a"), (2, f"{words(2)} {item} {words(3)}", "a"), (2, words(4), "a")]
    kept = corpus_pipeline.decontaminate(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == sorted([rows[0], rows[2]])
