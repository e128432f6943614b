"""The review streams give the batch jobs' rows, whether the dump is one file or a folder of part files."""

from __future__ import annotations

import pytest

from savorank import jobs


@pytest.fixture(scope="module")
def folder_dump(spark, small_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("dump"))
    for name in ("venues", "reviewers", "venue_reviews"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_pair_stream_equals_batch(spark, small_dir, folder_dump):
    expected = rows(jobs.pair_ratings(spark, small_dir))
    assert expected
    assert rows(jobs.streaming_pair_ratings(spark, folder_dump)) == expected


def test_ratings_stream_equals_batch(spark, small_dir, folder_dump):
    expected = jobs.extract_ratings(spark, small_dir).dropDuplicates(["review_id"])
    assert rows(jobs.streaming_ratings_ingest(spark, folder_dump)) == rows(expected)
