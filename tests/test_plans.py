"""Physical plans of the main jobs: no row-at-a-time Python UDFs, no all-pairs joins, pruned scans."""

from __future__ import annotations

import pytest

from savorank import jobs

JOBS = ["extract_ratings", "pair_features", "friend_visited_flag", "auc_per_user", "ndcg_at_k",
        "recommend_top10", "map_at_10_catalog", "lambda_gradients", "catalog_coverage"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_avoids_all_pairs(spark, small_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_review_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed_plan(jobs.extract_ratings(spark, small_dir))
    scans = [line for line in plan.splitlines() if "venue_reviews" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "text" not in schema
