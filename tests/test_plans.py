"""Plan checks: row-at-a-time Python UDFs never appear, and filters and column pruning reach the scan."""

from __future__ import annotations

import os

import pytest

from rarefind.plans import exploration, ingest, preparation, score_evaluation


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        exploration.describe_amount,
        exploration.box_stats,
        exploration.correlation_matrix,
        score_evaluation.model_report,
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.robust_scaler_fit,
        ingest.parse_scoring_requests,
    ],
)
def test_no_row_at_a_time_python(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_filter_and_pruning_reach_the_scan(spark, data_root):
    df = preparation.filter_class(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(df.select("txn_id", "Amount"))
    assert "PushedFilters: [IsNotNull(Class), EqualTo(Class,1)]" in plan
    assert "ReadSchema: struct<txn_id:bigint,Amount:double,Class:int>" in plan
