"""Model jobs on the smallest table: laws of training, storing, scoring and explaining."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarefind.columns import FEATURE_COLUMNS
from rarefind.operators.models import margin_of
from rarefind.plans import evaluation, explanation, ingest, preparation, training
from rarefind.streaming import requests as streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, small):
    return training.train_models(spark, small).collect()


def test_train_models_metrics(trained):
    assert sorted(r.model for r in trained) == ["boosted_trees", "decision_tree", "logistic_regression", "random_forest"]
    for r in trained:
        for v in (r.precision, r.recall, r.f1, r.pr_auc, r.roc_auc):
            assert v is None or 0.0 <= v <= 1.0
        if r.precision + r.recall > 0:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def test_score_models_one_row_per_test_row(spark, small, trained):
    scored = evaluation.score_models(spark, small)
    test_rows = preparation.stored_splits(spark, small).where("split = 'test'").count()
    per_model = {r.model: r["count"] for r in scored.groupBy("model").count().collect()}
    assert set(per_model.values()) == {test_rows}
    assert scored.where((F.col("probability") > 0.5).cast("int") != F.col("default_label")).count() == 0


def test_model_store_round_trip(spark, small, trained):
    rows = training.model_store(spark, small).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.max_score_change == 0.0 for r in rows)


def test_screening_stream_keeps_every_request(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["request_id", "accepted", "reason", "field", "Amount"]
    streamed = sorted(map(tuple, streams.screen_requests_stream(spark, small, out_dir=out).select(*cols).collect()), key=str)
    batch = sorted(map(tuple, ingest.parse_scoring_requests(spark, small).select(*cols).collect()), key=str)
    assert streamed == batch


@pytest.mark.parametrize("name", ["boosted_trees", "random_forest", "decision_tree", "logistic_regression"])
def test_shapley_values_add_up_to_the_margin(spark, small, trained, name):
    ts = training.TrainingSet(spark, small)
    model = ts.store.load(name)
    rows = explanation.explained_rows(ts, n=25)
    shap = explanation.shap_of(ts, ts.store.path(name), model, rows).groupBy("txn_id").agg(F.sum("shap").alias("s"), F.first("base").alias("b"))
    from pyspark.ml.feature import VectorAssembler

    feats = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(rows)
    margins = margin_of(model, feats, ["txn_id"]).groupBy("txn_id").agg(F.first("margin").alias("m"))
    for r in shap.join(margins, "txn_id").collect():
        assert r.b + r.s == pytest.approx(r.m, rel=1e-6, abs=1e-9)


def test_logistic_regression_is_the_optimum(spark, small):
    coef = {r.term: r.coefficient for r in training.logistic_regression(spark, small).collect()}
    x = np.array(preparation.robust_scale_features(spark, small).select(*FEATURE_COLUMNS).collect(), dtype=float)
    y = np.array([r.Class for r in preparation.robust_scale_features(spark, small).select("Class").collect()], dtype=float)
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    w = np.array([coef[f] for f in FEATURE_COLUMNS])
    z = x @ w + coef["intercept"]
    p = 1 / (1 + np.exp(-z))
    grad_w = w + (s * (p - y)) @ x
    grad_b = (s * (p - y)).sum()
    assert np.max(np.abs(grad_w)) < 1e-4 * max(1.0, np.max(np.abs(w)))
    assert abs(grad_b) < 1e-4

    # Newton's method from zero gives the optimum that every term must match.
    x1, best, penalty = np.column_stack([x, np.ones(n)]), np.zeros(x.shape[1] + 1), np.append(np.ones(x.shape[1]), 0)
    loss = lambda b: (s * np.logaddexp(0, (1 - 2 * y) * (x1 @ b))).sum() + (penalty * b * b).sum() / 2
    for _ in range(60):
        p = 1 / (1 + np.exp(-x1 @ best))
        step = np.linalg.solve((x1 * (s * p * (1 - p))[:, None]).T @ x1 + np.diag(penalty), (s * (p - y)) @ x1 + penalty * best)
        size = 1.0
        while size > 1e-6 and loss(best - size * step) > loss(best) + 1e-12:
            size /= 2
        best = best - size * step
    got = np.array([coef[t] for t in [*FEATURE_COLUMNS, "intercept"]])
    assert np.all(np.abs(got - best) <= np.maximum(1e-6 * np.abs(best), 1e-8))


def _newest(pattern: str) -> str:
    import glob

    found = sorted(glob.glob(pattern))
    assert found, pattern
    return found[-1]


def _text(path: str) -> str:
    import glob

    return "".join(open(p).read() for p in sorted(glob.glob(f"{path}/part-*")))


def test_reports_are_written(spark, small, trained):
    import csv
    import io
    import json

    evaluation.evaluate_models(spark, small)
    base = preparation.pipeline_dir(spark, small)
    metrics_rows = json.loads(_text(_newest(f"{base}/reports/*/metrics.json")))
    assert isinstance(metrics_rows, list) and {r["model"] for r in metrics_rows} == {r.model for r in trained}
    comparison = list(csv.DictReader(io.StringIO(_text(_newest(f"{base}/reports/*/model_comparison")))))
    assert list(comparison[0]) == ["model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
    assert all(len(v.split(".")[-1]) <= 4 for row in comparison for k, v in row.items() if k != "model" and v)
    threshold = json.loads(_text(_newest(f"{base}/reports/*/chosen_threshold")))
    assert set(threshold) == {"threshold", "precision_at_threshold", "recall_at_threshold", "f1_at_threshold", "model"}
    split_csv = _text(_newest(f"{base}/splits/*/csv/split=test"))
    assert split_csv.splitlines()[0].split(",")[:2] == ["txn_id", "Time"]
