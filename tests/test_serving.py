"""What is published serves: model, scaler and threshold stay together, and belong to the data they were learnt from."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

import pyarrow.parquet as pq
import pytest

from rarefind.operators import models
from rarefind.plans import explanation, training


@pytest.fixture(scope="module")
def data_dir(data_root):
    """A copy of the smallest tables, which tests may change."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("transactions", "scoring_requests"):
        # Without the permissions of the original, which may be read-only.
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.fixture(scope="module")
def quick(spark, data_dir):
    """Two models that fit fast; the logistic regression leads."""
    ts = training.TrainingSet(spark, data_dir)
    training.ensure_model(ts, "decision_tree")
    ts.store.save("best_model", training.ensure_model(ts, "logistic_regression"), alias_of="logistic_regression")
    return ts


def test_importances_and_tree_values_take_a_tree_model(spark, data_dir, quick):
    assert explanation.feature_importance(spark, data_dir).count() == 30
    assert explanation.feature_importance(spark, data_dir, "logistic_regression").count() == 0
    assert explanation.tree_shap(spark, data_dir).select("feature").distinct().count() == 30
    assert explanation.ranking_agreement(spark, data_dir).count() == 6
    linear = explanation.explain_model(spark, data_dir, n=20).collect()
    assert len(linear) == 30 and all(r.importance is None and r.mean_abs_shap >= 0 for r in linear)


def test_changed_data_gets_new_models(spark, data_dir, quick):
    before = quick.store.path("decision_tree")
    path = os.path.join(data_dir, "transactions.parquet")
    table = pq.read_table(path)
    pq.write_table(table.slice(0, table.num_rows - 5), path)
    ts = training.TrainingSet(spark, data_dir)
    assert ts.store.names() == []
    training.ensure_model(ts, "decision_tree")
    assert ts.store.path("decision_tree") != before
    assert ts.train.count() + ts.test.count() < quick.train.count() + quick.test.count()


def test_absent_models_are_fitted_side_by_side(spark, monkeypatch):
    together, fitted = threading.Barrier(2, timeout=20), {"decision_tree": "stored before"}

    class Store:
        has, load, save = fitted.__contains__, fitted.get, fitted.__setitem__

    class Training:
        store = Store

    def fit(ts, name):
        # Goes on only once the other fit has begun.
        together.wait()
        return f"fitted {name}"

    monkeypatch.setattr(training, "fit_model", fit)
    training.fit_absent(Training, ["boosted_trees", "decision_tree", "random_forest"])
    assert fitted == {"boosted_trees": "fitted boosted_trees", "decision_tree": "stored before", "random_forest": "fitted random_forest"}
