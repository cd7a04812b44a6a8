"""Boosted trees and forests grown from binned rows."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rarefind.operators import trees


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows: the label needs two features together, and the third says nothing."""
    x = np.random.default_rng(3).normal(size=(3000, 3))
    label = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    rows = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "label": label, "weight": np.where(label == 1, 2.0, 1.0)})
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(rows)).cache()


def _scores(model, data) -> pd.DataFrame:
    p = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return model.transform(data).select("a", "b", "label", p.alias("p")).toPandas().sort_values(["a", "b"], ignore_index=True)


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_trees_learn_and_reload(spark, data, kind):
    maker = {"boosted": trees.BoostedTrees(rounds=12, max_depth=3), "forest": trees.RandomForest(num_trees=15, max_depth=8, features_per_split=2)}[kind]
    model = maker.fit(data)
    scores = _scores(model, data)
    assert scores.p.between(0, 1).all()
    assert ((scores.p > 0.5) == (scores.label == 1)).mean() > 0.95
    importances = model.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1) and importances[2] < min(importances[:2])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    assert _scores(trees.TreeEnsemble.load(path), data).equals(scores)
    assert _scores(maker.fit(data), data).equals(scores)


def test_first_boosted_split_is_the_best_one(data):
    nodes = trees.BoostedTrees(rounds=1, max_depth=1, step=1.0).fit(data).nodes
    rows = data.select("a", "b", "c", "label", "weight").toPandas()
    gradient, second = rows.weight * (0.5 - rows.label), rows.weight / 4
    score = lambda on: gradient[on].sum() ** 2 / (second[on].sum() + 1)
    gain = lambda x, cut: score(x <= cut) + score(x > cut) - score(x == x)
    root = nodes[nodes.left >= 0].iloc[0]
    assert root.gain == pytest.approx(gain(rows["abc"[int(root.feature)]], root.threshold))
    best = max(gain(rows[f], q) for f in "abc" for q in rows[f].quantile(np.arange(1, 64) / 64))
    assert root.gain >= 0.95 * best
    left = rows["abc"[int(root.feature)]] <= root.threshold
    leaves = nodes[nodes.left < 0]
    assert leaves.prediction.tolist() == pytest.approx([-gradient[on].sum() / (second[on].sum() + 1) for on in (left, ~left)])
    assert leaves.cover.tolist() == [left.sum(), (~left).sum()]


def test_boosting_does_not_depend_on_when_margins_are_stored(data, monkeypatch):
    def fitted():
        return trees.BoostedTrees(rounds=7, max_depth=3).fit(data).nodes

    every_few = fitted()
    monkeypatch.setattr(trees, "STORED_ROUNDS", 1)
    pd.testing.assert_frame_equal(fitted(), every_few)
