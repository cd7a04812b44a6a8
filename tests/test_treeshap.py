"""Tree Shapley values: additive, and equal to brute-force enumeration on small trees."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler

from rarefind.operators import treeshap
from rarefind.operators.models import margin_of

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] - 0.3 * x[:, 3]) > 0.2).astype(int)
    rows = [(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "txn_id long, a double, b double, c double, d double, label_int int")
    df = df.withColumn("label", df.label_int.cast("double"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df).cache()


def _expect(tree_nodes, x, subset, kind, n_trees, weights):
    """Path-dependent expectation of the ensemble output given the features in ``subset``."""
    total = 0.0
    for tree, t in tree_nodes.groupby("tree"):
        by_id = {int(r.id): r for r in t.itertuples(index=False)}
        w = weights[int(tree)] if weights else 1.0

        def val(r):
            if kind == "boosted":
                return 2.0 * w * r.prediction
            return (r.stat1 / r.stat_sum) / n_trees

        def cover(r):
            return r.stat0 if kind == "boosted" else r.stat_sum

        def go(node):
            if node.left < 0:
                return val(node)
            left, right = by_id[int(node.left)], by_id[int(node.right)]
            if int(node.feature) in subset:
                return go(left if x[int(node.feature)] <= node.threshold else right)
            return (cover(left) * go(left) + cover(right) * go(right)) / cover(node)

        total += go(by_id[0])
    return total


def _brute_shap(nodes, x, kind, n_trees, weights):
    n = len(FEATURES)
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (_expect(nodes, x, set(s) | {i}, kind, n_trees, weights) - _expect(nodes, x, set(s), kind, n_trees, weights))
    return phi


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_matches_brute_force_and_adds_up(spark, data, kind):
    if kind == "forest":
        model = DecisionTreeClassifier(maxDepth=4, seed=1).fit(data)
        weights, n_trees = [], 1
    else:
        model = GBTClassifier(maxIter=3, maxDepth=3, seed=1).fit(data)
        weights, n_trees = list(model.treeWeights), len(model.treeWeights)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    nodes = treeshap.read_nodes(spark, path)
    paths, base = treeshap.leaf_paths(nodes, kind, weights)
    sample = data.limit(12).toPandas()
    x = sample[FEATURES].to_numpy()
    phi = treeshap.shap_values(x, paths, len(FEATURES))
    for row, p in zip(x, phi):
        assert np.allclose(p, _brute_shap(nodes, row, kind, n_trees, weights), atol=1e-9)
    margins = margin_of(model, data.limit(12), ["txn_id"]).toPandas()
    assert np.allclose(base + phi.sum(axis=1), margins["margin"].to_numpy(), rtol=1e-6, atol=1e-9)
    long = treeshap.explain_rows(spark.createDataFrame(sample[["txn_id", *FEATURES]]), FEATURES, paths, base).toPandas()
    assert len(long) == 12 * len(FEATURES)


def test_task_code_travels_with_the_task(spark):
    from pyspark import cloudpickle

    rows = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0.0)], "txn_id long, a double, b double, c double, d double")
    treeshap.explain_rows(rows, FEATURES, [], 0.0)
    assert treeshap.__name__ in cloudpickle.list_registry_pickle_by_value()


def test_many_leaves_are_dealt_over_tasks(spark):
    rng = np.random.default_rng(5)
    paths = []
    for _ in range(3 * treeshap.PART_LEAVES):
        elements = [
            treeshap.PathElement(int(f), float(rng.uniform(0.1, 1)), [(float(rng.normal()), bool(rng.integers(2)))])
            for f in rng.choice(4, int(rng.integers(0, 5)), replace=False)
        ]
        paths.append(treeshap.LeafPath(float(rng.normal()), elements))
    x = rng.normal(size=(5, 4))
    # Identifiers may repeat.
    rows = spark.createDataFrame([(i // 2, *map(float, r)) for i, r in enumerate(x)], "txn_id long, a double, b double, c double, d double")
    explained = treeshap.explain_rows(rows.coalesce(1), FEATURES, paths, 0.5)
    assert "RepartitionByExpression" in explained._jdf.queryExecution().optimizedPlan().toString()
    got = explained.toPandas()
    want = treeshap.shap_values(x, paths, 4)
    expected = sorted((i // 2, f, x[i, j], want[i, j]) for i in range(5) for j, f in enumerate(FEATURES))
    have = sorted(got[["txn_id", "feature", "value", "shap"]].itertuples(index=False, name=None))
    assert [h[:3] for h in have] == [e[:3] for e in expected]
    assert np.allclose([h[3] for h in have], [e[3] for e in expected])
