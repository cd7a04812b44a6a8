"""Classifiers as MLlib estimators with the fraud pipeline's model settings.

* ``logistic_regression`` -- L2-penalised logistic regression with C = 1 on the
  scaled features.  MLlib minimises ``(1/sum w) sum w_i loss_i + regParam/2 |w|^2``;
  the objective ``|w|^2 / 2 + C sum w_i loss_i`` is the same problem with
  ``regParam = 1 / (C sum w)``.  Standardisation is off so the penalty applies to
  the features as given, and the intercept is not penalised.
* ``decision_tree`` -- Gini tree of depth 10 with row weights.
* ``random_forest`` -- 200 bootstrap trees of depth 12, 5 candidate features per split.
* ``boosted_trees`` -- 300 rounds of logistic gradient boosting, depth 6, rate 0.3.

The last two are fitted by :mod:`rarefind.operators.trees`; the searches over settings use MLlib's boosted trees.

Rows carry a ``weight`` column; :mod:`rarefind.operators.sampling` builds balanced
weights (n / (2 n_class)) or positive up-weighting (n_neg / n_pos).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.operators.trees import BoostedTrees, RandomForest, TreeEnsemble

SEED = 42
TREE_BINS = 64

# name -> weighting scheme used in training
MODEL_WEIGHTING = {
    "logistic_regression": "balanced",
    "decision_tree": "balanced",
    "random_forest": "balanced",
    "boosted_trees": "positive",
}
MODEL_NAMES = sorted(MODEL_WEIGHTING)


def logistic_regression(total_weight: float, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-10, weighted: bool = True) -> LogisticRegression:
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * total_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.setWeightCol("weight") if weighted else lr


def newton_refine(
    data: DataFrame, features: list[str], coefficients: list[float], c: float = 1.0, tol: float = 1e-10, max_steps: int = 25
) -> np.ndarray:
    """Take a fitted logistic regression to its exact optimum.

    ``coefficients`` are the fitted ones with the intercept last. Every Newton step sums the gradient and the
    matrix of second derivatives over the rows' ``features``, ``label`` and ``weight`` on the executors, one
    small table per task, and solves for the step. Steps end once no term moves by more than ``tol``, relatively.
    """
    size = len(features) + 1
    rows = data.select(*[F.col(f).cast("double") for f in features], F.col("label").cast("double"), F.col("weight").cast("double"))
    current = np.array(coefficients, float)

    def sums_at(at: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(size + 1)]
                x = np.column_stack([*columns[:-2], np.ones(batch.num_rows)])
                label, weight = columns[-2:]
                p = 1 / (1 + np.exp(-np.clip(x @ at, -700, 700)))
                total[0] += (weight * (p - label)) @ x
                total[1:] += (x * (weight * p * (1 - p))[:, None]).T @ x
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

        return sums

    penalty = np.append(np.full(size - 1, 1 / c), 0.0)
    for _ in range(max_steps):
        parts = rows.mapInArrow(sums_at(current), "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
        total = np.zeros((size + 1) * size)
        for r in parts.collect():  # one row per pair of terms
            total[r.place] = r.total
        total = total.reshape(size + 1, size)
        step = np.linalg.solve(total[1:] + np.diag(penalty), total[0] + penalty * current)
        current = current - step
        if np.all(np.abs(step) <= tol * np.maximum(np.abs(current), 1e-2)):
            break
    return current


def decision_tree(max_depth: int = 10, max_bins: int = TREE_BINS, seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )


def random_forest(num_trees: int = 200, max_depth: int = 12, features_per_split: int = 5, max_bins: int = TREE_BINS, seed: int = SEED) -> RandomForest:
    return RandomForest(num_trees, max_depth, features_per_split, max_bins, seed)


def boosted_trees(
    rounds: int = 300,
    max_depth: int = 6,
    step: float = 0.3,
    subsample: float = 1.0,
    feature_fraction: float = 1.0,
    min_weight_fraction: float = 0.0,
    min_info_gain: float = 0.0,
    max_bins: int = TREE_BINS,
    seed: int = SEED,
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        lossType="logistic",
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        subsamplingRate=subsample,
        featureSubsetStrategy="all" if feature_fraction >= 1.0 else repr(float(feature_fraction)),
        minWeightFractionPerNode=min_weight_fraction,
        minInfoGain=min_info_gain,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=False,
        checkpointInterval=10,
    )


def estimator_for(name: str, total_weight: float):
    if name == "logistic_regression":
        return logistic_regression(total_weight)
    if name == "decision_tree":
        return decision_tree()
    if name == "random_forest":
        return random_forest()
    if name == "boosted_trees":
        return BoostedTrees(rounds=300, max_depth=6, step=0.3, max_bins=TREE_BINS)
    raise ValueError(f"unknown model {name!r}")


def positive_probability(model, features: DataFrame, keep: list[str], out: str = "probability") -> DataFrame:
    """Class-1 probability of every row: the model's probability vector, element 1."""
    scored = model.transform(features)
    return scored.select(*keep, vector_to_array(F.col(model.getProbabilityCol()))[1].alias(out))


def margin_of(model, features: DataFrame, keep: list[str], out: str = "margin") -> DataFrame:
    """The model's margin: log-odds for logistic and boosted models, class-1 probability for trees and forests."""
    if isinstance(model, TreeEnsemble):
        return features.select(*keep, model.margin().alias(out))
    scored = model.transform(features)
    raw = vector_to_array(F.col(model.getRawPredictionCol()))
    prob = vector_to_array(F.col(model.getProbabilityCol()))
    name = type(model).__name__
    if name == "GBTClassificationModel":
        value = F.lit(2.0) * raw[1]
    elif name == "LogisticRegressionModel":
        value = raw[1]
    else:
        value = prob[1]
    return scored.select(*keep, value.alias(out))
