"""Explanation and scoring-feature jobs agree with direct computations."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest

from rarefind.columns import FEATURE_COLUMNS, V_COLUMNS
from rarefind.plans import explanation, exploration, preparation


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_importances_sum_to_one(spark, small):
    rows = explanation.feature_importance(spark, small, model_name="random_forest").collect()
    assert len(rows) == 30
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert [r.rank for r in rows] == list(range(1, 31))
    assert explanation.feature_importance(spark, small, model_name="logistic_regression").count() == 0


def test_shap_summaries_follow_the_values(spark, small):
    shap = explanation.tree_shap(spark, small, model_name="random_forest").toPandas()
    imp = explanation.shap_importance_of(spark.createDataFrame(shap)).toPandas().set_index("feature")
    want = shap.assign(a=shap.shap.abs()).groupby("feature").a.mean()
    for f in FEATURE_COLUMNS:
        assert imp.loc[f, "mean_abs_shap"] == pytest.approx(want[f], rel=1e-12, abs=1e-15)
    direction = explanation.shap_direction_of(spark.createDataFrame(shap)).toPandas().set_index("feature")
    for f in FEATURE_COLUMNS:
        part = shap[shap.feature == f]
        cov = np.cov(part.value, part.shap, ddof=1)[0, 1]
        assert direction.loc[f, "covariance"] == pytest.approx(cov, rel=1e-9, abs=1e-12)


def test_separation_and_correlation_agreement_is_exact(spark, small):
    rows = {(r.method_a, r.method_b): r for r in explanation.ranking_agreement(spark, small).collect()}
    sep = exploration.separation_scores(spark, small).toPandas()
    top_sep = set(exploration.profile.separation_scores(preparation.transactions(spark, small), top=None).toPandas().query("feature in @V_COLUMNS").feature[:10])
    corr = exploration.profile.label_correlation(preparation.transactions(spark, small), top=None).toPandas()
    corr = corr[corr.feature.isin(V_COLUMNS)].assign(a=lambda d: d["corr"].abs())
    corr["pos"] = corr.feature.map(V_COLUMNS.index)
    top_corr = set(corr.sort_values(["a", "pos"], ascending=[False, True]).feature[:10])
    pair = rows[("separation", "label_correlation")]
    assert pair.overlap == len(top_sep & top_corr)
    assert pair.jaccard == pytest.approx(pair.overlap / (2 * pair.k - pair.overlap))
    assert len(sep) == 10
    for r in rows.values():
        assert 0 <= r.overlap <= r.k
