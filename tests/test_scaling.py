"""Derived features and the robust scaler on worked examples."""

from __future__ import annotations


from rarefind.functions.expressions import time_hour
from rarefind.operators.scaling import RobustScaler, robust_statistics


def test_time_hour_wraps_negative_offsets(spark):
    df = spark.createDataFrame([(0.0,), (5400.0,), (86400.0,), (-3600.0,)], "Time double")
    assert [r.h for r in df.select(time_hour("Time").alias("h")).collect()] == [0.0, 1.5, 0.0, 23.0]


def test_scaler_centre_and_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    stats = {r.feature: (r.centre, r.scale) for r in robust_statistics(df, ["a", "b"]).collect()}
    assert stats == {"a": (2.5, 3.0), "b": (5.0, 1.0)}
    model = RobustScaler(inputCols=["a", "b"]).fit(df)
    out = model.transform(spark.createDataFrame([(10.0, 7.0)], "a double, b double")).first()
    assert (out.a, out.b) == (2.5, 2.0)


def test_approx_quartiles_within_rank_error(spark, data_root):
    import os

    import numpy as np

    from rarefind.columns import FEATURE_COLUMNS
    from rarefind.plans import preparation

    data_dir = os.path.join(data_root, "sf0.01")
    eps = 0.001
    got = {r.feature: r for r in preparation.approx_quartiles(spark, data_dir, epsilon=eps).collect()}
    feats = preparation.valid_features(spark, data_dir).select(*FEATURE_COLUMNS).toPandas()
    n = len(feats)
    for f in FEATURE_COLUMNS:
        values = np.sort(feats[f].to_numpy())
        for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = getattr(got[f], name)
            assert v in set(values)
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = q * (n - 1) + 1
            assert lo - (eps * n + 1) <= target <= hi + (eps * n + 1)
