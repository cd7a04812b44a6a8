"""Monitoring jobs against direct computations on small tables."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from rarefind.operators import serving
from rarefind.operators.ranking import cumulative_desc


def test_drift_matches_all_steps_of_both_distributions(spark):
    rng = np.random.default_rng(2)
    before = pd.DataFrame({"a": rng.normal(size=300), "b": rng.integers(0, 4, 300) * 1.0, "c": 1.0})
    after = pd.DataFrame({"a": rng.normal(loc=0.5, size=80), "b": rng.integers(0, 4, 80) * 1.0, "c": 1.0})
    rows = serving.drift(spark.createDataFrame(before), spark.createDataFrame(after), ["a", "b", "c"]).collect()
    for r in rows:
        x, y = before[r.feature].to_numpy(), after[r.feature].to_numpy()
        steps = np.concatenate([x, y])
        want = max(abs((x <= s).mean() - (y <= s).mean()) for s in steps)
        assert r.distance == pytest.approx(want, abs=1e-12)
        assert (r.transaction_median, r.request_median) == pytest.approx((np.median(x), np.median(y)))
    assert [r.rank for r in rows] == [1, 2, 3] and rows[2].feature == "c"
    assert [r.distance for r in rows] == sorted((r.distance for r in rows), reverse=True)


def test_drift_compares_few_values_one_by_one(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # The last column's values all share one narrow range, and its zeros have both signs.
    sides = [
        pd.DataFrame({"a": rng.normal(shift, 1, n), "b": rng.gamma(2 + shift, size=n), "c": np.where(rng.random(n) < 0.3 + shift / 9, -0.0, 700 + rng.random(n) / 99)})
        for n, shift in ((20_000, 0.0), (6_000, 0.4))
    ]
    sides[1]["c"] += 0.0
    compared = []

    def counted(df, group, order, sums):
        compared.append(df.count())
        return cumulative_desc(df, group, order, sums)

    monkeypatch.setattr(serving, "cumulative_desc", counted)
    rows = serving.drift(*map(spark.createDataFrame, sides), ["a", "b"]).collect()
    assert sum(compared) < 26_000
    for r in rows + serving.drift(*map(spark.createDataFrame, sides), ["c"]).collect():
        x, y = (np.sort(side[r.feature].to_numpy()) for side in sides)
        steps = np.concatenate([x, y])
        want = np.abs(np.searchsorted(x, steps, "right") / len(x) - np.searchsorted(y, steps, "right") / len(y)).max()
        assert r.distance == pytest.approx(want, abs=1e-12)


def test_drift_of_an_empty_side(spark):
    empty = spark.createDataFrame([], "a double, b double")
    rows = serving.drift(spark.createDataFrame([(1.0, 2.0)], "a double, b double"), empty, ["b", "a"]).collect()
    assert [tuple(r) for r in rows] == [(1, "b", 2.0, None, None), (2, "a", 1.0, None, None)]


def test_late_arrivals_count_whole_hours(spark):
    start = datetime(2026, 3, 2)
    cases = [("t", 3599.999999), ("t", 3600), ("t", 7199), ("t", 7200), ("t", -50), ("r", 10), ("r", None)]
    rows = [(s, None if d is None else start + timedelta(seconds=60 + d), 60.0) for s, d in cases] + [("t", start, None)]
    found = serving.late_arrivals(spark.createDataFrame(rows, "source string, arrived timestamp, Time double"))
    assert [tuple(r) for r in found.collect()] == [("t", 1, 2, 0.4), ("t", 2, 1, 0.2)]
