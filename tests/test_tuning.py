"""Random search draws candidates in range and picks the best mean fold score."""

from __future__ import annotations

import os

import pytest

from rarefind.operators import models
from rarefind.plans import training, tuning


def test_candidates_in_range():
    cands = tuning.draw_candidates(30)
    assert len(cands) == 30
    for c in cands:
        for name, kind, lo, hi in tuning.SEARCH_SPACE:
            assert lo <= c[name] < hi if kind == "int" else lo <= c[name] <= hi
    assert cands == tuning.draw_candidates(30)


def test_search_picks_best_mean(spark, data_root, monkeypatch):
    small = os.path.join(data_root, "sf0.001")

    def tiny(cand, total):
        return models.boosted_trees(rounds=2, max_depth=2)

    monkeypatch.setattr(tuning, "booster_for", tiny)
    rows = tuning.search(training.TrainingSet(spark, small), n_candidates=2, k=2, parallelism=2)
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    best = max(r["mean_score"] for r in rows if r["mean_score"] is not None)
    assert chosen[0]["mean_score"] == best
    for r in rows:
        valid = [s for s in r["fold_scores"] if s is not None]
        assert r["mean_score"] == sum(valid) / len(valid)


def test_search_is_stored_and_reused(spark, data_root, monkeypatch):
    small = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(tuning, "booster_for", lambda cand, total: models.boosted_trees(rounds=2, max_depth=2))
    ts = training.TrainingSet(spark, small)
    first = sorted(map(tuple, tuning.stored_search(ts, 2, 2, parallelism=2).select("candidate", "mean_score").collect()))

    def no_search(*args, **kwargs):
        raise AssertionError("the stored search should have been reused")

    monkeypatch.setattr(tuning, "search", no_search)
    again = sorted(map(tuple, tuning.stored_search(ts, 2, 2, parallelism=2).select("candidate", "mean_score").collect()))
    assert first == again


def test_a_stopped_search_goes_on_with_the_missing_fits(spark, data_root, monkeypatch):
    ts = training.TrainingSet(spark, os.path.join(data_root, "sf0.001"))
    fits = []

    def stops_at_the_third(cand, total):
        fits.append(cand)
        if len(fits) == 3:
            raise RuntimeError("stopped")
        return models.boosted_trees(rounds=1, max_depth=1)

    monkeypatch.setattr(tuning, "booster_for", stops_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        tuning.search(ts, n_candidates=3, k=3, seed=7, parallelism=1)
    done = len(fits) - 1
    rows = tuning.search(ts, n_candidates=3, k=3, seed=7, parallelism=1)
    # The pool may have begun fits after the failed one; none of those that ended runs twice.
    assert len(rows) == 3 and all(len(r["fold_scores"]) == 3 for r in rows)
    assert done <= len(fits) - 1 <= 9 + 1
    again = len(fits)
    assert tuning.search(ts, n_candidates=3, k=3, seed=7, parallelism=1) == rows and len(fits) == again
