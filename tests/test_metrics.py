"""Metric golden cases worked from their definitions."""

from __future__ import annotations

import pytest

from rarefind.operators import metrics


def scores(spark, labels, values, model="m"):
    return spark.createDataFrame([(model, int(y), float(s)) for y, s in zip(labels, values)], "model string, label int, score double")


def test_average_precision_and_auc(spark):
    s = scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = metrics.ranking_metrics(s).first()
    assert r.average_precision == pytest.approx(5 / 6)
    assert r.roc_auc == pytest.approx(0.75)
    b = metrics.best_threshold(s).first()
    assert b.threshold == 0.35 and b.f1 == pytest.approx(0.8, abs=1e-9)


def test_all_scores_equal(spark):
    s = scores(spark, [0, 1, 0, 0], [0.3] * 4)
    r = metrics.ranking_metrics(s).first()
    assert r.average_precision == pytest.approx(0.25)
    assert r.roc_auc == pytest.approx(0.5)


def test_best_threshold_ties_go_low(spark):
    b = metrics.best_threshold(scores(spark, [1, 0, 0, 1], [0.2, 0.4, 0.6, 0.8])).first()
    assert b.threshold == 0.2


def test_no_predicted_positive_gives_zeros(spark):
    r = metrics.precision_recall_f1(scores(spark, [0, 1], [0.1, 0.2])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_rules_at_the_threshold(spark):
    s = scores(spark, [1], [0.5])
    assert metrics.confusion_counts(s, 0.5, "gt").first().tp == 0
    assert metrics.confusion_counts(s, 0.5, "ge").first().tp == 1


def test_f1_golden_counts(spark):
    rows = [("m", 1, 0.9)] * 88 + [("m", 0, 0.9)] * 1577 + [("m", 1, 0.1)] * 9
    s = spark.createDataFrame(rows, "model string, label int, score double")
    assert metrics.precision_recall_f1(s).first().f1 == pytest.approx(0.099886, abs=1e-6)


def test_dirty_rows_are_left_out(spark):
    df = spark.createDataFrame(
        [("m", 1, 0.9), ("m", None, 0.9), ("m", 2, 0.9), ("m", 0, float("nan")), ("m", 0, None), ("m", 0, 0.1)],
        "model string, label int, score double",
    )
    assert metrics.accuracy(metrics.clean_scores(df)).first().rows == 2


def test_empty_scores_give_empty_reports(spark):
    empty = spark.createDataFrame([], "model string, label int, score double")
    assert metrics.model_report(empty).count() == 0
    assert metrics.pr_curve(empty).count() == 0
    assert metrics.leaderboard(empty).count() == 0
