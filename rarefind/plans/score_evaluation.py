"""Evaluation jobs over the ``score_log`` table of logged model scores.

Each job takes ``(spark, data_dir)`` and evaluates every model in the log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.operators import metrics
from rarefind.sources.tables import score_log


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted rows of the score log as ``(model, label, score)``."""
    return metrics.clean_scores(score_log(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(logged_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = metrics.DEFAULT_CUT, rule: str = "gt") -> DataFrame:
    return metrics.confusion_counts(logged_scores(spark, data_dir), threshold, rule)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_f1(logged_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(logged_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(logged_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(logged_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_threshold(logged_scores(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.leaderboard(logged_scores(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str, wanted: str = "boosted_tuned") -> DataFrame:
    return metrics.select_model(logged_scores(spark, data_dir), wanted)


def tuned_vs_baseline(spark: SparkSession, data_dir: str, tuned: str = "boosted_tuned", baseline: str = "boosted_trees") -> DataFrame:
    return metrics.tuned_vs_baseline(logged_scores(spark, data_dir), tuned, baseline)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_report(logged_scores(spark, data_dir))


def metrics_at_threshold(spark: SparkSession, data_dir: str, threshold: float = metrics.SERVED_THRESHOLD) -> DataFrame:
    return metrics.metrics_at_threshold(logged_scores(spark, data_dir), threshold)


# --- Expected-result SQL (DuckDB, over a view named ``score_log``) -------------------------------
# Each constant states the result of the job of the same name; tests compare the two.


def _nan_sql(c: str) -> str:
    """NaN test for DuckDB that does not rely on Parquet statistics (which ignore NaN)."""
    return f"CAST({c} AS VARCHAR) IN ('nan', '-nan')"

_CLEAN = f"SELECT model, label, score FROM score_log WHERE label IN (0, 1) AND score IS NOT NULL AND NOT {_nan_sql('score')}"


def _confusion_sql(threshold: float, op: str) -> str:
    pred = f"score {op} {threshold!r}"
    return f"""
SELECT model,
       count(*) FILTER (WHERE {pred} AND label = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE {pred} AND label = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE NOT ({pred}) AND label = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE NOT ({pred}) AND label = 0)::BIGINT AS tn
FROM ({_CLEAN}) GROUP BY model"""


def _prf_sql(threshold: float, op: str) -> str:
    return f"""
SELECT model, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM ({_confusion_sql(threshold, op)})"""


_SWEEP = f"""
WITH d AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({_CLEAN}) GROUP BY model, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model) AS "P", sum(neg) OVER (PARTITION BY model) AS "N"
      FROM d WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

_RANKING = f"""{_SWEEP}
SELECT model, "P"::BIGINT AS positives, "N"::BIGINT AS negatives,
       CASE WHEN "P" > 0 THEN sum(pos * tp / (tp + fp)) / "P" END AS average_precision,
       CASE WHEN "P" > 0 AND "N" > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / ("P" * "N") END AS roc_auc
FROM c GROUP BY model, "P", "N" """

ACCURACY_SQL = f"""
SELECT model, (tp + fp + fn + tn)::BIGINT AS rows, (tp + tn)::BIGINT AS correct, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM ({_confusion_sql(0.5, '>')})"""

CONFUSION_COUNTS_SQL = f"SELECT model, 0.5 AS threshold, 'gt' AS rule, tp, fp, fn, tn FROM ({_confusion_sql(0.5, '>')})"

PRECISION_RECALL_F1_SQL = _prf_sql(0.5, ">")

METRICS_AT_THRESHOLD_SQL = _prf_sql(0.5490231514, ">=")

AVERAGE_PRECISION_SQL = f"SELECT model, positives, average_precision FROM ({_RANKING})"

ROC_AUC_SQL = f"SELECT model, positives, negatives, roc_auc FROM ({_RANKING})"

PR_CURVE_SQL = f"""{_SWEEP}
SELECT model, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN "P" > 0 THEN tp / "P" END AS recall FROM c
UNION ALL
SELECT DISTINCT model, NULL::DOUBLE, 0::BIGINT, 0::BIGINT, 1.0, 0.0 FROM ({_CLEAN})"""

BEST_THRESHOLD_SQL = f"""{_SWEEP},
p AS (SELECT model, score AS threshold, tp / (tp + fp) AS precision, tp / "P" AS recall FROM c WHERE "P" > 0),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM p)
SELECT model, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) AS r FROM f) WHERE r = 1"""

LEADERBOARD_SQL = f"""
WITH cut AS ({_prf_sql(0.5, '>')}),
acc AS ({_confusion_sql(0.5, '>')}),
rk AS ({_RANKING})
SELECT row_number() OVER (ORDER BY rk.average_precision DESC NULLS LAST, cut.model)::INT AS rank, cut.model,
       round_even((acc.tp + acc.tn) / (acc.tp + acc.fp + acc.fn + acc.tn), 4) AS accuracy,
       round_even(cut.precision, 4) AS precision, round_even(cut.recall, 4) AS recall, round_even(cut.f1, 4) AS f1,
       round_even(rk.roc_auc, 4) AS roc_auc, round_even(rk.average_precision, 4) AS pr_auc
FROM cut JOIN acc ON cut.model = acc.model JOIN rk ON cut.model = rk.model
ORDER BY rank"""

MODEL_REPORT_SQL = f"""
WITH cut AS ({_prf_sql(0.5, '>')}),
acc AS ({_confusion_sql(0.5, '>')}),
rk AS ({_RANKING}),
bt AS ({BEST_THRESHOLD_SQL})
SELECT row_number() OVER (ORDER BY rk.average_precision DESC NULLS LAST, cut.model)::INT AS rank, cut.model,
       (acc.tp + acc.tn) / (acc.tp + acc.fp + acc.fn + acc.tn) AS accuracy, cut.precision, cut.recall, cut.f1,
       rk.average_precision AS pr_auc, rk.roc_auc, bt.threshold AS best_threshold, bt.precision AS precision_at_best,
       bt.recall AS recall_at_best, bt.f1 AS f1_at_best
FROM cut JOIN acc ON cut.model = acc.model JOIN rk ON cut.model = rk.model LEFT JOIN bt ON cut.model = bt.model
ORDER BY rank"""

SELECT_MODEL_SQL = f"""
WITH rk AS ({_RANKING}),
r AS (SELECT model, average_precision AS pr_auc,
             row_number() OVER (ORDER BY average_precision DESC NULLS LAST, model) AS rank FROM rk)
SELECT model, pr_auc, CASE WHEN model = 'boosted_tuned' THEN 'requested' ELSE 'leader' END AS chosen_by
FROM r ORDER BY CASE WHEN model = 'boosted_tuned' THEN 0 ELSE 1 END, rank LIMIT 1"""

TUNED_VS_BASELINE_SQL = f"""
WITH rk AS ({_RANKING}), cut AS ({_prf_sql(0.5, '>')}),
m AS (SELECT rk.model, rk.average_precision AS pr_auc, rk.roc_auc, cut.f1 FROM rk JOIN cut ON rk.model = cut.model)
SELECT 'boosted_tuned' AS tuned_model, 'boosted_trees' AS baseline_model,
       max(pr_auc) FILTER (WHERE model = 'boosted_tuned') AS tuned_pr_auc,
       max(pr_auc) FILTER (WHERE model = 'boosted_trees') AS baseline_pr_auc,
       max(pr_auc) FILTER (WHERE model = 'boosted_tuned') - max(pr_auc) FILTER (WHERE model = 'boosted_trees') AS pr_auc_gain,
       max(roc_auc) FILTER (WHERE model = 'boosted_tuned') AS tuned_roc_auc,
       max(roc_auc) FILTER (WHERE model = 'boosted_trees') AS baseline_roc_auc,
       max(f1) FILTER (WHERE model = 'boosted_tuned') AS tuned_f1,
       max(f1) FILTER (WHERE model = 'boosted_trees') AS baseline_f1
FROM m"""
