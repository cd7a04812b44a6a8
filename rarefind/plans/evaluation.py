"""Evaluation jobs: score the test split with every stored model, choose one and publish it.

Stored models are loaded, never refitted.  All models are scored into one table
``(model, txn_id, Class, probability)``, so every metric is one grouped job over
that table (see :mod:`rarefind.operators.metrics`).

What serves requests is a publication: one entry that names a fitted model, the scaler and the
threshold found for this very model.  Scoring reads nothing else, so a model never meets another one's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators import metrics
from rarefind.plans.training import BEST, TrainingSet, score_test, stored_models
from rarefind.sources import sinks

DEFAULT_CUT = 0.5


def score_all(ts: TrainingSet, names: list[str]) -> DataFrame:
    scored = None
    for name in sorted(names):
        part = score_test(ts, ts.store.load(name), name)
        scored = part if scored is None else scored.unionByName(part)
    return scored


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and default label (probability > 0.5) of every test row, per stored model."""
    ts, names = stored_models(spark, data_dir)
    scored = score_all(ts, names)
    return scored.select(
        "model", "txn_id", "Class", "probability", (F.col("probability") > DEFAULT_CUT).cast("int").alias("default_label")
    )


def leader(ts: TrainingSet, names: list[str]) -> str:
    """The named model with the highest unrounded test PR-AUC, ties by name."""
    ranks = metrics.ranking_metrics(metrics.clean_scores(score_all(ts, names), label="Class", score="probability"))
    first = ranks.orderBy(F.desc_nulls_last("average_precision"), "model").first()
    return first["model"] if first else sorted(names)[0]


def publish(ts: TrainingSet, name: str, chosen_by: str) -> dict:
    """Publish a stored model with the scaler and the threshold that gives its best F1 on the test rows.

    Without positives among the test rows no threshold is better than another, and the served default is kept.
    """
    scored = sinks.write_parquet(score_test(ts, ts.store.load(name), name), f"{ts.reports()}/published_scores")
    scores = metrics.clean_scores(scored, label="Class", score="probability")
    best = metrics.best_threshold(scores).first()
    threshold = float(best["threshold"]) if best else metrics.SERVED_THRESHOLD
    at = metrics.precision_recall_f1(scores, threshold, "ge").first()
    rows = scores.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).first()
    found = {k: float(at[k]) if at else 0.0 for k in ("precision", "recall", "f1")}
    record = {"chosen_by": chosen_by, **found, "test_rows": rows["rows"], "test_positives": rows["positives"]}
    return ts.store.publish(name, threshold, **record)


PUBLICATION_SCHEMA = (
    "model string, chosen_by string, threshold double, precision double, recall double, f1 double, "
    "test_rows bigint, test_positives bigint"
)


def publish_model(spark: SparkSession, data_dir: str, model: str = BEST) -> DataFrame:
    """Publish a stored model for serving, by its exact name; the leader by PR-AUC if there is none of that name.

    Writes ``reports/<run>/published_model`` (JSON at full precision). Returns one row: the model, how it was chosen, its threshold,
    and precision, recall and F1 there.
    """
    ts, names = stored_models(spark, data_dir)
    requested = ts.store.has(model) and model != "scaler"
    record = publish(ts, model if requested else leader(ts, names), "requested" if requested else "leader")
    columns = [c.split()[0] for c in PUBLICATION_SCHEMA.split(", ")]
    shown = {c: record[c] for c in columns if c in ("model", "threshold", "precision", "recall", "f1")}
    sinks.write_json_document(spark, shown, f"{ts.reports()}/published_model")
    return spark.createDataFrame([tuple(record[c] for c in columns)], PUBLICATION_SCHEMA)


def chosen_model(ts: TrainingSet, ranked_names: list[str]) -> str:
    """The model stored as best_model, else the first of the ranking."""
    if ts.store.has(BEST):
        return ts.store.info(BEST).get("alias_of") or BEST
    return ranked_names[0]


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked comparison of every stored model; picks the final model and its best-F1 threshold.

    Writes ``reports/<run>/model_comparison`` (CSV, 4 decimals) and ``reports/<run>/chosen_threshold``
    (JSON at full precision) and publishes the model with this threshold.
    """
    ts, names = stored_models(spark, data_dir)
    scored = score_all(ts, names)
    reports = ts.reports()
    scored = sinks.write_parquet(scored, f"{reports}/test_scores")
    scores = metrics.clean_scores(scored, label="Class", score="probability")
    board = metrics.leaderboard(scores)
    comparison = board.select("rank", "model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")
    sinks.write_csv(board.orderBy("rank").drop("rank"), f"{reports}/model_comparison", single_file=True)
    # One row per model.
    ranked = [r["model"] for r in board.orderBy("rank").select("model").collect()]
    record = publish(ts, chosen_model(ts, ranked), "leader")
    values = {f"{k}_at_threshold": record[k] for k in ("precision", "recall", "f1")}
    sinks.write_json_document(
        spark, {"threshold": record["threshold"], **values, "model": record["model"]}, f"{reports}/chosen_threshold"
    )
    return comparison.orderBy("rank").drop("rank")
