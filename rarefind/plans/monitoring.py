"""Jobs that watch the scoring service: what it flags and why, what that is worth, and how its input changes.

All of them read raw tables; alerts also need a published model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import FEATURE_COLUMNS, RECORD_COLUMNS
from rarefind.operators import metrics, scaling, serving
from rarefind.plans.explanation import shap_of, unpacked
from rarefind.plans.preparation import pipeline_dir, valid_features
from rarefind.plans.scoring import Scorer, current_publication
from rarefind.plans.training import TrainingSet
from rarefind.session import new_run_id
from rarefind.sources import sinks
from rarefind.sources.requests import parse_requests
from rarefind.sources.tables import read_table, score_log, scoring_requests, transactions

REASONS = 5


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests predicted as fraud, each with up to five features that pushed its score up most.

    A request and its retries (same identifier and body) give one alert, with the first time of receipt. The alerts are written to
    a new folder ``alerts/<run>``.
    """
    run = f"{pipeline_dir(spark, data_dir)}/alerts/{new_run_id()}"
    scorer = Scorer(current_publication(spark, data_dir))
    requests = scoring_requests(spark, data_dir).groupBy("request_id", "body").agg(F.min("received_at").alias("received_at"))
    accepted, _ = scorer.split(parse_requests(requests))
    scored = scorer.scaler.transform(accepted.select("request_id", "received_at", *RECORD_COLUMNS))
    flagged = scorer.probabilities(scored).where(F.col("probability") >= scorer.threshold)
    # Stored with a number for each alert, which its explanation refers to.
    alerts = sinks.write_parquet(
        flagged.select(F.monotonically_increasing_id().alias("txn_id"), "request_id", "received_at", "probability", *unpacked()),
        f"{run}/flagged",
    )
    stage = scorer.publication["model_stage"]
    shap = shap_of(TrainingSet(spark, data_dir), stage["path"], scorer.model, alerts.select("txn_id", *FEATURE_COLUMNS))
    place = F.array_position(F.array(*map(F.lit, FEATURE_COLUMNS)), F.col("feature"))
    # At most one entry per feature.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("shap")).alias("less"), place.alias("place"), "feature", "value", "shap")))
    reasons = F.transform(F.slice(ranked, 1, REASONS), lambda r: F.struct(r["feature"].alias("feature"), r["value"].alias("value"), r["shap"].alias("shap")))
    explained = shap.where(F.col("shap") > 0).groupBy("txn_id").agg(reasons.alias("reasons"))
    none = F.array().cast(explained.schema["reasons"].dataType)
    result = alerts.join(explained, "txn_id", "left").select(
        "request_id", "received_at", "probability", F.coalesce("reasons", none).alias("reasons")
    )
    return sinks.write_parquet(result, f"{run}/alerts")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features by how differently scoring requests and labelled transactions are distributed."""
    requests = parse_requests(scoring_requests(spark, data_dir)).where(F.col("accepted") & (F.col("Amount") > -1))
    return serving.drift(valid_features(spark, data_dir), scaling.derive_features(requests.select(*RECORD_COLUMNS)), FEATURE_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and scoring requests that arrive hours after the moment their Time stands for, per hour of delay."""
    # The smallest Time of each transaction, so that its repetitions do not multiply arrivals.
    times = transactions(spark, data_dir).where(~F.isnan("Time")).groupBy("txn_id").agg(F.min("Time").alias("Time"))
    arrivals = read_table(spark, data_dir, "transaction_arrivals").join(times, "txn_id")
    requests = parse_requests(scoring_requests(spark, data_dir)).where("accepted")
    rows = arrivals.select(F.lit("transactions").alias("source"), F.col("arrived_at").alias("arrived"), "Time").unionByName(
        requests.select(F.lit("requests").alias("source"), F.col("received_at").alias("arrived"), "Time")
    )
    return serving.late_arrivals(rows)


def fraud_value_report(spark: SparkSession, data_dir: str, threshold: float = metrics.SERVED_THRESHOLD) -> DataFrame:
    """For each model, the money in frauds caught and missed and in legitimate transactions held up."""
    scores = metrics.clean_scores(score_log(spark, data_dir), keep=("txn_id",))
    return serving.fraud_value(scores, transactions(spark, data_dir), threshold)


# --- Expected-result SQL (DuckDB, over views named after the tables) ------------------------------
# Each constant states the result of the job of the same name; tests compare the two.

FRAUD_VALUE_REPORT_SQL = f"""
WITH s AS (SELECT model, txn_id, max(score) >= {metrics.SERVED_THRESHOLD!r} AS flagged, max(label) = 1 AS fraud
           FROM score_log WHERE label IN (0, 1) AND score IS NOT NULL AND CAST(score AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY model, txn_id),
a AS (SELECT txn_id, max("Amount") AS amount FROM transactions
      WHERE "Amount" IS NOT NULL AND CAST("Amount" AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY txn_id),
j AS (SELECT s.*, coalesce(amount, 0) AS amount FROM s LEFT JOIN a USING (txn_id)),
g AS (SELECT model, count(*) FILTER (fraud AND flagged) AS frauds_caught, count(*) FILTER (fraud AND NOT flagged) AS frauds_missed,
             count(*) FILTER (flagged AND NOT fraud) AS false_alarms,
             coalesce(sum(amount) FILTER (fraud AND flagged), 0) AS amount_caught,
             coalesce(sum(amount) FILTER (fraud AND NOT flagged), 0) AS amount_missed,
             coalesce(sum(amount) FILTER (flagged AND NOT fraud), 0) AS amount_held FROM j GROUP BY model)
SELECT *, amount_caught / nullif(amount_caught + amount_missed, 0) AS caught_share FROM g
"""
