"""Ingestion jobs: uploaded CSV lines and raw scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.operators.serving import retry_summary
from rarefind.plans.preparation import pipeline_dir
from rarefind.session import new_run_id
from rarefind.sources import sinks
from rarefind.sources.requests import parse_requests
from rarefind.sources.tables import scoring_requests, upload_lines
from rarefind.sources.uploads import scan_uploads


def scan_csv_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted upload line; rejected lines go to a quarantine table.

    Each run writes a new folder ``<out_dir or this input's folder>/uploads/<run>``:
    accepted rows with a fixed schema in ``accepted/`` and rejected lines with their
    reason in ``quarantine/``.
    """
    run = f"{out_dir or pipeline_dir(spark, data_dir)}/uploads/{new_run_id()}"
    accepted, rejected = scan_uploads(upload_lines(spark, data_dir))
    sinks.write_parquet(rejected, f"{run}/quarantine")
    return sinks.write_parquet(accepted, f"{run}/accepted")


def parse_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its typed fields, accepted flag, reason and offending field."""
    return parse_requests(scoring_requests(spark, data_dir))


def request_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried scoring requests per delay bucket, so serving capacity is sized on unique requests."""
    return retry_summary(scoring_requests(spark, data_dir))


# --- Expected-result SQL (DuckDB, over a view named ``scoring_requests``) -----------------
# The constant states the result of the job of the same name; tests compare the two.

REQUEST_RETRY_SUMMARY_SQL = """
WITH r AS (SELECT request_id, coalesce(body, chr(0) || 'null') AS b, received_at FROM scoring_requests),
f AS (SELECT request_id, b, min(received_at) AS first_at FROM r GROUP BY request_id, b),
d AS (SELECT r.request_id, r.b, epoch(r.received_at) - epoch(f.first_at) AS delay
      FROM r JOIN f ON r.request_id = f.request_id AND r.b = f.b),
k AS (SELECT request_id, b, CASE WHEN delay <= 0 THEN '0s' WHEN delay <= 1 THEN '(0s,1s]'
                                WHEN delay <= 10 THEN '(1s,10s]' WHEN delay <= 60 THEN '(10s,1min]'
                                WHEN delay <= 600 THEN '(1min,10min]' ELSE '>10min' END AS bucket FROM d),
g AS (SELECT request_id, b, bucket, count(*) - CASE WHEN bucket = '0s' THEN 1 ELSE 0 END AS retries
      FROM k GROUP BY request_id, b, bucket),
s AS (SELECT bucket, sum(retries) AS retries, count(*) AS requests FROM g WHERE retries > 0 GROUP BY bucket),
l AS (SELECT * FROM (VALUES (0, '0s'), (1, '(0s,1s]'), (2, '(1s,10s]'), (3, '(10s,1min]'), (4, '(1min,10min]'), (5, '>10min')) AS t(position, bucket))
SELECT l.bucket AS delay_bucket, coalesce(s.retries, 0)::BIGINT AS retries, coalesce(s.requests, 0)::BIGINT AS requests
FROM l LEFT JOIN s ON l.bucket = s.bucket ORDER BY l.position
"""
