"""Structured Streaming over scoring requests.

Both jobs read the requests table as a file stream and judge or score each
request on its own: no state, no windows, no removal of retries or late rows.
Each output -- accepted records or predictions, and the quarantine -- is its own
streaming query with a Parquet file sink.  The sink's commit log makes every
micro-batch land exactly once, and each query's checkpoint makes a restart resume
after the last committed batch, so a stop never loses or repeats a row.  Readers of
the output folders see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import REQUEST_SCHEMA
from rarefind.plans.scoring import Scorer, current_publication
from rarefind.session import work_dir
from rarefind.sources import sinks
from rarefind.sources.requests import parse_requests


#: A pattern, so that the table can be one file or a folder of part files.
REQUEST_FILES = "scoring_requests.parque[t]"


def request_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, file_glob: str = REQUEST_FILES
) -> DataFrame:
    """Scoring requests as a stream of the Parquet files in ``data_dir`` matching ``file_glob``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{file_glob}")


def _to_parquet(stream: DataFrame, path: str, available_now: bool, processing_time: str | None):
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", f"{path}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    file_glob: str = REQUEST_FILES,
):
    """Append accepted records to ``out/accepted`` and rejected requests to ``out/quarantine``."""
    parsed = parse_requests(request_stream(spark, data_dir, file_glob=file_glob))
    accepted = _to_parquet(parsed.where(F.col("accepted")), f"{out_dir}/accepted", available_now, processing_time)
    rejected = _to_parquet(parsed.where(~F.col("accepted")), f"{out_dir}/quarantine", available_now, processing_time)
    return accepted, rejected


def _read_output(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], like.schema)
        raise


def screen_requests_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, file_glob: str = REQUEST_FILES
) -> DataFrame:
    """Run (or resume) the screening stream to the end of the input; return every judged request."""
    out = out_dir or work_dir(spark, "streams/screen", data_dir)
    start_screening(spark, data_dir, out, file_glob=file_glob)
    like = parse_requests(request_stream(spark, data_dir, file_glob=file_glob))
    return _read_output(spark, f"{out}/accepted", like).unionByName(_read_output(spark, f"{out}/quarantine", like))


def start_scoring(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True, processing_time: str | None = None):
    """Score requests as they arrive, with one scaler, model and threshold for the life of the stream.

    The first start writes what is published then beside the stream's checkpoints, and every restart reads it there, so a
    model published in between changes nothing. A stream with a new ``out_dir`` takes the newer one.
    """
    pinned = sinks.read_entries(spark, f"{out_dir}/served")
    if not pinned:
        sinks.append_entry(spark, f"{out_dir}/served", {"publication": current_publication(spark, data_dir)})
        pinned = sinks.read_entries(spark, f"{out_dir}/served")
    scorer = Scorer(pinned[0]["publication"])
    accepted, quarantined = scorer.split(parse_requests(request_stream(spark, data_dir)))
    predictions = _to_parquet(scorer.score(accepted), f"{out_dir}/predictions", available_now, processing_time)
    rejected = _to_parquet(quarantined, f"{out_dir}/quarantine", available_now, processing_time)
    return predictions, rejected


def score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run (or resume) the scoring stream to the end of the input; return all predictions."""
    out = out_dir or work_dir(spark, "streams/score", data_dir)
    start_scoring(spark, data_dir, out)
    return spark.read.parquet(f"{out}/predictions")
