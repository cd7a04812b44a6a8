"""Readers for the four input tables.

Every reader binds columns **by name** and casts them to the fixed schema, so a
file whose columns come in another order, or with extra columns, reads the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and project it onto the table's fixed schema."""
    schema = TABLE_SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_stamp(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fingerprint of a table's files: their names, sizes and modification times, as Spark lists them.

    It works on any storage that Spark reads and opens no file. Changed data has another stamp.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    row = files.agg(
        F.count("*").alias("files"),
        F.sum("length").alias("size"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest"),
    ).first()
    return f"{row.files}:{row['size'] or 0}:{row.digest or 0}"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")
