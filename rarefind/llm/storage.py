"""Intermediate tables and the reader of the documents table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rarefind.session import checkpoint_root


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later stages reread the files, so an executor that is lost
    costs only its own tasks. The files stay until the folder is cleaned by its owner.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/rarefind/corpus/{purpose}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
