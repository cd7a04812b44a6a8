"""Writers for splits, reports and small documents.

All writes go through Spark's data sources, so the same code writes to a local
folder, HDFS or an object store.  Nothing here deletes or replaces existing data:
every write goes to a path that must not exist yet (jobs give each run its own
folder), and state that changes over time -- which split or model version is
current -- is kept as append-only index documents whose newest entry wins.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from rarefind.session import new_run_id

NEW = "errorifexists"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, single_file: bool = False) -> None:
    """Headed CSV without an index column, into a new folder."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(NEW).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write into a new folder and return the stored rows (a lineage cut)."""
    writer = df.write.mode(NEW)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back with the written schema: an empty partitioned write leaves nothing to infer from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_rows(df: DataFrame, path: str) -> None:
    """A small report as JSON lines in one file."""
    df.coalesce(1).write.mode(NEW).json(path)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """One document (for example a JSON array or object) as a single text file."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(NEW).text(path)


def write_json_document(spark: SparkSession, obj, path: str) -> None:
    write_text(spark, json.dumps(obj, indent=2, allow_nan=False, default=float), path)


def read_json_document(spark: SparkSession, path: str):
    """The document written by :func:`write_json_document`, or None when absent."""
    try:
        lines = [r.value for r in spark.read.text(path).collect()]
    except AnalysisException:
        return None
    try:
        return json.loads("\n".join(lines))
    except ValueError:
        return None


def append_entry(spark: SparkSession, index_dir: str, entry: dict) -> None:
    """Add one entry to an append-only index (one small document per entry)."""
    key = new_run_id()
    record = {"_key": key, **entry}
    write_text(spark, json.dumps(record, allow_nan=False, default=float), f"{index_dir}/{key}")


def read_entries(spark: SparkSession, index_dir: str) -> list[dict]:
    """All entries of an index, oldest first (an index holds one entry per write)."""
    try:
        lines = [r.value for r in spark.read.text(f"{index_dir}/*").collect()]
    except AnalysisException:
        return []
    entries = []
    for line in lines:
        try:
            entries.append(json.loads(line))
        except ValueError:
            continue
    return sorted(entries, key=lambda e: e.get("_key", ""))
