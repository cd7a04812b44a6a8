"""Read headed CSV files of transactions, binding columns by header name.

Spark's CSV reader given a schema binds columns by position and ignores the
header; here every file is read as text columns first and then projected and
cast by name, so files whose columns come in another order read the same.
A file that lacks a required column fails with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import TRANSACTION_SCHEMA


def read_transactions_csv(spark: SparkSession, path: str, schema=TRANSACTION_SCHEMA, required=None) -> DataFrame:
    """Typed transactions from headed CSV at ``path``; columns the file lacks are NULL unless required."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    required = list(required) if required is not None else [f.name for f in schema.fields if f.name not in ("txn_id", "merchant_id")]
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*cols, *extra)
