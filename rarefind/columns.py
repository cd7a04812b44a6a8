"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components, in their fixed order.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# Columns that carry a transaction's content; txn_id and merchant_id are not content.
CONTENT_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]

# Columns of the raw numeric record a scorer needs (no label).
RECORD_COLUMNS = ["Time", *V_COLUMNS, "Amount"]

# The 30 model features, in the order models see them.
FEATURE_COLUMNS = [*V_COLUMNS, "Amount_log", "Time_hour"]

# The 31 source columns used by the correlation reports.
SOURCE_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]

TRANSACTION_COLUMNS = ["txn_id", *CONTENT_COLUMNS, "merchant_id"]

LABEL = "Class"

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ["Time", *V_COLUMNS, "Amount"]]
    + [T.StructField("Class", T.IntegerType()), T.StructField("merchant_id", T.LongType())]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

UPLOAD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ARRIVAL_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())])

TABLE_SCHEMAS = {
    "transaction_arrivals": ARRIVAL_SCHEMA,
    "transactions": TRANSACTION_SCHEMA,
    "scoring_requests": REQUEST_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "upload_lines": UPLOAD_LINE_SCHEMA,
}
