"""Preparation jobs: validate, derive, split, de-duplicate, weight and scale.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
persist their result (``prepare_splits``) write below the session's checkpoint
folder and return a DataFrame read back from what they wrote, so later stages
start from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import CONTENT_COLUMNS, FEATURE_COLUMNS, TRANSACTION_COLUMNS
from rarefind.functions.expressions import first_failure, is_valid
from rarefind.operators import sampling, scaling
from rarefind.session import new_run_id, work_dir
from rarefind.sources import sinks
from rarefind.sources.tables import table_stamp, transactions

SEED = 42


class LabelledInput(NamedTuple):
    """A table of labelled transactions to learn from, and the folder that keeps what is made from it."""

    table: str
    folder: str
    read: Callable[[SparkSession, str], DataFrame]


TRANSACTIONS = LabelledInput("transactions", "pipeline", transactions)


def pipeline_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the stored splits, scaler, models and reports for one input."""
    return work_dir(spark, "pipeline", data_dir)


# --- validation ---------------------------------------------------------------------------


def validate(df: DataFrame) -> DataFrame:
    """Add ``valid``, ``failed_column`` and ``failure`` (the first unusable column, in table order)."""
    name, kind = first_failure()
    return df.select("*", name.isNull().alias("valid"), name.alias("failed_column"), kind.alias("failure"))


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows usable for training: no NULL or NaN value, Amount > -1, Class 0 or 1."""
    return df.where(is_valid())


def validate_transactions(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every transaction with its verdict; invalid rows and their reason go to a new quarantine table.

    The quarantine is written to ``<quarantine_dir or this input's folder>/quarantine/<run>``.
    """
    checked = validate(transactions(spark, data_dir))
    base = quarantine_dir or pipeline_dir(spark, data_dir)
    sinks.write_parquet(checked.where(~F.col("valid")), f"{base}/quarantine/{new_run_id()}")
    return checked


# --- features -----------------------------------------------------------------------------


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.derive_features(transactions(spark, data_dir))


def filter_class(spark: SparkSession, data_dir: str, label_value: int = 1) -> DataFrame:
    """Transactions of one class (default fraud); NULL never matches."""
    return transactions(spark, data_dir).where(F.col("Class") == label_value)


def valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.derive_features(valid_rows(transactions(spark, data_dir)))


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and scale of the 30 model features over the valid rows."""
    return scaling.robust_statistics(valid_features(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str, epsilon: float = 0.001) -> DataFrame:
    return scaling.approx_statistics(valid_features(spark, data_dir), epsilon=epsilon)


def scale_all_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with their 30 features scaled by statistics fitted on the same rows."""
    feats = valid_features(spark, data_dir)
    model = scaling.RobustScaler(inputCols=FEATURE_COLUMNS).fit(feats)
    return model.transform(feats)


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_all_valid(spark, data_dir).select("txn_id", "Class", *FEATURE_COLUMNS)


# --- splits, folds, weights ---------------------------------------------------------------


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    return sampling.stratified_split(valid_rows(transactions(spark, data_dir)), test_share=test_share, seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return sampling.stratified_folds(valid_rows(transactions(spark, data_dir)), k=k, seed=seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.balanced_weights(valid_rows(transactions(spark, data_dir))).select("txn_id", "Class", "weight")


def scale_pos_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.scale_pos_weight(valid_rows(transactions(spark, data_dir)))


def random_undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return sampling.random_undersample(valid_rows(transactions(spark, data_dir)), seed=seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = SEED) -> DataFrame:
    return sampling.sample_rows(transactions(spark, data_dir), n=n, seed=seed)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.dedupe_transactions(transactions(spark, data_dir))


def split_and_dedupe(df: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Stratified split of valid rows, then per-split de-duplication keeping the smallest txn_id."""
    split = sampling.stratified_split(valid_rows(df), test_share=test_share, seed=seed)
    return sampling.dedupe_within(split, ["split"])


def summary_of_kept(kept: DataFrame) -> DataFrame:
    """Split summary from de-duplicated rows that carry their ``copies`` count."""
    per_split = kept.groupBy("split").agg(
        F.sum("copies").alias("rows_before"),
        F.sum(F.when(F.col("Class") == 1, F.col("copies")).otherwise(0)).alias("positives_before"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("Class") == 1).alias("positives_kept"),
    )
    shared = (
        kept.groupBy(*CONTENT_COLUMNS)
        .agg(F.count_distinct("split").alias("_splits"))
        .agg(F.count_if(F.col("_splits") > 1).alias("shared_contents"))
    )
    splits = kept.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    out = splits.join(per_split, "split", "left").withColumn("_one", F.lit(1)).join(shared.withColumn("_one", F.lit(1)), "_one")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "split",
        F.coalesce("rows_before", zero).cast("bigint").alias("rows_before"),
        F.coalesce("positives_before", zero).cast("bigint").alias("positives_before"),
        (F.coalesce("rows_before", zero) - F.coalesce("rows_kept", zero)).cast("bigint").alias("duplicates_dropped"),
        F.coalesce("rows_kept", zero).alias("rows_kept"),
        F.coalesce("positives_kept", zero).alias("positives_kept"),
        F.when(F.col("rows_kept") > 0, F.col("positives_kept") / F.col("rows_kept")).alias("positive_rate"),
        "shared_contents",
    )


def split_summary_of(split: DataFrame) -> DataFrame:
    """Per split: rows and positives before and after de-duplication, and contents in both splits."""
    return summary_of_kept(sampling.dedupe_within(split, ["split"], copies_col="copies"))


def cross_split_copies_of(split: DataFrame) -> DataFrame:
    """Per class: contents found in both splits and their copies on each side.

    De-duplicating after the split keeps one copy per split, so every such content
    is a row the model trains on and is then tested on again.
    """
    per = split.groupBy(*CONTENT_COLUMNS).agg(
        F.count_if(F.col("split") == "train").alias("train_copies"),
        F.count_if(F.col("split") == "test").alias("test_copies"),
    ).where((F.col("train_copies") > 0) & (F.col("test_copies") > 0))
    found = per.groupBy("Class").agg(
        F.count(F.lit(1)).alias("shared_contents"),
        F.sum("train_copies").alias("train_copies"),
        F.sum("test_copies").alias("test_copies"),
    )
    classes = split.select("Class").distinct()
    zero = F.lit(0).cast("bigint")
    return (
        classes.join(found, "Class", "left")
        .select(
            "Class",
            F.coalesce("shared_contents", zero).alias("shared_contents"),
            F.coalesce("train_copies", zero).cast("bigint").alias("train_copies"),
            F.coalesce("test_copies", zero).cast("bigint").alias("test_copies"),
        )
        .orderBy("Class")
    )


def cross_split_copies(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Contents that the 80/20 split puts into both train and test, per class."""
    return cross_split_copies_of(sampling.stratified_split(valid_rows(transactions(spark, data_dir)), seed=seed))


def split_summary(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    split = sampling.stratified_split(valid_rows(transactions(spark, data_dir)), seed=seed)
    return split_summary_of(split)


def prepare_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED, source: LabelledInput = TRANSACTIONS
) -> DataFrame:
    """Validate, split 80/20 by class, de-duplicate within each split and store both splits.

    Writes a new run folder ``<out_dir or this input's folder>/splits/<run>`` holding
    ``quarantine/`` (invalid rows with the failing column), ``rows/`` (the kept rows as
    Parquet partitioned by split, with the number of copies each stands for),
    ``csv/split=.../`` (headed CSV without an index) and ``split_summary/`` (rows kept,
    duplicates dropped and positive rate per split), then records the run in the
    folder's index.  Returns the stored splits.
    """
    base = f"{out_dir or work_dir(spark, source.folder, data_dir)}/splits"
    run = f"{base}/{new_run_id()}"
    stamp = table_stamp(spark, data_dir, source.table)
    raw = source.read(spark, data_dir)
    # The plain check first: only rows that fail it are searched for the failing column.
    sinks.write_parquet(validate(raw.where(~F.coalesce(is_valid(), F.lit(False)))).drop("valid"), f"{run}/quarantine")
    split = sampling.stratified_split(valid_rows(raw), seed=seed)
    kept = sampling.dedupe_within(split, ["split"], copies_col="copies")
    stored = sinks.write_parquet(kept, f"{run}/rows", partition_by=["split"])
    sinks.write_csv(stored.select(*TRANSACTION_COLUMNS, "split"), f"{run}/csv", partition_by=["split"])
    sinks.write_json_rows(summary_of_kept(stored), f"{run}/split_summary")
    sinks.append_entry(spark, f"{base}/index", {"input": stamp, "seed": seed, "path": f"{run}/rows"})
    return stored.select(*TRANSACTION_COLUMNS, "split")


def stored_splits(spark: SparkSession, data_dir: str, seed: int = SEED, source: LabelledInput = TRANSACTIONS) -> DataFrame:
    """The newest stored splits of this input, preparing them first when none match it."""
    base = f"{work_dir(spark, source.folder, data_dir)}/splits"
    stamp = table_stamp(spark, data_dir, source.table)
    matching = [e for e in sinks.read_entries(spark, f"{base}/index") if e.get("input") == stamp and e.get("seed") == seed]
    if not matching:
        return prepare_splits(spark, data_dir, seed=seed, source=source)
    return spark.read.parquet(matching[-1]["path"]).select(*TRANSACTION_COLUMNS, "split")


# --- Expected-result SQL (DuckDB, over a view named ``transactions``) ---------------------------
# Each constant states the result of the job of the same name; tests compare the two.


def _nan_sql(c: str) -> str:
    """NaN test for DuckDB that does not rely on Parquet statistics (which ignore NaN)."""
    return f"CAST({c} AS VARCHAR) IN ('nan', '-nan')"

_RECORD = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
_VALID_SQL = " AND ".join(
    [f'"{c}" IS NOT NULL AND NOT {_nan_sql(chr(34) + c + chr(34))}' for c in _RECORD] + ['"Amount" > -1', '"Class" IN (0, 1)']
)
_CONTENT_SQL = ", ".join(f'"{c}"' for c in CONTENT_COLUMNS)
_AMOUNT_LOG_SQL = f"CASE WHEN {_nan_sql(chr(34) + 'Amount' + chr(34))} THEN 'NaN'::DOUBLE WHEN \"Amount\" > -1 THEN ln(1 + \"Amount\") END"
_TIME_HOUR_SQL = "(((\"Time\" % 86400) + 86400) % 86400) / 3600"

FILTER_CLASS_SQL = 'SELECT * FROM transactions WHERE "Class" = 1'

DERIVE_FEATURES_SQL = f"SELECT *, {_AMOUNT_LOG_SQL} AS Amount_log, {_TIME_HOUR_SQL} AS Time_hour FROM transactions"

BALANCED_WEIGHTS_SQL = f"""
SELECT txn_id, "Class", (count(*) OVER ())::DOUBLE / (2 * count(*) OVER (PARTITION BY "Class")) AS weight
FROM transactions WHERE {_VALID_SQL}"""

SCALE_POS_WEIGHT_SQL = f"""
SELECT count(*) FILTER (WHERE "Class" = 0)::BIGINT AS negatives, count(*) FILTER (WHERE "Class" = 1)::BIGINT AS positives,
       CASE WHEN count(*) FILTER (WHERE "Class" = 1) > 0
            THEN count(*) FILTER (WHERE "Class" = 0) / count(*) FILTER (WHERE "Class" = 1) END AS pos_weight
FROM transactions WHERE {_VALID_SQL}"""

DEDUPE_TRANSACTIONS_SQL = f"""
SELECT min(txn_id) AS txn_id, {_CONTENT_SQL},
       min(struct_pack(t := txn_id, n := merchant_id IS NULL, m := merchant_id)).m AS merchant_id, count(*)::BIGINT AS copies
FROM transactions GROUP BY {_CONTENT_SQL}"""

ROBUST_SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, q1, centre, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scale FROM ("
    f"SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS centre, quantile_cont(x, 0.75) AS q3 FROM ("
    f"SELECT {expr} AS x FROM transactions WHERE {_VALID_SQL}))"
    for f, expr in [*[(f"V{i}", f'"V{i}"') for i in range(1, 29)], ("Amount_log", _AMOUNT_LOG_SQL), ("Time_hour", _TIME_HOUR_SQL)]
)


def _validity_checks_sql():
    checks = []
    for c in _RECORD:
        checks.append((c, "null", f'"{c}" IS NULL'))
        checks.append((c, "nan", _nan_sql(f'"{c}"')))
        if c == "Amount":
            checks.append((c, "out_of_range", '"Amount" <= -1'))
    checks.append(("Class", "null", '"Class" IS NULL'))
    checks.append(("Class", "out_of_range", '"Class" NOT IN (0, 1)'))
    return checks


VALIDATE_TRANSACTIONS_SQL = (
    "SELECT *, failed_column IS NULL AS valid FROM (SELECT *, CASE "
    + " ".join(f"WHEN {cond} THEN '{c}'" for c, _, cond in _validity_checks_sql())
    + " END AS failed_column, CASE "
    + " ".join(f"WHEN {cond} THEN '{k}'" for _, k, cond in _validity_checks_sql())
    + " END AS failure FROM transactions)"
)

_FEATURE_EXPRS = [*[(f"V{i}", f'"V{i}"') for i in range(1, 29)], ("Amount_log", _AMOUNT_LOG_SQL), ("Time_hour", _TIME_HOUR_SQL)]

ROBUST_SCALE_FEATURES_SQL = (
    f"WITH s AS ({ROBUST_SCALER_FIT_SQL}) SELECT txn_id, \"Class\", "
    + ", ".join(
        f"({expr} - (SELECT centre FROM s WHERE feature = '{f}')) / (SELECT scale FROM s WHERE feature = '{f}') AS {f}"
        for f, expr in _FEATURE_EXPRS
    )
    + f" FROM transactions WHERE {_VALID_SQL}"
)
