"""End-to-end studies: the minimum slice, imbalance strategies, SMOTE and minority neighbours."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import CONTENT_COLUMNS, FEATURE_COLUMNS, TRANSACTION_COLUMNS
from rarefind.operators import metrics, models, oversampling, sampling, scaling
from rarefind.plans.preparation import pipeline_dir, scale_all_valid, valid_rows
from rarefind.plans.training import TrainingSet, _materialise, _weighted, ensure_model, score_test
from rarefind.session import new_run_id
from rarefind.sources.tables import transactions


def minimum_slice_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold of the balanced logistic regression on held-out rows, from raw rows to one answer."""
    ts = TrainingSet(spark, data_dir)
    scored = score_test(ts, ensure_model(ts, "logistic_regression"), "logistic_regression")
    best = metrics.best_threshold(metrics.clean_scores(scored, label="Class", score="probability"))
    counts = ts.test_rows.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("Class") == 1).alias("test_positives")
    )
    return best.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one").select(
        "model", "threshold", "precision", "recall", "f1", "test_rows", "test_positives"
    )


def _with_row_ids(df: DataFrame, folder: str) -> DataFrame:
    """Store rows with a unique ``_row`` id in a new run folder, so later stages see stable ids."""
    return _materialise(df.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/{new_run_id()}")


def smote_rows(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    scaled = scale_all_valid(spark, data_dir).select("txn_id", "Class", *FEATURE_COLUMNS)
    rows = _with_row_ids(scaled, f"{pipeline_dir(spark, data_dir)}/smote/input")
    return oversampling.smote(rows, FEATURE_COLUMNS, exact=exact)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows as scaled features plus synthetic minority rows until the classes are equal."""
    return smote_rows(spark, data_dir, exact=True)


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_oversample, with neighbours from a graph that improves itself."""
    return smote_rows(spark, data_dir, exact=False)


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five nearest other fraud rows of every distinct fraud row, in scaled feature space."""
    valid = valid_rows(transactions(spark, data_dir))
    stats = scaling.RobustScaler(inputCols=FEATURE_COLUMNS).fit(scaling.derive_features(valid))
    frauds = sampling.dedupe_transactions(valid.where(F.col("Class") == 1)).drop("copies")
    keyed = frauds.withColumn("_key", F.xxhash64(*[F.col(c) for c in CONTENT_COLUMNS]))
    scaled = stats.transform(scaling.derive_features(keyed.withColumn("amount", F.col("Amount")))).select(
        "_key", "txn_id", "amount", *FEATURE_COLUMNS
    )
    scaled = _materialise(scaled, f"{pipeline_dir(spark, data_dir)}/neighbours/{new_run_id()}")
    nbrs = oversampling.nearest_neighbours(scaled, "_key", FEATURE_COLUMNS, k=k, tiebreak=["txn_id", "amount"])
    me = scaled.select("_key", "txn_id", F.col("amount").alias("Amount"))
    other = scaled.select(F.col("_key").alias("neighbour_id"), F.col("txn_id").alias("neighbour_txn_id"), F.col("amount").alias("neighbour_amount"))
    return nbrs.join(me, "_key").join(other, "neighbour_id").select(
        "txn_id", "Amount", F.col("neighbour_rank").cast("int").alias("neighbour_rank"), "neighbour_txn_id", "neighbour_amount", "distance"
    )


def compare_imbalance_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression trained four ways (plain, class weights, undersampling, SMOTE), one test split."""
    ts = TrainingSet(spark, data_dir)
    assemble = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")

    def fit_lr(train: DataFrame, scheme: str):
        data = _weighted(train, scheme)
        total = float(data.agg(F.sum("weight")).first()[0])
        return models.logistic_regression(total).fit(data)

    fitted = {
        "baseline": fit_lr(ts.train, "none"),
        "class_weight": fit_lr(ts.train, "balanced"),
    }
    under = sampling.random_undersample(ts.train_rows.select(*TRANSACTION_COLUMNS))
    under_feats = ts.scaler.transform(under).select("features", F.col("Class").cast("double").alias("label"))
    fitted["undersampling"] = fit_lr(under_feats, "none")

    arr_train = ts.scaler.transform(ts.train_rows)
    scaled_train = arr_train.select(
        "txn_id", "Class", *[vector_to_array("features")[i].alias(f) for i, f in enumerate(FEATURE_COLUMNS)]
    )
    ided = _with_row_ids(scaled_train, f"{ts.base}/smote/train")
    over = oversampling.smote(ided, FEATURE_COLUMNS)
    over_feats = assemble.transform(over).select("features", F.col("Class").cast("double").alias("label"))
    fitted["smote"] = fit_lr(_materialise(over_feats, f"{ts.base}/smote/{new_run_id()}/train_features"), "none")

    scored = None
    for name, model in fitted.items():
        part = score_test(ts, model, name)
        scored = part if scored is None else scored.unionByName(part)
    scores = metrics.clean_scores(scored, label="Class", score="probability")
    cut = metrics.precision_recall_f1(scores).select("model", "precision", "recall", "f1")
    rank = metrics.ranking_metrics(scores).select("model", F.col("average_precision").alias("pr_auc"), "roc_auc")
    return (
        cut.join(rank, "model")
        .select(F.col("model").alias("strategy"), "precision", "recall", "f1", "pr_auc", "roc_auc")
        .orderBy(F.desc_nulls_last("pr_auc"), "strategy")
    )
