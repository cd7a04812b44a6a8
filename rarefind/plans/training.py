"""Training jobs: build features on the train split, fit, store and rank classifiers.

The stored splits (``prepare_splits``) feed every job here.  The feature
pipeline -- derived features, robust scaler, vector assembler -- is fitted on the
train split only and stored as ``scaler``; every model is stored under its name
in the input's model store.  Training features are written once and read back,
so the iterative MLlib fits start from stored columns rather than a long lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import FEATURE_COLUMNS, TRANSACTION_COLUMNS
from rarefind.operators import metrics, models, sampling, scaling
from rarefind.plans.ingest import scan_csv_uploads
from rarefind.plans.preparation import TRANSACTIONS, LabelledInput, pipeline_dir, scale_all_valid, stored_splits
from rarefind.session import new_run_id, work_dir
from rarefind.sources import sinks
from rarefind.sources.model_store import ModelStore
from rarefind.sources.tables import table_stamp

BEST = "best_model"
# Rows that one task of a fit takes at least.
FIT_ROWS = 20_000
# Both classes count even where the train split holds only one.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def uploaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of uploaded CSV files as transactions; they have neither id nor merchant."""
    missing = [F.lit(None).cast("long").alias(c) for c in ("txn_id", "merchant_id")]
    return scan_csv_uploads(spark, data_dir).select("*", *missing).select(*TRANSACTION_COLUMNS)


UPLOADS = LabelledInput("upload_lines", "uploads", uploaded_transactions)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write to a new folder and continue from the stored rows."""
    return sinks.write_parquet(df, path)


def _weighted(df: DataFrame, scheme: str) -> DataFrame:
    if scheme == "balanced":
        return sampling.balanced_weights(df)
    if scheme == "positive":
        return sampling.positive_weights(df)
    return df.withColumn("weight", F.lit(1.0))


class TrainingSet:
    """Scaled train and test features of one input, fitted and stored once per input."""

    def __init__(self, spark: SparkSession, data_dir: str, refit_scaler: bool = False, source: LabelledInput = TRANSACTIONS):
        self.spark = spark
        self.data_dir = data_dir
        self.base = work_dir(spark, source.folder, data_dir)
        self.store = ModelStore(spark, f"{self.base}/store", table_stamp(spark, data_dir, source.table))
        splits = stored_splits(spark, data_dir, source=source)
        self.train_rows = splits.where(F.col("split") == "train").select(*TRANSACTION_COLUMNS)
        self.test_rows = splits.where(F.col("split") == "test").select(*TRANSACTION_COLUMNS)
        if refit_scaler or not self.store.has("scaler"):
            fitted = scaling.feature_pipeline().fit(self.train_rows)
            self.store.save_scaler(fitted, **self._write_features(fitted))
        info = self.store.info("scaler")
        self.scaler = self.store.load_scaler()
        self.train = self.spark.read.parquet(info["train_features"])
        self.test = self.spark.read.parquet(info["test_features"])

    def _write_features(self, fitted) -> dict:
        keep = ["txn_id", "Class", "features", F.col("Class").cast("double").alias("label", metadata=TWO_CLASSES)]
        run = f"{self.base}/features/{new_run_id()}"
        _materialise(fitted.transform(self.train_rows).select(*keep), f"{run}/train")
        _materialise(fitted.transform(self.test_rows).select(*keep), f"{run}/test")
        return {"train_features": f"{run}/train", "test_features": f"{run}/test"}

    def reports(self) -> str:
        """A new folder for this run's reports."""
        return f"{self.base}/reports/{new_run_id()}"

    def weighted_train(self, scheme: str) -> DataFrame:
        return _weighted(self.train, scheme)


def few_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of at least ``FIT_ROWS``: tree fits are many short jobs, which more tasks would only slow down."""
    return rows.coalesce(max(1, rows.count() // FIT_ROWS))


def fit_model(ts: TrainingSet, name: str):
    train = few_partitions(ts.weighted_train(models.MODEL_WEIGHTING[name]))
    total = train.agg(F.sum("weight")).first()[0]
    return models.estimator_for(name, float(total)).fit(train)


def ensure_model(ts: TrainingSet, name: str):
    """The stored model of this name for this input, fitting and storing it when absent."""
    if not ts.store.has(name):
        ts.store.save(name, fit_model(ts, name))
    return ts.store.load(name)


def fit_absent(ts: TrainingSet, names: list[str]) -> None:
    """Fit and store those of the named models that are absent.

    They are fitted side by side, since each fit is a long row of short jobs that leave most executors idle in between.
    """
    absent = [name for name in names if not ts.store.has(name)]
    if absent:
        with ThreadPoolExecutor(len(absent)) as fits:
            list(fits.map(inheritable_thread_target(lambda name: ensure_model(ts, name)), absent))


def score_test(ts: TrainingSet, model, name: str) -> DataFrame:
    """(model, txn_id, Class, probability) of every test row."""
    return models.positive_probability(model, ts.test, ["txn_id", "Class"]).select(
        F.lit(name).alias("model"), "txn_id", "Class", "probability"
    )


def _scored_metrics(scored: DataFrame) -> DataFrame:
    """precision, recall, f1 at p > 0.5, pr_auc and roc_auc per model, ordered by pr_auc."""
    scores = metrics.clean_scores(scored, label="Class", score="probability")
    cut = metrics.precision_recall_f1(scores).select("model", "precision", "recall", "f1")
    rank = metrics.ranking_metrics(scores).select("model", F.col("average_precision").alias("pr_auc"), "roc_auc")
    return cut.join(rank, "model").orderBy(F.desc_nulls_last("pr_auc"), "model")


def train_models(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Fit the four classifiers on train, store them, evaluate on test and rank by PR-AUC.

    Writes ``reports/<run>/metrics.json`` (a JSON array of the metric rows) and records
    the model with the highest PR-AUC as ``best_model`` in the store.
    """
    return train_and_rank(TrainingSet(spark, data_dir), names or models.MODEL_NAMES)


def train_and_rank(ts: TrainingSet, names: list[str]) -> DataFrame:
    """Fit and store the named models, write their test metrics and store the leader as the best model."""
    spark, scored = ts.spark, None
    fit_absent(ts, names)
    for name in names:
        part = score_test(ts, ensure_model(ts, name), name)
        scored = part if scored is None else scored.unionByName(part)
    reports = ts.reports()
    # Stored, so that each model scores the test rows once, whatever the number of metrics.
    scored = _materialise(scored, f"{reports}/train_scores")
    result = _materialise(_scored_metrics(scored), f"{reports}/train_metrics")
    # One row per model.
    rows = [r.asDict() for r in result.orderBy(F.desc_nulls_last("pr_auc"), "model").collect()]
    sinks.write_json_document(spark, rows, f"{reports}/metrics.json")
    if rows and not (ts.store.has(BEST) and ts.store.info(BEST).get("tuned")):
        best = rows[0]["model"]
        ts.store.save(BEST, ts.store.load(best), alias_of=best)
    return result.orderBy(F.desc_nulls_last("pr_auc"), "model")


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and rank the four classifiers on the transactions of uploaded CSV files.

    Lines and files that do not parse go to a quarantine table with the reason, and parsed rows that cannot be used to another
    with the column. Splits, scaler and models lie apart from those of the transactions table.
    """
    ts = TrainingSet(spark, data_dir, source=UPLOADS)
    ranked = train_and_rank(ts, models.MODEL_NAMES)
    sizes = ts.train_rows.agg(F.count("*").alias("train_rows")).join(ts.test_rows.agg(F.count("*").alias("test_rows")))
    # One row per model; without test rows there are no metrics, but still four models.
    names = spark.createDataFrame([(name,) for name in models.MODEL_NAMES], "model string")
    shares = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")]
    return (
        names.join(ranked, "model", "left")
        .join(sizes)
        .select("model", *shares, "pr_auc", "roc_auc", "train_rows", "test_rows")
        .orderBy(F.desc_nulls_last("pr_auc"), "model")
    )


def stored_models(spark: SparkSession, data_dir: str) -> tuple[TrainingSet, list[str]]:
    """The training set and the stored model names, training the four models if none are stored."""
    ts = TrainingSet(spark, data_dir)
    names = [n for n in ts.store.names() if n != BEST]
    if not names:
        train_models(spark, data_dir)
        names = [n for n in ts.store.names() if n != BEST]
    return ts, names


def fit_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit (or reuse the stored fit of) one model on train and score every test row."""
    ts = TrainingSet(spark, data_dir)
    return score_test(ts, ensure_model(ts, name), name).select("txn_id", "Class", "probability")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(spark, data_dir, "boosted_trees")


def logistic_regression(spark: SparkSession, data_dir: str, weighted: bool = True, c: float = 1.0) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on all valid rows, scaled on the same rows."""
    scaled = scale_all_valid(spark, data_dir)
    data = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(scaled).select(
        "features", *FEATURE_COLUMNS, "Class", F.col("Class").cast("double").alias("label")
    )
    data = _weighted(data, "balanced" if weighted else "none")
    data = _materialise(data, f"{pipeline_dir(spark, data_dir)}/logistic_rows/{new_run_id()}")
    total = data.agg(F.sum("weight")).first()[0]
    fitted = models.logistic_regression(float(total), c=c).fit(data)
    terms = [*FEATURE_COLUMNS, "intercept"]
    start = [*fitted.coefficients.toArray(), fitted.intercept]
    values = models.newton_refine(data, FEATURE_COLUMNS, start, c=c).tolist()
    return spark.createDataFrame(list(zip(terms, values)), "term string, coefficient double")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every stored model again, reload it, and report the largest score change per model.

    The scores that a model gives before it is saved are written first; those of the reloaded model are compared with them.
    """
    ts, names = stored_models(spark, data_dir)
    rows, folder = [], f"{ts.base}/store_check/{new_run_id()}"
    scaler_before = scaling.scaler_of(ts.scaler).statistics()
    ts.store.save_scaler(ts.scaler, **ts.store.info("scaler"))
    if scaling.scaler_of(ts.store.load_scaler()).statistics() != scaler_before:
        raise RuntimeError("the stored scaler did not reload unchanged")
    for position, name in enumerate(sorted(names), start=1):
        fitted = ts.store.load(name)
        before = _materialise(models.positive_probability(fitted, ts.test, ["features"], out="before"), f"{folder}/{name}")
        ts.store.save(name, fitted, **ts.store.info(name))
        after = models.positive_probability(ts.store.load(name), before, ["before"], out="after")
        change = after.agg(F.max(F.abs(F.col("after") - F.col("before")))).first()[0]
        rows.append((name, position, float(change or 0.0)))
    return spark.createDataFrame(rows, "model string, position int, max_score_change double")
