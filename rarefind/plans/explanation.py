"""Explanation jobs: feature importances, tree Shapley values and ranking agreement.

The explained model is the chosen one: the model stored as ``best_model`` (the
tuned booster once tuning ran, else the training leader by PR-AUC).  Importances and tree
Shapley values need trees, so where the chosen model has none they explain the tree model
with the highest PR-AUC.  Shapley values are computed on a seeded sample of 2,000 test rows,
or on the whole test split when asked, with rows streaming through ``mapInPandas``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.columns import FEATURE_COLUMNS, V_COLUMNS
from rarefind.operators import profile, sampling, treeshap
from rarefind.plans.evaluation import leader
from rarefind.plans.training import BEST, TrainingSet, stored_models
from rarefind.sources import sinks
from rarefind.sources.tables import transactions

SAMPLE_SIZE = 2000
SEED = 42


def _feature_order():
    return F.array_position(F.array(*[F.lit(f) for f in FEATURE_COLUMNS]), F.col("feature"))


def chosen_name(ts: TrainingSet) -> str:
    if ts.store.has(BEST):
        return BEST
    return sorted(ts.store.names())[0]


def _chosen(spark: SparkSession, data_dir: str, model_name: str | None):
    ts, _ = stored_models(spark, data_dir)
    name = model_name or chosen_name(ts)
    return ts, name, ts.store.load(name)


def _chosen_tree(spark: SparkSession, data_dir: str, model_name: str | None):
    """As :func:`_chosen`; without a name, the tree model with the highest test PR-AUC if the chosen model has no trees."""
    ts, name, model = _chosen(spark, data_dir, model_name)
    if model_name or hasattr(model, "featureImportances"):
        return ts, name, model
    trees = [n for n in ts.store.names() if n != BEST and not ts.store.entry(n)["class"].endswith(".LogisticRegressionModel")]
    name = leader(ts, trees)
    return ts, name, ts.store.load(name)


def importance_table(spark: SparkSession, model) -> DataFrame:
    """(rank, feature, importance) normalised to sum 1; empty when the model has no importances."""
    schema = "rank int, feature string, importance double"
    if not hasattr(model, "featureImportances"):
        return spark.createDataFrame([], schema)
    values = model.featureImportances.toArray()
    total = float(values.sum())
    rows = [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(FEATURE_COLUMNS, values)]
    ranked = sorted(enumerate(rows), key=lambda t: (-t[1][1], t[0]))
    return spark.createDataFrame([(r + 1, f, v) for r, (_, (f, v)) in enumerate(ranked)], schema)


def feature_importance(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Normalised gain importance of every feature for the named model, by default a tree model; written as CSV."""
    ts, name, model = _chosen_tree(spark, data_dir, model_name)
    table = importance_table(spark, model)
    sinks.write_csv(table.orderBy("rank").select("feature", "importance"), f"{ts.reports()}/feature_importance", single_file=True)
    return table.orderBy("rank")


def unpacked() -> list:
    """The 30 features as columns, from the assembled ``features``."""
    arr = vector_to_array(F.col("features"))
    return [arr[i].alias(f) for i, f in enumerate(FEATURE_COLUMNS)]


def scaled_rows(ts: TrainingSet, rows: DataFrame) -> DataFrame:
    """txn_id and the 30 scaled features of raw rows, with the stored scaler."""
    return ts.scaler.transform(rows).select("txn_id", *unpacked())


def explained_rows(ts: TrainingSet, whole: bool = False, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    rows = ts.test_rows if whole else sampling.sample_rows(ts.test_rows, n=n, seed=seed)
    return scaled_rows(ts, rows)


def shap_of(ts: TrainingSet, path: str, model, rows: DataFrame) -> DataFrame:
    """Per-row, per-feature Shapley values of the margin of ``model``, which is stored at ``path``."""
    kind = type(model).__name__
    if kind == "LogisticRegressionModel":
        means = ts.train.select(vector_to_array("features").alias("a")).select(
            *[F.avg(F.col("a")[i]).alias(f) for i, f in enumerate(FEATURE_COLUMNS)]
        ).first()
        return treeshap.linear_shap(
            rows, FEATURE_COLUMNS, list(model.coefficients.toArray()), float(model.intercept), [float(means[f]) for f in FEATURE_COLUMNS]
        )
    if kind == "TreeEnsemble":
        paths, base = treeshap.leaf_paths(model.nodes, "ensemble", [])
        return treeshap.explain_rows(rows, FEATURE_COLUMNS, paths, base)
    nodes = treeshap.read_nodes(ts.spark, path)
    if kind == "GBTClassificationModel":
        paths, base = treeshap.leaf_paths(nodes, "boosted", list(model.treeWeights))
    else:
        paths, base = treeshap.leaf_paths(nodes, "forest", [])
    return treeshap.explain_rows(rows, FEATURE_COLUMNS, paths, base)


def tree_shap(spark: SparkSession, data_dir: str, whole: bool = False, model_name: str | None = None) -> DataFrame:
    """Shapley values of the named model, by default a tree model, on the seeded 2,000-row test sample (or the whole test split)."""
    ts, name, model = _chosen_tree(spark, data_dir, model_name)
    return shap_of(ts, ts.store.path(name), model, explained_rows(ts, whole))


def shap_importance_of(shap: DataFrame) -> DataFrame:
    per = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # One row per feature.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("mean_abs_shap"), _feature_order())
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap").orderBy("rank")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_importance_of(tree_shap(spark, data_dir))


def shap_direction_of(shap: DataFrame) -> DataFrame:
    per = shap.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.covar_samp(F.when(F.col("value").isNotNull(), F.col("value")), F.when(F.col("value").isNotNull(), F.col("shap"))).alias("covariance"),
    )
    return per.select(
        "feature",
        "n",
        F.when(F.col("n") >= 2, F.col("covariance")).alias("covariance"),
        F.when(F.col("covariance") > 0, "raises").when(F.col("covariance") < 0, "lowers").otherwise("none").alias("direction"),
    ).orderBy(_feature_order())


def shap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_direction_of(tree_shap(spark, data_dir))


def explain_model(spark: SparkSession, data_dir: str, model_name: str | None = None, n: int = SAMPLE_SIZE) -> DataFrame:
    """Importance and mean |SHAP| of every feature for the named or chosen model on ``n`` test rows, with their ranks.

    Writes the importances as CSV in rank order with top-10 and top-15 views and
    keeps the per-row Shapley values of the sample.
    """
    ts, name, model = _chosen(spark, data_dir, model_name)
    imp = importance_table(spark, model)
    reports = ts.reports()
    if imp.take(1):
        ordered = imp.orderBy("rank")
        sinks.write_csv(ordered.select("feature", "importance"), f"{reports}/feature_importance", single_file=True)
        sinks.write_csv(ordered.where("rank <= 10").select("feature", "importance"), f"{reports}/feature_importance_top10", single_file=True)
        sinks.write_csv(ordered.where("rank <= 15").select("feature", "importance"), f"{reports}/feature_importance_top15", single_file=True)
    stored = sinks.write_parquet(shap_of(ts, ts.store.path(name), model, explained_rows(ts, n=n)), f"{reports}/shap_values")
    mean_abs = shap_importance_of(stored).select("feature", "mean_abs_shap")

    def rank_by(column: str):
        # One row per feature; equal values rank by name.
        place = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last(column), "feature"))
        return F.when(F.col(column).isNotNull(), place.cast("int"))

    features = spark.createDataFrame([(f,) for f in FEATURE_COLUMNS], "feature string")
    return (
        features.join(imp.select("feature", "importance"), "feature", "left")
        .join(mean_abs, "feature", "left")
        .select(
            "feature",
            "importance",
            rank_by("importance").alias("importance_rank"),
            "mean_abs_shap",
            rank_by("mean_abs_shap").alias("shap_rank"),
        )
        .orderBy(_feature_order())
    )


def _v_ranking(df: DataFrame, method: str, order_col: str) -> DataFrame:
    only_v = df.where(F.col("feature").isin(*V_COLUMNS))
    order = F.array_position(F.array(*[F.lit(f) for f in V_COLUMNS]), F.col("feature"))
    # At most 28 rows.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last(order_col), order)
    return only_v.select(F.lit(method).alias("method"), "feature", F.row_number().over(w).alias("r"))


def ranking_agreement(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k overlap and Jaccard index for each pair of feature rankings."""
    raw = transactions(spark, data_dir)
    sep = profile.separation_scores(raw, top=None)
    corr = profile.label_correlation(raw, top=None).withColumn("abs_corr", F.abs("corr"))
    ts, name, model = _chosen_tree(spark, data_dir, None)
    imp = importance_table(spark, model)
    shap = shap_importance_of(shap_of(ts, ts.store.path(name), model, explained_rows(ts)))
    rankings = (
        _v_ranking(sep, "separation", "score")
        .unionByName(_v_ranking(corr, "label_correlation", "abs_corr"))
        .unionByName(_v_ranking(imp, "importance", "importance"))
        .unionByName(_v_ranking(shap, "shap", "mean_abs_shap"))
    )
    top = rankings.where(F.col("r") <= k)
    methods = ["separation", "label_correlation", "importance", "shap"]
    pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(methods) for b in methods[i + 1 :]], "method_a string, method_b string"
    )
    present = rankings.select("method").distinct()
    a = top.select(F.col("method").alias("method_a"), "feature")
    b = top.select(F.col("method").alias("method_b"), "feature")
    overlap = a.join(b, "feature").groupBy("method_a", "method_b").agg(F.count(F.lit(1)).alias("overlap"))
    out = (
        pairs.join(present.select(F.col("method").alias("method_a")), "method_a", "left_semi")
        .join(present.select(F.col("method").alias("method_b")), "method_b", "left_semi")
        .join(overlap, ["method_a", "method_b"], "left")
        .select(
            "method_a",
            "method_b",
            F.lit(k).cast("int").alias("k"),
            F.coalesce("overlap", F.lit(0)).cast("int").alias("overlap"),
        )
    )
    order = F.array_position(F.array(*[F.lit(m) for m in methods]), F.col("method_a")) * 10 + F.array_position(
        F.array(*[F.lit(m) for m in methods]), F.col("method_b")
    )
    return out.withColumn("jaccard", F.col("overlap") / (2 * F.col("k") - F.col("overlap"))).orderBy(order)
