"""Random search for the boosted model, scored by cross-validated average precision.

Candidates are drawn with a seeded generator from the search space below (integer
ranges exclude their upper bound; real ranges are closed).  Each candidate is fitted
on k - 1 stratified folds of the train split and scored by average precision on the
held-out fold.  Fits are independent Spark jobs submitted from a thread pool, so
they run concurrently on the cluster; each one's score is stored when it ends, and a search that was
stopped resumes with the others.  The best mean score wins (ties to the lower
candidate number) and is refitted on all of train.

Mapping to MLlib's booster: ``n_estimators -> maxIter``, ``max_depth -> maxDepth``,
``learning_rate -> stepSize``, ``subsample -> subsamplingRate``,
``colsample_bytree -> featureSubsetStrategy`` (a fraction, drawn per node rather
than per tree), ``min_child_weight -> minWeightFractionPerNode = value / total weight``
and ``gamma -> minInfoGain = gamma / total weight``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import TRANSACTION_COLUMNS
from rarefind.operators import metrics, models, sampling
from rarefind.plans.training import BEST, TrainingSet, _materialise, ensure_model, few_partitions, score_test
from rarefind.session import new_run_id
from rarefind.sources import sinks

SEED = 42

# Search space: (name, kind, low, high); integers draw from [low, high), reals from [low, high].
SEARCH_SPACE = [
    ("n_estimators", "int", 100, 500),
    ("max_depth", "int", 3, 10),
    ("learning_rate", "real", 0.01, 0.30),
    ("subsample", "real", 0.6, 1.0),
    ("colsample_bytree", "real", 0.6, 1.0),
    ("min_child_weight", "int", 1, 10),
    ("gamma", "real", 0.0, 0.5),
]


def draw_candidates(n: int = 30, seed: int = SEED) -> list[dict]:
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        cand = {}
        for name, kind, lo, hi in SEARCH_SPACE:
            cand[name] = int(rng.integers(lo, hi)) if kind == "int" else float(rng.uniform(lo, hi))
        out.append(cand)
    return out


def booster_for(cand: dict, total_weight: float):
    return models.boosted_trees(
        rounds=cand["n_estimators"],
        max_depth=cand["max_depth"],
        step=cand["learning_rate"],
        subsample=cand["subsample"],
        feature_fraction=cand["colsample_bytree"],
        # A node of half the weight or more cannot be split, which MLlib expresses as a share below a half.
        min_weight_fraction=min(np.nextafter(0.5, 0), cand["min_child_weight"] / total_weight),
        min_info_gain=cand["gamma"] / total_weight,
    )


def folded_train(ts: TrainingSet, k: int, seed: int) -> DataFrame:
    """Scaled train features with a stratified fold, stored once."""
    folds = sampling.stratified_folds(ts.train_rows.select(*TRANSACTION_COLUMNS), k=k, seed=seed)
    feats = ts.scaler.transform(folds).select(
        "txn_id", "Class", "fold", "features", F.col("Class").cast("double").alias("label")
    )
    return _materialise(sampling.positive_weights(feats), f"{ts.base}/features/{new_run_id()}/train_folds_{k}")


def average_precision_of(model, rows: DataFrame) -> float | None:
    scored = models.positive_probability(model, rows, ["Class"]).select(
        F.lit("m").alias("model"), F.col("Class").alias("label"), F.col("probability").alias("score")
    )
    row = metrics.average_precision(metrics.clean_scores(scored)).first()
    return None if row is None or row["average_precision"] is None else float(row["average_precision"])


def search(ts: TrainingSet, n_candidates: int = 30, k: int = 5, seed: int = SEED, parallelism: int = 8) -> list[dict]:
    """Score every candidate on every fold; one dictionary per candidate, the best one marked as chosen.

    The score of each fit is stored as soon as the fit ends, and a search that was stopped goes on with the fits that are
    missing. Folds, candidates and fits are the same in every run of one input, scaler and seed.
    """
    key = {"input": ts.store.stamp, "scaler": ts.store.path("scaler"), "folds": k, "seed": seed}
    index = f"{ts.base}/search/fits"
    scores = {
        (e["candidate"], e["fold"]): e["score"]
        for e in sinks.read_entries(ts.spark, index)
        if all(e.get(field) == value for field, value in key.items())
    }
    jobs = [(ci, f) for ci in range(n_candidates) for f in range(k) if (ci, f) not in scores]
    cands = draw_candidates(n_candidates, seed)
    if jobs:
        data = folded_train(ts, k, seed)
        total = float(data.agg(F.sum("weight")).first()[0])

        def run(job):
            ci, fold = job
            model = booster_for(cands[ci], total).fit(few_partitions(data.where(F.col("fold") != fold)))
            score = average_precision_of(model, data.where(F.col("fold") == fold))
            sinks.append_entry(ts.spark, index, {**key, "candidate": ci, "fold": fold, "score": score})
            return score

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores |= dict(zip(jobs, pool.map(run, jobs)))
    rows = []
    for ci, cand in enumerate(cands):
        fold_scores = [scores[(ci, f)] for f in range(k)]
        valid = [s for s in fold_scores if s is not None]
        rows.append({"candidate": ci, **cand, "fold_scores": fold_scores, "mean_score": float(np.mean(valid)) if valid else None})
    best = max((r for r in rows if r["mean_score"] is not None), key=lambda r: (r["mean_score"], -r["candidate"]), default=None)
    for r in rows:
        r["chosen"] = best is not None and r["candidate"] == best["candidate"]
    return rows


SEARCH_SCHEMA = (
    "candidate int, n_estimators int, max_depth int, learning_rate double, subsample double, "
    "colsample_bytree double, min_child_weight int, gamma double, fold_scores array<double>, "
    "mean_score double, chosen boolean"
)


def stored_search(ts: TrainingSet, n_candidates: int, k: int, seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """The search result of this input and budget, running the search when none is stored.

    The search is deterministic for a given input, scaler, seed and budget, so its
    table (one row per candidate) is stored once and reused by the tuning job.
    """
    index = f"{ts.base}/search/index"
    key = {"input": ts.store.stamp, "scaler": ts.store.info("scaler").get("train_features"),
           "candidates": n_candidates, "folds": k, "seed": seed}
    matching = [e for e in sinks.read_entries(ts.spark, index) if all(e.get(f) == v for f, v in key.items())]
    if matching:
        return ts.spark.read.parquet(matching[-1]["path"])
    rows = search(ts, n_candidates, k, seed=seed, parallelism=parallelism)
    cols = [c.split()[0] for c in SEARCH_SCHEMA.split(", ")]
    table = ts.spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SEARCH_SCHEMA)
    path = f"{ts.base}/search/{new_run_id()}"
    stored = sinks.write_parquet(table, path)
    sinks.append_entry(ts.spark, index, {**key, "path": path})
    return stored


def random_search_cv(spark: SparkSession, data_dir: str, n_candidates: int = 30, k: int = 5, parallelism: int = 8) -> DataFrame:
    """One row per candidate: parameters, per-fold average precision, mean and the chosen flag."""
    return stored_search(TrainingSet(spark, data_dir), n_candidates, k, parallelism=parallelism).orderBy("candidate")


def tune_boosted_trees(spark: SparkSession, data_dir: str, n_candidates: int = 30, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Search, refit the winner on all of train, compare with the stored baseline booster on test.

    Writes ``reports/<run>/best_params.json`` and ``reports/<run>/tuning_metrics.json`` and stores
    the refitted model as ``boosted_tuned`` and as the best model.
    """
    ts = TrainingSet(spark, data_dir)
    # One row per candidate.
    best = stored_search(ts, n_candidates, k, parallelism=parallelism).where("chosen").first().asDict()
    params = {name: best[name] for name, *_ in SEARCH_SPACE}
    train = ts.weighted_train("positive")
    total = float(train.agg(F.sum("weight")).first()[0])
    tuned = booster_for(params, total).fit(train)
    ts.store.save("boosted_tuned", tuned)
    ts.store.save(BEST, tuned, alias_of="boosted_tuned", tuned=True)
    test_ap = average_precision_of(tuned, ts.test)
    baseline_ap = None
    if ts.store.has("boosted_trees"):
        baseline_ap = average_precision_of(ts.store.load("boosted_trees"), ts.test)
    reports = ts.reports()
    sinks.write_json_document(spark, params, f"{reports}/best_params.json")
    both = score_test(ts, tuned, "boosted_tuned")
    if ts.store.has("boosted_trees"):
        both = both.unionByName(score_test(ts, ensure_model(ts, "boosted_trees"), "boosted_trees"))
    report = metrics.model_report(metrics.clean_scores(both, label="Class", score="probability"))
    # One row per compared model.
    sinks.write_json_document(spark, [r.asDict() for r in report.collect()], f"{reports}/tuning_metrics.json")
    gain = None if baseline_ap is None or test_ap is None else test_ap - baseline_ap
    schema = (
        "n_estimators int, max_depth int, learning_rate double, subsample double, colsample_bytree double, "
        "min_child_weight int, gamma double, cv_average_precision double, test_pr_auc double, "
        "baseline_pr_auc double, pr_auc_gain double"
    )
    row = (*[params[n] for n, *_ in SEARCH_SPACE], best["mean_score"], test_ap, baseline_ap, gain)
    return spark.createDataFrame([row], schema)
