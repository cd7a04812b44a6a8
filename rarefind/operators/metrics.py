"""Evaluation metrics over a table of scores ``(model, label, score)``.

One job evaluates any number of models: every metric is a grouped aggregate over
the rows of each model.  Threshold-free metrics (average precision, ROC-AUC, the
precision-recall curve, the best-F1 threshold) come from one sweep: rows are
collapsed to one row per (model, distinct score) with positive and negative
counts, and running totals in descending score order are taken with the bounded
windows of :func:`rarefind.operators.ranking.cumulative_desc`.

Rows whose label is not 0 or 1, or whose score is NULL or NaN, are left out;
every other row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.operators.ranking import cumulative_desc

DEFAULT_CUT = 0.5
SERVED_THRESHOLD = 0.5490231514
F1_EPSILON = 1e-12


def clean_scores(df: DataFrame, model: str = "model", label: str = "label", score: str = "score", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows with a 0/1 label and a real score, as ``(model, label, score)`` and the columns ``keep``."""
    return df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score)).select(
        F.col(model).alias("model"), F.col(label).cast("int").alias("label"), F.col(score).cast("double").alias("score"), *keep
    )


def _predicted(threshold: float, rule: str):
    if rule == "gt":
        return F.col("score") > F.lit(float(threshold))
    if rule == "ge":
        return F.col("score") >= F.lit(float(threshold))
    raise ValueError(f"rule must be 'gt' or 'ge', not {rule!r}")


def _ratio(num, den):
    """num / den, or 0 when den is 0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scores: DataFrame, threshold: float = DEFAULT_CUT, rule: str = "gt") -> DataFrame:
    """tp, fp, fn, tn per model; positive when ``score > t`` ('gt') or ``score >= t`` ('ge')."""
    pred = _predicted(threshold, rule)
    pos = F.col("label") == 1
    return scores.groupBy("model").agg(
        F.lit(float(threshold)).alias("threshold"),
        F.lit(rule).alias("rule"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def _prf(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumn("precision", _ratio(tp, tp + fp)).withColumn("recall", _ratio(tp, tp + fn)).withColumn(
        "f1", _ratio(2 * tp, 2 * tp + fp + fn)
    )


def precision_recall_f1(scores: DataFrame, threshold: float = DEFAULT_CUT, rule: str = "gt") -> DataFrame:
    """Precision, recall and F1 of the positive class per model; 0 when a denominator is 0."""
    return _prf(confusion_counts(scores, threshold, rule)).select("model", "tp", "fp", "fn", "precision", "recall", "f1")


def accuracy(scores: DataFrame, threshold: float = DEFAULT_CUT) -> DataFrame:
    """Share of correctly labelled rows per model at ``score > threshold``."""
    c = confusion_counts(scores, threshold, "gt")
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(
        "model",
        rows.alias("rows"),
        (F.col("tp") + F.col("tn")).alias("correct"),
        ((F.col("tp") + F.col("tn")) / rows).alias("accuracy"),
    )


def score_sweep(scores: DataFrame) -> DataFrame:
    """One row per (model, distinct score): pos, neg, cum_pos and cum_neg (rows with score >= s), P and N."""
    per_score = scores.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    swept = cumulative_desc(per_score, "model", "score", ["pos", "neg"])
    totals = per_score.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # totals has one row per model.
    return swept.join(F.broadcast(totals), "model")


def pr_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall of ``score >= s`` at every distinct score, plus the end point."""
    sw = score_sweep(scores)
    points = sw.select(
        "model",
        F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
    )
    ends = scores.select("model").distinct().select(
        "model",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """positives, negatives, average precision (step-wise PR-AUC) and ROC-AUC (ties half) per model."""
    return ranking_metrics_of(score_sweep(scores))


def ranking_metrics_of(sw: DataFrame) -> DataFrame:
    """Average precision and ROC-AUC from a score sweep."""
    precision_k = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    above = F.col("cum_pos") - F.col("pos")
    return sw.groupBy("model").agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("pos") * precision_k).alias("_ap"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_auc"),
    ).select(
        "model",
        "positives",
        "negatives",
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).alias("average_precision"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_auc") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def average_precision(scores: DataFrame) -> DataFrame:
    return ranking_metrics(scores).select("model", "positives", "average_precision")


def roc_auc(scores: DataFrame) -> DataFrame:
    return ranking_metrics(scores).select("model", "positives", "negatives", "roc_auc")


def best_threshold(scores: DataFrame) -> DataFrame:
    """Per model with a positive: the distinct score maximising 2PR/(P+R+1e-12), ties to the lowest."""
    return best_threshold_of(score_sweep(scores))


def best_threshold_of(sweep: DataFrame) -> DataFrame:
    """The best-F1 threshold per model from a score sweep."""
    sw = sweep.where(F.col("P") > 0)
    p = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    r = F.col("cum_pos") / F.col("P")
    cand = sw.select("model", F.col("score").alias("threshold"), p.alias("precision"), r.alias("recall")).withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    )
    best = cand.groupBy("model").agg(
        F.max_by(
            F.struct("threshold", "precision", "recall", "f1"), F.struct(F.col("f1"), (-F.col("threshold")).alias("t"))
        ).alias("b")
    )
    return best.select("model", "b.threshold", "b.precision", "b.recall", "b.f1")


def _ranked_by_pr_auc(df: DataFrame) -> DataFrame:
    # One row per model: a tiny window.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("pr_auc"), "model")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def model_report(scores: DataFrame) -> DataFrame:
    """All ranking metrics per model, with its best-F1 threshold and the scores there, ranked by PR-AUC."""
    cut = _prf(confusion_counts(scores)).select(
        "model",
        ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))).alias("accuracy"),
        "precision",
        "recall",
        "f1",
    )
    sweep = score_sweep(scores)
    rank = ranking_metrics_of(sweep).select("model", F.col("average_precision").alias("pr_auc"), "roc_auc")
    best = best_threshold_of(sweep).select(
        "model",
        F.col("threshold").alias("best_threshold"),
        F.col("precision").alias("precision_at_best"),
        F.col("recall").alias("recall_at_best"),
        F.col("f1").alias("f1_at_best"),
    )
    out = _ranked_by_pr_auc(cut.join(rank, "model").join(best, "model", "left"))
    return out.select(
        "rank", "model", "accuracy", "precision", "recall", "f1", "pr_auc", "roc_auc",
        "best_threshold", "precision_at_best", "recall_at_best", "f1_at_best",
    ).orderBy("rank")


def leaderboard(scores: DataFrame, decimals: int = 4) -> DataFrame:
    """One row per model ranked by unrounded PR-AUC, every metric then rounded half-to-even."""
    rep = model_report(scores)
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
    return rep.select("rank", "model", *[F.bround(m, decimals).alias(m) for m in metrics]).orderBy("rank")


def select_model(scores: DataFrame, wanted: str = "boosted_tuned") -> DataFrame:
    """The requested model if it has scores, otherwise the leader by PR-AUC."""
    ranked = _ranked_by_pr_auc(ranking_metrics(scores).select("model", F.col("average_precision").alias("pr_auc")))
    pick = F.when(F.col("model") == wanted, 0).otherwise(1)
    # At most one row per model reaches this top-1.
    return (
        ranked.orderBy(pick, "rank")
        .limit(1)
        .select("model", "pr_auc", F.when(F.col("model") == wanted, "requested").otherwise("leader").alias("chosen_by"))
    )


def tuned_vs_baseline(scores: DataFrame, tuned: str = "boosted_tuned", baseline: str = "boosted_trees") -> DataFrame:
    """Tuned and baseline metrics side by side with the PR-AUC gain."""
    pair = scores.where(F.col("model").isin(tuned, baseline))
    m = ranking_metrics(pair).join(precision_recall_f1(pair).select("model", "f1"), "model")
    wide = m.agg(
        *[
            F.max(F.when(F.col("model") == name, F.col(src))).alias(f"{side}_{dst}")
            for side, name in (("tuned", tuned), ("baseline", baseline))
            for src, dst in (("average_precision", "pr_auc"), ("roc_auc", "roc_auc"), ("f1", "f1"))
        ]
    )
    return wide.select(
        F.lit(tuned).alias("tuned_model"),
        F.lit(baseline).alias("baseline_model"),
        "tuned_pr_auc",
        "baseline_pr_auc",
        (F.col("tuned_pr_auc") - F.col("baseline_pr_auc")).alias("pr_auc_gain"),
        "tuned_roc_auc",
        "baseline_roc_auc",
        "tuned_f1",
        "baseline_f1",
    )


def metrics_at_threshold(scores: DataFrame, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Precision, recall and F1 per model with the serving rule ``score >= threshold``."""
    return precision_recall_f1(scores, threshold, "ge")
