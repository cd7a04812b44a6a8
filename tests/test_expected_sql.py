"""Each job with expected-result SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from rarefind.plans import exploration, ingest, monitoring, preparation, score_evaluation
from tests.helpers import assert_same_rows, duck, rows_of_duck

CASES = {
    "table_profile": (exploration.table_profile, exploration.TABLE_PROFILE_SQL, False),
    "missing_summary": (exploration.missing_summary, exploration.MISSING_SUMMARY_SQL, True),
    "duplicate_count": (exploration.duplicate_count, exploration.DUPLICATE_COUNT_SQL, False),
    "duplicate_rows": (exploration.duplicate_rows, exploration.DUPLICATE_ROWS_SQL, True),
    "describe_amount": (exploration.describe_amount, exploration.DESCRIBE_AMOUNT_SQL, False),
    "describe_by_class": (exploration.describe_by_class, exploration.DESCRIBE_BY_CLASS_SQL, True),
    "iqr_outliers": (exploration.iqr_outliers, exploration.IQR_OUTLIERS_SQL, False),
    "class_distribution": (exploration.class_distribution, exploration.CLASS_DISTRIBUTION_SQL, True),
    "histogram_by_class": (exploration.histogram_by_class, exploration.HISTOGRAM_BY_CLASS_SQL, True),
    "box_stats": (exploration.box_stats, exploration.BOX_STATS_SQL, True),
    "separation_scores": (exploration.separation_scores, exploration.SEPARATION_SCORES_SQL, True),
    "label_correlation": (exploration.label_correlation, exploration.LABEL_CORRELATION_SQL, True),
    "class_rate_by_hour": (exploration.class_rate_by_hour, exploration.CLASS_RATE_BY_HOUR_SQL, True),
    "correlation_matrix": (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL, False),
    "merchant_risk_profile": (exploration.merchant_risk_profile, exploration.MERCHANT_RISK_PROFILE_SQL, True),
    "top_feature_box_stats": (exploration.top_feature_box_stats, exploration.TOP_FEATURE_BOX_STATS_SQL, True),
    "data_understanding_report": (exploration.data_understanding_report, exploration.DATA_UNDERSTANDING_REPORT_SQL, True),
    "fraud_value_report": (monitoring.fraud_value_report, monitoring.FRAUD_VALUE_REPORT_SQL, False),
    "model_report": (score_evaluation.model_report, score_evaluation.MODEL_REPORT_SQL, True),
    "select_model": (score_evaluation.select_model, score_evaluation.SELECT_MODEL_SQL, True),
    "tuned_vs_baseline": (score_evaluation.tuned_vs_baseline, score_evaluation.TUNED_VS_BASELINE_SQL, True),
    "robust_scale_features": (preparation.robust_scale_features, preparation.ROBUST_SCALE_FEATURES_SQL, False),
    "accuracy": (score_evaluation.accuracy, score_evaluation.ACCURACY_SQL, False),
    "confusion_counts": (score_evaluation.confusion_counts, score_evaluation.CONFUSION_COUNTS_SQL, False),
    "precision_recall_f1": (score_evaluation.precision_recall_f1, score_evaluation.PRECISION_RECALL_F1_SQL, False),
    "average_precision": (score_evaluation.average_precision, score_evaluation.AVERAGE_PRECISION_SQL, False),
    "roc_auc": (score_evaluation.roc_auc, score_evaluation.ROC_AUC_SQL, False),
    "pr_curve": (score_evaluation.pr_curve, score_evaluation.PR_CURVE_SQL, False),
    "best_threshold": (score_evaluation.best_threshold, score_evaluation.BEST_THRESHOLD_SQL, False),
    "leaderboard": (score_evaluation.leaderboard, score_evaluation.LEADERBOARD_SQL, True),
    "metrics_at_threshold": (score_evaluation.metrics_at_threshold, score_evaluation.METRICS_AT_THRESHOLD_SQL, False),
    "filter_class": (preparation.filter_class, preparation.FILTER_CLASS_SQL, False),
    "derive_features": (preparation.derive_features, preparation.DERIVE_FEATURES_SQL, False),
    "balanced_weights": (preparation.balanced_weights, preparation.BALANCED_WEIGHTS_SQL, False),
    "scale_pos_weight": (preparation.scale_pos_weight, preparation.SCALE_POS_WEIGHT_SQL, False),
    "dedupe_transactions": (preparation.dedupe_transactions, preparation.DEDUPE_TRANSACTIONS_SQL, False),
    "robust_scaler_fit": (preparation.robust_scaler_fit, preparation.ROBUST_SCALER_FIT_SQL, False),
    "validate_transactions": (preparation.validate_transactions, preparation.VALIDATE_TRANSACTIONS_SQL, False),
    "request_retry_summary": (ingest.request_retry_summary, ingest.REQUEST_RETRY_SUMMARY_SQL, True),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql, ordered = CASES[name]
    df = job(spark, data_dir)
    con = duck(data_dir)
    cols, expected = rows_of_duck(con, sql)
    got = df.select(*cols).collect() if set(cols) <= set(df.columns) else df.collect()
    assert_same_rows(got, expected, ordered=ordered, rel=1e-7, abs_tol=1e-9)
