"""Training from uploaded CSV files: what is read depends on the values, not on how files spell them."""

from __future__ import annotations

import glob

import pytest

from rarefind.columns import CONTENT_COLUMNS
from rarefind.operators import models
from rarefind.plans import preparation, training
from rarefind.session import work_dir


def upload(spark, folder, files):
    """Made-up uploads: ``files`` maps names to lists of lines."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/upload_lines.parquet")
    return str(folder)


def values(i: int) -> list[float]:
    fraud = i % 8 == 0
    return [float(60 * i), *[((7 * i + 3 * v) % 11) - 5.0 + 4 * fraud * (v % 2) for v in range(1, 29)], i % 9 + 0.5, int(fraud)]


def quick(name, total):
    return models.logistic_regression(total, max_iter=5) if name == "logistic_regression" else models.decision_tree(max_depth=2)


@pytest.fixture(scope="module")
def records():
    return [values(i) for i in range(80)] + [values(3), values(3)]


def test_all_accepted_rows_train_or_test(spark, records, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "estimator_for", quick)
    header = ",".join(CONTENT_COLUMNS)
    lines = [",".join(map(str, r)) for r in records]
    unusable = ",".join(["1"] * 29 + ["-5", "0"])
    data_dir = upload(
        spark,
        tmp_path,
        {"a.csv": [header, *lines[:50], "1,2", "n/a" + lines[0][3:], unusable], "b.csv": [header, *lines[50:]], "c.csv": [header.lower(), lines[0]]},
    )
    rows = training.train_from_csv(spark, data_dir).collect()
    assert sorted(r.model for r in rows) == sorted(models.MODEL_NAMES)
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    assert 80 <= rows[0].train_rows + rows[0].test_rows <= 82
    assert all(0 <= r.pr_auc <= 1 and 0 <= r.precision <= 1 for r in rows)
    base = work_dir(spark, "uploads", data_dir)
    assert glob.glob(f"{base}/store/stages/boosted_trees/*") and not glob.glob(f"{preparation.pipeline_dir(spark, data_dir)}/store")
    (quarantine,) = glob.glob(f"{base}/splits/*/quarantine")
    assert [r.failed_column for r in spark.read.parquet(quarantine).collect()] == ["Amount"]
    (rejected,) = glob.glob(f"{preparation.pipeline_dir(spark, data_dir)}/uploads/*/quarantine")
    reasons = [r.reason for r in spark.read.parquet(rejected).collect()]
    assert sorted(reasons) == ["bad_value:Time", "field_count", "missing_column:Time"]


def test_spelling_of_files_does_not_matter(spark, records, tmp_path):
    plain = {"a.csv": [",".join(CONTENT_COLUMNS), *[",".join(map(str, r)) for r in records]]}
    order = list(range(len(CONTENT_COLUMNS)))[::-1]
    header = ",".join(f'"{CONTENT_COLUMNS[i]}"' for i in order) + ",Note\r"
    other = {"b.csv": [header, *[",".join(f'"{float(r[i]):.6e}"' for i in order) + ',"a, ""b"""\r' for r in records]]}
    splits = []
    for name, files in (("plain", plain), ("other", other)):
        rows = preparation.stored_splits(spark, upload(spark, tmp_path / name, files), source=training.UPLOADS)
        splits.append(sorted(tuple(r) for r in rows.select(*CONTENT_COLUMNS, "split").collect()))
    assert splits[0] == splits[1]


def test_uploads_without_fraud_still_give_four_models(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "estimator_for", quick)
    clean = [values(i) for i in range(40) if i % 8]
    data_dir = upload(spark, tmp_path, {"a.csv": [",".join(CONTENT_COLUMNS), *[",".join(map(str, r)) for r in clean]]})
    rows = training.train_from_csv(spark, data_dir).collect()
    assert len(rows) == 4 and all(r.pr_auc is None and r.roc_auc is None and r.f1 == 0 for r in rows)
