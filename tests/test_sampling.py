"""Split, folds, undersampling and samples keep their exact quotas and laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rarefind.operators import sampling
from rarefind.plans import preparation


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 284315, 1: 492}, 56962) == {0: 56864, 1: 98}
    assert sum(sampling.largest_remainder_quotas({0: 7, 1: 2, 2: 1}, 3).values()) == 3


@pytest.fixture(scope="module")
def valid(spark, data_root):
    return preparation.valid_rows(preparation.transactions(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_stratified_split_quotas(spark, valid):
    split = sampling.stratified_split(valid)
    counts = {r["Class"]: r["n"] for r in valid.groupBy("Class").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    quotas = sampling.largest_remainder_quotas(counts, -(-n // 5))
    test = {r["Class"]: r["n"] for r in split.where("split = 'test'").groupBy("Class").agg(F.count("*").alias("n")).collect()}
    assert test == {c: q for c, q in quotas.items() if q}
    assert split.count() == n


def test_split_is_reproducible_and_partition_independent(spark, valid):
    def test_rows(df):
        rows = sampling.stratified_split(df).where("split = 'test'").select("txn_id", "Amount").collect()
        return sorted((r.txn_id, r.Amount if r.Amount is not None else -9) for r in rows)

    assert test_rows(valid.repartition(1)) == test_rows(valid.repartition(5))


def test_folds_are_balanced_per_class(spark, valid):
    folds = sampling.stratified_folds(valid, k=5)
    sizes = folds.groupBy("Class", "fold").count().collect()
    per_class = {}
    for r in sizes:
        per_class.setdefault(r["Class"], []).append(r["count"])
    for c, s in per_class.items():
        assert max(s) - min(s) <= 1
    assert folds.count() == valid.count()


def test_undersample_balances_classes(spark, valid):
    out = sampling.random_undersample(valid)
    counts = {r["Class"]: r["count"] for r in out.groupBy("Class").count().collect()}
    n_min = min(r["count"] for r in valid.groupBy("Class").count().collect())
    assert counts == {0: n_min, 1: n_min}


def test_sample_rows_exact_size(spark, valid):
    assert sampling.sample_rows(valid, n=100).count() == 100
    assert sampling.sample_rows(valid, n=10**9).count() == valid.count()


def test_weights(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(8, 1), (9, 1)], "txn_id long, Class int")
    w = {r["Class"]: r["weight"] for r in sampling.balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}
    assert sampling.scale_pos_weight(df).first()["pos_weight"] == 4.0


def test_dedupe_counts_copies(spark):
    rows = [(1, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0), (4, 2.0, 0)]
    df = spark.createDataFrame(rows, "txn_id long, Amount double, Class int").withColumn("merchant_id", F.lit(5).cast("long"))
    out = sampling.dedupe_transactions(df, content=["Amount", "Class"]).orderBy("Amount").collect()
    assert [(r.txn_id, r.copies) for r in out] == [(1, 3), (4, 1)]


def test_split_summary_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {r.split: r for r in preparation.split_summary(spark, data_dir).collect()}
    valid = preparation.valid_rows(preparation.transactions(spark, data_dir))
    assert rows["test"].rows_before + rows["train"].rows_before == valid.count()
    for r in rows.values():
        assert r.rows_kept == r.rows_before - r.duplicates_dropped
        assert r.positives_kept <= r.positives_before
    kept = preparation.prepare_splits(spark, data_dir)
    counts = {r.split: r["count"] for r in kept.groupBy("split").count().collect()}
    assert counts == {s: rows[s].rows_kept for s in rows}
    content = [c for c in kept.columns if c not in ("txn_id", "merchant_id")]
    assert kept.groupBy(*content).count().where("count > 1").count() == 0


def test_cross_split_copies_agree_with_the_summary(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    copies = preparation.cross_split_copies(spark, data_dir).collect()
    summary = preparation.split_summary(spark, data_dir).collect()
    assert sum(r.shared_contents for r in copies) == summary[0].shared_contents
    for r in copies:
        assert r.train_copies >= r.shared_contents and r.test_copies >= r.shared_contents
