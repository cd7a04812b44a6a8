"""CSV splits round-trip, columns bind by name, and features select by list, prefix or exclusion."""

from __future__ import annotations

import os
import tempfile

import pytest

from rarefind.columns import TRANSACTION_COLUMNS, V_COLUMNS
from rarefind.functions.selection import select_features
from rarefind.plans import preparation
from rarefind.sources import sinks
from rarefind.sources.csv_files import read_transactions_csv


def test_split_csv_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    stored = preparation.prepare_splits(spark, data_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sinks.write_csv(stored, f"{base}/csv", partition_by=["split"])
    back = read_transactions_csv(spark, f"{base}/csv")
    a = sorted(map(tuple, stored.select(*TRANSACTION_COLUMNS, "split").collect()), key=str)
    b = sorted(map(tuple, back.select(*TRANSACTION_COLUMNS, "split").collect()), key=str)
    assert a == b


def test_columns_bind_by_name(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ["Class", "Amount", *reversed(V_COLUMNS), "Time"]
    values = ["1", "12.5", *[str(float(i)) for i in range(28)], "3600"]
    with open(f"{base}/t.csv", "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(values) + "\n")
    row = read_transactions_csv(spark, base).first()
    assert (row.Time, row.Amount, row.Class, row.V28, row.V1, row.txn_id) == (3600.0, 12.5, 1, 0.0, 27.0, None)
    with open(f"{base}/t.csv", "w") as fh:
        fh.write("Time,Amount\n1,2\n")
    with pytest.raises(ValueError, match="V1"):
        read_transactions_csv(spark, base)


def test_select_features(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4)], "txn_id long, V1 double, V2 double, Class int")
    assert select_features(df, columns=["V2", "V1"]).columns == ["V2", "V1"]
    assert select_features(df, prefix="V").columns == ["V1", "V2"]
    assert select_features(df, exclude=["Class"]).columns == ["txn_id", "V1", "V2"]
    with pytest.raises(KeyError):
        select_features(df, columns=["V3"])
