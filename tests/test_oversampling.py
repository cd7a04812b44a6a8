"""Exact neighbours match brute force; SMOTE rows lie on minority segments."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarefind.operators import oversampling
from rarefind.operators.oversampling import nearest_neighbours, smote

FEATURES = ["f0", "f1", "f2"]


def _points(spark, n, seed=0, dup=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(2)
    x = np.vstack([x, np.repeat(x[:1], dup, axis=0)])  # identical points count as others
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double"), x


@pytest.mark.parametrize("n", [30, 400])
def test_exact_neighbours_match_brute_force(spark, n):
    df, x = _points(spark, n)
    got = nearest_neighbours(df, "id", FEATURES, k=5).toPandas()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(len(x)):
        order = sorted(range(len(x)), key=lambda j: (d[i, j], j))[:5]
        have = got[got.id == i].sort_values("neighbour_rank")
        assert have.neighbour_id.tolist() == order
        assert np.allclose(have.distance.to_numpy(), d[i, order])


def test_approximate_neighbours_are_other_points(spark):
    df, x = _points(spark, 400, seed=3)
    got = nearest_neighbours(df, "id", FEATURES, k=5, exact=False).toPandas()
    assert (got.id != got.neighbour_id).all()
    assert got.groupby("id").size().max() <= 5


def test_smote_balances_and_stays_on_segments(spark):
    rng = np.random.default_rng(1)
    maj = [(i, 0, *map(float, rng.normal(size=3))) for i in range(60)]
    mino = [(100 + i, 1, *map(float, rng.normal(loc=3, size=3))) for i in range(9)]
    df = spark.createDataFrame(maj + mino, "txn_id long, Class int, f0 double, f1 double, f2 double")
    df = df.withColumn("_row", F.col("txn_id"))
    out = smote(df, FEATURES).toPandas()
    counts = out.groupby("Class").size().to_dict()
    assert counts == {0: 60, 1: 60}
    assert out[out.synthetic].txn_id.isna().all()
    minority = np.array([r[2:] for r in mino])
    d = np.sqrt(((minority[:, None, :] - minority[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    near = [set(np.argsort(d[i], kind="stable")[:5]) for i in range(len(minority))]
    for s in out[out.synthetic][FEATURES].to_numpy():
        ok = False
        for i in range(len(minority)):
            for j in near[i]:
                seg = minority[j] - minority[i]
                u = np.dot(s - minority[i], seg) / np.dot(seg, seg)
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(minority[i] + u * seg, s, atol=1e-9):
                    ok = True
        assert ok


def test_smote_needs_enough_minority_rows(spark):
    df = spark.createDataFrame([(i, int(i < 3), 0.0, 0.0, float(i)) for i in range(20)], "_row long, Class int, f0 double, f1 double, f2 double")
    with pytest.raises(ValueError):
        smote(df.withColumn("txn_id", F.col("_row")), FEATURES)


@pytest.mark.parametrize("n", [1500, 8000])
def test_approximate_neighbours_recall(spark, n):
    # Clustered 30-dimensional points, like the minority class of scaled transactions.
    rng = np.random.default_rng(0)
    d = 30
    centres = rng.normal(scale=3, size=(8, d))
    x = centres[rng.integers(0, 8, n)] + rng.normal(size=(n, d))
    cols = [f"g{i}" for i in range(d)]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, " + ", ".join(f"{c} double" for c in cols))
    got = nearest_neighbours(df, "id", cols, k=5, exact=False).toPandas()
    dist = (x * x).sum(1)[:, None] + (x * x).sum(1) - 2 * x @ x.T
    np.fill_diagonal(dist, np.inf)
    true = {i: set(near) for i, near in enumerate(np.argpartition(dist, 5, axis=1)[:, :5])}
    assert len(got) == 5 * n
    recall = np.mean([nid in true[i] for i, nid in zip(got.id, got.neighbour_id)])
    assert recall >= 0.9


def test_exact_neighbours_take_blocks_copies_and_ties(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "BLOCK", 40)
    rng = np.random.default_rng(7)
    # A grid has many equal distances; one point has more copies than neighbours are asked for, and one lies far away.
    x = np.vstack([rng.integers(0, 4, (150, 3)), np.repeat([[1, 1, 1]], 9, axis=0), [[10**6, 0, 0]]]).astype(float)
    order = rng.permutation(len(x))
    rows = [(i, int(t), *map(float, r)) for i, (t, r) in enumerate(zip(order, x))]
    df = spark.createDataFrame(rows, "id long, t long, f0 double, f1 double, f2 double")
    got = nearest_neighbours(df, "id", FEATURES, k=5, tiebreak=["t"]).toPandas().sort_values(["id", "neighbour_rank"])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    expected = [j for i in range(len(x)) for j in sorted(range(len(x)), key=lambda j: (d[i, j], order[j]))[:5]]
    assert got.neighbour_id.tolist() == expected
