"""The skew-safe ranking helpers agree with brute-force answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarefind.operators import ranking
from rarefind.operators.ranking import assign_rank_ranges, column_quantiles, cumulative_desc, exact_quantiles


def _rows(spark, n=500, copies=40, seed=1):
    rng = np.random.default_rng(seed)
    data = [(int(i % 3), float(rng.normal())) for i in range(n)]
    # a hot group of identical rows, and some NaN/odd values
    data += [(0, 0.5)] * copies + [(1, float("nan"))] * 3 + [(2, -0.0)] * 2
    return spark.createDataFrame(data, "g int, x double")


def test_rank_ranges_match_a_plain_ranking(spark):
    df = _rows(spark).withColumn("key", F.xxhash64(F.lit(7), F.col("g"), F.col("x")))
    cuts = {0: [10, 60, 60, 100], 1: [0, 5], 2: [1000]}

    def make_cuts(totals):
        return spark.createDataFrame([(g, c) for g, c in cuts.items()], "g int, cuts array<bigint>")

    got = assign_rank_ranges(df, "g", "key", make_cuts, "r", bucket_bits=3).toPandas()
    assert len(got) == df.count()
    pdf = df.toPandas()
    pdf["ukey"] = pdf["key"].astype("uint64")
    pdf = pdf.sort_values(["g", "ukey", "x"], kind="mergesort")
    pdf["rank"] = pdf.groupby("g").cumcount()
    pdf["r"] = [sum(c <= r for c in cuts[g]) for g, r in zip(pdf["g"], pdf["rank"])]
    want = pdf.groupby(["g", "r"]).size()
    have = got.groupby(["g", "r"]).size()
    assert want.to_dict() == have.to_dict()
    # rows are preserved as a multiset
    a = sorted(map(tuple, got[["g", "x"]].fillna(99).to_numpy().tolist()))
    b = sorted(map(tuple, pdf[["g", "x"]].fillna(99).to_numpy().tolist()))
    assert a == b


def test_rank_ranges_do_not_depend_on_partitioning(spark):
    base = _rows(spark, n=300).withColumn("key", F.xxhash64(F.lit(3), F.col("g"), F.col("x")))

    def make_cuts(totals):
        return totals.select("g", F.array((F.col("n") / 3).cast("bigint")).alias("cuts"))

    def chosen(df):
        out = assign_rank_ranges(df, "g", "key", make_cuts, "r").where("r = 0").select("g", "x").toPandas()
        return sorted(map(tuple, out.fillna(99).to_numpy().tolist()))

    assert chosen(base.repartition(1)) == chosen(base.repartition(7))


def test_exact_quantiles_interpolate_like_numpy(spark):
    df = _rows(spark, n=2000)
    got = exact_quantiles(
        df, ["g"], "x", [0.0, 0.25, 0.5, 0.75, 1.0], accuracy=50
    ).toPandas()
    pdf = df.toPandas().dropna()
    for (g, p), v in got.set_index(["g", "p"])["value"].items():
        want = float(np.quantile(pdf[pdf.g == g].x.to_numpy(), p, method="linear"))
        assert abs(v - want) < 1e-12, (g, p, v, want)


def test_exact_quantiles_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = {r.p: r.value for r in exact_quantiles(df, [], "x", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_cumulative_desc_matches_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"m": rng.integers(0, 3, 800), "s": rng.integers(0, 300, 800) / 7.0, "v": rng.integers(0, 5, 800)})
    pdf = pdf.groupby(["m", "s"], as_index=False)["v"].sum()
    df = spark.createDataFrame(pdf)
    got = cumulative_desc(df, "m", "s", ["v"]).toPandas().sort_values(["m", "s"])
    pdf = pdf.sort_values(["m", "s"], ascending=[True, False])
    pdf["cum_v"] = pdf.groupby("m")["v"].cumsum()
    want = pdf.sort_values(["m", "s"])
    assert got["cum_v"].tolist() == want["cum_v"].tolist()


def test_exact_quantiles_without_broadcast(spark):
    df = _rows(spark, n=600)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = exact_quantiles(df, ["g"], "x", [0.1, 0.5, 0.9], accuracy=20).toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    pdf = df.toPandas().dropna()
    for (g, p), v in got.set_index(["g", "p"])["value"].items():
        assert abs(v - float(np.quantile(pdf[pdf.g == g].x.to_numpy(), p))) < 1e-12


def test_exact_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(9)
    values = list(rng.normal(size=600)) + [0.25] * 300  # one value holds a third of the rows
    df = spark.createDataFrame([(1, float(v)) for v in values], "g int, x double")
    got = exact_quantiles(df, ["g"], "x", [0.2, 0.5, 0.8], accuracy=20).toPandas()
    for p, v in zip(got.p, got.value):
        assert abs(v - float(np.quantile(np.array(values), p))) < 1e-12


def test_rank_ranges_regenerate_large_copy_groups_in_chunks(spark, monkeypatch):
    from rarefind.operators import ranking

    monkeypatch.setattr(ranking, "COPY_CHUNK", 3)
    df = spark.createDataFrame([(0, 0.5)] * 40 + [(0, float(i)) for i in range(10)], "g int, x double")
    df = df.withColumn("key", F.lit(0).cast("bigint"))  # every row draws the same key

    def make_cuts(totals):
        return spark.createDataFrame([(0, [7, 23])], "g int, cuts array<bigint>")

    got = assign_rank_ranges(df, "g", "key", make_cuts, "r", bucket_bits=2).toPandas()
    assert len(got) == 50
    assert got.groupby("r").size().to_dict() == {0: 7, 1: 16, 2: 27}
    assert sorted(got.x.tolist()) == sorted([0.5] * 40 + [float(i) for i in range(10)])


@pytest.mark.parametrize("few", [2, 2000])
def test_column_quantiles_match_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "FEW_VALUES", few)
    rng = np.random.default_rng(4)
    n = 900
    columns = {
        "normal": rng.normal(size=n) * 1e-3,
        "hot": np.where(rng.random(n) < 0.4, 0.25, rng.normal(size=n)),
        "skewed": np.exp(6 * rng.normal(size=n)),
        "below": -np.exp(rng.normal(size=n)),
        "zeros": np.zeros(n),
        "gaps": np.where(rng.random(n) < 0.5, np.nan, rng.integers(0, 5, n)),
        "none": np.full(n, np.nan),
    }
    probs = [0.0, 0.25, 0.5, 0.731, 1.0]
    found = column_quantiles(spark.createDataFrame(pd.DataFrame(columns)).repartition(3), list(columns), probs)
    assert found.pop("none") is None
    for name, values in found.items():
        x = columns[name]
        assert values == pytest.approx(np.quantile(x[~np.isnan(x)], probs).tolist(), rel=1e-12, abs=1e-15)
    assert column_quantiles(spark.createDataFrame([], "x double"), ["x"], probs) == {"x": None}
