"""Profiling and exploration of the raw labelled table.

Every operator runs over the whole table, duplicates and dirty rows included,
and ends in one or two aggregations whose map-side partial aggregates keep the
shuffle small.  Quantiles are exact (see :mod:`rarefind.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarefind.columns import CONTENT_COLUMNS, SOURCE_COLUMNS, V_COLUMNS
from rarefind.functions.expressions import amount_log, hour_of_day, is_missing, present
from rarefind.operators.ranking import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
IQR_FENCE = 1.5
HISTOGRAM_BINS = 50


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str):
    return is_missing(c) if _is_fractional(df, c) else F.col(c).isNull()


def _stack(pairs) -> F.Column:
    """An array of structs to explode into one row per (name, value...) entry."""
    return F.explode(F.array(*[F.struct(*p) for p in pairs]))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type, usable (non-NULL, non-NaN) values, rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~_missing(df, c)).alias(f"_nm{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = [
        (
            F.lit(c).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nm{i}").alias("non_missing"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(_stack(entries).alias("e"), F.col("_rows").alias("rows")).select(
        "e.column", F.col("e.position").cast("int").alias("position"), "e.data_type", "e.non_missing", "rows"
    )


def first_rows(df: DataFrame, n: int = 5, key: str = "txn_id") -> DataFrame:
    """The ``n`` rows with the smallest key (a distributed top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns with missing (NULL or NaN) values, largest count first."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = [(F.lit(c).alias("column"), F.lit(i + 1).alias("pos"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(df.columns)]
    long = wide.select(_stack(entries).alias("e"), "_rows").select("e.*", "_rows")
    return (
        long.where(F.col("missing_count") > 0)
        .select(
            "column",
            "missing_count",
            (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_pct"),
            "pos",
        )
        .orderBy(F.desc("missing_count"), "pos")
        .drop("pos")
    )


def content_groups(df: DataFrame, content=CONTENT_COLUMNS) -> DataFrame:
    """Distinct contents with their copy counts (NULL equals NULL, NaN equals NaN)."""
    return df.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_count(df: DataFrame, content=CONTENT_COLUMNS) -> DataFrame:
    """Rows that repeat an earlier row's content: rows minus distinct contents."""
    groups = content_groups(df, content)
    return groups.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("duplicate_rows", F.lit(0).cast("bigint")).alias("duplicate_rows"),
        F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), F.col("rows")).alias("duplicate_pct"),
    )


def _content_order(content):
    return [F.col(c).asc_nulls_last() for c in content]


def duplicate_rows(df: DataFrame, n: int = 10, content=CONTENT_COLUMNS) -> DataFrame:
    """Every member of repeated-content groups, sorted by content, then txn_id and merchant_id; first n.

    Only the first ``n`` repeated contents can contribute, so they are found on the
    small table of distinct contents and broadcast back (at most ``n`` rows).
    """
    first_groups = (
        content_groups(df, content).where(F.col("copies") > 1).orderBy(*_content_order(content)).limit(n).drop("copies")
    )
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(first_groups[c]) for c in content])
    members = df.join(F.broadcast(first_groups), cond, "left_semi")
    top = members.orderBy(*_content_order(content), F.col("txn_id").asc_nulls_last(), F.col("merchant_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(*_content_order(content), F.col("txn_id").asc_nulls_last(), F.col("merchant_id").asc_nulls_last())
    # At most n rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def describe(df: DataFrame, column: str = "Amount", by: str | None = None) -> DataFrame:
    """count, mean, std (sample), min, quartiles, max of one column, NULL and NaN skipped."""
    groups = [by] if by else []
    base = df.where(F.col(by).isNotNull()) if by else df
    x = present(column)
    stats = base.groupBy(*groups).agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    qs = exact_quantiles(base.select(*groups, F.col(column).cast("double").alias("_v")), groups, "_v", QUARTILES)
    wide = qs.groupBy(*groups).agg(
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(name) for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    joined = stats.join(wide, groups, "left") if groups else _attach(stats, wide)
    cols = [*groups, "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    out = joined.select(*cols)
    return out.orderBy(*groups) if groups else out


def _attach(one_row: DataFrame, maybe_row: DataFrame) -> DataFrame:
    """Join two single-row aggregates (the second may be empty) on a constant key."""
    return one_row.withColumn("_one", F.lit(1)).join(maybe_row.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def iqr_outliers(df: DataFrame, column: str = "Amount") -> DataFrame:
    """Tukey fences at 1.5 IQR; count and share (of all rows) of values strictly outside."""
    qs = exact_quantiles(df.select(F.col(column).cast("double").alias("_v")), [], "_v", [0.25, 0.75])
    fences = qs.agg(
        F.first(F.when(F.col("p") == 0.25, F.col("value")), ignorenulls=True).alias("q1"),
        F.first(F.when(F.col("p") == 0.75, F.col("value")), ignorenulls=True).alias("q3"),
    ).select(
        "q1",
        "q3",
        (F.col("q1") - IQR_FENCE * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + IQR_FENCE * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    x = present(column)
    # fences is one row: a broadcast join on a constant key.
    counted = (
        df.select(x.alias("_x"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(fences.withColumn("_one", F.lit(1))), "_one", "left")
        .agg(
            F.first("q1").alias("q1"),
            F.first("q3").alias("q3"),
            F.first("lower").alias("lower"),
            F.first("upper").alias("upper"),
            F.count_if((F.col("_x") < F.col("lower")) | (F.col("_x") > F.col("upper"))).alias("outliers"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return counted.select(
        "q1", "q3", "lower", "upper", "outliers", F.try_divide(F.lit(100.0) * F.col("outliers"), F.col("_rows")).alias("outlier_pct")
    )


def class_distribution(df: DataFrame, label: str = "Class") -> DataFrame:
    """Count and share (4 decimals, half-to-even) per class, largest first, with the imbalance ratio."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # counts has one row per class value: a tiny table.
    everything = Window.partitionBy(F.lit(1))
    return counts.select(
        label,
        "count",
        F.bround(F.lit(100.0) * F.col("count") / F.sum("count").over(everything), 4).alias("percent"),
        (F.max("count").over(everything) / F.col("count")).cast("double").alias("imbalance_ratio"),
    ).orderBy(F.desc("count"), label)


def histogram_by_class(df: DataFrame, label: str = "Class", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width density bins of log amount and Time per class, over each class's own range."""
    a = amount_log("Amount")
    long = df.where(F.col(label).isNotNull()).select(
        F.col(label).alias("Class"),
        F.explode(
            F.array(
                F.struct(F.lit("amount_log").alias("feature"), F.when(~F.isnan(a), a).alias("x")),
                F.struct(F.lit("Time").alias("feature"), present("Time").alias("x")),
            )
        ).alias("e"),
    ).select("e.feature", "Class", "e.x").where(F.col("x").isNotNull())
    ranges = long.groupBy("feature", "Class").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("_min"), F.max("x").alias("_max")
    )
    ranges = ranges.select(
        "feature",
        "Class",
        "n",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # ranges has one row per feature and class.
    binned = long.join(F.broadcast(ranges), ["feature", "Class"]).select(
        "feature",
        "Class",
        F.least(F.lit(bins).cast("bigint"), F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int").alias("bin"),
    )
    counts = binned.groupBy("feature", "Class", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "Class", "n", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["feature", "Class", "bin"], "left")
        .select(
            "feature",
            "Class",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
            (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
        )
        .orderBy("feature", "Class", "bin")
    )


def box_stats_long(long: DataFrame, group_cols: list[str], value: str = "x") -> DataFrame:
    """Box-plot numbers per group of a long table: count, quartiles, whiskers, outliers.

    Whiskers are the extreme values inside the 1.5 IQR fences, but never end inside
    the box (lower_whisker <= q1, upper_whisker >= q3).
    """
    vals = long.select(*group_cols, present(value).alias("_x")).where(F.col("_x").isNotNull())
    qs = exact_quantiles(vals, group_cols, "_x", QUARTILES)
    quart = qs.groupBy(*group_cols).agg(
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(n) for p, n in zip(QUARTILES, ["q1", "median", "q3"])]
    )
    quart = quart.withColumn("_lf", F.col("q1") - IQR_FENCE * (F.col("q3") - F.col("q1"))).withColumn(
        "_uf", F.col("q3") + IQR_FENCE * (F.col("q3") - F.col("q1"))
    )
    # quart has one row per group: small, broadcast.
    measured = vals.join(F.broadcast(quart), group_cols).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("count"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("_lw"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("_uw"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))).alias("outliers"),
    )
    return measured.select(
        *group_cols,
        "count",
        "q1",
        "median",
        "q3",
        F.least("q1", "_lw").alias("lower_whisker"),
        F.greatest("q3", "_uw").alias("upper_whisker"),
        "outliers",
    )


def box_stats(df: DataFrame, column: str = "Amount", label: str = "Class") -> DataFrame:
    """Box-plot numbers of one column overall ('all') and per class ('0', '1')."""
    groups = F.array(F.lit("all"), F.when(F.col(label).isin(0, 1), F.col(label).cast("string")))
    long = df.select(F.explode(groups).alias("group"), F.col(column).alias("x")).where(F.col("group").isNotNull())
    return box_stats_long(long, ["group"]).orderBy("group")


def separation_scores(df: DataFrame, features=V_COLUMNS, label: str = "Class", top: int | None = 10) -> DataFrame:
    """|mean over Class 1 - mean over Class 0| / (sample deviation over all rows), ranked."""
    aggs = []
    for i, c in enumerate(features):
        x = present(c)
        aggs += [
            F.avg(F.when(F.col(label) == 1, x)).alias(f"_m1_{i}"),
            F.avg(F.when(F.col(label) == 0, x)).alias(f"_m0_{i}"),
            F.stddev_samp(x).alias(f"_s_{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        (
            F.lit(c).alias("feature"),
            F.lit(i).alias("pos"),
            F.when(F.col(f"_s_{i}") > 0, F.abs(F.col(f"_m1_{i}") - F.col(f"_m0_{i}")) / F.col(f"_s_{i}")).alias("score"),
        )
        for i, c in enumerate(features)
    ]
    long = wide.select(_stack(entries).alias("e")).select("e.*")
    # One row per feature: a tiny window.
    ranked = long.select(
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("score"), "pos")).cast("int").alias("rank"),
        "feature",
        "score",
    )
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.orderBy("rank")


def top_feature_box_stats(df: DataFrame, label: str = "Class", top: int = 6) -> DataFrame:
    """Box-plot numbers by class for the ``top`` best-separating components."""
    # At most `top` rows: the names decide which columns are unpivoted at all.
    best = [(r["rank"], r["feature"]) for r in separation_scores(df, top=top).collect()]
    long = df.where(F.col(label).isin(0, 1)).select(
        F.col(label).alias("Class"),
        F.explode(
            F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(c).alias("feature"), F.col(c).alias("x")) for rank, c in best])
        ).alias("e"),
    ).select("e.rank", "e.feature", "Class", "e.x")
    stats = box_stats_long(long, ["rank", "feature", "Class"])
    return stats.select(
        F.col("rank").cast("int").alias("rank"), "feature", "Class", "count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    ).orderBy("rank", "Class")


def _pair_moments(a: str, b: str, i: int):
    """Aggregates for the Pearson correlation of a and b over rows where both are present."""
    xa = present(a)
    xb = present(b)
    # x + 0 * y is NULL whenever y is, so each aggregate sees only complete pairs.
    pa = xa + F.lit(0.0) * xb
    pb = xb + F.lit(0.0) * xa
    return [
        F.covar_samp(pa, pb).alias(f"_c{i}"),
        F.var_samp(pa).alias(f"_va{i}"),
        F.var_samp(pb).alias(f"_vb{i}"),
    ]


def _corr_value(i: int):
    denom = F.sqrt(F.col(f"_va{i}") * F.col(f"_vb{i}"))
    r = F.when(denom > 0, F.col(f"_c{i}") / denom)
    # Clamp rounding noise to the valid range.
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def correlation_matrix(df: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, each over rows where both values are present.

    Each task multiplies matrices of its rows' values and of marks for those present, which gives the sums of all
    pairs at once; a task returns one small table, and rows are not spread. Values are taken relative to their column's
    minimum, which keeps the sums exact for columns far from zero. A pair of which one side does not vary has no correlation.
    """
    columns, size = list(columns), len(columns)
    wide = df.select(*[present(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])
    least = np.array([x or 0.0 for x in wide.agg(*[F.min(c) for c in wide.columns]).first()])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, size, size))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]) - least
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(np.float64)
            total += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
        # The sums of the pair's second column are those of the first in the transposed tables.
        both = [*total, total[1].T, total[2].T]
        names = ["place", "n", "x", "xx", "xy", "y", "yy"]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), *[pa.array(t.ravel()) for t in both]], names)

    parts = wide.mapInArrow(sums, "place long, n double, x double, xx double, xy double, y double, yy double")
    pairs = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy", "y", "yy")])

    def spread(s: str):
        # What is left of a constant's squares after rounding is no variance.
        variance = F.col(s + s) - F.col(s) * F.col(s) / F.col("n")
        return F.when(variance > 1e-13 * F.col(s + s), variance)

    shared = F.when(F.col("n") > 1, (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread("x") * spread("y")))
    names = F.array(*[F.lit(c) for c in columns])
    first, second = F.floor(F.col("place") / size).cast("int"), (F.col("place") % size).cast("int")
    grid = df.sparkSession.range(size * size).withColumnRenamed("id", "place")
    return grid.join(pairs, "place", "left").select(
        F.get(names, first).alias("a"),
        F.get(names, second).alias("b"),
        F.when(shared.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared))).alias("corr"),
    )


def label_correlation(df: DataFrame, features=("Time", *V_COLUMNS, "Amount"), label: str = "Class", top: int | None = 10) -> DataFrame:
    """Signed correlation of each column with the label, ranked by absolute value."""
    features = list(features)
    aggs = [m for i, c in enumerate(features) for m in _pair_moments(c, label, i)]
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in [*features, label]]).agg(*aggs)
    entries = [(F.lit(c).alias("feature"), F.lit(i).alias("pos"), _corr_value(i).alias("corr")) for i, c in enumerate(features)]
    long = wide.select(_stack(entries).alias("e")).select("e.*")
    ranked = long.select(
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last(F.abs("corr")), "pos")).cast("int").alias("rank"),
        "feature",
        "corr",
    )
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.orderBy("rank")


def class_rate_by_hour(df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows, positives and positive rate per hour of day 0..23, empty hours included."""
    per_hour = (
        df.where(F.col(label).isNotNull())
        .groupBy(hour_of_day("Time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    )
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(per_hour, "hour", "left")
        .select(
            "hour",
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
            F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        )
        .withColumn("positive_rate", F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")))
        .orderBy("hour")
    )


def merchant_risk_profile(df: DataFrame, merchant: str = "merchant_id", label: str = "Class") -> DataFrame:
    """Per merchant: rows, labelled rows, frauds, fraud rate and Amount mean, median and maximum.

    Rows without a merchant form their own group.  Counts and means combine map-side,
    so a merchant holding a large share of the table costs one partial row per task;
    the median uses the exact quantile operator, which never sorts a large group in
    one task.  Ordered by frauds, then rows, descending.
    """
    key = F.coalesce(F.col(merchant).cast("string"), F.lit("none")).alias("_merchant")
    x = present("Amount")
    stats = df.groupBy(key).agg(
        F.first(merchant, ignorenulls=True).alias(merchant),
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("frauds"),
        F.avg(x).alias("amount_mean"),
        F.max(x).alias("amount_max"),
    )
    medians = exact_quantiles(df.select(key, F.col("Amount").cast("double").alias("_v")), ["_merchant"], "_v", [0.5])
    return (
        stats.join(medians.select("_merchant", F.col("value").alias("amount_median")), "_merchant", "left")
        .select(
            merchant,
            "rows",
            "labelled",
            "frauds",
            F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")).alias("fraud_rate"),
            "amount_mean",
            "amount_median",
            "amount_max",
        )
        .orderBy(F.desc("frauds"), F.desc("rows"), F.col(merchant).asc_nulls_last())
    )
