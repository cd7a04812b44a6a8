"""Splitting, folds, weighting, resampling and de-duplication.

Seeded choices order the rows of each class by a 64-bit hash of the seed, a
purpose-specific salt and the row's values, so they are reproducible and do not
depend on partitioning; separate salts keep the train/test split, the folds and
the samples independent of one another.  Exact quotas come from
:func:`rarefind.operators.ranking.assign_rank_ranges`, which never puts a whole
class into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.columns import CONTENT_COLUMNS
from rarefind.functions.expressions import seeded_draw
from rarefind.operators.ranking import assign_rank_ranges

DEFAULT_SEED = 42
TEST_SHARE = 0.2


def largest_remainder_quotas(counts: dict, take: int) -> dict:
    """Share ``take`` among classes in proportion to ``counts``, exactly.

    Each class gets ``floor(take * n_c / n)``; the classes with the largest
    fractional parts (ties to the smaller class value) get one more until the
    quotas sum to ``take``.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: take * v // n for c, v in counts.items()}
    rem = {c: take * v % n for c, v in counts.items()}
    left = take - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def _ceil_share(share: float, n: int) -> int:
    frac = Fraction(str(share))
    return -((-frac.numerator * n) // frac.denominator)


def _with_draw(df: DataFrame, seed: int, salt: str) -> DataFrame:
    return df.withColumn("_draw", seeded_draw(seed, salt, df.columns))


def _class_counts(totals: DataFrame, label: str) -> dict:
    # One row per class: a tiny aggregate.
    return {r[label]: int(r["n"]) for r in totals.collect()}


def stratified_split(df: DataFrame, label: str = "Class", test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` ('test' or 'train') with exact per-class test quotas.

    The test set has ``T = ceil(test_share * n)`` rows, shared among classes by the
    largest-remainder rule; within a class the rows with the smallest seeded draws go
    to test.  ``label`` must not be NULL.
    """
    spark = df.sparkSession

    def cuts(totals: DataFrame) -> DataFrame:
        counts = _class_counts(totals, label)
        quotas = largest_remainder_quotas(counts, _ceil_share(test_share, sum(counts.values())))
        schema = totals.select(label, F.array(F.lit(0).cast("bigint")).alias("cuts")).schema
        return spark.createDataFrame([(c, [q]) for c, q in quotas.items()], schema)

    ranged = assign_rank_ranges(_with_draw(df, seed, "split"), label, "_draw", cuts, "_range")
    return ranged.select(*df.columns, F.when(F.col("_range") == 0, "test").otherwise("train").alias("split"))


def stratified_folds(df: DataFrame, label: str = "Class", k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class the fold sizes differ by at most 1."""

    def cuts(totals: DataFrame) -> DataFrame:
        base = F.floor(F.col("n") / k)
        extra = F.col("n") - base * k
        return totals.select(
            label,
            F.transform(F.sequence(F.lit(1), F.lit(max(k - 1, 1))), lambda f: f * base + F.least(f, extra))
            .alias("cuts")
            if k > 1
            else F.array().cast("array<bigint>").alias("cuts"),
        )

    ranged = assign_rank_ranges(_with_draw(df, seed, "folds"), label, "_draw", cuts, "fold")
    return ranged.select(*df.columns, F.col("fold").cast("int").alias("fold"))


def random_undersample(df: DataFrame, label: str = "Class", seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every row of the smallest class and as many seeded-random rows of each other class."""
    spark = df.sparkSession

    def cuts(totals: DataFrame) -> DataFrame:
        counts = _class_counts(totals, label)
        n_min = min(counts.values()) if counts else 0
        schema = totals.select(label, F.array(F.lit(0).cast("bigint")).alias("cuts")).schema
        return spark.createDataFrame([(c, [n_min]) for c in counts], schema)

    ranged = assign_rank_ranges(_with_draw(df, seed, "undersample"), label, "_draw", cuts, "_range")
    return ranged.where(F.col("_range") == 0).select(*df.columns)


def sample_rows(df: DataFrame, n: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement by a seeded choice."""
    with_group = _with_draw(df, seed, "sample").withColumn("_all", F.lit(0))

    def cuts(totals: DataFrame) -> DataFrame:
        return totals.select("_all", F.array(F.lit(int(n)).cast("bigint")).alias("cuts"))

    ranged = assign_rank_ranges(with_group, "_all", "_draw", cuts, "_range")
    return ranged.where(F.col("_range") == 0).select(*df.columns)


def class_counts(df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows per class: a tiny table, safe to broadcast."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))


def balanced_weights(df: DataFrame, label: str = "Class", weight_col: str = "weight") -> DataFrame:
    """Add ``weight = n / (2 n_class)``: each of two classes then weighs half of the total."""
    counts = class_counts(df, label)
    totals = counts.agg(F.sum("n_class").alias("_n"))
    table = counts.withColumn("_one", F.lit(1)).join(totals.withColumn("_one", F.lit(1)), "_one").select(
        label, (F.col("_n") / (2 * F.col("n_class"))).alias(weight_col)
    )
    return df.join(F.broadcast(table), label)


def scale_pos_weight(df: DataFrame, label: str = "Class") -> DataFrame:
    """negatives, positives and the boosting weight of positives, negatives / positives."""
    return df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives")
    ).select(
        "negatives",
        "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("pos_weight"),
    )


def positive_weights(df: DataFrame, label: str = "Class", weight_col: str = "weight") -> DataFrame:
    """Add ``weight``: negatives / positives for positive rows, 1 for the others."""
    spw = scale_pos_weight(df, label).select(F.coalesce("pos_weight", F.lit(1.0)).alias("_pw"))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(spw.withColumn("_one", F.lit(1))), "_one").select(
        *df.columns, F.when(F.col(label) == 1, F.col("_pw")).otherwise(F.lit(1.0)).alias(weight_col)
    )


def dedupe_within(
    df: DataFrame, by: list[str], content=CONTENT_COLUMNS, key: str = "txn_id", copies_col: str | None = None
) -> DataFrame:
    """Within each ``by`` group keep, per content, the row with the smallest key.

    The aggregation combines map-side, so many copies of one content shrink to one
    row before the shuffle.  ``copies_col`` adds the number of rows each kept row stands for.
    """
    others = [c for c in df.columns if c not in (*by, *content)]
    kept = df.groupBy(*by, *content).agg(
        F.min(_first_row(key, others)).alias("_kept"), F.count(F.lit(1)).alias("_copies")
    )
    extra = [F.col("_copies").alias(copies_col)] if copies_col else []
    out = kept.select(
        *[F.col(c) for c in df.columns if c in (*by, *content)], *[F.col(f"_kept.{c}").alias(c) for c in others], *extra
    )
    return out.select(*df.columns, *([copies_col] if copies_col else []))


def _first_row(key: str, others: list[str]):
    """Orders the rows of one content: smallest key first, then non-NULL values before NULL ones."""
    rest = [c for c in others if c != key]
    parts = [F.col(key).alias(key)]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def dedupe_transactions(df: DataFrame, content=CONTENT_COLUMNS, key: str = "txn_id") -> DataFrame:
    """One row per distinct content with the smallest txn_id, its merchant and the copy count."""
    others = [c for c in df.columns if c not in content]
    agg = df.groupBy(*content).agg(F.min(_first_row(key, others)).alias("_kept"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*[F.col(f"_kept.{c}").alias(c) if c in others else F.col(c) for c in df.columns], "copies")
