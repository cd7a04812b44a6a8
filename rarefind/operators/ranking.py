"""Exact, skew-safe ranking primitives.

Spark's obvious tools for ranks -- a window partitioned by class, or a global
``orderBy`` followed by ``row_number`` -- put a whole class (99.5% of the rows
of an imbalanced table) into one task.  The operators here reach the same exact
answers with bounded tasks:

* :func:`assign_rank_ranges` cuts each group, in the order of a 64-bit seeded
  draw, into ranges of exact sizes (train/test quotas, folds, samples).  Rows are
  bucketed by the top bits of their draw; only the handful of buckets that hold a
  cut are ranked row by row, after identical rows were collapsed with their copy
  counts, so even a group of copies holding a third of the table costs one row.
* :func:`exact_quantiles` finds linearly interpolated quantiles exactly:
  ``percentile_approx`` brackets each wanted order statistic, one pass counts the
  values below the bracket and collapses the values inside it, and a small window
  over the distinct bracketed values picks the exact neighbours.
* :func:`column_quantiles` finds the same for many columns of a wide table, without spreading its rows.
* :func:`cumulative_desc` gives running totals in descending order of a value
  (a precision-recall sweep) as prefix sums over range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarefind.session import checkpoint_root, ensure_checkpoint_dir, new_run_id

# Rows of a cut bucket are regenerated in chunks of this many copies per task.
COPY_CHUNK = 1_000_000
# Top bits of the 64-bit draw used as the bucket of a row.
DRAW_BUCKET_BITS = 20


def assign_rank_ranges(
    df: DataFrame,
    group_col: str,
    key_col: str,
    make_cuts,
    out_col: str,
    bucket_bits: int = DRAW_BUCKET_BITS,
) -> DataFrame:
    """Give every row the index of the rank range it falls in, within its group.

    Rows of a group are ordered by ``key_col`` (a 64-bit draw, compared unsigned),
    then by all other columns; rank ``r`` is 0-based in that order.  ``make_cuts``
    receives a DataFrame ``(group_col, n)`` of group sizes and returns
    ``(group_col, cuts)``, an ascending ``array<bigint>`` per group.  A row of
    rank ``r`` gets ``out_col`` = the number of cuts ``<= r``; so cuts ``[q]`` send
    the first ``q`` rows to range 0 and the rest to range 1.

    Fully identical rows are interchangeable: the output has exactly the input's
    rows, and which of several identical copies falls on either side of a cut does
    not change the result.  ``group_col`` must not be NULL.
    """
    spark = df.sparkSession
    columns = df.columns
    shift = 64 - bucket_bits
    d = df.withColumn("_b", F.shiftrightunsigned(F.col(key_col), shift))

    # Rows per (group, bucket): at most groups x 2^bucket_bits rows, computed once and
    # stored in the checkpoint folder, so the scan behind it never runs again.
    ensure_checkpoint_dir(spark)
    counts = d.groupBy(group_col, "_b").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    running = Window.partitionBy(group_col).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("_end", F.sum("_n").over(running)).withColumn(
        "_start", F.col("_end") - F.col("_n")
    )
    totals = counts.groupBy(group_col).agg(F.sum("_n").alias("n"))
    # One row per group.
    cut_list = {r[group_col]: sorted(int(c) for c in r["cuts"]) for r in make_cuts(totals).collect()}
    group_type = df.schema[group_col].dataType
    cut_rows = spark.createDataFrame(
        [(g, c) for g, cs in cut_list.items() for c in cs],
        T.StructType([T.StructField(group_col, group_type), T.StructField("_c", T.LongType())]),
    )
    # The bucket holding each cut's rank: at most one row per cut.
    found = (
        counts.join(F.broadcast(cut_rows), group_col)
        .where((F.col("_start") <= F.col("_c")) & (F.col("_c") < F.col("_end")))
        .select(group_col, "_b", "_start")
        .collect()
    )
    cut_buckets: dict = {g: [] for g in cut_list}
    bucket_starts = {}
    for r in found:
        cut_buckets[r[group_col]].append(int(r["_b"]))
        bucket_starts[(r[group_col], int(r["_b"]))] = int(r["_start"])
    info = spark.createDataFrame(
        [(g, cs, sorted(cut_buckets[g])) for g, cs in cut_list.items()],
        T.StructType(
            [
                T.StructField(group_col, group_type),
                T.StructField("_cuts", T.ArrayType(T.LongType())),
                T.StructField("_bb", T.ArrayType(T.LongType())),
            ]
        ),
    )
    starts = spark.createDataFrame(
        [(g, b, st) for (g, b), st in bucket_starts.items()],
        T.StructType(
            [T.StructField(group_col, group_type), T.StructField("_b", T.LongType()), T.StructField("_start", T.LongType())]
        ),
    )
    cuts = info.select(group_col, "_cuts")

    tagged = d.join(F.broadcast(info), group_col, "left")
    in_cut_bucket = F.array_contains("_bb", F.col("_b"))
    pure = tagged.where(~in_cut_bucket).select(
        *columns, F.size(F.filter("_bb", lambda x: x < F.col("_b"))).cast("int").alias(out_col)
    )

    # Rows of cut buckets: collapse identical rows, rank the distinct ones.
    distinct = (
        tagged.where(in_cut_bucket)
        .groupBy(*columns, "_b")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .join(F.broadcast(starts), [group_col, "_b"])
        .join(F.broadcast(cuts), group_col)
    )
    others = [c for c in columns if c not in (group_col, key_col)]
    order = Window.partitionBy(group_col, "_b").orderBy(key_col, *others).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    distinct = distinct.withColumn(
        "_s", F.col("_start") + F.sum("_copies").over(order) - F.col("_copies")
    ).withColumn("_e", F.col("_s") + F.col("_copies"))

    def index_at(rank):
        return F.size(F.filter("_cuts", lambda c: c <= rank))

    parts = F.transform(
        F.sequence(index_at(F.col("_s")), index_at(F.col("_e") - 1)),
        lambda j: F.struct(
            j.alias("idx"),
            (
                F.least(F.col("_e"), F.coalesce(F.get(F.col("_cuts"), j), F.col("_e")))
                - F.greatest(F.col("_s"), F.coalesce(F.get(F.col("_cuts"), j - 1), F.col("_s")))
            ).alias("cnt"),
        ),
    )
    pieces = (
        distinct.select(*columns, F.explode(parts).alias("_p"))
        .select(*columns, F.col("_p.idx").alias(out_col), F.col("_p.cnt").alias("_cnt"))
        .where(F.col("_cnt") > 0)
    )
    regenerated = _repeat_rows(pieces, "_cnt").select(*columns, F.col(out_col).cast("int").alias(out_col))
    return pure.unionByName(regenerated)


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times, spreading large counts over many tasks.

    A first explode makes one descriptor per chunk of at most ``COPY_CHUNK`` copies;
    the descriptors are redistributed before the second explode materialises them.
    """
    chunks = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(count_col) / COPY_CHUNK).cast("bigint") - 1)),
    ).withColumn(
        "_k", F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col(count_col) - F.col("_chunk") * COPY_CHUNK)
    )
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col][:4])
    return spread.withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_k")))).drop(
        "_chunk", "_k", "_rep", count_col
    )


def exact_quantiles(
    long_df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], accuracy: int = 100_000
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position ``p (m - 1)``.

    ``long_df`` holds non-NULL ``group_cols`` and a double ``value_col``; NULL and
    NaN values are skipped.  Returns ``(*group_cols, p, value)`` for every group with
    at least one value.  ``accuracy`` sets how tight the approximate bracket is (its
    relative rank error is ``1/accuracy``); the answer is exact whatever its value.
    """
    if not group_cols:
        return exact_quantiles(long_df.withColumn("_g", F.lit(0)), ["_g"], value_col, probs, accuracy).drop("_g")
    v = long_df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(
        *group_cols, F.col(value_col).cast("double").alias("_x")
    )
    eps = 3.0 / accuracy
    lo_p = [max(0.0, p - eps) for p in probs]
    hi_p = [min(1.0, p + eps) for p in probs]
    stats = v.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_m"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
        F.percentile_approx("_x", lo_p + hi_p, accuracy).alias("_apx"),
    )
    q = stats.select("*", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_qi", "_p"))
    q = q.withColumn("_a", F.get("_apx", F.col("_qi"))).withColumn("_bnd", F.get("_apx", F.col("_qi") + len(probs)))
    q = q.withColumn("_pos", F.col("_p") * (F.col("_m") - 1)).withColumn("_k", F.floor("_pos")).drop("_apx")
    # Stored, so that Spark knows the size of the bracket table when it chooses the joins.
    q = stored(q)
    first = stored(_resolve_quantiles(v, q, group_cols))
    missed = first.where(~F.col("_ok")).select(*group_cols, "_qi")
    if not missed.isEmpty():
        # The sketch's rank guarantee was not met: resolve these over the whole value range.
        wide = q.join(missed, [*group_cols, "_qi"]).withColumn("_a", F.col("_min")).withColumn("_bnd", F.col("_max"))
        first = first.where("_ok").unionByName(_resolve_quantiles(v, wide, group_cols))
    return first.select(*group_cols, F.col("_p").alias("p"), F.col("_val").alias("value"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/rarefind/quantiles/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _resolve_quantiles(v: DataFrame, q: DataFrame, group_cols: list[str]) -> DataFrame:
    joined = v.join(q.select(*group_cols, "_qi", "_a", "_bnd"), group_cols)
    inside = (F.col("_x") >= F.col("_a")) & (F.col("_x") <= F.col("_bnd"))
    collapsed = joined.groupBy(*group_cols, "_qi", F.when(inside, F.col("_x")).alias("_bx")).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.count_if(F.col("_x") < F.col("_a")).alias("_under"),
    )
    below = collapsed.groupBy(*group_cols, "_qi").agg(
        F.sum("_under").alias("_below"),
        F.sum(F.when(F.col("_bx").isNotNull(), F.col("_cnt")).otherwise(0)).alias("_inside"),
    )
    run = Window.partitionBy(*group_cols, "_qi").orderBy("_bx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        collapsed.where(F.col("_bx").isNotNull())
        .drop("_under")
        .join(below.select(*group_cols, "_qi", "_below"), [*group_cols, "_qi"])
        .join(q.select(*group_cols, "_qi", "_k"), [*group_cols, "_qi"])
        .withColumn("_cum", F.col("_below") + F.sum("_cnt").over(run))
    )
    picked = ranked.groupBy(*group_cols, "_qi").agg(
        F.min(F.when(F.col("_cum") > F.col("_k"), F.col("_bx"))).alias("_lo"),
        F.min(F.when(F.col("_cum") > F.col("_k") + 1, F.col("_bx"))).alias("_hi"),
    )
    out = q.join(below, [*group_cols, "_qi"], "left").join(picked, [*group_cols, "_qi"], "left")
    frac = F.col("_pos") - F.col("_k")
    need = F.least(F.col("_k") + 2, F.col("_m"))
    ok = (
        F.coalesce(F.col("_below"), F.lit(0)) <= F.col("_k")
    ) & (F.coalesce(F.col("_below"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0)) >= need)
    value = F.when(
        (frac > 0) & F.col("_hi").isNotNull(), F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))
    ).otherwise(F.col("_lo"))
    return out.select(*group_cols, "_qi", "_p", value.alias("_val"), ok.alias("_ok"))


def cumulative_desc(df: DataFrame, group_col: str, order_col: str, sum_cols: list[str]) -> DataFrame:
    """Running totals of ``sum_cols`` over rows with ``order_col`` >= this row's, per group.

    ``df`` must hold one row per distinct ``(group_col, order_col)`` (pre-aggregate
    first) with no NULL or NaN in ``order_col``.  Adds ``cum_<c>`` for each sum
    column.  Rows are range-partitioned in the order of the totals, across groups, so tasks stay
    equally large however many rows one group has; each partition then adds what the partitions before it hold.
    """
    placed = stored(df.repartitionByRange(group_col, F.desc(order_col)).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per group and partition that holds some of it.
    offsets = placed.groupBy(group_col, "_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    offsets = offsets.select(group_col, "_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    within = Window.partitionBy(group_col, "_part").orderBy(F.desc(order_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = placed.join(offsets, [group_col, "_part"])
    sums = [(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sum_cols]
    return out.select(*df.columns, *sums)


# Bits of a value that one pass over the rows settles, and the values left at which the last pass reads them all.
FIRST_BITS, NEXT_BITS = 12, 10
FEW_VALUES = 2_000


def _from_bits(bits: int) -> float:
    """The double that has these bits in :func:`column_quantiles`."""
    top = 1 << 63
    raw = bits ^ top if bits & top else bits ^ (2**64 - 1)
    return float(np.array([raw], np.uint64).view(np.float64)[0])


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """Exact quantiles of many columns at once, interpolated linearly at position ``p (m - 1)``.

    NULL and NaN values are skipped; a column without others gives None. Every pass over the rows counts, for each value that
    is searched, how many rows share the bits known so far and have each of the next few. That settles these bits for
    all columns together, so rows are neither spread nor sorted, and the number of passes depends on the bits of a double alone.
    """
    wide = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])

    def ordered_bits(values: np.ndarray) -> np.ndarray:
        """Doubles as unsigned integers in the same order."""
        bits = np.ascontiguousarray(values, np.float64).view(np.uint64)
        top = np.uint64(1 << 63)
        return np.where(bits & top, ~bits, bits | top)

    def count(known: int, bits: int, wanted: dict[int, list[int]]) -> dict[tuple[int, int], dict[int, int]]:
        """By column and known bits, how many values continue with each pattern of the next ``bits``."""

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for i, prefixes in wanted.items():
                    values = batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64)
                    values = ordered_bits(values[~np.isnan(values)])
                    for prefix in prefixes:
                        part = values[values >> np.uint64(64 - known) == np.uint64(prefix)] if known else values
                        part = part << np.uint64(known) >> np.uint64(64 - bits)
                        if bits <= FIRST_BITS:
                            new = np.bincount(part.astype(np.int64), minlength=1 << bits)
                            found[i, prefix] = found[i, prefix] + new if (i, prefix) in found else new
                        else:
                            found[i, prefix] = np.append(found.get((i, prefix), part[:0]), part)
            for (i, prefix), values in found.items():
                if bits <= FIRST_BITS:
                    patterns = np.flatnonzero(values)
                    counts = values[patterns]
                else:
                    patterns, counts = np.unique(values, return_counts=True)
                keys = [pa.array(np.full(len(patterns), i)), pa.array(np.full(len(patterns), prefix, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(patterns.astype(np.uint64).view(np.int64)), pa.array(counts)], ["i", "prefix", "pattern", "n"]
                )

        rows = wide.mapInArrow(tally, "i long, prefix long, pattern long, n long")
        result: dict[tuple[int, int], dict[int, int]] = {}
        # At most one row for each pattern of few bits, or for each of FEW_VALUES values, of every value that is searched.
        for r in rows.groupBy("i", "prefix", "pattern").agg(F.sum("n").alias("n")).collect():
            result.setdefault((r.i, r.prefix % 2**64), {})[r.pattern % 2**64] = r["n"]
        return result

    counts = count(0, FIRST_BITS, {i: [0] for i in range(len(columns))})
    sizes = {i: sum(patterns.values()) for (i, _), patterns in counts.items()}
    ranks = {(i, math.floor(p * (m - 1)) + up) for i, m in sizes.items() for p in probs for up in (0, 1)}
    # For every searched value of a column: the bits known, and its rank among the values that share them.
    open_ranks = {(i, rank): (0, rank) for i, rank in ranks if rank < sizes[i]}
    known, bits = 0, FIRST_BITS
    while True:
        largest = 0
        for (i, rank), (prefix, left) in open_ranks.items():
            for pattern, n in sorted(counts[i, prefix].items()):
                if left < n:
                    break
                left -= n
            open_ranks[i, rank] = (prefix << bits | pattern, left)
            largest = max(largest, n)
        known += bits
        if known == 64 or not open_ranks:
            break
        bits = 64 - known if largest <= FEW_VALUES else min(NEXT_BITS, 64 - known)
        wanted: dict[int, list[int]] = {}
        for (i, _), (prefix, _) in open_ranks.items():
            wanted.setdefault(i, [])
            if prefix not in wanted[i]:
                wanted[i].append(prefix)
        counts = count(known, bits, wanted)

    def quantile(i: int, p: float) -> float:
        place = p * (sizes[i] - 1)
        rank = math.floor(place)
        low = _from_bits(open_ranks[i, rank][0])
        if place == rank:
            return low
        return low + (place - rank) * (_from_bits(open_ranks[i, rank + 1][0]) - low)

    return {c: [quantile(i, p) for p in probs] if i in sizes else None for i, c in enumerate(columns)}
