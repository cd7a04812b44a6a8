"""Mixing sources to target weights by entropy balancing.

Every source gets a number of words to contribute. Among all document rates that reach it,
entropy balancing takes those closest to 1: they are an exponential tilt in the document's
size, ``min(most, exp(tilt * size))``, and the tilt is the solution of a convex dual problem,
found by Newton steps over counts that Spark groups. Rates are then rounded into whole copies
by running sums, so that a source misses its target by a fraction of one document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)

#: Rates are whole multiples of 1 / UNIT, so that their sums do not depend on the order of the rows.
UNIT = 1 << 20

#: Starting points that the rounding tries for each source.
STARTS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """The words each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources in the order of their names,
    null last, take ``weights`` in turn and share all words in proportion; none gets more than
    ``most`` times its size, and what it cannot take is shared among the others.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))  # a row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    known = sizes.select("source", "source_size", weight.cast("double").alias("weight"))
    # Filling up evenly: sources reach their limit in the order of limit / weight, and the level
    # of the others is the largest of those that the sources at their limit leave.
    known = known.withColumn("limit", (F.col("source_size") * most).cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    known = known.withColumn("level", left / sharing)
    return known.select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * F.max("level").over(everyone)).alias("target"),
    )


def _tilts(sizes: DataFrame, targets: DataFrame, most: int, steps: int = 60, error: float = 1e-7) -> DataFrame:
    """Newton's method on the dual problem of every source at once; returns targets with ``tilt``.

    A step that leaves the interval known to hold the solution is replaced by its middle.
    """
    mean = F.col("source_size") / F.col("documents")
    state = targets.join(
        sizes.groupBy("source").agg(F.sum("n").alias("documents")).withColumnRenamed("source", "other"),
        F.col("source").eqNullSafe(F.col("other")),
    ).select(
        "source",
        "source_size",
        "target",
        mean.alias("mean"),
        F.when(F.col("target") < F.col("source_size"), mean * F.log(F.col("target") / F.col("source_size")))
        .otherwise(0.0)
        .alias("low"),
        (mean * math.log(most)).alias("high"),
        F.lit(0.0).alias("tilt"),
    )
    state = stored(state, "tilts")
    for _ in range(steps):
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.col("tilt") * x)
        words = F.col("n") * F.col("size")
        exact = "decimal(38,6)"  # sums of decimals do not depend on the order of the rows
        sums = (
            sizes.withColumnRenamed("source", "other")
            .join(state, F.col("source").eqNullSafe(F.col("other")))
            .groupBy("source", "source_size", "target", "mean", "low", "high", "tilt")
            .agg(
                F.sum((words * F.least(rate, F.lit(float(most)))).cast(exact)).cast("double").alias("given"),
                F.sum(F.when(rate < most, words * x * rate).otherwise(0).cast(exact)).cast("double").alias("slope"),
            )
        )
        gap = F.col("given") - F.col("target")
        done = F.abs(gap) <= F.col("target") * error
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        state = stored(
            sums.select("*", low.alias("l"), high.alias("h"), newton.alias("next"), done.alias("done")).select(
                "source",
                "source_size",
                "target",
                "mean",
                F.col("l").alias("low"),
                F.col("h").alias("high"),
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("next") > F.col("l")) & (F.col("next") < F.col("h")), F.col("next"))
                .otherwise((F.col("l") + F.col("h")) / 2)
                .alias("tilt"),
                "done",
            ),
            "tilts",
        )
        if state.filter("NOT done").isEmpty():
            break
        state = state.drop("done")
    return state


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = 3,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id, size`` (words), ``source_size, target, copies`` (0 to
    ``most``) and ``taken`` (words taken, repeats counted). Null texts have no words, rows without a
    source form one of their own, documents without words are taken as often as their source's
    smallest ones, and rows that repeat an identifier are documents of their own. Empty tables give
    no rows. Reruns agree.
    """
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sizes = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    totals = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(totals, weights, most), "targets")
    tilts = _tilts(sizes.filter("size > 0"), targets.filter("source_size > 0"), most).select(
        F.col("source").alias("other"), "tilt", "mean"
    )
    targets = targets.join(tilts, F.col("source").eqNullSafe(F.col("other")), "left").drop("other")

    # Each source is dealt by hash into cells, about as many as a cell has rows, so that neither the
    # running sums inside cells nor those over cells grow beyond the root of the table.
    cells = max(1, math.isqrt(rows.count()))
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean")), F.lit(float(most)))
    rated = rows.join(targets.withColumnRenamed("source", "other"), F.col("source").eqNullSafe(F.col("other"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce(F.round(rate * UNIT).cast("long"), F.lit(0)).alias("rate"),
        F.pmod(F.xxhash64("doc_id", "size"), F.lit(cells)).alias("cell"),
    )
    starts = (
        rated.groupBy("source", "cell")
        .agg(F.sum("rate").alias("cell_rate"))
        .select(
            F.col("source").alias("other"),
            F.col("cell").alias("other_cell"),
            (F.sum("cell_rate").over(Window.partitionBy("source").orderBy("cell")) - F.col("cell_rate")).alias("start"),
        )
    )
    inside = Window.partitionBy("source", "cell").orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(
        rated.withColumn("upto", F.sum("rate").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("other")) & (F.col("cell") == F.col("other_cell")))
        .select("doc_id", "source", "size", "source_size", "target", "rate", (F.col("start") + F.col("upto")).alias("upto")),
        "rates",
    )

    def copies(start: int | F.Column) -> F.Column:
        """Whole numbers that the running sum of rates passes at this document."""
        end = F.col("upto") + start
        return F.floor(end / UNIT) - F.floor((end - F.col("rate")) / UNIT)

    tries = [i * UNIT // STARTS for i in range(STARTS)]
    given = placed.groupBy("source", "target").agg(*(F.sum(copies(s) * F.col("size")).alias(f"words{s}") for s in tries))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"words{s}") - F.col("target")).alias("miss"), F.lit(s).alias("start")) for s in tries)))
    chosen = given.select(F.col("source").alias("other"), nearest["start"].alias("begin"))
    return placed.join(chosen, F.col("source").eqNullSafe(F.col("other"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies(F.col("begin")).alias("copies"),
        (copies(F.col("begin")) * F.col("size")).alias("taken"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
