"""Scoring-service traffic: retries, late arrivals, changed features, and the money that decisions are about."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.operators.ranking import column_quantiles, cumulative_desc, stored

# Delay buckets of a retry after the first copy of its request, in seconds: (label, upper bound).
DELAY_BUCKETS = [("0s", 0), ("(0s,1s]", 1), ("(1s,10s]", 10), ("(10s,1min]", 60), ("(1min,10min]", 600), (">10min", None)]


def retry_summary(requests: DataFrame) -> DataFrame:
    """Retries per delay bucket: rows repeating an earlier request (same request_id and body).

    The first copy of each (request_id, body) -- the earliest received -- is the
    original; every other copy is a retry, its delay measured from the original.
    The earliest time per group comes from a map-side combined aggregate and is
    joined back; a request retried very often is a skewed key on one side only,
    which adaptive execution splits.
    """
    key = [F.col("request_id"), F.coalesce(F.col("body"), F.lit("\u0000null")).alias("_body")]
    rows = requests.select(*key, "received_at")
    first = rows.groupBy("request_id", "_body").agg(F.min("received_at").alias("_first"))
    delay = F.col("received_at").cast("double") - F.col("_first").cast("double")
    bucket = F.when(delay <= 0, F.lit(DELAY_BUCKETS[0][0]))
    for label, upper in DELAY_BUCKETS[1:]:
        bucket = bucket.when(delay <= upper, F.lit(label)) if upper is not None else bucket.otherwise(F.lit(label))
    per_group = (
        rows.join(first, ["request_id", "_body"])
        .groupBy("request_id", "_body", bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_retries", F.col("_n") - F.when(F.col("delay_bucket") == DELAY_BUCKETS[0][0], 1).otherwise(0))
    )
    found = per_group.where(F.col("_retries") > 0).groupBy("delay_bucket").agg(
        F.sum("_retries").alias("retries"), F.count(F.lit(1)).alias("requests")
    )
    labels = requests.sparkSession.createDataFrame(
        [(i, label) for i, (label, _) in enumerate(DELAY_BUCKETS)], "position int, delay_bucket string"
    )
    zero = F.lit(0).cast("bigint")
    return (
        labels.join(found, "delay_bucket", "left")
        .select(
            "delay_bucket",
            F.coalesce(F.col("retries").cast("bigint"), zero).alias("retries"),
            F.coalesce("requests", zero).alias("requests"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


# The moment that Time counts seconds from.
WINDOW_START = "2026-03-02 00:00:00 UTC"


def late_arrivals(rows: DataFrame, start: str = WINDOW_START) -> DataFrame:
    """Late rows per ``source`` and whole hour of delay, from 1 up, and their share of the source's rows.

    ``rows`` has ``source``, the moment ``arrived`` and ``Time``; rows without either are left out.
    """
    since = F.unix_micros("arrived") - F.unix_micros(F.lit(start).cast("timestamp"))
    hours = F.floor((since - F.col("Time") * 1_000_000) / 3_600_000_000)
    counted = rows.where(F.col("arrived").isNotNull() & F.col("Time").isNotNull()).groupBy("source", hours.alias("delay_hours"))
    counted = counted.agg(F.count("*").alias("late_rows"))  # one row per source and hour
    totals = counted.groupBy("source").agg(F.sum("late_rows").alias("rows"))
    late = counted.where("delay_hours >= 1").join(totals, "source")
    return late.select("source", "delay_hours", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share")).orderBy(
        "source", "delay_hours"
    )


# Bits of a double that name its range: sign, exponent and the next ten, so that a range spans a thousandth of its values' size.
RANGE_BITS = 22
# Rows whose values are counted at once.
COUNTED_ROWS = 262_144


def _by_range(rows: DataFrame, only: dict[int, np.ndarray] | None = None) -> DataFrame:
    """How often each range of values occurs in each column: ``i, range, n``.

    With ``only``, the ranges wanted of each column, every value in them is counted by itself: ``i, range, value, n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i in range(parts[0].num_columns):
                if only is not None and i not in only:
                    continue
                values = np.concatenate([p.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for p in parts])
                # Zero has two signs, which compare as one value.
                values = values[~np.isnan(values)] + 0.0
                bits, top = values.view(np.uint64), np.uint64(1 << 63)
                # Unsigned integers in the order of the values.
                ranges = (np.where(bits & top, ~bits, bits | top) >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
                if only is None:
                    ranges, n = np.unique(ranges, return_counts=True)
                    columns = {"range": ranges}
                else:
                    wanted = np.isin(ranges, only[i])
                    values, first, n = np.unique(values[wanted], return_index=True, return_counts=True)
                    columns = {"range": ranges[wanted][first], "value": values}
                yield pa.RecordBatch.from_pydict({"i": np.full(len(n), i), **columns, "n": n})

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= COUNTED_ROWS:
                yield from counted(waiting)
                waiting, size = [], 0
        if size:
            yield from counted(waiting)

    value = "" if only is None else "value double, "
    return rows.select(*[F.col(c).cast("double") for c in rows.columns]).mapInArrow(count, f"i long, range long, {value}n long")


def _counts_of_both(before: DataFrame, after: DataFrame, keys: list[str], only: dict[int, np.ndarray] | None = None) -> DataFrame:
    none = F.lit(0).cast("long")
    sides = _by_range(before, only).withColumn("before", F.col("n")).withColumn("after", none).unionByName(
        _by_range(after, only).withColumn("before", none).withColumn("after", F.col("n"))
    )
    return sides.groupBy(*keys).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def _largest_gaps(before: DataFrame, after: DataFrame) -> dict[int, float]:
    """For each column the largest difference between the shares of both tables' rows with at least some value.

    Counts by range give the exact difference at the ends of every range, and how large it can get inside. Only the
    values of ranges that may hold a larger one than any end are then compared one by one.
    """
    counts = _counts_of_both(before, after, ["i", "range"])
    running = stored(cumulative_desc(counts, "i", "range", ["before", "after"]))
    # One row per column.
    totals = {r.i: (r.before, r.after) for r in running.groupBy("i").agg(F.sum("before").alias("before"), F.sum("after").alias("after")).collect()}
    table = running.sparkSession.createDataFrame([(i, *n) for i, n in totals.items()], "i long, n_before long, n_after long")
    with_totals = running.join(F.broadcast(table), "i")

    def share(side: str, own: bool):
        """Share of the rows above a range, or also in it."""
        return (F.col(f"cum_{side}") - (0 if own else F.col(side))) / F.col(f"n_{side}")

    gap = F.abs(share("before", True) - share("after", True))
    inside = F.greatest(share("before", True) - share("after", False), share("after", True) - share("before", False))
    largest = {r.i: r.gap for r in with_totals.groupBy("i").agg(F.max(gap).alias("gap")).collect()}
    ends = running.sparkSession.createDataFrame(list(largest.items()), "i long, largest double")
    # Ranges, of which each column has a bounded number, and not values.
    open_ranges = with_totals.join(F.broadcast(ends), "i").where(inside > F.col("largest"))
    open_ranges = stored(open_ranges.select("i", "range", *[(F.col(f"cum_{s}") - F.col(s)).alias(f"above_{s}") for s in ("before", "after")]))
    only: dict[int, list[int]] = {}
    for r in open_ranges.select("i", "range").collect():
        only.setdefault(r.i, []).append(r.range)
    if only:
        wanted = {i: np.array(ranges) for i, ranges in only.items()}
        values = _counts_of_both(before, after, ["i", "range", "value"], wanted)
        values = values.withColumn("place", F.shiftleft("i", RANGE_BITS) + F.col("range"))
        values = cumulative_desc(values, "place", "value", ["before", "after"]).join(open_ranges, ["i", "range"]).join(F.broadcast(table), "i")
        shares = [(F.col(f"above_{s}") + F.col(f"cum_{s}")) / F.col(f"n_{s}") for s in ("before", "after")]
        for r in values.groupBy("i").agg(F.max(F.abs(shares[0] - shares[1])).alias("gap")).collect():
            largest[r.i] = max(largest[r.i], r.gap)
    return largest


def drift(before: DataFrame, after: DataFrame, features: list[str]) -> DataFrame:
    """How far apart each feature's distributions in two tables lie, most changed first.

    ``distance`` is the largest difference between the shares of both tables' rows that are at most some value. One row per
    feature, with both medians; where a table is empty, its medians and all distances are NULL.
    """
    spark = before.sparkSession
    # Both are read several times, so derived columns are computed once.
    before, after = (stored(side.select(*features)) for side in (before, after))
    medians = [column_quantiles(side, features, [0.5]) for side in (before, after)]
    found = {}
    if all(all(m.values()) for m in medians):
        found = {features[i]: distance for i, distance in _largest_gaps(before, after).items()}
    order = sorted(features, key=lambda f: (-found.get(f, 0.0), features.index(f)))
    middle = [{f: m[f][0] if m[f] else None for f in features} for m in medians]
    rows = [(i + 1, f, middle[0][f], middle[1][f], found.get(f)) for i, f in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, transaction_median double, request_median double, distance double")


def fraud_value(scores: DataFrame, transactions: DataFrame, threshold: float) -> DataFrame:
    """Frauds caught and missed and false alarms per model at ``threshold``, with the amounts they are about.

    Each transaction counts once for a model: flagged if any of its scores reaches the threshold, a fraud if any label says
    so, and with its largest Amount (0 if it has none).
    """
    cases = scores.groupBy("model", "txn_id").agg((F.max("score") >= threshold).alias("flagged"), (F.max("label") == 1).alias("fraud"))
    amounts = transactions.where(~F.isnan("Amount")).groupBy("txn_id").agg(F.max("Amount").alias("amount"))
    groups = {
        "caught": F.col("fraud") & F.col("flagged"),
        "missed": F.col("fraud") & ~F.col("flagged"),
        "held": F.col("flagged") & ~F.col("fraud"),
    }
    names = {"caught": "frauds_caught", "missed": "frauds_missed", "held": "false_alarms"}
    amount = F.coalesce("amount", F.lit(0.0))
    totals = cases.join(amounts, "txn_id", "left").groupBy("model").agg(
        *[F.count_if(which).alias(names[g]) for g, which in groups.items()],
        *[F.sum(F.when(which, amount).otherwise(0.0)).alias(f"amount_{g}") for g, which in groups.items()],
    )
    fraud = F.col("amount_caught") + F.col("amount_missed")
    return totals.withColumn("caught_share", F.when(fraud != 0, F.col("amount_caught") / fraud))
