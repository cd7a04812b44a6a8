"""Joins of rows with statistics about their keys, where a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.llm.storage import shuffle_partitions

#: A key is frequent when it has more than one in so many of the counted rows, so there are never more frequent keys.
FREQUENT = 1000


def join_counts(rows: DataFrame, counts: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``counts``, which has one row for each key and the number of its rows in ``n``.

    Rows of frequent keys are dealt over all tasks by ``spread_by``, and each of these tasks gets a copy of the
    key's counts. ``counts`` is read three times, so it should be a stored table.
    """
    tasks = shuffle_partitions(rows.sparkSession)
    frequent = F.col("n") > (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    marked = rows.join(F.broadcast(counts.filter(frequent).select(*keys, F.lit(True).alias("frequent"))), keys, "left")
    dealt = F.when(F.col("frequent"), F.pmod(F.xxhash64(spread_by), F.lit(tasks))).otherwise(0).cast("int")
    copies = F.when(frequent, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    # Without a hint the counts might be broadcast by an estimate of their size.
    copied = counts.withColumn("task", F.explode(copies)).hint("merge")
    return marked.withColumn("task", dealt).drop("frequent").join(copied, [*keys, "task"], how).drop("task")
