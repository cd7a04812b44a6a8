"""Exact de-duplication of documents by sorting their content.

Texts are range-partitioned by sampled splitters over their first characters (with a
hash that spreads texts which start alike), sorted inside each partition, and compared
in full with their neighbours; one row of every run of equal texts stays.

A text that alone would fill a partition is first reduced where its rows lie, so that
no task receives all the copies of one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.llm.storage import read_table, shuffle_partitions

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Characters of a text that the splitters compare.
LEAD = 24

COPIES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
           FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY norm ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(norm) AS text_sha256
FROM t WINDOW g AS (PARTITION BY norm)
"""


def normalised(text: F.Column) -> F.Column:
    """``text`` with A-Z in lower case and every other character as it is; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate() and changes the same letters in ASCII text.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Mark which row of each group of equal texts stays.

    Returns one row per input row: ``row`` (the input row as a struct, so its column names
    cannot clash), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. ``keep`` says
    whether the ``smallest`` or ``largest`` identifier stays. Null texts equal empty ones; a
    row without identifier stays only if no row of its group has one; of rows that repeat
    the identifier too, one stays. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    norm = normalised(F.col(text_column))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), norm.alias("norm")).select(
        "*", F.xxhash64("norm").alias("digest")
    )
    crowded = _crowded_texts(rows)
    first, best = (F.asc_nulls_last, F.min) if keep == "smallest" else (F.desc_nulls_last, F.max)

    # Splitters see only a short lead and the digest; the sort and the window compare whole texts.
    run = Window.partitionBy("lead", "digest", "norm").orderBy(first("id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    result = (
        rows.filter(~F.col("digest").isin(crowded))
        .withColumn("lead", F.substring("norm", 1, LEAD))
        .repartitionByRange("lead", "digest")
        .select(
            "row",
            F.first("id").over(whole).alias("keep_id"),
            F.count("*").over(whole).alias("group_size"),
            (F.row_number().over(run) == 1).alias("kept"),
            F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
        )
    )
    if not crowded:
        return result
    hot = rows.filter(F.col("digest").isin(crowded))
    groups = hot.groupBy("digest", "norm").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.withColumn("text_sha256", F.sha2(F.col("norm").cast("binary"), 256))
    repeats = Window.partitionBy("text_sha256", "id").orderBy("id")
    return result.unionByName(
        hot.join(groups, ["digest", "norm"])
        .drop("norm")
        .select(
            "row",
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
            "text_sha256",
        )
    )


def _crowded_texts(rows: DataFrame) -> list[int]:
    """Digests of the texts that hold more rows than an average partition; there are at most as many as partitions."""
    average = max(2, rows.count() // shuffle_partitions(rows.sparkSession))
    return [r.digest for r in rows.groupBy("digest").count().filter(F.col("count") > average).collect()]


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with their own columns."""
    return mark_copies(docs, **options).filter("kept").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays: the one with the largest id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_copies(docs.select("doc_id", "text"), keep="largest").select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )
