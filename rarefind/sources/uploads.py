"""Parse uploaded CSV files that arrive as one row per physical line.

Line 1 of each file is its header; columns bind by header name, never by
position, and columns other than the 31 transaction fields are ignored.  Fields
split at commas outside double quotes; a quoted field loses its quotes and a
doubled quote inside stands for one.  One trailing carriage return is dropped.
Data lines that do not parse, and whole files whose header lacks a required
column, are set aside with a reason.

The header of each file is joined to its data lines on the file name; a file
with very many lines is a skewed join key on one side only, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.columns import CONTENT_COLUMNS

# A decimal number in plain or exponent notation.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _unquote(field):
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    quoted = field.rlike(r'^".*"$')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line):
    """The unquoted fields of one CSV line.

    Between double quotes, every other piece of the line lies outside of quoted fields. The commas
    there become line feeds, which no physical line holds, and the line is split at those.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", "\n")).otherwise(s))
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), _unquote)


def scan_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` rows.

    Returns ``(accepted, rejected)``: accepted rows carry ``file_name, line_no`` and
    the 31 typed values (``Class`` as int, empty fields as NULL); rejected rows carry
    ``file_name, line_no, reason`` -- one row per data line of a file whose header
    lacks a required column (reason names it), or per line that does not parse.
    """
    clean = lines.select(
        "file_name", "line_no", F.regexp_replace(F.col("line"), "\r$", "").alias("text")
    )
    headers = clean.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("text")).alias("names")
    )
    missing = F.filter(F.array(*[F.lit(c) for c in CONTENT_COLUMNS]), lambda c: ~F.array_contains(F.col("names"), c))
    headers = headers.select(
        "file_name",
        "names",
        F.size("names").alias("n_fields"),
        F.try_element_at(missing, F.lit(1)).alias("missing_column"),
        *[(F.array_position("names", c) - 1).cast("int").alias(f"_i_{c}") for c in CONTENT_COLUMNS],
    )
    # Fields are split before the join, so the split runs once per line: the join keeps
    # the optimiser from inlining it into each of the field references above it.
    data = clean.where((F.col("line_no") > 1) & (F.trim("text") != "")).withColumn("_f", split_fields(F.col("text")))
    joined = data.join(headers, "file_name", "left")

    values = {c: F.get(F.col("_f"), F.col(f"_i_{c}")) for c in CONTENT_COLUMNS}
    bad_number = [
        F.when((values[c] != "") & ~values[c].rlike(NUMBER), F.lit(f"bad_value:{c}")) for c in CONTENT_COLUMNS
    ]
    cls = values["Class"]
    bad_class = F.when(
        (cls != "") & cls.rlike(NUMBER) & ~cls.cast("double").isin(0.0, 1.0), F.lit("bad_value:Class")
    )
    problems = F.array(*bad_number, bad_class)
    first_bad = F.try_element_at(F.filter(problems, lambda p: p.isNotNull()), F.lit(1))
    reason = (
        F.when(F.col("names").isNull(), F.lit("no_header"))
        .when(F.col("missing_column").isNotNull(), F.concat(F.lit("missing_column:"), F.col("missing_column")))
        .when(F.size("_f") != F.col("n_fields"), F.lit("field_count"))
        .otherwise(first_bad)
    )
    judged = joined.select("file_name", "line_no", reason.alias("reason"), *[values[c].alias(c) for c in CONTENT_COLUMNS])
    typed = [
        F.when(F.col(c) != "", F.col(c).cast("double" if c != "Class" else "double")).alias(c) for c in CONTENT_COLUMNS
    ]
    accepted = judged.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        *[t if c != "Class" else F.when(F.col(c) != "", F.col(c).cast("double").cast("int")).alias(c) for c, t in zip(CONTENT_COLUMNS, typed)],
    )
    rejected = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return accepted, rejected
