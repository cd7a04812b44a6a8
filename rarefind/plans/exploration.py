"""Profiling and exploration jobs over the labelled transactions table.

Each job takes ``(spark, data_dir)``, reads ``transactions`` from ``data_dir``
and returns a DataFrame.  They run over every row, dirty and repeated ones included.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.columns import CONTENT_COLUMNS, V_COLUMNS
from rarefind.functions.expressions import is_missing
from rarefind.operators import profile
from rarefind.operators.ranking import exact_quantiles
from rarefind.sources.tables import transactions



def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its position, type and usable values.

    The five rows with the smallest txn_id are shown alongside.
    """
    df = transactions(spark, data_dir)
    profile.first_rows(df, 5).show(truncate=False)
    return profile.table_profile(df)


def table_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by txn_id, for a look at the raw values."""
    return profile.first_rows(transactions(spark, data_dir), n)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_summary(transactions(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(transactions(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(transactions(spark, data_dir))


def describe_amount(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return profile.describe(transactions(spark, data_dir), column)


def describe_by_class(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return profile.describe(transactions(spark, data_dir), column, by="Class")


def iqr_outliers(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return profile.iqr_outliers(transactions(spark, data_dir), column)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(transactions(spark, data_dir))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram_by_class(transactions(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return profile.box_stats(transactions(spark, data_dir), column)


def separation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.separation_scores(transactions(spark, data_dir))


def top_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_feature_box_stats(transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(transactions(spark, data_dir))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_correlation(transactions(spark, data_dir))


def class_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_rate_by_hour(transactions(spark, data_dir))


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and Amount statistics per merchant, riskiest first."""
    return profile.merchant_risk_profile(transactions(spark, data_dir))


def data_understanding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing cells, repeated rows, Amount summary and outliers, and class balance as named metrics.

    One aggregate gives the counts and the Amount moments; the exact quartiles are
    found once and give both the summary and the outlier fences.
    """
    df = transactions(spark, data_dir)
    cols = df.columns
    missing_cells = sum(
        (F.count_if(is_missing(c)) if dict(df.dtypes)[c] == "double" else F.count_if(F.col(c).isNull()) for c in cols),
        F.lit(0),
    )
    amount = F.when(~F.isnan("Amount"), F.col("Amount"))
    basics = df.agg(
        F.count(F.lit(1)).alias("rows"),
        missing_cells.alias("missing_cells"),
        F.count_if(F.col("Class") == 0).alias("negatives"),
        F.count_if(F.col("Class") == 1).alias("positives"),
        F.count(amount).alias("count"),
        F.avg(amount).alias("mean"),
        F.stddev_samp(amount).alias("std"),
        F.min(amount).alias("min"),
        F.max(amount).alias("max"),
    )
    quart = exact_quantiles(df.select(F.col("Amount").alias("_v")), [], "_v", profile.QUARTILES).agg(
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(n) for p, n in zip(profile.QUARTILES, ["q25", "q50", "q75"])]
    )
    fences = quart.select(
        (F.col("q25") - profile.IQR_FENCE * (F.col("q75") - F.col("q25"))).alias("_lf"),
        (F.col("q75") + profile.IQR_FENCE * (F.col("q75") - F.col("q25"))).alias("_uf"),
    )
    # fences is one row: a broadcast join on a constant key.
    outliers = (
        df.select(amount.alias("_x"), F.lit(1).alias("_k"))
        .join(F.broadcast(fences.withColumn("_k", F.lit(1))), "_k")
        .agg(F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))).alias("outliers"))
    )
    dups = profile.duplicate_count(df).select("duplicate_rows")
    one = F.lit(1)
    wide = (
        basics.withColumn("_k", one)
        .join(dups.withColumn("_k", one), "_k")
        .join(quart.withColumn("_k", one), "_k", "left")
        .join(outliers.withColumn("_k", one), "_k")
    )
    rows = F.col("rows").cast("double")
    metrics = [
        ("rows", rows),
        ("columns", F.lit(float(len(cols)))),
        ("missing_cells", F.col("missing_cells")),
        ("duplicate_rows", F.col("duplicate_rows")),
        ("duplicate_pct", F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), rows)),
        ("amount_count", F.col("count")),
        ("amount_mean", F.col("mean")),
        ("amount_std", F.col("std")),
        ("amount_min", F.col("min")),
        ("amount_q1", F.col("q25")),
        ("amount_median", F.col("q50")),
        ("amount_q3", F.col("q75")),
        ("amount_max", F.col("max")),
        ("amount_outliers", F.col("outliers")),
        ("amount_outlier_pct", F.try_divide(F.lit(100.0) * F.col("outliers"), rows)),
        ("negatives", F.col("negatives")),
        ("positives", F.col("positives")),
        ("positive_pct", F.try_divide(F.lit(100.0) * F.col("positives"), F.col("positives") + F.col("negatives"))),
        ("imbalance_ratio", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))),
    ]
    entries = [F.struct(F.lit(i).alias("i"), F.lit(name).alias("metric"), v.cast("double").alias("value")) for i, (name, v) in enumerate(metrics)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*").orderBy("i").drop("i")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud against legitimate rows in one long table: section, feature, class, statistic, value.

    Sections: histogram densities, box statistics of Amount, the separation
    ranking, the label correlations and box statistics of the top components.
    """
    df = transactions(spark, data_dir)
    hist = profile.histogram_by_class(df).select(
        F.lit("histogram").alias("section"),
        "feature",
        F.col("Class").cast("string").alias("group"),
        F.concat(F.lit("bin_"), F.lpad(F.col("bin").cast("string"), 2, "0")).alias("statistic"),
        F.col("density").alias("value"),
    )
    box_cols = ["count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]

    def box_long(box: DataFrame, section: str, feature, group) -> DataFrame:
        return box.select(
            F.lit(section).alias("section"),
            feature.alias("feature"),
            group.alias("group"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("s"), F.col(c).cast("double").alias("v")) for c in box_cols])).alias("e"),
        ).select("section", "feature", "group", F.col("e.s").alias("statistic"), F.col("e.v").alias("value"))

    box = box_long(profile.box_stats(df), "box_amount", F.lit("Amount"), F.col("group"))
    top = box_long(profile.top_feature_box_stats(df), "box_top_features", F.col("feature"), F.col("Class").cast("string"))
    sep = profile.separation_scores(df, top=None).select(
        F.lit("separation").alias("section"), "feature", F.lit("all").alias("group"), F.lit("score").alias("statistic"), F.col("score").alias("value")
    )
    corr = profile.label_correlation(df, top=None).select(
        F.lit("label_correlation").alias("section"), "feature", F.lit("all").alias("group"), F.lit("corr").alias("statistic"), F.col("corr").alias("value")
    )
    return hist.unionByName(box).unionByName(top).unionByName(sep).unionByName(corr)


# --- Expected-result SQL (DuckDB, over a view named ``transactions``) ---------------------------
# Each constant states the result of the job of the same name; tests compare the two.


def _nan_sql(c: str) -> str:
    """NaN test for DuckDB that does not rely on Parquet statistics (which ignore NaN)."""
    return f"CAST({c} AS VARCHAR) IN ('nan', '-nan')"

_ALL = ["txn_id", *CONTENT_COLUMNS, "merchant_id"]
_TYPES = {c: ("bigint" if c in ("txn_id", "merchant_id") else "int" if c == "Class" else "double") for c in _ALL}


def _usable_sql(c: str) -> str:
    return f'"{c}" IS NOT NULL' + ("" if _TYPES[c] != "double" else f' AND NOT {_nan_sql(chr(34) + c + chr(34))}')


def _present_sql(c: str) -> str:
    return f'CASE WHEN {_nan_sql(chr(34) + c + chr(34))} THEN NULL ELSE "{c}" END'


_CONTENT_SQL = ", ".join(f'"{c}"' for c in CONTENT_COLUMNS)
_ORDER_SQL = ", ".join(f'"{c}" ASC NULLS LAST' for c in CONTENT_COLUMNS)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE {_usable_sql(c)})::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM transactions"
    for i, c in enumerate(_ALL)
)

MISSING_SUMMARY_SQL = (
    "SELECT \"column\", missing_count, 100.0 * missing_count / rows AS missing_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {i} AS pos, count(*) FILTER (WHERE NOT ({_usable_sql(c)}))::BIGINT AS missing_count, "
        f"count(*) AS rows FROM transactions"
        for i, c in enumerate(_ALL)
    )
    + ") WHERE missing_count > 0 ORDER BY missing_count DESC, pos"
)

DUPLICATE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT_SQL} FROM transactions)))::BIGINT AS duplicate_rows,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT_SQL} FROM transactions))) / count(*) AS duplicate_pct
FROM transactions
"""

DUPLICATE_ROWS_SQL = f"""
WITH g AS (SELECT *, count(*) OVER (PARTITION BY {_CONTENT_SQL}) AS copies FROM transactions)
SELECT row_number() OVER (ORDER BY {_ORDER_SQL}, txn_id ASC NULLS LAST, merchant_id ASC NULLS LAST)::INT AS position,
       {", ".join(f'"{c}"' for c in _ALL)}
FROM g WHERE copies > 1
ORDER BY position LIMIT 10
"""

_DESCRIBE_COLS = """count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max"""

DESCRIBE_AMOUNT_SQL = f"""
SELECT {_DESCRIBE_COLS} FROM (SELECT {_present_sql("Amount")} AS x FROM transactions)
"""

DESCRIBE_BY_CLASS_SQL = f"""
SELECT "Class", {_DESCRIBE_COLS}
FROM (SELECT "Class", {_present_sql("Amount")} AS x FROM transactions WHERE "Class" IS NOT NULL)
GROUP BY "Class" ORDER BY "Class"
"""

IQR_OUTLIERS_SQL = f"""
WITH q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
           FROM (SELECT {_present_sql("Amount")} AS x FROM transactions)),
     f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE x < f.lower OR x > f.upper)::BIGINT AS outliers,
       100.0 * count(*) FILTER (WHERE x < f.lower OR x > f.upper) / count(*) AS outlier_pct
FROM (SELECT {_present_sql("Amount")} AS x FROM transactions), f
GROUP BY f.q1, f.q3, f.lower, f.upper
"""

CLASS_DISTRIBUTION_SQL = """
SELECT "Class", count(*)::BIGINT AS count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 4) AS percent,
       (max(count(*)) OVER ())::DOUBLE / count(*) AS imbalance_ratio
FROM transactions WHERE "Class" IS NOT NULL GROUP BY "Class" ORDER BY count DESC, "Class"
"""

HISTOGRAM_BY_CLASS_SQL = """
WITH v AS (
  SELECT 'amount_log' AS feature, "Class", ln(1 + "Amount") AS x FROM transactions
  WHERE "Class" IS NOT NULL AND "Amount" IS NOT NULL AND NOT """ + _nan_sql('"Amount"') + """ AND "Amount" > -1
  UNION ALL
  SELECT 'Time', "Class", "Time" FROM transactions WHERE "Class" IS NOT NULL AND "Time" IS NOT NULL AND NOT """ + _nan_sql('"Time"') + """),
r AS (SELECT feature, "Class", count(*) AS n,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY feature, "Class"),
b AS (SELECT v.feature, v."Class", least(50, floor((x - lo) / ((hi - lo) / 50)) + 1)::INT AS bin
      FROM v JOIN r ON v.feature = r.feature AND v."Class" = r."Class"),
c AS (SELECT feature, "Class", bin, count(*) AS cnt FROM b GROUP BY feature, "Class", bin),
g AS (SELECT feature, "Class", n, lo, (hi - lo) / 50 AS w, t.bin::INT AS bin FROM r, range(1, 51) AS t(bin))
SELECT g.feature, g."Class", g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(cnt, 0)::BIGINT AS count, coalesce(cnt, 0) / (n * w) AS density
FROM g LEFT JOIN c ON g.feature = c.feature AND g."Class" = c."Class" AND g.bin = c.bin
ORDER BY g.feature, g."Class", g.bin
"""

BOX_STATS_SQL = f"""
WITH v AS (
  SELECT 'all' AS grp, x FROM (SELECT {_present_sql("Amount")} AS x FROM transactions) WHERE x IS NOT NULL
  UNION ALL
  SELECT CAST("Class" AS VARCHAR), x FROM (SELECT "Class", {_present_sql("Amount")} AS x FROM transactions)
  WHERE x IS NOT NULL AND "Class" IN (0, 1)),
q AS (SELECT grp, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.grp AS "group", count(*)::BIGINT AS count, f.q1, f.median, f.q3,
       least(f.q1, min(x) FILTER (WHERE x >= f.lf)) AS lower_whisker,
       greatest(f.q3, max(x) FILTER (WHERE x <= f.uf)) AS upper_whisker,
       count(*) FILTER (WHERE x < f.lf OR x > f.uf)::BIGINT AS outliers
FROM f JOIN v ON v.grp = f.grp
GROUP BY f.grp, f.q1, f.median, f.q3, f.lf, f.uf ORDER BY 1
"""

SEPARATION_SCORES_SQL = (
    "SELECT rank, feature, score FROM (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, pos)::INT AS rank, feature, score FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i} AS pos, CASE WHEN stddev_samp(x) > 0 THEN "
        f"abs(avg(x) FILTER (WHERE \"Class\" = 1) - avg(x) FILTER (WHERE \"Class\" = 0)) / stddev_samp(x) END AS score "
        f"FROM (SELECT \"Class\", {_present_sql(c)} AS x FROM transactions)"
        for i, c in enumerate(V_COLUMNS)
    )
    + ")) WHERE rank <= 10 ORDER BY rank"
)

_LABEL_CORR_COLS = ["Time", *V_COLUMNS, "Amount"]

LABEL_CORRELATION_SQL = (
    "SELECT rank, feature, corr FROM (SELECT row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, pos)::INT AS rank, feature, corr FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i} AS pos, CASE WHEN var_samp(a) > 0 AND var_samp(b) > 0 THEN "
        f"greatest(-1.0, least(1.0, covar_samp(a, b) / sqrt(var_samp(a) * var_samp(b)))) END AS corr "
        f"FROM (SELECT {_present_sql(c)} AS a, CAST(\"Class\" AS DOUBLE) AS b FROM transactions) WHERE a IS NOT NULL AND b IS NOT NULL"
        for i, c in enumerate(_LABEL_CORR_COLS)
    )
    + ")) WHERE rank <= 10 ORDER BY rank"
)

CLASS_RATE_BY_HOUR_SQL = """
WITH h AS (SELECT floor((("Time" % 86400) + 86400) % 86400 / 3600)::INT AS hour, "Class" FROM transactions WHERE "Class" IS NOT NULL),
c AS (SELECT hour, count(*) AS rows, count(*) FILTER (WHERE "Class" = 1) AS positives FROM h GROUP BY hour)
SELECT t.hour::INT AS hour, coalesce(rows, 0)::BIGINT AS rows, coalesce(positives, 0)::BIGINT AS positives,
       CASE WHEN coalesce(rows, 0) > 0 THEN positives / rows END AS positive_rate
FROM range(0, 24) AS t(hour) LEFT JOIN c ON c.hour = t.hour ORDER BY 1
"""

_SOURCE = ["Time", *V_COLUMNS, "Amount", "Class"]


def _pair_corr_sql(a: str, b: str) -> str:
    pa = f"CAST({_present_sql(a) if _TYPES[a] == 'double' else chr(34) + a + chr(34)} AS DOUBLE)"
    pb = f"CAST({_present_sql(b) if _TYPES[b] == 'double' else chr(34) + b + chr(34)} AS DOUBLE)"
    return (
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN "
        f"greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS corr "
        f"FROM (SELECT {pa} AS x, {pb} AS y FROM transactions) WHERE x IS NOT NULL AND y IS NOT NULL"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_corr_sql(a, b) for a in _SOURCE for b in _SOURCE)

TOP_FEATURE_BOX_STATS_SQL = (
    "WITH sep AS (" + SEPARATION_SCORES_SQL.replace(" ORDER BY rank", "") + " ),"
    + " v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, \"Class\", {_present_sql(c)} AS x FROM transactions WHERE \"Class\" IN (0, 1)" for c in V_COLUMNS
    ) + "),"
    + """
t AS (SELECT sep.rank, v.feature, v."Class", v.x FROM v JOIN sep ON v.feature = sep.feature WHERE sep.rank <= 6 AND v.x IS NOT NULL),
q AS (SELECT rank, feature, "Class", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM t GROUP BY rank, feature, "Class"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.rank, f.feature, f."Class", count(*)::BIGINT AS count, f.q1, f.median, f.q3,
       least(f.q1, min(x) FILTER (WHERE x >= f.lf)) AS lower_whisker,
       greatest(f.q3, max(x) FILTER (WHERE x <= f.uf)) AS upper_whisker,
       count(*) FILTER (WHERE x < f.lf OR x > f.uf)::BIGINT AS outliers
FROM f JOIN t ON t.feature = f.feature AND t."Class" = f."Class"
GROUP BY f.rank, f.feature, f."Class", f.q1, f.median, f.q3, f.lf, f.uf
ORDER BY f.rank, f."Class"
"""
)

_MISSING_CELLS_SQL = " + ".join(f"count(*) FILTER (WHERE NOT ({_usable_sql(c)}))" for c in _ALL)

DATA_UNDERSTANDING_REPORT_SQL = f"""
WITH b AS (SELECT count(*) AS rows, {_MISSING_CELLS_SQL} AS missing_cells,
                  count(*) FILTER (WHERE "Class" = 0) AS negatives, count(*) FILTER (WHERE "Class" = 1) AS positives
           FROM transactions),
d AS ({DUPLICATE_COUNT_SQL}),
a AS ({DESCRIBE_AMOUNT_SQL}),
o AS ({IQR_OUTLIERS_SQL})
SELECT metric, value FROM (
  SELECT 1 AS i, 'rows' AS metric, b.rows::DOUBLE AS value FROM b UNION ALL
  SELECT 2, 'columns', {len(_ALL)}.0 UNION ALL
  SELECT 3, 'missing_cells', b.missing_cells::DOUBLE FROM b UNION ALL
  SELECT 4, 'duplicate_rows', d.duplicate_rows::DOUBLE FROM d UNION ALL
  SELECT 5, 'duplicate_pct', d.duplicate_pct FROM d UNION ALL
  SELECT 6, 'amount_count', a.count::DOUBLE FROM a UNION ALL
  SELECT 7, 'amount_mean', a.mean FROM a UNION ALL
  SELECT 8, 'amount_std', a.std FROM a UNION ALL
  SELECT 9, 'amount_min', a.min FROM a UNION ALL
  SELECT 10, 'amount_q1', a.q25 FROM a UNION ALL
  SELECT 11, 'amount_median', a.q50 FROM a UNION ALL
  SELECT 12, 'amount_q3', a.q75 FROM a UNION ALL
  SELECT 13, 'amount_max', a.max FROM a UNION ALL
  SELECT 14, 'amount_outliers', o.outliers::DOUBLE FROM o UNION ALL
  SELECT 15, 'amount_outlier_pct', o.outlier_pct FROM o UNION ALL
  SELECT 16, 'negatives', b.negatives::DOUBLE FROM b UNION ALL
  SELECT 17, 'positives', b.positives::DOUBLE FROM b UNION ALL
  SELECT 18, 'positive_pct', 100.0 * b.positives / (b.positives + b.negatives) FROM b UNION ALL
  SELECT 19, 'imbalance_ratio', CASE WHEN b.positives > 0 THEN b.negatives / b.positives END FROM b
) ORDER BY i
"""

MERCHANT_RISK_PROFILE_SQL = f"""
SELECT merchant_id, count(*)::BIGINT AS rows, count("Class")::BIGINT AS labelled,
       count(*) FILTER (WHERE "Class" = 1)::BIGINT AS frauds,
       CASE WHEN count("Class") > 0 THEN count(*) FILTER (WHERE "Class" = 1) / count("Class") END AS fraud_rate,
       avg(x) AS amount_mean, quantile_cont(x, 0.5) AS amount_median, max(x) AS amount_max
FROM (SELECT merchant_id, "Class", {_present_sql("Amount")} AS x FROM transactions)
GROUP BY merchant_id ORDER BY frauds DESC, rows DESC, merchant_id ASC NULLS LAST
"""
