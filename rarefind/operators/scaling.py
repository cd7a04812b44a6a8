"""Derived features and robust scaling as ``pyspark.ml`` stages.

* :func:`derive_features` adds ``Amount_log`` and ``Time_hour``.
* :class:`RobustScaler` centres each feature on its median and divides by its
  interquartile range, with quartiles interpolated linearly and a zero range
  counting as 1.  Unlike MLlib's scaler of the same idea it centres by default
  and uses exact quartiles.  The fitted :class:`RobustScalerModel` is one
  projection with literal statistics, so scoring never refits.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.columns import FEATURE_COLUMNS
from rarefind.functions.expressions import amount_log, time_hour
from rarefind.operators.ranking import column_quantiles

# The SQL form of the two derived features, so the step can be saved with a pipeline.
DERIVE_SQL = (
    "SELECT *, CASE WHEN isnan(Amount) THEN double('NaN') WHEN Amount > -1 THEN ln(1 + Amount) END AS Amount_log, "
    "pmod(Time, 86400.0) / 3600.0 AS Time_hour FROM __THIS__"
)


def derive_features(df: DataFrame) -> DataFrame:
    """Add ``Amount_log = ln(1 + Amount)`` (NULL when Amount is NULL or <= -1) and ``Time_hour`` in [0, 24)."""
    return df.withColumn("Amount_log", amount_log("Amount")).withColumn("Time_hour", time_hour("Time"))


def deriver() -> SQLTransformer:
    return SQLTransformer(statement=DERIVE_SQL)


def _long(df: DataFrame, features) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("e")
    ).select("e.feature", "e.x")


def robust_statistics(df: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """Per feature with values: q1, centre (median), q3 and scale = q3 - q1 (1 when 0)."""
    found = column_quantiles(df, list(features), [0.25, 0.5, 0.75])
    rows = [(f, *found[f], found[f][2] - found[f][0] or 1.0) for f in features if found[f]]
    return df.sparkSession.createDataFrame(rows, "feature string, q1 double, centre double, q3 double, scale double")


def approx_statistics(df: DataFrame, features=FEATURE_COLUMNS, epsilon: float = 0.001) -> DataFrame:
    """Approximate quartiles within rank error ``epsilon * n``: one sketch pass, for very large inputs."""
    accuracy = max(1, int(round(1.0 / epsilon)))
    long = _long(df, features).where(F.col("x").isNotNull() & ~F.isnan("x"))
    qs = long.groupBy("feature").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"))
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    return qs.select(
        "feature",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        F.when(F.col("q")[2] - F.col("q")[0] == 0, F.lit(1.0)).otherwise(F.col("q")[2] - F.col("q")[0]).alias("scale"),
    ).orderBy(order)


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "features to scale, in order", typeConverter=TypeConverters.toListString)

    def getInputCols(self):
        return self.getOrDefault(self.inputCols)


class RobustScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each feature ``x`` by ``(x - centre) / scale`` with stored statistics."""

    centres = Param(Params._dummy(), "centres", "median of each feature", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "interquartile range of each feature (1 when 0)", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, centres=None, scales=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.centres), self.getOrDefault(self.scales)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {f: (F.col(f) - F.lit(c)) / F.lit(s) for f, c, s in self.statistics()}
        return dataset.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in dataset.columns])


class RobustScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits median centres and interquartile-range scales with exact, distributed quantiles."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._setDefault(inputCols=list(FEATURE_COLUMNS))
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> RobustScalerModel:
        features = self.getInputCols()
        # One row per feature: a 30-row statistics table.
        stats = {r["feature"]: r for r in robust_statistics(dataset, features).collect()}
        missing = [f for f in features if f not in stats]
        if missing:
            raise ValueError(f"no usable values to scale feature(s): {', '.join(missing)}")
        return RobustScalerModel(
            inputCols=features,
            centres=[float(stats[f]["centre"]) for f in features],
            scales=[float(stats[f]["scale"]) for f in features],
        )


def feature_pipeline(features=FEATURE_COLUMNS, output: str = "features") -> Pipeline:
    """Derive, scale and assemble: fit on train, then apply unchanged to any other rows."""
    return Pipeline(
        stages=[
            deriver(),
            RobustScaler(inputCols=list(features)),
            VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error"),
        ]
    )


def scaler_of(fitted: PipelineModel) -> RobustScalerModel:
    return next(s for s in fitted.stages if isinstance(s, RobustScalerModel))
