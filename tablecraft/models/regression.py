"""Ordinary least squares as a ``pyspark.ml`` estimator, and error measures.

Fitting is one pass over the training rows: the column means and the
centred cross-products ``X'X`` and ``X'y``, reduced per task and merged in
Spark (``tablecraft.models.moments``).  Only that ``(p + 1)``-square matrix
reaches the driver, where it is solved by a rank-revealing
least-squares routine.  Centring first keeps the sums well conditioned for
columns such as the year, and the rank-revealing solve gives the
minimum-norm solution when features are exactly collinear (the day type is
a linear function of the holiday and working-day flags), so predictions are
exact there too, without an iterative solver.

The model scores with a plain linear column expression, so prediction runs
inside whole-stage code generation.  A row with a missing feature gets a
NULL prediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.models.moments import Moments, column_moments, merge_rows
from tablecraft.models.scaling import ColumnScaler, ColumnScalerModel

# Relative singular-value cut-off below which a direction counts as collinear.
RANK_TOLERANCE = 1e-10


class _OlsParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns", typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "target column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", typeConverter=TypeConverters.toString)

    def getFeatureCols(self) -> list[str]:
        return self.getOrDefault(self.featureCols)

    def getLabelCol(self) -> str:
        return self.getOrDefault(self.labelCol)

    def getPredictionCol(self) -> str:
        return self.getOrDefault(self.predictionCol)


def solve_least_squares(moments: Moments, features: Sequence[str], label: str) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the moments of (at least) the features and the label."""
    p = len(features)
    _, n, mean, m2 = moments.of([*features, label])
    if n == 0:
        raise ValueError("no complete rows to fit")
    xtx, xty = m2[:p, :p], m2[:p, p]
    scale = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    scale[scale == 0] = 1.0
    # Solve on unit-scaled columns so the rank cut-off treats all features alike.
    coef_scaled, *_ = np.linalg.lstsq(xtx / np.outer(scale, scale), xty / scale, rcond=RANK_TOLERANCE)
    coef = coef_scaled / scale
    return float(mean[p] - coef @ mean[:p]), coef


class LeastSquares(Estimator, _OlsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with an intercept and no penalty."""

    @keyword_only
    def __init__(
        self,
        *,
        featureCols: Sequence[str] | None = None,
        labelCol: str = "label",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        features, label = self.getFeatureCols(), self.getLabelCol()
        moments = column_moments(dataset, [*features, label])
        return self._copyValues(fit_from_moments(moments, features, label, self.getPredictionCol()))


class LeastSquaresModel(Model, _OlsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted intercept and coefficients; ``transform`` adds the prediction."""

    coefficients = Param(Params._dummy(), "coefficients", "feature coefficients", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)
    numRows = Param(Params._dummy(), "numRows", "training rows", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(
        self,
        *,
        featureCols: Sequence[str] | None = None,
        labelCol: str = "label",
        predictionCol: str = "prediction",
        coefficients: Sequence[float] | None = None,
        intercept: float = 0.0,
        numRows: int = 0,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def terms(self) -> list[tuple[str, float]]:
        """``[('intercept', b0), (feature, b), ...]``."""
        coef = self.getOrDefault(self.coefficients)
        return [("intercept", self.getOrDefault(self.intercept)), *zip(self.getFeatureCols(), coef)]

    def prediction(self) -> Column:
        expr = F.lit(self.getOrDefault(self.intercept))
        for name, b in zip(self.getFeatureCols(), self.getOrDefault(self.coefficients)):
            expr = expr + F.lit(b) * F.col(name).cast("double")
        return expr

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.prediction())


def fit_from_moments(
    moments: Moments, features: Sequence[str], target: str, prediction: str = "prediction"
) -> LeastSquaresModel:
    """The least-squares model of moments gathered before; any subset of their columns can be the features."""
    intercept, coef = solve_least_squares(moments, features, target)
    return LeastSquaresModel(
        featureCols=list(features),
        labelCol=target,
        predictionCol=prediction,
        coefficients=[float(c) for c in coef],
        intercept=intercept,
        numRows=moments.n,
    )


def fit_by_group(partial: DataFrame, cols: Sequence[str], features: Sequence[str], target: str, by: str) -> DataFrame:
    """One least-squares fit per group of ``partial_moments(df, cols, by)``: (by, n, intercept, coefficients).

    Each group is solved in a task, from one small row per task that saw it.
    """

    def solve(rows):
        import pandas as pd

        moments = merge_rows(cols, rows)
        intercept, coef = solve_least_squares(moments, features, target)
        return pd.DataFrame({by: rows[by].iloc[:1], "n": moments.n, "intercept": intercept, "coefficients": [coef.tolist()]})

    key = f"`{by}` {partial.schema[by].dataType.simpleString()}"
    return partial.groupBy(by).applyInPandas(solve, f"{key}, n long, intercept double, coefficients array<double>")


def fit_linear(df: DataFrame, features: Sequence[str], target: str, prediction: str = "prediction") -> LeastSquaresModel:
    return LeastSquares(featureCols=list(features), labelCol=target, predictionCol=prediction).fit(df)


def predict_linear(model: LeastSquaresModel, df: DataFrame) -> DataFrame:
    """Add the model's prediction column to every row of ``df``."""
    return model.transform(df)


def feature_target(
    df: DataFrame, target: str, exclude: Sequence[str] = (), keys: Sequence[str] = ()
) -> tuple[list[str], DataFrame]:
    """Separate the target from the features, dropping columns that leak it.

    Returns the feature names (every column but ``keys``, ``target`` and
    ``exclude``) and the frame with the keys, the features and the target.
    Unknown names in ``exclude`` are an error.
    """
    unknown = [c for c in [target, *exclude, *keys] if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    skip = {target, *exclude, *keys}
    features = [c for c in df.columns if c not in skip]
    return features, df.select(*keys, *features, target)


def impute_by_regression(
    df: DataFrame,
    col: str,
    features: Sequence[str],
    sentinel: float = 0,
    fit_on: DataFrame | None = None,
    flag: str | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Replace ``sentinel`` values of ``col`` by a least-squares prediction.

    The model is fitted on rows (of ``fit_on``, default ``df``) where ``col``
    is present and not the sentinel and every feature is present; it is
    applied to ``df`` where ``col`` equals the sentinel.  Predictions are not
    clipped; a row with a missing feature gets NULL.  ``flag`` names an
    optional BOOLEAN column marking replaced values.  ``required`` narrows
    the missing-value check on training rows to the features that can be
    missing (derived columns that never are need not be checked, which
    keeps their expressions out of the pushed-down filter); the fit itself
    still skips any incomplete row.
    """
    features = list(features)
    source = df if fit_on is None else fit_on
    check = features if required is None else list(required)
    train = source.where(F.col(col) != F.lit(sentinel)).dropna(subset=check)
    model = fit_linear(train, features, col, prediction="_imputed")
    hit = F.coalesce(F.col(col) == F.lit(sentinel), F.lit(False))
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    replaced = {col: F.when(hit, F.when(~missing, F.col("_imputed"))).otherwise(F.col(col).cast("double"))}
    if flag:
        replaced[flag] = hit
    # One projection, so the flag reads the value before it is replaced.
    return model.transform(df).withColumns(replaced).drop("_imputed")


class ScaledTargetModel:
    """Least squares fitted on standardised features and target.

    ``transform`` scales the features, predicts in scaled units and reports
    the prediction back in the target's original units.  Because scaling is
    affine, the predictions equal those of an unscaled fit.
    """

    def __init__(self, scaler: ColumnScalerModel, model: LeastSquaresModel, target: str, prediction: str):
        self.scaler, self.model, self.target, self.prediction = scaler, model, target, prediction

    def prediction_column(self) -> Column:
        """The prediction in target units as one expression of the raw columns."""
        stats = self.scaler.statistics()
        expr = F.lit(self.model.getOrDefault(self.model.intercept))
        for name, b in zip(self.model.getFeatureCols(), self.model.getOrDefault(self.model.coefficients)):
            x = F.col(name).cast("double")
            if name in stats:
                m, sd = stats[name]
                x = (x - F.lit(m)) / F.lit(sd)
            expr = expr + F.lit(b) * x
        m, sd = stats[self.target]
        return expr * F.lit(sd) + F.lit(m)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the prediction in original units added; inputs unchanged."""
        return df.withColumn(self.prediction, self.prediction_column())


def fit_scaled_target(
    df: DataFrame, features: Sequence[str], target: str, scale_cols: Sequence[str], prediction: str = "prediction"
) -> ScaledTargetModel:
    """Standardise ``scale_cols`` and the target, fit least squares, report original units."""
    scaler = ColumnScaler(inputCols=[*scale_cols, target], method="standard").fit(df)
    model = fit_linear(scaler.transform(df), features, target, prediction="_scaled_pred")
    return ScaledTargetModel(scaler, model, target, prediction)


def regression_pipeline(
    features: Sequence[str], target: str, scale_cols: Sequence[str], prediction: str = "prediction"
):
    """A ``Pipeline`` of a standard scaler and least squares, fitted and saved as one unit."""
    from pyspark.ml import Pipeline

    return Pipeline(
        stages=[
            ColumnScaler(inputCols=list(scale_cols), method="standard"),
            LeastSquares(featureCols=list(features), labelCol=target, predictionCol=prediction),
        ]
    )


def coefficient_table(model: LeastSquaresModel, spark) -> DataFrame:
    """One row per term: the intercept and each feature with its coefficient."""
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def regression_error(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, MSE, RMSE, RMSLE and the number of negative predictions, in one row.

    RMSLE uses ``ln(1 + max(p, 0))``: negative predictions are clipped to 0
    (and counted) rather than silently dropped by a NULL logarithm.
    """
    return regression_errors(df, actual, {predicted: F.col(predicted)}).drop("name")


def regression_errors(df: DataFrame, actual: str, predictions: Mapping[str, Column]) -> DataFrame:
    """The measures of ``regression_error`` for several predictions in one pass, one row per ``name``."""
    a = F.col(actual).cast("double")
    sums = []
    for i, p in enumerate(predictions.values()):
        both = a.isNotNull() & p.isNotNull()
        sums += [
            F.count_if(both).alias(f"n{i}"),
            F.avg(F.pow(a - p, 2)).alias(f"mse{i}"),
            F.avg(F.pow(F.log1p(F.greatest(p, F.when(both, 0.0))) - F.log1p(a), 2)).alias(f"msle{i}"),
            F.count_if(both & (p < 0)).alias(f"clipped{i}"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mse{i}").alias("mse"),
            F.sqrt(f"mse{i}").alias("rmse"),
            F.sqrt(f"msle{i}").alias("rmsle"),
            F.col(f"clipped{i}").alias("n_clipped"),
        )
        for i, name in enumerate(predictions)
    ]
    return df.agg(*sums).select(F.inline(F.array(*rows)))


def rmsle(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Root mean squared logarithmic error, negative predictions clipped to 0."""
    return regression_error(df, actual, predicted).select("rmsle")
