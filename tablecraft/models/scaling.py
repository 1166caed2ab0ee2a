"""Column scalers as ``pyspark.ml`` estimators: min-max, standard and robust.

MLlib's own scalers differ from the usual definitions (``StandardScaler``
uses the sample deviation and does not centre by default, ``MinMaxScaler``
maps a constant column to 0.5, ``RobustScaler`` does not interpolate its
quantiles), so this estimator holds a centre and a scale per column:

* ``minmax``:   centre = min,    scale = max - min
* ``standard``: centre = mean,   scale = population standard deviation
* ``robust``:   centre = median, scale = q3 - q1 (interpolated quantiles)

A zero or missing scale becomes 1.  Fitting is one aggregate over the
training rows (a handful of numbers per column reach the driver); the model
rewrites the named columns in place with plain column arithmetic, so
scoring stays in the JVM, and NULL stays NULL.  Both classes save and load
with the standard ML persistence, alone or inside a ``Pipeline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.aggregate import exact_quantiles

METHODS = ("minmax", "standard", "robust")


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", typeConverter=TypeConverters.toListString)
    method = Param(Params._dummy(), "method", "minmax, standard or robust", typeConverter=TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getMethod(self) -> str:
        return self.getOrDefault(self.method)


def _dedupe(cols: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def fit_statistics(df: DataFrame, cols: Sequence[str], method: str) -> tuple[list[float], list[float]]:
    """Centre and scale of each column over its non-missing values."""
    cols = _dedupe(cols)
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}")
    if method == "robust":
        long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "value"
        )
        rows = {
            r["column_name"]: r
            for r in exact_quantiles(
                long, "column_name", "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_name=None
            ).collect()
        }
        centre = [rows[c]["median"] if c in rows else None for c in cols]
        scale = [(rows[c]["q3"] - rows[c]["q1"]) if c in rows else None for c in cols]
    else:
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            if method == "minmax":
                aggs += [F.min(x).alias(f"c{i}"), (F.max(x) - F.min(x)).alias(f"s{i}")]
            else:
                aggs += [F.avg(x).alias(f"c{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        centre = [row[f"c{i}"] for i in range(len(cols))]
        scale = [row[f"s{i}"] for i in range(len(cols))]
    centre = [0.0 if c is None else float(c) for c in centre]
    scale = [1.0 if (s is None or s == 0) else float(s) for s in scale]
    return centre, scale


class ColumnScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of per-column centre and scale; see the module notes."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, method: str = "standard"):
        super().__init__()
        self._setDefault(method="standard")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        cols = _dedupe(self.getInputCols())
        centre, scale = fit_statistics(dataset, cols, self.getMethod())
        model = ColumnScalerModel(inputCols=cols, method=self.getMethod(), centres=centre, scales=scale)
        return self._copyValues(model)


class ColumnScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted centres and scales; ``transform`` scales, ``inverse`` undoes it."""

    centres = Param(Params._dummy(), "centres", "centre per column", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "scale per column", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] | None = None,
        method: str = "standard",
        centres: Sequence[float] | None = None,
        scales: Sequence[float] | None = None,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> dict[str, tuple[float, float]]:
        """``column -> (centre, scale)``."""
        return {
            c: (m, s)
            for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.centres), self.getOrDefault(self.scales))
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in self.statistics().items()}
        )

    def inverse(self, dataset: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        """Return scaled values to original units: ``x * scale + centre``."""
        stats = self.statistics()
        names = list(cols) if cols is not None else list(stats)
        return dataset.withColumns({c: F.col(c) * F.lit(stats[c][1]) + F.lit(stats[c][0]) for c in names})

    def unscale_column(self, col: str, source: str | None = None):
        """Column expression turning values scaled like ``source`` back to its units."""
        m, s = self.statistics()[source or col]
        return F.col(col) * F.lit(s) + F.lit(m)


def scale_minmax(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return ColumnScaler(inputCols=list(cols), method="minmax").fit(df).transform(df)


def scale_standard(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return ColumnScaler(inputCols=list(cols), method="standard").fit(df).transform(df)


def scale_robust(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return ColumnScaler(inputCols=list(cols), method="robust").fit(df).transform(df)


def apply_scaler(model: ColumnScalerModel, df: DataFrame) -> DataFrame:
    """Scale ``df`` with statistics fitted elsewhere; other columns pass through."""
    return model.transform(df)


def inverse_scale(model: ColumnScalerModel, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return scaled columns to their original units: ``x * scale + centre``."""
    return model.inverse(df, cols)
