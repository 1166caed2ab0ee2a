"""Treating collinear features: drop one, combine them, or principal components.

Principal components are fitted from the covariance matrix of the
standardised columns, which comes from one pass over the data (the means
and centred cross-products of ``tablecraft.models.moments``, a ``k x k``
matrix for ``k`` columns).  The eigen-decomposition of that small
matrix runs on the driver; projecting the rows is a linear column
expression, so scoring never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.models.moments import column_moments
from tablecraft.models.scaling import fit_statistics


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 2) -> tuple[dict, np.ndarray]:
    """Standardisation statistics and the top-``k`` loadings of ``cols``.

    Only rows where every column is present are used.  Each component gets
    the sign that makes its largest-magnitude loading positive.  Returns
    ``({column: (mean, sd)}, loadings)`` with one loading column per
    component.
    """
    cols = list(cols)
    _, n, centre, m2 = column_moments(df, cols)
    if n == 0:
        raise ValueError("no complete rows to fit")
    sd = np.sqrt(np.clip(np.diag(m2) / n, 0.0, None))
    scale = np.where(sd == 0, 1.0, sd)
    # Covariance of the standardised columns (population divisor).
    cov = m2 / n / np.outer(scale, scale)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    loadings = vectors[:, order]
    for c in range(loadings.shape[1]):
        if loadings[np.argmax(np.abs(loadings[:, c])), c] < 0:
            loadings[:, c] = -loadings[:, c]
    return {c: (float(m), float(s)) for c, m, s in zip(cols, centre, scale)}, loadings


def projection(stats: dict, loadings: np.ndarray, component: int) -> Column:
    """Column expression of one principal component score."""
    expr = F.lit(0.0)
    for (c, (m, s)), w in zip(stats.items(), loadings[:, component]):
        expr = expr + F.lit(float(w)) * ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return expr


def reduce_collinear(
    df: DataFrame, cols: Sequence[str], method: str = "pca", k: int = 1, name: str = "combined"
) -> DataFrame:
    """Replace collinear ``cols`` by fewer columns.

    * ``drop``: keep the first column, drop the others;
    * ``mean``: one column ``name``, the mean of the columns' z-scores;
    * ``pca``:  ``k`` columns ``pc1..pck`` of principal component scores.
    """
    cols = list(cols)
    if method == "drop":
        return df.drop(*cols[1:])
    if method == "mean":
        centre, scale = fit_statistics(df, cols, "standard")
        z = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, centre, scale)]
        total = z[0]
        for term in z[1:]:
            total = total + term
        return df.withColumn(name, total / F.lit(float(len(cols)))).drop(*cols)
    if method == "pca":
        stats, loadings = principal_components(df, cols, k)
        return df.withColumns({f"pc{i + 1}": projection(stats, loadings, i) for i in range(loadings.shape[1])}).drop(
            *cols
        )
    raise ValueError(f"unknown method {method!r}")
