"""Count, means and centred cross-products of numeric columns in one pass.

Least squares and principal components both need the centred
cross-product matrix ``sum((x - mean)(x - mean)')`` of a few columns.  A
wide SQL aggregate of every pair is slow (one aggregate per pair, too wide
to compile into one method) and a mean-first approach needs two scans.
Instead each task reduces its Arrow batches to partial moments -- row
count, mean vector and centred cross-product matrix -- with NumPy, and the
partial moments (small rows, one per task and group) are merged in Spark with
the parallel update of Chan, Golub and LeVeque:

    M = sum_k M_k + sum_k n_k (m_k - m)(m_k - m)',   m = sum_k n_k m_k / n

The sums are plain Spark aggregates over the partial rows, so nothing grows
with the row count on the driver: it receives ``p`` means and ``p * p`` sums.
Centring per task keeps the result accurate for columns with a large mean
(such as a year).

Partial moments can be kept per group.  Any union of groups is then merged
from the same pass, and so are changes that are linear in the columns
(``Moments.mapped``) and subsets of the columns (``Moments.of``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir

#: Groups whose moments a task holds before it passes them on.
HELD_GROUPS = 1000


class Moments(NamedTuple):
    """Row count, means and centred cross-products of named columns."""

    cols: list[str]
    n: int
    mean: np.ndarray
    m2: np.ndarray

    def of(self, cols: Sequence[str]) -> Moments:
        """The moments of some of the columns."""
        at = [self.cols.index(c) for c in cols]
        return Moments(list(cols), self.n, self.mean[at], self.m2[np.ix_(at, at)])

    def mapped(self, col: str, intercept: float, coefficients: dict[str, float]) -> Moments:
        """The moments after ``col`` is replaced by a linear function of the other columns."""
        change = np.eye(len(self.cols))
        row = self.cols.index(col)
        change[row] = [coefficients.get(c, 0.0) for c in self.cols]
        mean = change @ self.mean
        mean[row] += intercept
        return Moments(self.cols, self.n, mean, change @ self.m2 @ change.T)

    def plus(self, other: Moments) -> Moments:
        """The moments of the rows of both."""
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        delta = other.mean - self.mean
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.cols, n, self.mean + delta * (other.n / n), m2)


def _moments(cols: list[str], x: np.ndarray) -> Moments:
    if not len(x):
        return Moments(cols, 0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    mean = x.mean(axis=0)
    return Moments(cols, len(x), mean, (x - mean).T @ (x - mean))


def partial_moments(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Moments per task, and per value of ``by`` if given: (by, n, mean, m2), materialised.

    Rows with a missing value in ``cols`` are left out.  A NULL in ``by`` is a group.
    """
    cols = list(cols)
    key = F.lit(0) if by is None else F.col(by)
    data = df.select(key.alias("_by"), *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    type_of_key = data.schema["_by"].dataType.simpleString()

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        held: dict = {}

        def passed_on() -> pd.DataFrame:
            rows = [(key, m.n, m.mean.tolist(), m.m2.ravel().tolist()) for key, m in held.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["_by", "n", "mean", "m2"])

        for batch in batches:
            for key, rows in batch.groupby("_by", dropna=False, sort=False):
                key = None if pd.isna(key) else key
                new = _moments(cols, rows[cols].to_numpy(dtype="float64"))
                held[key] = held[key].plus(new) if key in held else new
            if len(held) > HELD_GROUPS:
                yield passed_on()
        if held:
            yield passed_on()

    ensure_checkpoint_dir(df.sparkSession)
    # The partial rows are read several times; a reliable checkpoint keeps the
    # data scan to one and survives the loss of an executor.
    out = data.mapInPandas(run, f"_by {type_of_key}, n long, mean array<double>, m2 array<double>").checkpoint()
    return out.withColumnRenamed("_by", by or "_by")


def merged_moments(partial: DataFrame, cols: Sequence[str]) -> Moments:
    """Merge partial moments, of all groups that ``partial`` has, on the driver's behalf in Spark."""
    cols = list(cols)
    p = len(cols)
    head = partial.agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col("n") * F.col("mean")[i]).alias(f"s{i}") for i in range(p)],
    ).first()
    n = int(head["n"] or 0)
    if n == 0:
        return Moments(cols, 0, np.full(p, np.nan), np.zeros((p, p)))
    mean = np.array([float(head[f"s{i}"]) / n for i in range(p)])
    g = F.array(*[F.lit(float(v)) for v in mean])
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(p * p - 1)),
        lambda k: F.col("m2")[k]
        + F.col("n")
        * (F.col("mean")[F.floor(k / p).cast("int")] - g[F.floor(k / p).cast("int")])
        * (F.col("mean")[k % p] - g[k % p]),
    )
    sums = (
        partial.select(F.posexplode(cells).alias("k", "v"))
        .groupBy("k")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    m2 = np.zeros(p * p)
    for r in sums:
        m2[int(r["k"])] = float(r["v"])
    return Moments(cols, n, mean, m2.reshape(p, p))


def column_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Moments over the rows with every column present."""
    return merged_moments(partial_moments(df, cols), cols)


def merge_rows(cols: Sequence[str], rows) -> Moments:
    """Merge partial moments that one task holds, as a pandas frame."""
    p = len(cols)
    total = Moments(list(cols), 0, np.zeros(p), np.zeros((p, p)))
    for n, mean, m2 in zip(rows["n"], rows["mean"], rows["m2"], strict=True):
        total = total.plus(Moments(total.cols, int(n), np.asarray(mean), np.asarray(m2).reshape(p, p)))
    return total


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Co-moments of every two columns over the rows that have both: (i, j, n, sxx, syy, sxy) for i > j.

    Masked matrix products give the sums of all pairs at once: missing values
    count as zero in one factor and are left out by the mask in the other.
    Pairs without a common row are absent.
    """
    cols = list(cols)
    upper = np.tril_indices(len(cols), -1)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        centre = sums = None
        for batch in batches:
            x = batch.to_numpy(dtype="float64", na_value=np.nan)
            there = ~np.isnan(x)
            if centre is None:
                # Any value near the data keeps the sums accurate.
                centre = np.where(there, x, 0.0).sum(0) / np.maximum(there.sum(0), 1)
            mask, x = there.astype("float64"), np.where(there, x - centre, 0.0)
            new = np.stack([mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x])
            sums = new if sums is None else sums + new
        if sums is None:
            return
        n, s, squares, products = sums
        i, j = (side[n[upper] > 0] for side in upper)
        n, x, y = n[i, j], s[i, j], s[j, i]
        yield pd.DataFrame(
            {
                "i": i, "j": j, "n": n, "x": x / n + centre[i], "y": y / n + centre[j],
                "sxx": squares[i, j] - x * x / n, "syy": squares[j, i] - y * y / n, "sxy": products[i, j] - x * y / n,
            }
        )

    columns = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    parts = columns.mapInPandas(run, "i int, j int, n double, x double, y double, sxx double, syy double, sxy double")

    def whole(within: str, a: str, b: str):
        raw = F.sum(F.col("n") * F.col(a) * F.col(b))
        total = F.sum(within) + raw - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / F.sum("n")
        # A constant column leaves a rounding error of its mean in place of zero.
        return (F.when((total > 1e-13 * raw), total).otherwise(0.0) if a == b else total).alias(within)

    return parts.groupBy("i", "j").agg(
        F.sum("n").cast("long").alias("n"), whole("sxx", "x", "x"), whole("syy", "y", "y"), whole("sxy", "x", "y")
    )
