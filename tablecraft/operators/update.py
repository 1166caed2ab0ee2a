"""Derived columns and conditional updates.

Each function returns a new DataFrame.  Several assignments made together
are one ``withColumns`` call, so every rule reads the original values and
none sees another's result -- and Catalyst emits a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit(v: object) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def add_constant(df: DataFrame, name: str, value: object, dtype: str | None = None) -> DataFrame:
    """A constant, or all-missing when ``value`` is None, column."""
    col = F.lit(value)
    if dtype is not None:
        col = col.cast(dtype)
    return df.withColumn(name, col)


def update_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Replace a column with an expression (usually of itself)."""
    return df.withColumn(name, expr)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on rows where ``predicate`` holds; other rows keep their values."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(predicate, _lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def update_rules(df: DataFrame, rules: Sequence[tuple[Column, Mapping[str, object]]]) -> DataFrame:
    """Apply several ``(predicate, assignments)`` rules that all read the original row.

    When two rules set the same column on one row, the later rule wins.
    """
    types = dict(df.dtypes)
    exprs: dict[str, Column] = {}
    for predicate, assignments in rules:
        for c, v in assignments.items():
            prior = exprs.get(c, F.col(c))
            exprs[c] = F.when(predicate, _lit(v).cast(types[c])).otherwise(prior)
    return df.withColumns(exprs)


def update_range(df: DataFrame, key: str, lo, hi, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on an inclusive label range; a bound of None is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(key) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(key) <= F.lit(hi))
    return update_where(df, F.coalesce(cond, F.lit(False)), assignments)


def add_column_where(df: DataFrame, predicate: Column, name: str, value: object) -> DataFrame:
    """New column holding ``value`` where ``predicate`` holds and NULL elsewhere."""
    return df.withColumn(name, F.when(predicate, _lit(value)))


def update_from(
    df: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    cols: Sequence[str],
    keep_unmatched: bool = True,
) -> DataFrame:
    """Copy values of ``cols`` from ``other`` by key.

    ``other`` must be unique on the key, so no row is dropped or repeated.
    With ``keep_unmatched`` rows without a match keep their values (for
    columns they already have); otherwise unmatched rows get NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    src = other.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    joined = df.join(src, keys, "left")
    out = {}
    for c in cols:
        new = F.col(f"_src_{c}")
        if keep_unmatched and c in df.columns:
            out[c] = F.when(F.col("_matched"), new).otherwise(F.col(c))
        else:
            out[c] = new
    return joined.withColumns(out).drop("_matched", *[f"_src_{c}" for c in cols])
