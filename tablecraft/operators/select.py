"""Column selection and row filters.

Filters stay ``Column`` expressions so Catalyst can push them into the
Parquet scan.  Column selection by position, range or pattern is resolved
against the schema on the driver (metadata only) and becomes a plain
``select``, so pruning still reaches the reader.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.subquery import compare


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Named columns in the given order."""
    return df.select(*cols)


def select_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Columns from ``first`` to ``last`` in table order, both included."""
    names = df.columns
    i, j = names.index(first), names.index(last)
    return df.select(*names[i : j + 1])


def select_by_position(df: DataFrame, positions: Sequence[int | slice] | int | slice) -> DataFrame:
    """Columns by position, half-open slice or a mix; -1 is the last column."""
    names = df.columns
    items = positions if isinstance(positions, (list, tuple)) else [positions]
    chosen: list[str] = []
    for p in items:
        chosen.extend(names[p] if isinstance(p, slice) else [names[p]])
    return df.select(*chosen)


def select_by_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Columns whose name contains a match of ``pattern`` (case-sensitive search).

    Unlike ``DataFrame.colRegex``, which needs a full match and ignores
    case, this keeps a column when the pattern matches anywhere in its name.
    """
    rx = re.compile(pattern)
    return df.select(*[c for c in df.columns if rx.search(c)])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; an unknown name is an error (Spark ignores it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def filter_compare(df: DataFrame, col: str, op: str, value: object, missing_unequal: bool = True) -> DataFrame:
    """Rows where ``col op value`` holds.

    With ``missing_unequal`` a NULL counts as different from any value, so
    ``!=`` keeps it (spreadsheet semantics); other comparisons drop NULL.
    """
    cond = compare(F.col(col), op, F.lit(value))
    if op == "!=" and missing_unequal:
        cond = F.coalesce(cond, F.lit(True))
    return df.where(cond)


def not_equal_missing_true(col: Column, value: object) -> Column:
    """``col != value`` where a NULL counts as not equal."""
    return F.coalesce(col != F.lit(value), F.lit(True))


def filter_boolean(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a boolean combination of comparisons holds; NULL fails."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def filter_isin(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is in a literal list; NULL fails."""
    return df.where(F.col(col).isin(list(values)))


def check_invariant(df: DataFrame, lhs: Column, rhs: Column, keep: str = "breaks") -> DataFrame:
    """Rows that break (``keep='breaks'``) or satisfy a cross-column identity.

    A missing side counts as a break.
    """
    ok = F.coalesce(lhs == rhs, F.lit(False))
    return df.where(~ok) if keep == "breaks" else df.where(ok)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast named columns (``name -> Spark type``); other columns pass through.

    Casts follow the session's ANSI setting: with ANSI on, text that does not
    convert is an error rather than a silent NULL.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def arithmetic(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add or replace columns computed from others, in one projection.

    Build the expressions with ``+``, ``-``, ``*``, ``safe_divide`` and
    ``F.sqrt``; all are evaluated against the input row, so one expression
    never sees another's result.
    """
    return df.withColumns(exprs)


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as a DOUBLE, NULL when ``b`` is 0 or missing."""
    return F.try_divide(a.cast("double"), b.cast("double"))
