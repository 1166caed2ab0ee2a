"""Subquery-style comparisons: rows against a lookup row, a group statistic or a set.

Each operator builds the decorrelated plan directly:

* comparisons with one looked-up or aggregated value use a scalar subquery
  (``DataFrame.scalar()``), which Spark evaluates once and inlines as a
  literal -- no join and no driver round trip;
* membership tests (``IN``) are left-semi joins;
* comparisons with a per-group statistic join the rows to the aggregated
  groups.  The aggregated side has one row per group, so adaptive execution
  broadcasts it when it is small and the rows are never shuffled by a
  skewed group key.

Comparisons follow SQL logic: a NULL on either side never qualifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}

_AGG = {"avg": F.avg, "mean": F.avg, "min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def compare(a: Column, op: str, b: Column) -> Column:
    return _OPS[op](a, b)


def join_dimension(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join to a dimension table."""
    return df.join(dim, on, "inner")


def above_group_stat(
    df: DataFrame, keys: Sequence[str] | str, value: str, agg: str = "avg", op: str = ">", name: str | None = None
) -> DataFrame:
    """Rows whose ``value`` compares with their group's statistic by ``op``.

    Rows with a NULL key or value never qualify.  The statistic is kept as
    column ``name`` (default ``<agg>_<value>``).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    name = name or f"{agg}_{value}"
    stats = (
        df.where(F.col(value).isNotNull())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(_AGG[agg](F.col(value)).alias(name))
    )
    return df.join(stats, keys, "inner").where(compare(F.col(value), op, F.col(name)))


def above_group_avg(df: DataFrame, keys, value: str, name: str = "group_avg") -> DataFrame:
    """Rows strictly above their group's mean."""
    return above_group_stat(df, keys, value, "avg", ">", name)


def above_group_min(df: DataFrame, keys, value: str, name: str = "group_min") -> DataFrame:
    """Rows strictly above their group's minimum; every row tied at it goes."""
    return above_group_stat(df, keys, value, "min", ">", name)


def cte_join(df: DataFrame, keys: Sequence[str], value: str, name: str = "group_min") -> DataFrame:
    """The same question through a named intermediate result (SQL ``WITH``)."""
    spark = df.sparkSession
    key_list = ", ".join(f"`{k}`" for k in keys)
    on = " AND ".join(f"e.`{k}` = m.`{k}`" for k in keys)
    return spark.sql(
        f"""
        WITH group_stat AS (
            SELECT {key_list}, min(`{value}`) AS `{name}` FROM {{rows}} GROUP BY {key_list}
        )
        SELECT e.*, m.`{name}` FROM {{rows}} e JOIN group_stat m ON {on} AND e.`{value}` > m.`{name}`
        """,
        rows=df,
    )


def filter_correlated(df: DataFrame, key: str, value: str, op: str = ">", agg: str = "min", name: str = "group_stat") -> DataFrame:
    """Compare with a correlated aggregate over the row's own group.

    Written as a correlated scalar subquery; Catalyst rewrites it into an
    aggregate joined on the key, the same plan as ``above_group_stat``.
    """
    if op not in _OPS or agg not in _AGG:
        raise ValueError("unsupported comparison or aggregate")
    fn = "avg" if agg == "mean" else agg
    stat = f"(SELECT {fn}(g.`{value}`) FROM {{rows}} g WHERE g.`{key}` = r.`{key}`)"
    sql_op = "<>" if op == "!=" else op
    return df.sparkSession.sql(
        f"SELECT r.*, {stat} AS `{name}` FROM {{rows}} r WHERE r.`{value}` {sql_op} {stat}",
        rows=df,
    )


def filter_vs_lookup(df: DataFrame, value: str, op: str, lookup: DataFrame, lookup_value: str | None = None) -> DataFrame:
    """Compare with one looked-up value.

    No lookup row gives no rows; more than one raises, as a scalar subquery
    must.
    """
    ref = lookup.select(lookup_value or value).scalar()
    return df.where(compare(F.col(value), op, ref))


def filter_vs_aggregate(df: DataFrame, value: str, op: str, agg: str = "min", source: DataFrame | None = None) -> DataFrame:
    """Compare with a whole-table aggregate of ``value``."""
    src = df if source is None else source
    return df.where(compare(F.col(value), op, src.agg(_AGG[agg](F.col(value))).scalar()))


def filter_in_subquery(df: DataFrame, col: str | Column, sub: DataFrame, sub_col: str | None = None) -> DataFrame:
    """``col IN (subquery)`` as a left-semi join; NULL never matches."""
    left = F.col(col) if isinstance(col, str) else col
    sub_col = sub_col or sub.columns[0]
    keys = sub.select(F.col(sub_col).alias("_in_key")).where(F.col("_in_key").isNotNull()).distinct()
    return df.join(keys, left == F.col("_in_key"), "left_semi")


def filter_in_each(df: DataFrame, pairs: Sequence[tuple[str | Column, DataFrame, str]]) -> DataFrame:
    """Several independent ``IN`` tests, all of which must hold."""
    out = df
    for col, sub, sub_col in pairs:
        out = filter_in_subquery(out, col, sub, sub_col)
    return out


def filter_tuple_in(df: DataFrame, cols: Sequence[Column], sub: DataFrame, sub_cols: Sequence[str]) -> DataFrame:
    """Multi-column ``IN``: the values must come from one subquery row."""
    renamed = sub.select(*[F.col(c).alias(f"_in_{i}") for i, c in enumerate(sub_cols)]).dropna().distinct()
    cond = None
    for i, c in enumerate(cols):
        term = c == F.col(f"_in_{i}")
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left_semi")


def filter_tuple_equals(df: DataFrame, cols: Sequence[Column], sub: DataFrame, sub_cols: Sequence[str]) -> DataFrame:
    """Tuple equals a single-row subquery, compared field by field.

    A multi-column scalar subquery is one struct; each field is compared on
    its own so that NULL fields never match.
    """
    ref = sub.select(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(sub_cols)])).scalar()
    cond = None
    for i, c in enumerate(cols):
        term = c == ref.getField(f"f{i}")
        cond = term if cond is None else cond & term
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_any(df: DataFrame, value: str, op: str, sub: DataFrame, sub_col: str | None = None) -> DataFrame:
    """``value op ANY (subquery)``; an empty subquery gives no rows.

    ``> ANY`` is ``> min`` and ``< ANY`` is ``< max`` over the non-NULL
    subquery values (valid as a filter, not under NOT).
    """
    sub_col = sub_col or sub.columns[0]
    if op in (">", ">="):
        bound = sub.agg(F.min(sub_col)).scalar()
    elif op in ("<", "<="):
        bound = sub.agg(F.max(sub_col)).scalar()
    else:
        return filter_in_subquery(df, value, sub, sub_col)
    return df.where(compare(F.col(value), op, bound))


def filter_tuple_any(df: DataFrame, cols: Sequence[str], sub: DataFrame, sub_cols: Sequence[str] | None = None) -> DataFrame:
    """Tuple ``> ANY (subquery)`` in lexicographic order.

    A tuple is above some subquery tuple exactly when it is above the
    smallest one, found as the minimum of a struct.  Rows or subquery tuples
    with a NULL field take no part.
    """
    sub_cols = list(sub_cols or cols)
    least = (
        sub.dropna(subset=sub_cols)
        .agg(F.min(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(sub_cols)])))
        .scalar()
    )
    cond = None
    for i in reversed(range(len(cols))):
        c, b = F.col(cols[i]), least.getField(f"f{i}")
        cond = (c > b) if cond is None else (c > b) | ((c == b) & cond)
    return df.dropna(subset=list(cols)).where(F.coalesce(cond, F.lit(False)))


def join_lookups(df: DataFrame, lookups: Sequence[tuple[Column, DataFrame, str]]) -> DataFrame:
    """Inner joins to several lookups; duplicate lookup rows multiply the output."""
    out = df
    for i, (col, lookup, lookup_col) in enumerate(lookups):
        alias = f"_lk_{i}"
        side = lookup.select(F.col(lookup_col).alias(alias))
        out = out.join(side, col == F.col(alias), "inner").drop(alias)
    return out


def concat_columns(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Tables side by side, aligned on a label; unmatched labels are NULL-padded.

    A column name that an earlier table already has gets the number of its
    table, counted from 0: the second table's ``sal`` becomes ``sal_1``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = frames[0]
    for i, frame in enumerate(frames[1:], 1):
        repeated = {c: f"{c}_{i}" for c in frame.columns if c in out.columns and c not in keys}
        out = out.join(frame.withColumnsRenamed(repeated), keys, "full_outer")
    return out


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    order_by,
    other_order_by,
    name: str = "position",
) -> DataFrame:
    """Tables side by side after numbering both sides 0..n-1 in their orders."""
    from tablecraft.operators.ordering import number_rows

    return number_rows(left, order_by, name).join(number_rows(right, other_order_by, name), name, "full_outer")
