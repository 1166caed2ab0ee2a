"""Missing data: find, fill and drop, and order-dependent fills.

Fills use ``coalesce`` with explicit casts rather than ``fillna``, which
skips text columns and truncates fractional fills of integer columns.

Forward and backward fills are window functions over a series key.  A
series is bounded by its time span, so partitioning by the series key never
puts an unbounded group in one task.  The backward fill is the forward fill
with the order reversed, which avoids an unbounded-following frame.

Without a series key the whole table is one ordered series.  A window with
no partition would send every row to one task, so the fill runs in range
buckets of the order key instead: rows are range-partitioned and
checkpointed (the buckets must not change if a task is recomputed), each
bucket is filled on its own, and a gap at the start of a bucket takes the
last known value of the nearest earlier bucket from a table of one row per
bucket, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.aggregate import exact_quantiles, mode_value
from tablecraft.session import ensure_checkpoint_dir


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULL values among ``cols`` in the row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None, name: str | None = None) -> DataFrame:
    """Rows with at least one missing value among ``cols`` (default: all)."""
    cols = list(cols) if cols is not None else df.columns
    n = null_count(cols)
    out = df.where(n > 0)
    return out.withColumn(name, n) if name else out


def fill_constant(df: DataFrame, value: object) -> DataFrame:
    """One fill value for every column, text included (cast to each type)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value).cast(t)).alias(c) for c, t in df.dtypes])


def fill_by_column(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """A fill value per column; each keeps its type unless the fill is fractional."""
    types = dict(df.dtypes)
    fills = {}
    for c, v in mapping.items():
        target = types[c]
        if isinstance(v, float) and not float(v).is_integer() and target in ("int", "bigint", "smallint", "tinyint"):
            target = "double"
        fills[c] = F.coalesce(F.col(c).cast(target), F.lit(v).cast(target))
    return df.withColumns(fills)


def fill_by_statistic(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fill with each column's ``median`` (as DOUBLE) or ``mode``.

    The statistics are one-row aggregates used as scalar subqueries.
    """
    fills = {}
    for c, how in strategies.items():
        if how == "median":
            med = exact_quantiles(df, None, c, {"median": 0.5}, count_name=None).scalar()
            fills[c] = F.coalesce(F.col(c).cast("double"), med)
        elif how == "mode":
            mode = mode_value(df, None, c, name="mode").scalar()
            fills[c] = F.coalesce(F.col(c), mode)
        else:
            raise ValueError(f"unknown fill strategy {how!r}")
    return df.withColumns(fills)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any value (among ``subset`` when given)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def complete_columns(df: DataFrame) -> DataFrame:
    """Names of the columns that hold no missing value, one row each."""
    counts = df.agg(*[(F.count(F.lit(1)) - F.count(F.col(c))).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(df.columns)])
    return counts.select(F.inline(rows)).where(F.col("n_null") == 0).select("column_name")


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds a missing value.

    The result's schema depends on the data, so this runs one aggregate job
    and collects one row of null counts (one number per column).
    """
    keep = [r.column_name for r in complete_columns(df).collect()]
    return df.select(*keep)


def _fill(df: DataFrame, cols, order_by, partition_by, reverse: bool, flag: str | None) -> DataFrame:
    keys = [F.col(c).desc_nulls_first() if reverse else F.col(c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(*partition_by).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols}
    out = df.withColumns({f"_filled_{c}": e for c, e in filled.items()})
    if flag:
        any_filled = None
        for c in cols:
            term = F.col(c).isNull() & F.col(f"_filled_{c}").isNotNull()
            any_filled = term if any_filled is None else any_filled | term
        out = out.withColumn(flag, any_filled)
    return out.withColumns({c: F.col(f"_filled_{c}") for c in cols}).drop(*[f"_filled_{c}" for c in cols])


def _fill_global(
    df: DataFrame, cols: list[str], order_by: list[str], reverse: bool, flag: str | None, num_buckets: int | None
) -> DataFrame:
    """Fill over the whole table in one order, bucket by bucket (see the module notes)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_buckets is None:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).desc_nulls_first() if reverse else F.col(c).asc_nulls_last() for c in order_by]
    tagged = (
        df.repartitionByRange(max(1, num_buckets), *keys)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    filled = _fill(tagged, cols, order_by, ["_bucket"], reverse, None)
    # Last known value of each column per bucket, in fill order.
    position = F.struct(*[F.col(c) for c in order_by])
    last_known = []
    for c in cols:
        known = F.when(F.col(c).isNotNull(), position)
        pick = F.min_by(F.col(c), known) if reverse else F.max_by(F.col(c), known)
        last_known.append(pick.alias(c))
    edges = tagged.groupBy("_bucket").agg(*last_known)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: bounded by num_buckets, safe to broadcast.
    carry = edges.select(
        "_bucket", *[F.last(F.col(c), ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols]
    )
    out = filled.join(F.broadcast(carry), "_bucket", "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols})
    if flag:
        # A value was filled where the input was missing and the output is not.
        any_filled = None
        for c in cols:
            term = F.col(f"_was_null_{c}") & F.col(c).isNotNull()
            any_filled = term if any_filled is None else any_filled | term
        out = out.withColumn(flag, any_filled)
    return out.drop("_bucket", *[f"_carry_{c}" for c in cols], *[f"_was_null_{c}" for c in cols])


def _fill_any(df, cols, order_by, partition_by, reverse, flag, num_buckets):
    cols, order_by = list(cols), list(order_by)
    if partition_by:
        return _fill(df, cols, order_by, list(partition_by), reverse, flag)
    marked = df.withColumns({f"_was_null_{c}": F.col(c).isNull() for c in cols}) if flag else df
    return _fill_global(marked, cols, order_by, reverse, flag, num_buckets)


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    flag: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Carry the last known value forward within each series; leading gaps stay.

    With no ``partition_by`` the whole table is one series; the order should
    then be unique.
    """
    return _fill_any(df, cols, order_by, partition_by, False, flag, num_buckets)


def backward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    flag: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Carry the next known value back within each series; trailing gaps stay."""
    return _fill_any(df, cols, order_by, partition_by, True, flag, num_buckets)
