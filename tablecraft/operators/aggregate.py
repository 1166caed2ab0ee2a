"""Grouped aggregates, exact quantiles and modes.

Aggregates skip missing values and Spark plans them in two phases (partial
aggregation before the shuffle, final after), so skewed groups cost no more
than their pre-aggregated size.

Exact quantiles are computed from value frequencies, not from rows.  A
summary of each group gives narrow limits around every quantile; values inside
them are counted one by one, with map-side combining, and all others together.
Only these counts are sorted to find order statistics.  They are sorted in
ranges of group and value, so neither a group with a third of all rows nor one
with very many distinct values ends up in one task.  The interpolation is the linear one at position ``p * (n - 1)``, so the first
quartile of 1, 2, 3, 4 is 1.75.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir

#: Approximate quantiles that narrow the search for exact ones are right to one row in so many.
SUMMARY_ACCURACY = 2000
#: Tasks over which the rows of one group are spread when they meet what is known of the group.
GROUP_SHARES = 16


def _cols(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One-row count of all rows, or of rows where ``predicate`` holds."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias("n"))
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("n"))


_AGGS = {"min": F.min, "max": F.max, "mean": F.avg, "avg": F.avg, "sum": F.sum, "count": F.count}


def group_aggregate(
    df: DataFrame, keys: Sequence[str] | str, value: str, fn: str, name: str | None = None, drop_null_keys: bool = False
) -> DataFrame:
    """One of min, mean, sum or count of ``value`` per group."""
    keys = _cols(keys)
    if drop_null_keys:
        df = df.dropna(subset=keys)
    return df.groupBy(*keys).agg(_AGGS[fn](F.col(value)).alias(name or f"{fn}_{value}"))


def group_named_aggregates(df: DataFrame, keys: Sequence[str] | str, specs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Several named aggregates ``name -> (function, column)`` in one pass."""
    return df.groupBy(*_cols(keys)).agg(*[_AGGS[fn](F.col(c)).alias(name) for name, (fn, c) in specs.items()])


def group_having(df: DataFrame, keys: Sequence[str] | str, aggs: Sequence[Column], predicate: Column) -> DataFrame:
    """Groups whose aggregates pass ``predicate`` (SQL ``HAVING``)."""
    return df.groupBy(*_cols(keys)).agg(*aggs).where(predicate)


def largest_groups(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Every group tied for the highest row count (NULL keys form a group)."""
    counts = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))
    top = counts.agg(F.max(name)).scalar()
    return counts.where(F.col(name) == top)


def group_ratio(df: DataFrame, keys: Sequence[str] | str, values: Sequence[str]) -> DataFrame:
    """Sum divided by non-missing count, for several measures."""
    return df.groupBy(*_cols(keys)).agg(
        *[F.try_divide(F.sum(c), F.count(c)).alias(c) for c in values]
    )


def value_counts(df: DataFrame, cols: Sequence[str] | str, name: str = "n_rows") -> DataFrame:
    """Frequency of each value or tuple, most frequent first; rows with a missing key are left out."""
    cols = _cols(cols)
    counts = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), *cols)


def distinct_values(df: DataFrame, col: str, order_by: str | None = None, name: str = "first_seen") -> DataFrame:
    """Distinct values; with ``order_by``, also where each first appears."""
    if order_by is None:
        return df.select(col).distinct()
    return df.groupBy(col).agg(F.min(order_by).alias(name))


def count_distinct(df: DataFrame, cols: Sequence[str] | str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-missing values (or tuples) in one row."""
    return df.agg(F.count_distinct(*[F.col(c) for c in _cols(cols)]).alias(name))


def count_distinct_each(df: DataFrame, counts: Mapping[str, Sequence[str] | str]) -> DataFrame:
    """One row with ``n_rows`` and several exact distinct counts, by output name.

    Each count reads only its own columns.  One aggregate for all of them would
    copy every row once per count.
    """
    singles = [
        df.select(_cols(cols)).dropna().distinct().agg(F.count(F.lit(1))).scalar().alias(name) for name, cols in counts.items()
    ]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", *singles)


def segment_profile(df: DataFrame, segment: str, x: str, values: Sequence[str]) -> DataFrame:
    """Mean of several measures by ``x`` within each segment, in one grouping.

    One pass replaces a filter-and-average loop over the segments.
    """
    return df.groupBy(segment, x).agg(*[F.avg(v).alias(f"mean_{v}") for v in values])


def column_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole-table minimum and maximum of each column, in one row."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def mode_value(
    df: DataFrame, keys: Sequence[str] | str | None, value: str, name: str = "mode", count_name: str | None = None
) -> DataFrame:
    """Most frequent non-missing value per group; the smallest wins a tie.

    Counts are pre-aggregated per ``(group, value)``; the pick is an
    aggregate (``min_by`` over ``(-count, value)``), not a sort.
    """
    keys = _cols(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    out = counts.groupBy(*keys).agg(best.alias("_best"))
    cols = [*keys, F.col("_best.v").alias(name)]
    if count_name:
        cols.append((-F.col("_best.neg")).alias(count_name))
    return out.select(*cols)


def value_frequencies(df: DataFrame, keys: Sequence[str] | str | None, value: str) -> DataFrame:
    """Rows counted per ``(group, value)`` as ``_v`` (DOUBLE) and ``_c``; missing values dropped."""
    keys = _cols(keys)
    v = F.col(value).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def cut_into_ranges(freq: DataFrame, keys: Sequence[str] | str | None) -> DataFrame:
    """A ``value_frequencies`` table, materialised, with ``_part``: ranges of ascending (group, value).

    The ranges are of similar size however the values spread over groups.
    """
    ensure_checkpoint_dir(freq.sparkSession)
    ranges = freq.repartitionByRange(*_cols(keys), "_v")
    return ranges.withColumn("_part", F.spark_partition_id()).checkpoint()


def running_counts(freq: DataFrame, keys: Sequence[str] | str | None, counts: Sequence[str] = ("_c",)) -> DataFrame:
    """Per group and value, each count summed up to the value (``<count>_upto``) and over the group (``<count>_all``).

    Values are summed inside ranges, and the ranges' totals are added to them,
    so a group with many distinct values is spread over many tasks.
    """
    keys = _cols(keys)
    if "_part" not in freq.columns:
        freq = cut_into_ranges(freq, keys)
    # These windows see one row per group and range.
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        freq.groupBy(*keys, "_part")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .select(
            F.col("_part").alias("_p"),
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in counts],
            *[F.sum(c).over(group).alias(f"{c}_all") for c in counts],
        )
    )
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return freq.join(totals, same).select(
        *keys,
        "_v",
        *[(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(f"{c}_upto") for c in counts],
        *[f"{c}_all" for c in counts],
    )


def frequencies_near_quantiles(
    df: DataFrame, keys: Sequence[str] | str | None, value: str, probs: Sequence[float]
) -> DataFrame:
    """A ``value_frequencies`` table that is only fine-grained around the quantiles ``probs`` of each group.

    Summaries of each group first give values just below and above every
    quantile: their ranks are off by at most one in SUMMARY_ACCURACY rows, and
    the limits leave four times that.  Values outside all limits are counted
    together, under one of them, which leaves the ranks inside unchanged.  In
    groups too small for such limits to span a few rows, all values count.
    """
    keys = _cols(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 4 / SUMMARY_ACCURACY
    probs = sorted(set(map(float, probs)))
    wanted = [min(max(p + m, 0.0), 1.0) for p in probs for m in (-margin, margin)]
    named = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    few = F.count("_v") * margin < 4
    limits = rows.groupBy(*named).agg(F.percentile_approx("_v", wanted, SUMMARY_ACCURACY).alias("_limits"), few.alias("_few"))
    if keys:
        same = F.lit(True)
        for i, k in enumerate(keys):
            same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
        # The rows of one group meet its limits in several tasks, however few groups there are.
        shares = F.explode(F.sequence(F.lit(0), F.lit(GROUP_SHARES - 1)))
        limits, rows = limits.withColumn("_share", shares), rows.withColumn("_task", F.spark_partition_id() % GROUP_SHARES)
        same = same & (F.col("_task") == F.col("_share"))
        rows, at, near = rows.join(limits, same), F.col("_limits"), F.col("_few")
    else:
        found = limits.first()
        at, near = F.lit(found["_limits"]).cast("array<double>"), F.lit(found["_few"])
    above = F.lit(0)
    for i, p in enumerate(probs):
        low, high = at[2 * i], at[2 * i + 1]
        # The summaries treat the ends of a group as any other rank.
        near = near | ((F.col("_v") >= low if p > margin else F.lit(True)) & (F.col("_v") <= high if p < 1 - margin else F.lit(True)))
        above = above + (F.col("_v") > high).cast("int")
    cells = rows.select(*keys, "_v", F.when(near, F.col("_v")).alias("_near"), above.alias("_above"))
    counted = cells.groupBy(*keys, "_near", F.when(F.col("_near").isNull(), F.col("_above")).alias("_gap"))
    return counted.agg(F.min("_v").alias("_v"), F.count(F.lit(1)).alias("_c")).drop("_near", "_gap")


def quantiles_from_frequencies(
    freq: DataFrame,
    keys: Sequence[str] | str | None,
    probs: Mapping[str, float],
    count_name: str | None = "n",
) -> DataFrame:
    """Exact interpolated quantiles from a ``value_frequencies`` table."""
    keys = _cols(keys)
    running = running_counts(freq, keys).withColumnsRenamed({"_c_upto": "_cum", "_c_all": "_n"})
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo_rank, F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.min(F.when(F.col("_cum") > hi_rank, F.col("_v"))).alias(f"_hi_{name}"))
    grouped = running.groupBy(*keys).agg(*aggs)
    out = [*keys]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((lo + frac * (hi - lo)).alias(name))
    return grouped.select(*out)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str] | str | None,
    value: str,
    probs: Mapping[str, float],
    count_name: str | None = "n",
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    ``probs`` maps output names to probabilities.  Missing values are
    ignored; a group whose values are all missing is absent.  The value
    column is compared as DOUBLE.  Only values close to a quantile are sorted.
    """
    near = frequencies_near_quantiles(df, keys, value, list(probs.values()))
    return quantiles_from_frequencies(near, keys, probs, count_name)


def quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Whole-table exact quantiles, one column ``q<percent>`` per probability."""
    return exact_quantiles(df, None, col, {f"q{round(p * 100)}": p for p in probs})


def approx_quantiles(
    df: DataFrame, keys: Sequence[str] | str, value: str, probs: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group with bounded memory per group.

    Each result is an observed value whose rank is within ``n / accuracy`` of
    the exact rank (Greenwald-Khanna summaries merged across partitions).
    """
    names = list(probs)
    arr = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*_cols(keys)).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_q")
    )
    return out.select(*_cols(keys), "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
