"""The statistics behind exploratory charts, computed over the full data.

Every chart-shaped question becomes a small result table: bin counts, a
density on a grid, box-plot statistics, correlations, grouped means.
Whole-table parameters (bin edges, bandwidths, fences) are one-row
aggregates used as scalar subqueries: Spark runs each once and inlines the
value, so there is neither a cross join nor a driver round trip.

Where a result needs one row per bin or grid point even when no data falls
there, the bins come from ``spark.range`` and the counts are joined to it;
that side is bounded by the bin count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.models.moments import pairwise_moments
from tablecraft.operators.aggregate import (
    cut_into_ranges,
    exact_quantiles,
    quantiles_from_frequencies,
    running_counts,
    value_frequencies,
)
from tablecraft.session import ensure_checkpoint_dir


#: Bandwidths from a value within which a kernel density counts it.
KERNEL_REACH = 9.0


def _bounds(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Scalar min and max of ``col``; a constant column is widened by 0.5 each side."""
    stats = df.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    widened = stats.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    return widened.select("lo").scalar(), widened.select("hi").scalar()


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of ``x`` in [lo, hi]; the last bin is closed."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x.cast("double") - lo) / width).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts between the observed min and max, all bins present."""
    data = df.where(F.col(col).isNotNull())
    lo, hi = _bounds(data, col)
    counts = data.groupBy(bin_index(F.col(col), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / F.lit(float(bins))
    grid = data.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def compare_distributions(
    frames: Mapping[str, DataFrame], col: str, bins: int = 10, source_col: str = "source"
) -> DataFrame:
    """Bin counts and shares of ``col`` per source on bin edges shared by all sources."""
    tagged = None
    for name, f in frames.items():
        part = f.select(F.col(col).cast("double").alias("_x")).withColumn(source_col, F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    data = tagged.where(F.col("_x").isNotNull())
    lo, hi = _bounds(data, "_x")
    counts = data.groupBy(source_col, bin_index(F.col("_x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = tagged.groupBy(source_col).agg(F.count(F.lit(1)).alias("_rows"))
    spark = tagged.sparkSession
    grid = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        F.explode(F.array(*[F.lit(n) for n in frames])).alias(source_col),
    )
    return (
        grid.join(counts, [source_col, "bin"], "left")
        .join(totals, source_col, "left")
        .select(
            source_col,
            "bin",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.try_divide(F.coalesce(F.col("n"), F.lit(0)).cast("double"), F.col("_rows")).alias("share"),
        )
    )


def kernel_density(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max (Scott bandwidth).

    The rows are first reduced to value frequencies.  Each distinct value then
    adds to the grid points within KERNEL_REACH bandwidths, and the
    contributions are summed per point.  What is left out is below 3e-18 of a
    value's peak, less than the rounding error of the sum.
    """
    data = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_t"))
    # Four numbers: fetched once so they can enter the per-value array
    # expression as literals (subqueries are not allowed inside it).
    stats = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_t").alias("lo"),
        F.max("_t").alias("hi"),
        F.stddev_samp("_t").alias("s"),
    ).first()
    if not stats["n"]:
        return data.sparkSession.createDataFrame([], "point_no int, x double, density double")
    n = F.lit(float(stats["n"]))
    lo, hi = F.lit(stats["lo"]), F.lit(stats["hi"])
    # A constant column has no bandwidth, and NULL densities.
    bandwidth = None if not stats["s"] else stats["s"] * stats["n"] ** -0.2
    h = F.lit(bandwidth).cast("double")
    step = (hi - lo) / F.lit(float(max(grid - 1, 1)))
    freq = data.groupBy("_t").agg(F.count(F.lit(1)).alias("_c"))
    every = data.sparkSession.range(grid).select(F.col("id").cast("int").alias("point_no"))
    if bandwidth is None:
        sums = every.select("point_no", F.lit(None).cast("double").alias("_k"))
    else:
        place = lambda t: F.greatest(F.lit(0), F.least(F.lit(grid - 1), F.floor((t - lo) / step))).cast("int")
        reach = F.lit(KERNEL_REACH) * h
        near = F.sequence(place(F.col("_t") - reach), place(F.col("_t") + reach + step))
        distance = (lo + F.col("point_no") * step - F.col("_t")) / h
        spread = freq.select("_t", "_c", F.explode(near).alias("point_no"))
        found = spread.groupBy("point_no").agg(F.sum(F.col("_c") * F.exp(-F.pow(distance, F.lit(2.0)) / 2.0)).alias("_k"))
        sums = every.join(found, "point_no", "left").select("point_no", F.coalesce("_k", F.lit(0.0)).alias("_k"))
    norm = n * h * F.lit(math.sqrt(2.0 * math.pi))
    return sums.select(
        F.col("point_no").cast("int").alias("point_no"),
        (lo + F.col("point_no") * step).alias("x"),
        F.try_divide(F.col("_k"), norm).alias("density"),
    )


def mean_by_each(df: DataFrame, dims: Sequence[str], value: str, count_name: str = "n_rows") -> DataFrame:
    """Mean of ``value`` by each dimension in turn, in one grouping-sets pass.

    One row per ``(dimension, value)`` that occurs; the dimension value is
    given as BIGINT.
    """
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(
        F.avg(value).alias("_mean"),
        F.count(F.lit(1)).alias(count_name),
        F.grouping_id(*dims).alias("_gid"),
    )
    n = len(dims)
    # grouping_id has bit (n - 1 - i) set when dims[i] is aggregated away.
    name = None
    val = None
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        name = F.when(cond, F.lit(d)) if name is None else name.when(cond, F.lit(d))
        val = F.when(cond, F.col(d).cast("long")) if val is None else val.when(cond, F.col(d).cast("long"))
    return grouped.select(
        name.alias("dimension"), val.alias("value"), F.col("_mean").alias(f"mean_{value}"), count_name
    )


def series_by_hue(df: DataFrame, x: str, hue: str, value: str) -> DataFrame:
    """Sum (0 when all missing) and mean of ``value`` by an x value and a series key."""
    return df.groupBy(x, hue).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(f"total_{value}"),
        F.avg(value).alias(f"mean_{value}"),
    )


def mean_with_interval(df: DataFrame, keys: Sequence[str] | str, value: str, z: float = 1.959964) -> DataFrame:
    """Group mean with a normal-theory interval ``mean +- z * s / sqrt(n)``.

    ``s`` is the sample deviation; the bounds are NULL when n < 2.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    g = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_s")
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return g.select(
        *keys,
        "n",
        "mean",
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


def compare_measures(df: DataFrame, key: str, measures: Mapping[str, str]) -> DataFrame:
    """Several means on one axis: ``output name -> column``."""
    return df.groupBy(key).agg(*[F.avg(c).alias(name) for name, c in measures.items()])


def facet_means(df: DataFrame, facets: Sequence[str], values: Sequence[str], var_name: str = "measure") -> DataFrame:
    """Means of several measures by facets, folded into long rows."""
    wide = df.groupBy(*facets).agg(*[F.avg(v).alias(v) for v in values])
    return wide.unpivot(list(facets), list(values), var_name, "mean_value")


def box_stats(df: DataFrame, value: str, by: Sequence[str] | str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest observations inside the fences) and outlier counts.

    The quartiles come from value frequencies per group; the whiskers and
    outlier counts are conditional aggregates over the same frequencies
    joined to the quartiles (one row per group).
    """
    by = [by] if isinstance(by, str) else list(by)
    # One frequency table feeds both the quartiles and the fences.
    freq = cut_into_ranges(value_frequencies(df, by, value), by)
    q = quantiles_from_frequencies(freq, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_name=None)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - F.lit(whisker) * F.col("iqr")
    high = F.col("q3") + F.lit(whisker) * F.col("iqr")
    inside = (F.col("_v") >= low) & (F.col("_v") <= high)
    observed = F.col("_v").cast(df.schema[value].dataType)
    fences = freq.join(q, by).groupBy(*by).agg(
        F.min(F.when(inside, observed)).alias("whisker_low"),
        F.max(F.when(inside, observed)).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("n_outliers"),
    )
    return q.join(fences, by).select(*by, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def iqr_outliers(df: DataFrame, col: str, k: float = 1.7) -> DataFrame:
    """Rows strictly outside ``[q1 - k*iqr, q3 + k*iqr]`` of ``col``."""
    return df.where(F.coalesce(is_iqr_outlier(df, col, k), F.lit(False)))


def is_iqr_outlier(df: DataFrame, col: str, k: float = 1.5) -> Column:
    """Whether ``col`` lies strictly outside the fences of ``df``; NULL where it is missing."""
    q = exact_quantiles(df, None, col, {"q1": 0.25, "q3": 0.75}, count_name=None)
    fences = q.select(
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    lo, hi = fences.select("lo").scalar(), fences.select("hi").scalar()
    return (F.col(col) < lo) | (F.col(col) > hi)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strict lower triangle of Pearson correlations as ``(col_a, col_b, r)`` rows.

    ``col_b`` is earlier than ``col_a`` in ``cols``.  Each pair uses the rows
    that have both values.  One scan, in which every task reduces its rows to a
    few sums per pair.  Pairs without two different values of each are NULL.
    """
    pairs = [(a, b, i, j) for i, a in enumerate(cols) for j, b in enumerate(cols[:i])]
    every = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string, i int, j int")
    if not pairs:
        return every.select("col_a", "col_b", F.lit(None).cast("double").alias("r"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return F.broadcast(every).join(pairwise_moments(df, cols), ["i", "j"], "left").select("col_a", "col_b", r.alias("r"))


def collinear_pairs(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Correlation pairs graded weak (< 0.3), moderate (0.3..0.7) or strong by |r|.

    ``drop_one`` flags pairs with |r| above ``threshold``.
    """
    r = correlation_matrix(df, cols)
    a = F.abs(F.col("r"))
    grade = F.when(a < 0.3, "weak").when(a <= 0.7, "moderate").when(a > 0.7, "strong")
    return r.select("col_a", "col_b", "r", grade.alias("grade"), (a > threshold).alias("drop_one"))


def scatter_density(
    df: DataFrame,
    x: str,
    y: str,
    bins: int = 20,
    x_name: str | None = None,
    y_name: str | None = None,
    hue: Sequence[str] = (),
) -> DataFrame:
    """Counts on a ``bins`` by ``bins`` grid of equal-width bins of x and y, one series per ``hue``."""
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xlo, xhi = _bounds(data, x)
    ylo, yhi = _bounds(data, y)
    return data.groupBy(
        *hue,
        bin_index(F.col(x), xlo, xhi, bins).alias(x_name or f"{x}_bin"),
        bin_index(F.col(y), ylo, yhi, bins).alias(y_name or f"{y}_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


def binned_counts(df: DataFrame, keys: Sequence[str], value: str, bins: int, name: str) -> DataFrame:
    """Rows per key and equal-width bin of ``value``; all keys share the bins."""
    data = df.where(F.col(value).isNotNull())
    lo, hi = _bounds(data, value)
    # Multiplying first keeps whole numbers on an edge in the upper bin.
    place = F.floor((F.col(value) - lo) * bins / (hi - lo)).cast("int") + 1
    return data.groupBy(*keys, F.least(place, F.lit(bins)).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def column_frequencies(frames: Mapping[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Values of several columns with their frequency in each source, counted in one pass.

    Returns (column_name, _v, one count per source); missing values are left out.
    """
    long = None
    for source, frame in frames.items():
        wide = frame.select(*[F.col(c).cast("double").alias(c) for c in cols])
        part = wide.unpivot([], list(cols), "column_name", "_v").withColumn("_source", F.lit(source))
        long = part if long is None else long.unionByName(part)
    counts = [F.count_if(F.col("_source") == source).alias(source) for source in frames]
    freq = long.where(F.col("_v").isNotNull()).groupBy("column_name", "_v").agg(*counts)
    return cut_into_ranges(freq, "column_name")


def column_histograms(
    freq: DataFrame, counts: Sequence[str], bins: int | None = None, whole: Sequence[str] = ()
) -> DataFrame:
    """Histograms of all columns of a ``column_frequencies`` table, on bins that its sources share.

    Without ``bins`` each column gets a number that suits its spread: the finer
    of Sturges' and Freedman-Diaconis' widths, at least 1 for the ``whole``
    columns.  Empty bins are included.
    """
    total = sum((F.col(c) for c in counts), F.lit(0))
    shape = freq.groupBy("column_name").agg(
        F.sum(total).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    span = F.col("_hi") - F.col("_lo")
    if bins is None:
        quartiles = quantiles_from_frequencies(
            freq.withColumn("_c", total), "column_name", {"_q1": 0.25, "_q3": 0.75}, count_name=None
        )
        shape = shape.join(quartiles, "column_name")
        iqr = F.col("_q3") - F.col("_q1")
        width = span / (F.log2("_n") + 1)
        width = F.when(iqr > 0, F.least(width, 2 * iqr / F.pow("_n", F.lit(1 / 3)))).otherwise(width)
        width = F.when(F.col("column_name").isin(list(whole)), F.greatest(width, F.lit(1.0))).otherwise(width)
        number = F.when(span > 0, F.ceil(F.try_divide(span, width))).otherwise(1).cast("int")
    else:
        number = F.lit(bins)
    widened = F.when(span == 0, 0.5).otherwise(0.0)
    shape = shape.select(
        "column_name", (F.col("_lo") - widened).alias("_lo"), (F.col("_hi") + widened).alias("_hi"), number.alias("_bins")
    )
    step = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    place = F.floor((F.col("_v") - F.col("_lo")) / step + 1e-9).cast("int") + 1
    # One row per column of the table: small enough to broadcast.
    filled = (
        freq.join(F.broadcast(shape), "column_name")
        .groupBy("column_name", F.least(place, F.col("_bins")).alias("bin"))
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    grid = shape.select("*", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    return grid.join(filled, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * step).alias("upper"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
    )


def distribution_distance(freq: DataFrame, a: str, b: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of two sources per column of a ``column_frequencies`` table, with sizes and means."""
    shares = running_counts(freq, "column_name", [a, b])
    gap = F.abs(
        F.try_divide(F.col(f"{a}_upto"), F.col(f"{a}_all")) - F.try_divide(F.col(f"{b}_upto"), F.col(f"{b}_all"))
    )
    gaps = shares.groupBy("column_name").agg(F.max(gap).alias("distance"))
    sizes = freq.groupBy("column_name").agg(
        *[F.sum(c).alias(f"n_{c}") for c in (a, b)],
        *[F.try_divide(F.sum(F.col(c) * F.col("_v")), F.sum(c)).alias(f"mean_{c}") for c in (a, b)],
    )
    return sizes.join(gaps, "column_name")


def _replicate_sums(seed: int, block: int, replicates: int, key_cols: Sequence[str]):
    """Per-group Poisson-bootstrap partial sums, for ``applyInPandas``.

    A group holds the distinct values of one key, one value chunk and one
    block of replicates, with their row counts.  Each replicate gives every
    value a Poisson(count) weight (the sum of its rows' Poisson(1) weights)
    and returns the weighted sum and the total weight.  The generator is
    seeded from the group's identity and the values are sorted first, so the
    draws do not depend on row order or partitioning.
    """

    def run(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("_v", kind="mergesort")
        first = pdf.iloc[0]
        blk = int(first["_blk"])
        start = blk * block
        reps = min(block, replicates - start)
        group_seed = int(first["_gseed"]) & 0x7FFF_FFFF_FFFF_FFFF
        rng = np.random.default_rng([seed, group_seed, int(first["_chunk"]), blk])
        values = pdf["_v"].to_numpy(dtype="float64")
        counts = pdf["_c"].to_numpy(dtype="float64")
        weights = rng.poisson(counts, size=(reps, len(counts)))
        out = pd.DataFrame(
            {
                "_b": np.arange(start, start + reps, dtype="int32"),
                "_sw": weights @ values,
                "_w": weights.sum(axis=1).astype("int64"),
            }
        )
        for k in key_cols:
            out.insert(0, k, first[k])
        return out[[*key_cols, "_b", "_sw", "_w"]]

    return run


def bootstrap_interval(
    df: DataFrame,
    keys: Sequence[str] | str,
    value: str,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 4548,
    block: int = 250,
    chunk_values: int = 10_000,
) -> DataFrame:
    """Group mean with a percentile-bootstrap interval.

    Each replicate re-weights the rows with independent Poisson(1) counts
    (the Poisson bootstrap, which approximates resampling with replacement
    without needing the group size up front).  Rows sharing a value are
    drawn together: ``c`` rows of one value get a Poisson(``c``) weight, so
    the work is distinct values times replicates, independent of the row
    count.

    The draws are split three ways so no task holds more than a slice of one
    group: by key, by hash chunks of about ``chunk_values`` distinct values and
    by a block of ``block`` replicates.  Each slice is one NumPy draw in
    ``applyInPandas`` returning partial weighted sums; Spark adds the chunks
    per replicate, and ``lower`` and ``upper`` are the interpolated
    ``(1 - level) / 2`` and ``(1 + level) / 2`` quantiles of the replicate
    means.  Seeds come from the key, chunk and block, hence the same result
    on every run and any partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ensure_checkpoint_dir(df.sparkSession)
    freq = value_frequencies(df, keys, value).checkpoint()
    summary = freq.groupBy(*keys).agg(
        F.sum("_c").alias("n"), (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("mean")
    )
    blocks = -(-replicates // block)
    chunks = freq.groupBy(*keys).agg(F.ceil(F.count("*") / chunk_values).alias("_chunks"))
    cells = freq.join(chunks, keys).select(
        *keys,
        "_v",
        "_c",
        F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).alias("_gseed"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_v")), F.col("_chunks")).cast("int").alias("_chunk"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_blk"),
    )
    key_fields = [f for f in cells.schema.fields if f.name in keys]
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + ["_b int", "_sw double", "_w long"]
    )
    partial = cells.groupBy(*keys, "_chunk", "_blk").applyInPandas(
        _replicate_sums(seed, block, replicates, keys), out_schema
    )
    means = partial.groupBy(*keys, "_b").agg(
        F.try_divide(F.sum("_sw"), F.sum("_w").cast("double")).alias("_m")
    )
    tail = (1.0 - level) / 2.0
    bounds = exact_quantiles(means, keys, "_m", {"lower": tail, "upper": 1.0 - tail}, count_name=None)
    return summary.join(bounds, keys, "left").select(*keys, "n", "mean", "lower", "upper")
