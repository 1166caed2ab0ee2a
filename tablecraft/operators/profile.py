"""Table profiles: summary statistics, text profiles and column information.

Summaries fold the profiled columns into ``(column_name, value)`` rows with
``unpivot`` and aggregate by column name, so one scan and one small shuffle
serve every column however many there are.  Quartiles are exact and
interpolated (see ``aggregate.exact_quantiles``); Spark's ``summary()``
does not interpolate and is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators.aggregate import cut_into_ranges, mode_value, quantiles_from_frequencies, value_frequencies

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Metadata flag marking a column as categorical: profiled as text.
CATEGORY_FLAG = "category"


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and not f.metadata.get(CATEGORY_FLAG)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) or f.metadata.get(CATEGORY_FLAG)
    ]


def as_category(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mark columns categorical; values are unchanged, profiles treat them as text."""
    return df.select(
        *[
            F.col(f.name).alias(f.name, metadata={**f.metadata, CATEGORY_FLAG: True})
            if f.name in cols
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _long(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    One row per column, over its non-missing values.  ``std`` is NULL when
    fewer than two values remain.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    # One scan: every statistic comes from the value frequencies per column,
    # which are materialised once for the branches below.
    freq = cut_into_ranges(value_frequencies(_long(df, cols, "double"), "column_name", "value"), "column_name")
    first = freq.groupBy("column_name").agg(
        F.sum("_c").alias("n"),
        (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    spread = (
        freq.join(first.select("column_name", F.col("mean").alias("_m")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_m"), 2)).alias("_ss"))
    )
    moments = first.join(spread, "column_name").select(
        "column_name",
        "n",
        "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("std"),
        "min",
        "max",
    )
    quarts = quantiles_from_frequencies(freq, "column_name", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, count_name=None)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(moments, "column_name", "left").join(quarts, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def describe_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    A tie for the most frequent value goes to the smallest by code point.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    long = _long(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count_distinct("value").alias("n_unique")
    )
    top = mode_value(long, "column_name", "value", name="top", count_name="freq")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").join(top, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric summary for numeric columns and text profile for the others."""
    num = describe_numeric(df, numeric_columns(df))
    txt = describe_text(df, text_columns(df))
    return num.unionByName(txt, allowMissingColumns=True).select(
        "column_name",
        "n",
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        F.col("n_unique").cast("long").alias("n_unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Name, DDL type name, non-null count and null count of every column.

    One aggregate over the table; the counts are folded into rows without
    leaving Spark.  An empty string is a value, not a missing one.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_nn_{i}")).alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))
