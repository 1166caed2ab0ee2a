"""Row concatenation, upserts and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import number_rows


def concat_rows(
    frames: Sequence[DataFrame],
    source_col: str | None = None,
    as_text: bool = False,
    sources: Sequence[str] | None = None,
    number_by: str | None = None,
    number_col: str = "row_no",
) -> DataFrame:
    """Stack tables with the same columns by name, keeping duplicates.

    ``source_col`` records which input each row came from: its name in
    ``sources``, or 0, 1, ...  ``as_text`` casts every column to text first, for
    inputs whose types disagree.  ``number_by`` renumbers the rows 0, 1, ... in
    ``number_col``: input after input, each in the order of that column's
    original values.
    """
    out = None
    for i, f in enumerate(frames):
        cols = [F.col(c).cast("string").alias(c) if as_text else F.col(c) for c in f.columns]
        if source_col:
            cols.append(F.lit(sources[i] if sources else i).alias(source_col))
        if number_by:
            cols += [F.lit(i).alias("_input"), F.col(number_by).alias("_place")]
        f = f.select(*cols)
        out = f if out is None else out.unionByName(f)
    if number_by:
        out = number_rows(out, ["_input", "_place"], name=number_col).drop("_input", "_place")
    return out


def concat_rows_outer(frames: Sequence[DataFrame], source_col: str | None = None, sources: Sequence[str] | None = None) -> DataFrame:
    """Stack tables with different columns, padding missing columns with NULL."""
    out = None
    for i, f in enumerate(frames):
        if source_col:
            f = f.withColumn(source_col, F.lit(sources[i] if sources else i))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def upsert_rows(df: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace whole rows by key; new keys are appended."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(rows.select(*keys), keys, "left_anti").unionByName(rows, allowMissingColumns=True)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one row per id and measure; missing values are kept."""
    return df.unpivot(list(ids), list(values), var_name, value_name)
