"""User row functions, run on Arrow batches.

``apply_rows`` is the escape hatch for logic that a user writes as a plain
Python function of one row.  Rows travel to Python in Arrow record batches
(a vectorised Pandas UDF), never one pickled row at a time, and only the
columns the function needs are sent.  When the rule can be written as a
column expression (see ``rules.classify``), prefer that: it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.session import ensure_checkpoint_dir

#: Tables of function results with at most this many rows are sent to every task.
BROADCAST_ROWS = 100_000


def apply_rows(
    fn: Callable[..., object],
    cols: Sequence[str],
    return_type: T.DataType | str,
) -> Column:
    """Column holding ``fn(*row_values)`` for each row.

    ``fn`` receives the values of ``cols`` of one row as positional
    arguments; missing values arrive as ``None``.
    """
    names = list(cols)

    @F.pandas_udf(return_type)
    def _apply(batch: pd.DataFrame) -> pd.Series:
        frame = batch.astype(object).where(batch.notna(), None)
        values = [fn(*row) for row in frame.itertuples(index=False, name=None)]
        return pd.Series(values, dtype=object)

    return _apply(F.struct(*[F.col(c) for c in names]))


def apply_rows_once(
    df: DataFrame, fn: Callable[..., object], cols: Sequence[str], return_type: T.DataType | str, name: str
) -> DataFrame:
    """Add ``name``: ``fn(*row_values)``, called once per distinct combination of ``cols``.

    For functions whose result depends on their arguments alone.  The results
    are materialised, so no row causes a second call, and joined back; missing
    values match each other.
    """
    ensure_checkpoint_dir(df.sparkSession)
    named = {c: f"_argument_{i}" for i, c in enumerate(cols)}
    results = df.select(*cols).distinct().select("*", apply_rows(fn, cols, return_type).alias(name)).checkpoint()
    if results.count() <= BROADCAST_ROWS:
        results = F.broadcast(results)
    same = [F.col(c).eqNullSafe(F.col(argument)) for c, argument in named.items()]
    return df.join(results.withColumnsRenamed(named), same, "left").drop(*named.values())
