"""CSV input and output, in-memory lookup tables and SQL over named frames.

Spark's CSV defaults differ from the usual spreadsheet dialect: the escape
character is a backslash, so a field holding ``""`` next to a comma is split
wrongly.  These readers and writers use the RFC 4180 dialect instead: a
double quote escapes itself, fields holding a delimiter, quote or line break
are quoted, and an empty unquoted field is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    string_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given.

    A leading byte-order mark is dropped from the first column name.
    ``string_columns`` are cast back to text after inference, for columns
    whose digits or dates must stay as written.  Without ``multi_line``, fields
    may not hold line breaks, and a large file is split over several tasks.
    """
    reader = spark.read.options(**_CSV_DIALECT).option("multiLine", multi_line)
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(path).schema
        if string_columns:
            # Re-read with the inferred types but these columns as text, so
            # their values never pass through a zone-dependent timestamp.
            inferred = T.StructType(
                [
                    T.StructField(f.name, T.StringType()) if f.name.lstrip("﻿") in string_columns else f
                    for f in inferred.fields
                ]
            )
        schema = inferred
    df = reader.schema(schema).csv(path)
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def read_csv_dates(
    spark: SparkSession,
    path: str,
    parse_dates: Sequence[str],
    fmt: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read CSV with inferred types and parse the named columns as timestamps.

    The named columns are read as text and parsed as zone-free timestamps, so
    the result does not depend on the session time zone.  Text that does not
    match ``fmt`` becomes NULL.
    """
    df = read_csv(spark, path, string_columns=parse_dates)
    from tablecraft.functions.calendar import parse_timestamp

    return df.withColumns({c: parse_timestamp(F.col(c), fmt) for c in parse_dates})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header, quoting only where needed, NULL as an empty field."""
    (
        df.write.mode(mode)
        .options(**_CSV_DIALECT)
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def from_records(
    spark: SparkSession,
    data: Sequence[Sequence] | Mapping[str, Sequence],
    columns: Sequence[str] | T.StructType | str | None = None,
    index: Iterable | None = None,
    index_name: str = "index",
) -> DataFrame:
    """Build a small lookup table from row lists or from a dict of columns.

    ``index`` gives explicit row labels, stored as an ordinary column.  Meant
    for lookup tables and test inputs of bounded size, not for bulk data.
    """
    if isinstance(data, Mapping):
        names = list(data.keys())
        lengths = {len(v) for v in data.values()}
        if len(lengths) > 1:
            raise ValueError("all columns must have the same length")
        rows = [list(r) for r in zip(*data.values())]
        schema = columns if columns is not None else names
    else:
        rows = [list(r) for r in data]
        schema = columns
    if index is not None:
        labels = list(index)
        if len(labels) != len(rows):
            raise ValueError("index length does not match the number of rows")
        rows = [[label, *row] for label, row in zip(labels, rows)]
        if isinstance(schema, T.StructType):
            raise ValueError("give column names, not a StructType, with an index")
        schema = [index_name, *(schema or [f"_{i}" for i in range(len(rows[0]) - 1)])]
    return spark.createDataFrame(rows, schema)


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the query as ``{name}``.

    Uses Spark's parameterised ``spark.sql`` so the frames are bound as
    sub-plans rather than registered as global views.
    """
    return spark.sql(query, **frames)
