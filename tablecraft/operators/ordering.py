"""Sorting, top-k and global row positions without a single-partition window.

Row positions are the one place where a table's order matters globally.
``Window.orderBy`` without a partition key would send every row to one
task, so ``number_rows`` works in two passes instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   boundaries, so a hot key value does not land in one partition unless the
   key itself is not unique), sort within each partition and tag every row
   with its partition and its offset inside it;
2. materialise that with a reliable checkpoint, count rows per partition,
   turn the counts into starting offsets (a table with one row per
   partition) and add them back with a broadcast join.

Only one shuffle of the data is needed.  Requests for the first or last few
rows use a distributed top-k instead (``TakeOrderedAndProject``), which keeps
at most ``k`` rows per task.

``rows_at`` answers requests for some positions without sorting the table.  A
sample of the sort keys suggests key ranges around the wanted positions, one
pass counts how many rows lie before each range, and the ranges shrink until
they hold little more than the wanted rows.  Only those are sorted.

Sort order is given as column names (ascending) or ``(name, ascending)``
pairs.  Missing values always sort last, whatever the direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir

OrderSpec = Sequence[str | tuple[str, bool]]

#: Sort keys sampled to find ranges around wanted positions.
SAMPLED_KEYS = 20_000
#: Key ranges with fewer rows than this are sorted without narrowing them further.
SORTED_ROWS = 100_000
#: Key ranges looked at together; requests close to each other share one.
MAX_RANGES = 16


def _normalise(order_by: OrderSpec) -> list[tuple[str, bool]]:
    spec = []
    for item in order_by:
        if isinstance(item, str):
            spec.append((item, True))
        else:
            name, ascending = item
            spec.append((name, bool(ascending)))
    if not spec:
        raise ValueError("an explicit sort order is required")
    return spec


def sort_columns(order_by: OrderSpec, reverse: bool = False) -> list[Column]:
    """Sort expressions with missing values last (first when ``reverse``)."""
    cols = []
    for name, ascending in _normalise(order_by):
        asc = ascending != reverse
        c = F.col(name)
        if reverse:
            cols.append(c.asc_nulls_first() if asc else c.desc_nulls_first())
        else:
            cols.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return cols


def sort_values(df: DataFrame, order_by: OrderSpec) -> DataFrame:
    """Sort on one or more keys with mixed directions, missing values last."""
    return df.orderBy(*sort_columns(order_by))


def sort_index(df: DataFrame, key: str, ascending: bool = True) -> DataFrame:
    """Sort by the row label (or group key) column."""
    return sort_values(df, [(key, ascending)])


def _numbered_top(df: DataFrame, order_by: OrderSpec, k: int, name: str, reverse: bool) -> DataFrame:
    """The first ``k`` rows of the order (last ``k`` when ``reverse``), numbered.

    The top-k keeps at most ``k`` rows per task, so numbering the result
    with an unpartitioned window touches at most ``k`` rows.
    """
    keys = sort_columns(order_by, reverse=reverse)
    top = df.orderBy(*keys).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*keys)) - 1)


def head(df: DataFrame, order_by: OrderSpec, n: int = 5, name: str = "position") -> DataFrame:
    """First ``n`` rows of the order, with their position 0..n-1."""
    return _numbered_top(df, order_by, n, name, reverse=False).withColumn(name, F.col(name).cast("int"))


def tail(df: DataFrame, order_by: OrderSpec, n: int = 5, name: str = "tail_pos") -> DataFrame:
    """Last ``n`` rows of the order, numbered 0..n-1 in the original direction."""
    last = _numbered_top(df, order_by, n, "_from_end", reverse=True)
    count = last.agg(F.count(F.lit(1))).scalar()
    return last.withColumn(name, (count - 1 - F.col("_from_end")).cast("int")).drop("_from_end")


def number_rows(
    df: DataFrame,
    order_by: OrderSpec,
    name: str = "position",
    num_buckets: int | None = None,
) -> DataFrame:
    """Number all rows 0..n-1 in the given order (a global, gap-free position).

    The order should be unique; ties are numbered in an arbitrary but fixed
    order.  Runs a job to materialise the range-partitioned rows with a
    reliable checkpoint, so the positions are stable even if executors are
    lost and partitions recomputed later.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_buckets is None:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_columns(order_by)
    tagged = (
        df.repartitionByRange(max(1, num_buckets), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_bucket", F.spark_partition_id())
        # monotonically_increasing_id is (partition index << 33) + row index
        # in the partition, so after the local sort it is the local rank.
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_bucket").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: bounded by num_buckets, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )


class _KeyRange(NamedTuple):
    """Rows from the sort key ``low`` up to ``high`` (None: no limit), at positions ``start`` to ``stop``."""

    low: Row | None
    high: Row | None
    start: int
    stop: int


def _sorts_before(spec: list[tuple[str, bool]], key: Row) -> Column:
    """Whether a row sorts before the row that has the given sort key."""
    before, same = F.lit(False), F.lit(True)
    for (name, ascending), value in zip(spec, key, strict=True):
        col = F.col(name)
        if value is None:
            less = col.isNotNull()
        else:
            less = F.coalesce(col < F.lit(value) if ascending else col > F.lit(value), F.lit(False))
        before = before | (same & less)
        same = same & col.eqNullSafe(F.lit(value))
    return before


def _inside(spec: list[tuple[str, bool]], part: _KeyRange) -> Column:
    inside = F.lit(True) if part.low is None else ~_sorts_before(spec, part.low)
    return inside if part.high is None else inside & _sorts_before(spec, part.high)


def _merged(ranges: Sequence[tuple[int, int]], total: int) -> list[tuple[int, int]]:
    """Wanted position ranges in order, the nearest ones joined until few are left."""
    found: list[tuple[int, int]] = []
    for start, stop in sorted((max(a, 0), min(b, total)) for a, b in ranges):
        if start >= stop:
            continue
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    while len(found) > MAX_RANGES:
        at = min(range(1, len(found)), key=lambda i: found[i][0] - found[i - 1][1])
        found[at - 1 : at + 1] = [(found[at - 1][0], found[at][1])]
    return found


def _narrowed(df: DataFrame, spec: list[tuple[str, bool]], part: _KeyRange, wanted: list[tuple[int, int]]) -> list[_KeyRange]:
    """The pieces of a key range that hold its wanted positions, found from a sample and exact counts."""
    rows = df.select(*[name for name, _ in spec]).where(_inside(spec, part))
    size = part.stop - part.start
    sample = sort_values(rows.sample(min(1.0, SAMPLED_KEYS / size), seed=1), spec).collect()
    # Ranks in a sample of m rows are off by more than 2 * sqrt(m) once in 15,000 times; counts decide in any case.
    margin = 2 * len(sample) ** 0.5 + 1
    places = set()
    for start, stop in wanted:
        places.add(int((start - part.start) / size * len(sample) - margin))
        places.add(int((stop - part.start) / size * len(sample) + margin) + 1)
    keys = [sample[i] for i in sorted(places) if 0 <= i < len(sample)]
    if not keys:
        return [part]
    counts = rows.agg(*[F.count_if(_sorts_before(spec, key)).alias(f"n{i}") for i, key in enumerate(keys)]).first()
    limits = [part.low, *keys, part.high]
    at = [part.start, *(part.start + n for n in counts), part.stop]
    pieces = map(_KeyRange, limits, limits[1:], at, at[1:])
    return [p for p in pieces if any(start < p.stop and p.start < stop for start, stop in wanted)]


def rows_at(
    df: DataFrame,
    order_by: OrderSpec,
    ranges: Sequence[tuple[int, int]],
    name: str = "position",
    total: int | None = None,
    sorted_rows: int = SORTED_ROWS,
) -> DataFrame:
    """Rows whose position in the order lies in one of ``ranges`` (start, stop), with that position.

    The order should be unique.  Only rows near the wanted positions are
    sorted and materialised; the others are read and counted.  ``total`` is the
    number of rows, if known.
    """
    spec = _normalise(order_by)
    total = df.count() if total is None else total
    wanted = _merged(ranges, total)
    parts, done = ([_KeyRange(None, None, 0, total)] if wanted else []), []
    while parts:
        part = parts.pop()
        own = [w for w in wanted if w[0] < part.stop and part.start < w[1]]
        needed = sum(min(b, part.stop) - max(a, part.start) for a, b in own)
        size = part.stop - part.start
        found = [part] if size <= sorted_rows + 2 * needed else _narrowed(df, spec, part, own)
        # Rows with equal keys cannot be told apart, so a range may stop shrinking.
        if sum(p.stop - p.start for p in found) > 0.8 * size:
            done.append(part)
        else:
            parts += found
    done.sort(key=lambda p: p.start)
    near = F.lit(False)
    for part in done:
        near = near | _inside(spec, part)
    numbered = number_rows(df.where(near), order_by, name=name)
    # Positions among the sorted rows turn into positions in the table range by range.
    position, passed = F.lit(None).cast("long"), sum(p.stop - p.start for p in done)
    for part in reversed(done):
        passed -= part.stop - part.start
        position = F.when(F.col(name) < passed + part.stop - part.start, F.col(name) + (part.start - passed)).otherwise(position)
    hit = F.lit(False)
    for start, stop in {(max(a, 0), b) for a, b in ranges if a < b}:
        hit = hit | ((F.col(name) >= start) & (F.col(name) < stop))
    return numbered.withColumn(name, position).where(hit)


def reset_index(
    df: DataFrame, order_by: OrderSpec, name: str = "index", drop: bool = False, old_label: str | None = None
) -> DataFrame:
    """Renumber rows 0..n-1 in order; keep the old label column unless ``drop``."""
    out = number_rows(df, order_by, name=name)
    if drop and old_label is not None:
        out = out.drop(old_label)
    return out


def slice_rows(df: DataFrame, order_by: OrderSpec, start: int, stop: int, name: str = "position") -> DataFrame:
    """Rows at positions ``start`` up to but not including ``stop``."""
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    return rows_at(df, order_by, [(start, stop)], name)


def take_rows(
    df: DataFrame,
    order_by: OrderSpec,
    positions: Sequence[int],
    name: str = "request_order",
) -> DataFrame:
    """Rows at listed positions, one per request, numbered in request order.

    Negative positions count from the end (-1 is the last row).  A position
    beyond the table gives no row.
    """
    total = df.count()
    wanted = [(i, p if p >= 0 else p + total) for i, p in enumerate(positions)]
    requests = df.sparkSession.createDataFrame(wanted, f"{name} int, _pos long")
    rows = rows_at(df, order_by, [(p, p + 1) for _, p in wanted if p >= 0], "_pos", total)
    # The request list is bounded by the caller's list: safe to broadcast.
    return F.broadcast(requests).join(rows, "_pos").drop("_pos")


# Column metadata flag naming the row-label column(s) of a frame.
ROW_LABEL_FLAG = "row_label"


def set_index(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Mark ``cols`` as the row label; rows and values are unchanged.

    The label is column metadata, so this costs no shuffle and needs no
    uniqueness.  ``rows_by_label`` uses the marked column when no key is
    given.
    """
    names = [cols] if isinstance(cols, str) else list(cols)
    return df.select(
        *[
            F.col(f.name).alias(f.name, metadata={**f.metadata, ROW_LABEL_FLAG: True})
            if f.name in names
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def label_columns(df: DataFrame) -> list[str]:
    """Columns marked as the row label by ``set_index``."""
    return [f.name for f in df.schema.fields if f.metadata.get(ROW_LABEL_FLAG)]


def rows_by_label(df: DataFrame, key: str | None = None, labels: Sequence | None = None, lo=None, hi=None) -> DataFrame:
    """Rows by label list, or by a label range that includes both ends.

    ``key`` defaults to the column marked by ``set_index``.
    """
    if key is None:
        marked = label_columns(df)
        if len(marked) != 1:
            raise ValueError("give key, or mark exactly one label column with set_index")
        key = marked[0]
    if labels is not None:
        return df.where(F.col(key).isin(list(labels)))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(key) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(key) <= F.lit(hi))
    return df.where(cond)
