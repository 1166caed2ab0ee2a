"""Coverage checks and regular grids for hourly series.

Grids are laid out in two steps: stretches of 24 slots first, which are dealt
over all tasks, then the slots of each stretch.  So a single reading with a
wrong year makes a long series, but never a large row or a slow task.  Both
steps use ``sequence`` on zone-free timestamps, which ignores daylight-saving
changes, and the observed slots are joined back on the series key and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.calendar import seconds_between


def time_gaps(df: DataFrame, ts: str, by: Sequence[str], step_seconds: int = 3600) -> DataFrame:
    """Per series: first and last slot, expected slots, observed slots and a gap flag."""
    g = df.where(F.col(ts).isNotNull()).groupBy(*by).agg(
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        F.count_distinct(ts).alias("observed"),
    )
    expected = (F.floor(seconds_between(F.col("last_hour"), F.col("first_hour")) / step_seconds) + 1).cast("long")
    return g.select(
        *by,
        "first_hour",
        "last_hour",
        expected.alias("expected"),
        "observed",
        (expected != F.col("observed")).alias("has_gaps"),
    )


def time_grid(df: DataFrame, ts: str, by: Sequence[str], step_hours: int = 1, slot: str = "slot") -> DataFrame:
    """Every slot from each series' first to last timestamp, flagged when observed."""
    data = df.where(F.col(ts).isNotNull())
    spans = data.groupBy(*by).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    hours = lambda n: F.expr(f"INTERVAL {n * int(step_hours)} HOURS")
    stretches = spans.select(*by, "_last", F.explode(F.sequence("_first", "_last", hours(24))).alias("_start"))
    slots = F.sequence("_start", F.least(F.col("_start") + hours(23), "_last"), hours(1))
    grid = stretches.repartition(*by, "_start").select(*by, F.explode(slots).alias(slot))
    seen = data.select(*by, F.col(ts).alias(slot)).distinct().withColumn("_seen", F.lit(True))
    return grid.join(seen, [*by, slot], "left").select(
        *by, slot, F.coalesce(F.col("_seen"), F.lit(False)).alias("observed")
    )


def monthly_trend(df: DataFrame, ts: str, values: dict[str, str]) -> DataFrame:
    """Means by running month number ``(year - first year) * 12 + month``."""
    data = df.where(F.col(ts).isNotNull())
    first_year = data.agg(F.min(F.year(ts))).scalar()
    month_no = ((F.year(ts) - first_year) * 12 + F.month(ts)).cast("int")
    return data.groupBy(month_no.alias("month_no")).agg(*[F.avg(c).alias(name) for name, c in values.items()])
