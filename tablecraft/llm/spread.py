"""Ways to keep a key that holds a large share of all rows out of any single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one row in so many are joined by broadcast; there can be no more keys than this.
HEAVY_KEYS = 1000


def join_heavy(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join with a table that has each key once, and in ``count`` how many rows hold it.

    Rows of heavy keys stay where they are and meet a broadcast copy of their
    table rows, at most HEAVY_KEYS of them.  Only the other rows are shuffled,
    so no task gets more than its share.  NULL keys match each other.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    heavy = table.where(F.col(count) * HEAVY_KEYS > total)
    light = table.where(F.col(count) * HEAVY_KEYS <= total)
    named = {k: f"_{k}_of_table" for k in keys}
    match = [F.col(k).eqNullSafe(F.col(name)) for k, name in named.items()]
    here = rows.join(F.broadcast(heavy.withColumnsRenamed(named)), match)
    apart = rows.join(F.broadcast(heavy.select(keys).withColumnsRenamed(named)), match, "left_anti")
    return here.unionByName(apart.join(light.withColumnsRenamed(named), match)).drop(*named.values())


def meet_in_tiles(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Give rows a ``tile`` such that any two rows of equal keys share exactly one tile.

    Groups of up to ``size`` rows are one tile.  Larger ones are dealt into
    parts of about that size by a hash of ``member``, and each two parts meet in
    a tile of their own.  ``side`` tells which pairs a tile is for: rows of
    different sides, or any two rows where it is 2.
    """
    large = rows.groupBy(keys).agg(F.ceil(F.count("*") / size).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64(member), "parts").cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            (F.least(other, part) * F.col("parts") + F.greatest(other, part)).alias("tile"),
            F.when(other == part, 2).when(other > part, 0).otherwise(1).alias("side"),
        ),
    )
    whole = F.array(F.struct(F.lit(0).alias("tile"), F.lit(2).alias("side")))
    met = rows.join(large, keys, "left").withColumn("met", F.explode(F.coalesce(tiles, whole)))
    return met.select(*rows.columns, "met.tile", "met.side")
