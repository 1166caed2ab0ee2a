"""Seeded train/test split with an exact test size.

``randomSplit`` gives approximate sizes that depend on partitioning.  Here
every row gets a 64-bit hash of ``(seed, key)``; the test part is the
``ceil(n * fraction)`` rows with the smallest ``(hash, key)``.  The result
depends only on the seed and the keys, never on row order or partitioning.

The cut-off is the last test row in the order of ``(hash, key)``.  One pass
counts the rows per range of hashes, and only the range that holds the cut-off
is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import rows_at

_OFFSET = 2**63
#: Leading bits of a hash that name its range.
HASH_BITS = 12


def split_hash(key: str, seed: int) -> Column:
    """The 64-bit split hash of ``key`` under ``seed``."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _dec(v: int) -> Column:
    return F.lit(str(v)).cast("decimal(20,0)")


def _unsigned(h: Column) -> Column:
    # Hash as a non-negative DECIMAL(20, 0): order-preserving shift of the signed value.
    return h.cast("decimal(20,0)") + _dec(_OFFSET)


def cut_off(df: DataFrame, key: str, seed: int, fraction: float) -> tuple[int, object] | None:
    """The last ``(hash, key)`` pair of the first ``ceil(n * fraction)`` rows in hash order, or None if there is none."""
    hashed = df.select(F.col(key).alias("_key"), split_hash(key, seed).alias("_h"))
    share = F.shiftright("_h", 64 - HASH_BITS)
    counts = dict(map(tuple, hashed.groupBy(share).count().collect()))
    rank = math.ceil(sum(counts.values()) * fraction) - 1
    if rank < 0:
        return None
    for part in sorted(counts):
        if rank < counts[part]:
            break
        rank -= counts[part]
    row = rows_at(hashed.where(share == part), ["_h", "_key"], [(rank, rank + 1)], "_rank", counts[part]).first()
    return row["_h"], row["_key"]


def train_test_split(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.2,
    seed: int = 4548,
    name: str = "is_test",
    exact: bool = True,
) -> DataFrame:
    """Add ``name``: TRUE for exactly ``ceil(n * test_fraction)`` rows chosen by hash.

    ``key`` must be unique and non-null.  With ``exact=False`` a row is a
    test row when its hash, read as a fraction of the hash range, is below
    ``test_fraction``: no count and no pass over the data, and the same
    rows on every run, but the test size is only close to the fraction.
    """
    if not exact:
        unit = (_unsigned(split_hash(key, seed)) / _dec(2**64)).cast("double")
        return df.withColumn(name, unit < F.lit(float(test_fraction)))
    cut = cut_off(df, key, seed, test_fraction)
    if cut is None:
        return df.withColumn(name, F.lit(False))
    h0, k0 = cut
    h = split_hash(key, seed)
    return df.withColumn(name, (h < F.lit(h0)) | ((h == F.lit(h0)) & (F.col(key) <= F.lit(k0))))
