"""Joining document labels and drawing bounded training samples from them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.text import crc_bucket


def held_out(folds: int, held_out_fold: int):
    """Whether a row's label stays unseen: CRC-32 of doc_id as text modulo ``folds``; also without an id."""
    return F.coalesce(crc_bucket("doc_id", folds) == held_out_fold, F.lit(True))


def training_rows(
    rows: DataFrame, labels: DataFrame, label_col: str, folds: int, held_out_fold: int, most: int
) -> pa.Table:
    """The rows of up to ``most`` labelled documents outside the held-out fold, with column ``label``.

    The documents are drawn by a seeded hash from the labels alone, so only
    their ids travel to ``rows``.  A document with several labels takes the
    largest; NULL labels do not count.
    """
    drawn = (
        labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .where(~held_out(folds, held_out_fold))
        .orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id")
        .limit(most)
    )
    return rows.join(F.broadcast(drawn), "doc_id").toArrow().sort_by("doc_id")
