"""From raw documents to training data in five stages.

Documents that are too short or repeat themselves go first; then copies and near
copies.  Sources below their target weight are repeated, and all becomes SentencePiece
ids.  Every stage is written as a table and read again by the next, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.chosen_path import near_duplicates
from tablecraft.llm.exact import exact_duplicates
from tablecraft.llm.jobs import mixed_documents
from tablecraft.llm.pieces import encode_documents
from tablecraft.llm.repetition import Limits, measure
from tablecraft.llm.text import where_texts
from tablecraft.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return where_texts(docs, lambda texts: measure(texts, Limits())["kept"])


def _only_kept(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose id ``find`` marks as kept, each once even if whole rows are repeated.

    A hash of the whole row stands for a missing id.  It is above 2 ** 62, so of
    equal documents one with an id stays.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(1 << 62)
    # Packed rows keep their columns, whatever their names, apart from the key.
    keyed = docs.select(F.coalesce("doc_id", row_hash).alias("row_key"), F.struct("*").alias("document"))
    kept = find(keyed.select(F.col("row_key").alias("doc_id"), "document.text")).where("kept")
    # The key stays until repetitions are gone, so that texts move only once.
    found = keyed.join(kept.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").distinct()
    return found.select("document.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _only_kept(docs, exact_duplicates)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its two-word shingles."""
    return _only_kept(docs, lambda texts: near_duplicates(texts, shingle_words=2))


def balanced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, and those of sources below their target weight up to three times."""
    packed = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))
    return mixed_documents(packed, share=None, max_epochs=3).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as piece ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_quality),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("source mix", balanced),
    ("piece ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
