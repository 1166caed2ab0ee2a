"""The operators of this package applied to the ``documents`` table of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and whole texts, and
returns one row per document.  Tokenizer files are read from ``tokenizer_dir``,
by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.additive import quality_scores
from tablecraft.llm.alignment import align_tokenizers
from tablecraft.llm.chosen_path import near_duplicates
from tablecraft.llm.covering import similar_fingerprints
from tablecraft.llm.credentials import find_secrets
from tablecraft.llm.exact import exact_duplicates
from tablecraft.llm.mixing import mix_sources
from tablecraft.llm.pieces import encode_documents
from tablecraft.llm.repetition import quality_rules
from tablecraft.llm.suffix_tree import language_scores
from tablecraft.llm.tokens import count_tokens
from tablecraft.llm.toxicity import toxicity_scores

#: Sources that were crawled in bulk; all others are curated.
CRAWLED = ("src0",)
#: Target weights of domains and of languages within them; sources of one language weigh the same.
MIX = {
    ("crawled",): 0.25,
    ("curated",): 0.75,
    **{(d, lang): w for d in ("crawled", "curated") for lang, w in {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()},
}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as spans to redact."""
    return find_secrets(_documents(spark, data_dir))


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    return encode_documents(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which one of each group to keep."""
    return exact_duplicates(_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts for budgets and context limits."""
    return count_tokens(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are too short or too repetitive to train on."""
    return quality_rules(_documents(spark, data_dir))


def mixed_documents(docs: DataFrame, share: float | None = 1.0, max_epochs: int = 3) -> DataFrame:
    """Documents mixed to the weights of ``MIX`` by domain, language and source; adds domain and epoch."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawled").otherwise("curated")
    return mix_sources(docs.withColumn("domain", domain), ("domain", "lang", "source"), MIX, share, max_epochs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, and how often, make a corpus of the same size with the target mix of sources."""
    return mixed_documents(_documents(spark, data_dir)).select("doc_id", "domain", "lang", "source", "epoch")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the corpus."""
    return language_scores(_documents(spark, data_dir))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones."""
    return quality_scores(_documents(spark, data_dir), _labels(spark, data_dir))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    return toxicity_scores(_documents(spark, data_dir), _labels(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_documents(spark, data_dir), shingle_words=2)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return similar_fingerprints(_documents(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece vocabulary match in every document."""
    a, b = (_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(_documents(spark, data_dir), a, b)
