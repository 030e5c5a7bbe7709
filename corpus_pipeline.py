"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept.  ``run`` writes every stage's result to the session's shared folder, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dugout.llm import decontamination, near_copies, packing, quality, secrets
from dugout.llm.storage import settle


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a host repeats everywhere."""
    return quality.clean(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, also with other names or numbers."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their place in sequences of 2048 tokens."""
    pieces = packing.tokenize(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.assign_windows(pieces)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_distinct),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed pieces of all documents that survive the stages."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
