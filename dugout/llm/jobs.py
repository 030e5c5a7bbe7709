"""The operators with production parameters, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import (decontamination, disclosure, language_model, near_copies, packing, passages, quality,
                        ranked_search, records, secrets, toxicity)
from dugout.llm.spans import span_list
from dugout.session import curated_root, new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens.

    Token ids are reduced to a checksum per piece; ``packing.tokenize`` has them.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_windows(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a count per basic kind and all spans as text.

    The ledger of texts scanned lasts beside the curated tables, so a later call scans only new texts and rules.
    """
    findings = secrets.scan_with_lasting_ledger(_table(spark, data_dir, "documents"),
                                                f"{curated_root(spark, data_dir)}-secret-ledger")
    return _span_report(findings, ("assign", "access", "hex"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    found = disclosure.find_personal_data(_table(spark, data_dir, "documents"))
    return _span_report(found, ("email", "ip", "card", "phone"))


def _span_report(found: DataFrame, basic: tuple[str, ...]) -> DataFrame:
    """Per document: a count for each basic kind, a digest of their spans, and all spans as text."""
    return found.select("doc_id", *_kind_counts("spans", basic),
                        _span_digest("spans", basic).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def _kind_counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def _span_digest(spans: str, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the listed spans of these kinds."""
    return F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, also with other names or numbers."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "benchmark"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and its links to other texts."""
    return near_copies.group_near_copies(_table(spark, data_dir, "documents")).drop("key")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole document, learnt from two thirds of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score_texts(documents, toxicity.fit(documents, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every whole document under a language model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with another."""
    return passages.find_repeats(_table(spark, data_dir, "documents"))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def write_token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids to record files, then read the files back.

    Ids are reduced to their number and a checksum; ``records.read_records`` has them.
    """
    folder = new_run_dir(spark, "token-records")
    index = records.write_records(_table(spark, data_dir, "documents"), folder,
                                  f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return records.summarise(records.read_records(index, folder))
