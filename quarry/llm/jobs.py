"""The corpus operators applied to whole tables: each job takes (spark, data folder)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates as exact
from quarry.llm import near_duplicates as near
from quarry.llm import (
    contamination, fill_in_middle, languages, packing, pseudonyms, quality, repeated_lines, repetition, token_lengths,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens at, above and within every encoded length of the corpus."""
    return token_lengths.length_table(token_lengths.document_lengths(_table(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near.near_duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), with_ids=False)
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that occur earlier in the corpus."""
    return repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return contamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced; ``quarry.pseudonym.key`` holds the key, else each run draws one."""
    key = spark.conf.get("quarry.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for infilling, with checksums of the new and of the restored text."""
    texts = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to learn from, and by how much."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents"))
