"""Prepares a corpus for training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, data folder) and returns a table, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import drop_contaminated
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack, token_pieces
from quarry.llm.quality import drop_low_quality
from quarry.llm.repeated_lines import drop_repeated_lines
from quarry.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, taught by the table of labels, does not reject."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without lines that the corpus already has; ``n_chars`` follows the text."""
    rest = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids and their place in training sequences of at most 2048 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in turn; each one's result is kept in the run's own folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
