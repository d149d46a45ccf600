"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave.llm import bpe, decontaminate, jaccard_join, language_id, line_chunks
from marketweave.llm.queries import tokenizer_path
from marketweave.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for."""
    return language_id.drop_unknown_languages(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without multi-line chunks that an earlier one has."""
    return line_chunks.drop_repeated_chunks(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("language", known_languages),
    ("line_dedup", fresh_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents in ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
