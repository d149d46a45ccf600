"""Corpus jobs over the tables in one folder; each returns one row for each document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketweave.llm import (
    bpe,
    decontaminate,
    jaccard_join,
    language_id,
    line_chunks,
    line_rules,
    quality_model,
    resharding,
    substring_dedup,
    token_alignment,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality_model.document_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return language_id.document_languages(_table(spark, sf_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return line_rules.document_rules(_table(spark, sf_dir, "documents"))


def tokenizer_path(file: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, the byte-level BPE if none is given."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{'file://' if folder.startswith('/') else ''}{folder}/{file}"


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bpe.token_digests(_table(spark, sf_dir, "documents"), tokenizer_path())


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return line_chunks.chunk_report(_table(spark, sf_dir, "documents"))


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return resharding.shard_table(_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decontaminate.contamination_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return substring_dedup.passage_report(_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jaccard_join.similar_groups(_table(spark, sf_dir, "documents"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vector_search.nearest_neighbours(_table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return whitening.whiten(whitening.on_grid(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_alignment.align_tokens(_table(spark, sf_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
