"""One function per result, taking a session and the folder that holds the input tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import (
    byte_pairs,
    class_model,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    pseudonyms,
    quality,
    sharding,
    whitening,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded by byte pairs and decoded again."""
    return byte_pairs.token_digests(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are well-formed enough to train on."""
    return quality.document_quality(_documents(spark, data_dir))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without lines that many documents repeat."""
    return line_dedup.line_dedup_digests(_documents(spark, data_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return mixing.document_mix(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document."""
    return sharding.shard_documents(_documents(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of them stays."""
    return near_duplicates.duplicate_groups(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every text is to a class-based model of the others."""
    return class_model.document_scores(_documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key comes from ``spark.cellpulse.pseudonym.key``.  Without one a run
    draws its own: nobody can then undo its pseudonyms or link them to those of
    other runs.
    """
    key = spark.conf.get("spark.cellpulse.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised_documents(_documents(spark, data_dir), key)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stand in earlier ones."""
    return passages.without_repeated_passages(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    return packing.packed_pieces(_documents(spark, data_dir))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
