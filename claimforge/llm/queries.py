"""Corpus operators applied to the tables of a folder, with production settings.

Every function takes (spark, folder) and returns one row per document, or per
pair where its operator links rows of two tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimforge.llm import (alignment, byte_bpe, decontaminate, jaccard_join, language_id, license_scan, packed_ids, quality_model,
                            quality_rules, sharding, substring_dedup, token_counts, whitening)
from claimforge.llm.tables import read


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file; the folder defaults to TOKENIZER_DIR.  The driver
    reads it and sends it along, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Place and checksum of every document in the bit-packed id files."""
    return packed_ids.write_and_read(read(spark, base, "documents"), tokenizer_file("word_bpe_49k.json").decode(), 2)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document and whether it is over 512."""
    return token_counts.count_tokens(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan(read(spark, base, "documents"))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules.apply_rules(read(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language_id.held_out_predictions(read(spark, base, "documents"))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    return quality_model.held_out_scores(read(spark, base, "documents"), read(spark, base, "labels"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.find(read(spark, base, "documents"), read(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document left after removing passages of earlier documents."""
    out = substring_dedup.remove_duplicates(read(spark, base, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", substring_dedup.kept_words_digest("text").alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents, 85 % equal in four-word shingles, that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, base, "documents"), 4, 85)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 uncorrelated components of every embedding vector."""
    return whitening.components_table(read(spark, base, "embeddings"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer meet in every document."""
    return alignment.alignment_table(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
                                     tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in eight shards, and its shard if there were nine."""
    return sharding.shard_places(read(spark, base, "documents"), 8)
