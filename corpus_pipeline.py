"""Preparing a document table for training a language model.

Five stages, each working on what the one before it kept: drop documents of low
quality, keep one document of each group of near duplicates, take repeated
passages out of the texts, drop documents that hold benchmark items, and encode
the rest as token ids.  Every stage but the last returns the columns of
``documents``.

Null and empty texts are judged like any other text by the first stage; what it
keeps of them passes through the others and encodes to no ids.  Without labels no
text is rejected for its quality, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import byte_bpe, decontaminate, jaccard_join, quality_model, substring_dedup
from claimforge.llm.queries import tokenizer_file
from claimforge.llm.tables import free_name, read, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model, fitted to these documents and their labels, accepts."""
    return quality_model.accepted(docs, quality_model.fit(docs, read(spark, base, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document of the smallest id in each group, once; rows without an id stay.

    Documents group when at least 80 % of their five-word shingles are equal."""
    return jaccard_join.without_near_duplicates(docs, 5, 80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts without passages of earlier documents; texts of which nothing is left go."""
    # the operator's own columns make way for columns of the same name
    own = {name: free_name(docs, name) for name in ("n_words", "n_removed") if name in docs.columns}
    left = substring_dedup.remove_duplicates(docs.withColumnsRenamed(own)).filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast(kind)).otherwise(
            F.col("n_chars")))
    return left.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, read(spark, base, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids in place of the text, and whether decoding them gives the text back."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = docs.select("doc_id", "lang", "source", "text",
                        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    return byte_bpe.round_trip(plain, ranks).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                                                     (F.sha2("decoded", 256) == F.col("digest")).alias("lossless"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; each result is a table in the shared folder."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), "pipeline_" + name.replace(" ", "_"))
    return docs
