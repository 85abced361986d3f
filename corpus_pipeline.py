"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as
the next stage's documents. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapstream.llm import byte_bpe, content_sort, divergence, mixture, near_duplicates
from lapstream.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language."""
    return divergence.keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text but for white space."""
    return content_sort.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which have four fifths of their five-word shingles in common."""
    return near_duplicates.keep_one_of_each(docs, 80)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixture.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each document; ``tokens`` holds its ids as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("exact_duplicates", exact_duplicates),
    ("near_copies", near_copies),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the last one's result."""
    work = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
