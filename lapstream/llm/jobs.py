"""The corpus operators applied to the documents table of a folder of landed tables.

Each job takes (spark, folder), reads ``<folder>/documents.parquet`` whole and returns one row per document.
Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapstream.llm import (
    byte_bpe,
    collocations,
    content_sort,
    divergence,
    fuzzy_lines,
    interleave,
    language_model,
    mixture,
    near_duplicates,
    personal_data,
    source_audit,
    token_files,
    toxicity,
)
from lapstream.llm.columns import word_count
from lapstream.session import new_run_dir

SHARDS = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def distribution_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's reference, and verdict of the quality rules."""
    return divergence.measure(documents(spark, folder))


def interleaved_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with all shards alike in mixture and row count."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave.interleaved(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read from the files written for it."""
    files = token_files.write_tokens(
        documents(spark, folder), new_run_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    )
    return token_files.read_tokens(spark, files).select(
        "doc_id",
        "start",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each, among all with the same text but for white space."""
    return content_sort.duplicate_groups(documents(spark, folder))


def source_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes from every document, and its source's target."""
    sizes = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixture.with_copies(sizes, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as checksums."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(documents(spark, folder), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def fuzzy_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that nearly repeat one elsewhere in the corpus."""
    return fuzzy_lines.repeated_lines(documents(spark, folder))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each document being toxic, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    lexicon = toxicity.learn(toxicity.training_rows(docs, labels))
    return toxicity.score(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learned from nine tenths of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, counts = language_model.learn(docs.filter(~held_out), tokenizer_file("word_bpe_49k.json"))
    scored = language_model.score(docs, model, counts)
    return scored.withColumn("held_out", held_out)


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each source differs from the others of its language, and the terms that make the difference."""
    return source_audit.source_divergence(documents(spark, folder))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the clear cases of personal data in each document, a checksum of them, and all spans found."""
    docs = documents(spark, folder)
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    clear = F.filter("spans", lambda span: span["clear"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(clear, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(clear), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, folder))
