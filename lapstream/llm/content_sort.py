"""Exact deduplication by sorting whole contents.

Documents are range-partitioned by their content (the text without white space) at sampled
splitters and sorted, so equal contents become neighbours; neighbours are compared in full. Of
equal documents the one with the longest original text stays, then the one with the smallest id.

A content that holds a large share of all rows would land in one partition. Such contents are found
in a sample first and salted, so that their rows are sorted in several runs; the heads of these runs,
a few rows per content, are merged afterwards by SHA-256 of the content. The sample steers only where rows
are sorted, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapstream.llm.columns import without_white_space
from lapstream.session import shared_dir

# Rows sampled to find frequent contents, and how often one must occur there to be salted. At most
# SAMPLE_ROWS / FREQUENT contents are salted, so their table is small enough to broadcast.
SAMPLE_ROWS = 20_000
FREQUENT = 10
# Characters of a content that decide its range before its hash does.
BEGINNING = 32


def _sorted_runs(docs: DataFrame, id_column: str, text_column: str, *, whole_rows: bool) -> DataFrame:
    """Every row with its place in the run of equal contents that it was sorted into.

    Columns: ``row`` (the input row, if asked for), ``id``, ``length``, ``digest``, ``salt`` (NULL unless the
    content was salted), ``place`` (1 for the row that stays), ``head`` (its id) and ``run_rows``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    total = docs.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    frequent = (
        docs.sample(share, seed=17)
        .select(F.xxhash64(without_white_space(F.col(text_column))).alias("frequent"))
        .groupBy("frequent")
        .agg(F.count(F.lit(1)).alias("salts"))
        .filter(F.col("salts") >= FREQUENT)
        .limit(SAMPLE_ROWS // FREQUENT)  # never fewer than there are; states the bound to the planner
    )
    rows = docs.select(
        *([F.struct("*").alias("row")] if whole_rows else []),
        F.col(id_column).alias("id"),
        F.length(text).alias("length"),
        without_white_space(F.col(text_column)).alias("content"),
    )
    rows = rows.join(F.broadcast(frequent), F.xxhash64("content") == F.col("frequent"), "left")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id", "length"), F.col("salts"))).drop(
        "frequent", "salts"
    )
    # Splitters are sampled from short keys: how a content begins, then its hash.
    rows = rows.withColumn("begins", F.substring("content", 1, BEGINNING)).withColumn(
        "hashed", F.xxhash64("content")
    )
    run = Window.partitionBy("begins", "hashed", "content", "salt").orderBy(
        F.col("length").desc(), F.col("id").asc_nulls_last()
    )
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.repartitionByRange("begins", "hashed", "salt")
        .withColumn("place", F.row_number().over(run))
        .withColumn("head", F.first("id").over(whole_run))
        .withColumn("run_rows", F.count(F.lit(1)).over(whole_run))
        .withColumn("digest", F.sha2("content", 256))
        .drop("content", "begins", "hashed")
    )


def _merged(runs: DataFrame) -> DataFrame:
    """One row per salted content: the run whose head stays, that head's id, and all its rows."""
    first = F.min(
        F.struct(-F.col("length"), F.col("id").isNull().alias("no_id"), F.col("id"), F.col("salt"))
    )
    merged = (
        runs.filter(F.col("salt").isNotNull() & (F.col("place") == 1))
        .groupBy(F.col("digest").alias("salted"))
        .agg(first.alias("first"), F.sum("run_rows").alias("all_rows"))
    )
    return F.broadcast(merged.limit(SAMPLE_ROWS // FREQUENT))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row, the row that stays of all with the same content.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the content, in
    lowercase hex). NULL texts equal empty ones. Of repeated rows exactly one is kept; a row without an id
    is kept only if no equally long copy has one. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    runs = _sorted_runs(docs, id_column, text_column, whole_rows=False).checkpoint()
    joined = runs.join(_merged(runs), F.col("digest") == F.col("salted"), "left")
    salted = F.col("salted").isNotNull()
    return joined.select(
        F.col("id").alias(id_column),
        F.when(salted, F.col("first.id")).otherwise(F.col("head")).alias("keep_id"),
        F.when(salted, F.col("all_rows")).otherwise(F.col("run_rows")).alias("group_size"),
        ((F.col("place") == 1) & (~salted | (F.col("first.salt") == F.col("salt")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that :func:`duplicate_groups` keeps, with all their columns."""
    shared_dir(docs.sparkSession)
    runs = _sorted_runs(docs, id_column, text_column, whole_rows=True)
    heads = runs.filter(F.col("place") == 1).checkpoint()
    joined = heads.join(_merged(heads), F.col("digest") == F.col("salted"), "left")
    return joined.filter(
        F.col("salted").isNull() | (F.col("first.salt") == F.col("salt"))
    ).select("row.*")
