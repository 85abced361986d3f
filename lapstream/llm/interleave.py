"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's fractional rank says how
far down its source it stands; sorted by it, the sources interleave in proportion everywhere, so
cutting the sequence into equal stretches gives shards with the same mixture and, to within one, the same number of
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.ordering import rank_within


def interleaved(rows: DataFrame, shards: int, *, seed: int = 41) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    ``rows`` has columns ``doc_id`` and ``source``; NULL is a source of its own. The rows pass through two
    sorts, so give it ids and measures and bring texts in with :func:`write_shards`. Repeated rows get
    places of their own.
    """
    drawn = rows.select(
        F.struct("*").alias("row"), F.col("source").alias("of"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    ranked = rank_within(drawn, ["of"], ["draw"], "rank", "of_rows")
    ranked = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("of_rows"))
    placed = rank_within(
        ranked.select("row", "fraction", "of", "draw"), [], ["fraction", "of", "draw"], "position", "total"
    )
    # Integer arithmetic: shard s begins at the first position p with p * shards / total >= s.
    return (
        placed.withColumn("shard", F.expr(f"position * {shards} div total"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str) -> None:
    """Write the documents into ``path/shard=<n>/``, each shard's files following its slots.

    ``places`` has ``doc_id``, ``shard`` and ``slot`` for each document; ids must be unique here.
    """
    placed = docs.join(places.select("doc_id", "shard", "slot"), "doc_id")
    (
        placed.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
