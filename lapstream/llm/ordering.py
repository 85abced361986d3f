"""Ranks within groups of any size, found without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapstream.session import shared_dir

# monotonically_increasing_id() keeps the partition number above this many bits of row position.
_POSITION_BITS = 33


def rank_within(
    rows: DataFrame, group: list[str], order: list[str | Column], rank: str, group_rows: str
) -> DataFrame:
    """Add each row's 0-based ``rank`` in its ``group`` by ``order``, and the group's row count.

    Rows are range-partitioned on (group, order), so a large group spreads over many tasks, and
    checkpointed once, which pins their places. One row per group and partition then carries the
    running counts from partition to partition; this table has at most groups + partitions rows.
    NULL is a group of its own. Rows equal in every ordering column take neighbouring ranks in
    either order. An empty ``group`` ranks the whole table.
    """
    shared_dir(rows.sparkSession)
    keys = [*group, *order]
    placed = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_place", _POSITION_BITS))
    )
    spans = placed.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first")
    )
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)],
        F.col("_part").alias("_span"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias(group_rows),
    )
    same = F.col("_part") == F.col("_span")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_group{i}"))
    return placed.join(spans, same).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(rank), group_rows
    )
