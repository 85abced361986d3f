"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of all words. Its documents then expect target / size copies each.
Expected copies are summed along the source's documents, one random offset is added to the sums, and
a document is emitted once for each integer that its step crosses. Documents are ordered by size
first, so the copies are spread evenly over short and long ones and the words taken come close to
the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapstream.llm.columns import word_count
from lapstream.llm.ordering import rank_within

# No document is repeated more often than this.
MOST_COPIES = 3
# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# The random offset is a multiple of 1 / _OFFSETS, so that adding it to whole sums is exact.
_OFFSETS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words per source, from a table of one row per source with its ``source_size``.

    Targets share all words by weight. None exceeds ``most_copies`` times its source's size; what
    is cut off there goes to the other sources by weight. With sources in the order in which they
    reach their limit, the limits of the first k are used up and the rest share what remains, for the
    smallest k that fits. The table has one row per named source, which one task can order.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.element_at(
        F.array(*[F.lit(w) for w in weights]),
        (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    limits = sizes.withColumn("weight", choice).withColumn("most", F.col("source_size") * most_copies)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Words per unit of weight if exactly the sources before this one are at their limit.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(later)
    limits = limits.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return limits.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(reached, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def with_copies(docs: DataFrame, size: Column, *, seed: int = 29) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has columns ``doc_id`` and ``source``. The same rows and seed give the same copies. A NULL source is a
    source of its own; a source without words has target 0 and is not taken.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    ranked = rank_within(rows, ["source"], ["size", "draw"], "rank", "source_rows")
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(_OFFSETS)) / _OFFSETS
    crossed = F.floor(F.col("expected") * (F.col("rank") + 1) + F.col("offset")) - F.floor(
        F.col("expected") * F.col("rank") + F.col("offset")
    )
    return (
        joined.withColumn("expected", expected)
        .withColumn("offset", offset)
        # The bound only matters where a sum of billions of documents was rounded.
        .withColumn("copies", F.least(crossed, F.ceil("expected")).cast("long"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, *, seed: int = 29) -> DataFrame:
    """The mixed corpus: each document as often as it was emitted, with all its columns."""
    copies = with_copies(docs, word_count(F.col("text")), seed=seed).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
