"""Bronze to silver: exact-duplicate removal and the split into clean and quarantined rows.

A silver table holds one row per distinct tuple of business columns whose required columns are
all non-NULL. Distinctness covers the whole record, not a key: a corrected re-send stays beside
the original. Spark's grouping treats NULLs as equal, compares arrays by value and normalises
NaN, which is exactly the equality wanted here. Because the result depends only on the set of
tuples, arrival order, late rows and re-sent copies never change it.

The required-column test looks only at business columns, so it is applied before the
deduplicating aggregate (and pushed into the scan), and every aggregate here combines map-side:
even one tuple carried by a third of all rows (all-NULL junk, say) shrinks to one row per task
before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapstream.entities import LINEAGE_COLUMNS, Entity, entity


def business_columns(df: DataFrame) -> list[str]:
    """All columns except the four lineage columns."""
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def missing_required(name: str | Entity) -> Column:
    """True when any required column of the entity is NULL (empty strings are present)."""
    e = entity(name)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in e.required])


def valid_rows(df: DataFrame, name: str | Entity) -> DataFrame:
    return df.filter(~missing_required(name))


def rejected_rows(df: DataFrame, name: str | Entity) -> DataFrame:
    return df.filter(missing_required(name))


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct tuple of business columns; lineage is dropped."""
    return df.select(*business_columns(df)).distinct()


def silver(bronze: DataFrame, name: str | Entity) -> DataFrame:
    """The silver rows of an entity: distinct valid business tuples."""
    e = entity(name)
    return valid_rows(bronze, e).select(*e.business_columns).distinct()


def message_position(partition: str = "kafka_partition", offset: str = "kafka_offset") -> Column:
    """(partition, offset) as one exact number that orders like the pair.

    Offsets stay below 10^19, so ``partition * 10^19 + offset`` fits a DECIMAL(38, 0). A single
    fixed-width key lets Spark pick the earliest message with a hash aggregate instead of
    sorting every group's rows.
    """
    return (
        F.col(partition).cast("decimal(38,0)") * F.lit(str(10**19)).cast("decimal(38,0)")
        + F.col(offset).cast("decimal(38,0)")
    ).cast("decimal(38,0)")


def quarantine(bronze: DataFrame, name: str | Entity) -> DataFrame:
    """Distinct rejected tuples, each with the lineage of its earliest message.

    Earliest is the lowest (kafka_partition, kafka_offset); ``n_copies`` counts the bronze rows
    that carried the tuple.
    """
    e = entity(name)
    business = e.business_columns
    position = message_position()
    grouped = rejected_rows(bronze, e).groupBy(*business).agg(
        *[F.min_by(c, position).alias(c) for c in LINEAGE_COLUMNS],
        F.count(F.lit(1)).alias("n_copies"),
    )
    return grouped.select(*business, *LINEAGE_COLUMNS, "n_copies")


def funnel(bronze: DataFrame, name: str | Entity) -> DataFrame:
    """Row accounting for one entity in a single pass: bronze, distinct, clean, quarantined."""
    e = entity(name)
    tuples = bronze.groupBy(*e.business_columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = tuples.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_bronze"),
        F.count(F.lit(1)).alias("n_deduped"),
        F.count_if(missing_required(e)).alias("n_quarantined"),
    )
    return counts.select(
        F.lit(e.name).alias("entity"),
        "n_bronze",
        "n_deduped",
        (F.col("n_deduped") - F.col("n_quarantined")).alias("n_clean"),
        "n_quarantined",
    )


def required_field_nulls(bronze: DataFrame, name: str | Entity) -> DataFrame:
    """Not-null checks on each required column over distinct bronze tuples, PASS or FAIL."""
    from lapstream.operators.quality import NotNullRule, check_table

    e = entity(name)
    return check_table(
        deduplicate(bronze.select(*e.business_columns)),
        [NotNullRule(e.name, c) for c in e.required],
    )
