"""Checks and triage views that people read: counts, outliers, samples and field inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.entities import BACKFILL_YEARS
from lapstream.functions.payload import top_level_fields


def row_count(df: DataFrame, label: str, label_column: str = "entity") -> DataFrame:
    """One row: the label and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(label).alias(label_column), "n_rows"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def failure_profile(df: DataFrame, entity_name: str, column: str, limit: float) -> DataFrame:
    """Rows, NULL values and values above ``limit`` (NaN counts as above) for one column."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("n_null"),
        F.count_if(c > F.lit(limit)).alias("n_above"),
    ).select(
        F.lit(entity_name).alias("entity"),
        F.lit(column).alias("column_name"),
        "n_rows",
        "n_null",
        "n_above",
    )


def above_limit(df: DataFrame, column: str, limit: float, columns: list[str]) -> DataFrame:
    """Rows whose ``column`` exceeds ``limit`` (NaN included, NULL excluded), projected."""
    return df.filter(F.col(column) > F.lit(limit)).select(*columns)


def lap_outliers(silver_laps: DataFrame, limit: float = 600) -> DataFrame:
    """Laps longer than ``limit`` seconds, pit-out laps included."""
    return above_limit(
        silver_laps,
        "lap_duration",
        limit,
        ["session_key", "driver_number", "lap_number", "lap_duration", "is_pit_out_lap"],
    )


def pit_outliers(silver_pit_stops: DataFrame, limit: float = 300) -> DataFrame:
    """Pit stops whose pit-lane time exceeds ``limit`` seconds, whatever their stop time."""
    return above_limit(
        silver_pit_stops,
        "pit_duration",
        limit,
        ["session_key", "driver_number", "lap_number", "pit_duration", "stop_duration"],
    )


def preview(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by message position, without the processing time."""
    return (
        bronze.orderBy("kafka_partition", "kafka_offset")
        .limit(n)
        .drop("ingested_at")
    )


def field_inventory(messages: DataFrame) -> DataFrame:
    """How many messages of each topic carry each top-level field.

    A field counts once per message, also when its value is null; values that are not JSON
    objects contribute nothing. Re-sent copies count again.
    """
    return (
        messages.select("topic", F.explode(top_level_fields(F.col("value"))).alias("field"))
        .groupBy("topic", "field")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def session_time_span(
    silver_sessions: DataFrame, silver_meetings: DataFrame, years: tuple[int, ...] = BACKFILL_YEARS
) -> DataFrame:
    """Sessions and meetings per year, and whether the backfill selects that year."""

    def per_year(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.groupBy("year").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")
        ).select(
            F.lit(name).alias("entity"),
            "year",
            "n_rows",
            "n_keys",
            F.coalesce(F.col("year").isin(list(years)), F.lit(False)).alias("selected"),
        )

    return per_year(silver_sessions, "sessions", "session_key").unionByName(
        per_year(silver_meetings, "meetings", "meeting_key")
    )
