"""Staging views: silver with chosen columns in warehouse order and time text as timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapstream.entities import ENTITIES, Entity, entity
from lapstream.functions.times import wall_time
from lapstream.plans.expected_sql import silver_with, staging_select


def staging(silver: DataFrame, name: str | Entity) -> DataFrame:
    """The staging projection of a silver table: same rows, columns renamed and time text cast.

    Time columns become zone-less wall-clock timestamps; malformed time text fails the job.
    """
    e = entity(name)
    return silver.select(
        *[
            (wall_time(c.source) if c.wall_time else F.col(c.source)).alias(c.name)
            for c in e.staging
        ]
    )


def register_staging(silver: DataFrame, name: str | Entity, view_prefix: str = "stg_") -> DataFrame:
    """Expose the staging projection as the temporary view ``stg_<entity>``; returns it."""
    e = entity(name)
    view = staging(silver, e)
    view.createOrReplaceTempView(f"{view_prefix}{e.name}")
    return view


def run_staging(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Register the staging view of one entity over silver derived from the bronze in ``folder``."""
    from lapstream.plans.silver import silver_tables

    return register_staging(silver_tables(spark, folder, [name])[name], name)


def stg_meetings_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "meetings")


def stg_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "sessions")


def stg_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "drivers")


def stg_laps_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "laps")


def stg_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "positions")


def stg_pit_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "pit_stops")


def stg_stints_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "stints")


def stg_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "weather")


def stg_race_control_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "race_control")


def stg_team_radio_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_staging(spark, folder, "team_radio")


# Expected rows as SQL: the staging view of each entity over its silver rows.
STAGING_SQL = {
    name: f"{silver_with(name)} {staging_select(name)}" for name in ENTITIES
}
