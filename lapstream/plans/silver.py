"""The silver job: rebuild silver and quarantine tables from all of bronze.

Each run replaces both tables (quarantine too, also when it is empty), so running twice gives
the same result. Row accounting costs no extra pass over the data: row counts of parquet bronze
and of the two tables just written are answered from file footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstream.entities import ENTITIES, Entity, entity
from lapstream.operators.refine import quarantine, silver, valid_rows
from lapstream.plans.concurrent import run_each
from lapstream.plans.expected_sql import cols, silver_select
from lapstream.sources.tables import Lakehouse, ParquetFolder

FUNNEL_SCHEMA = "entity string, n_bronze bigint, n_deduped bigint, n_clean bigint, n_quarantined bigint"


def refine(bronze: DataFrame, lakehouse: Lakehouse, name: str | Entity) -> dict[str, int]:
    """Replace silver and quarantine tables of one entity from its bronze rows; returns counts."""
    e = entity(name)
    for layer in ("silver", "quarantine"):
        lakehouse.ensure_namespace(layer)

    clean = valid_rows(bronze, e).select(*e.business_columns).distinct()
    lakehouse.replace(clean, "silver", e.name)
    lakehouse.replace(quarantine(bronze, e).drop("n_copies"), "quarantine", e.name)

    n_clean = lakehouse.read("silver", e.name).count()
    n_quarantined = lakehouse.read("quarantine", e.name).count()
    return {
        "entity": e.name,
        "n_bronze": bronze.count(),
        "n_deduped": n_clean + n_quarantined,
        "n_clean": n_clean,
        "n_quarantined": n_quarantined,
    }


def refine_all(
    spark: SparkSession, bronze_of, lakehouse: Lakehouse, names=None, max_workers: int = 4
) -> DataFrame:
    """Refine every entity (several at a time); returns the funnel, one row per entity."""
    for layer in ("silver", "quarantine"):
        lakehouse.ensure_namespace(layer)
    rows = run_each(lambda n: refine(bronze_of(n), lakehouse, n), names or ENTITIES, max_workers)
    return spark.createDataFrame([tuple(r.values()) for r in rows], FUNNEL_SCHEMA)


def silver_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """Lazily derived silver tables for the bronze tables in a folder (nothing is written)."""
    source = ParquetFolder(spark, folder)
    return {n: silver(source.bronze(n), n) for n in (names or ENTITIES)}


def refine_fresh(spark: SparkSession, folder: str, name: str) -> Lakehouse:
    """Refine one entity from the bronze tables in ``folder`` into a fresh lakehouse.

    Its bronze, distinct, clean and quarantined counts are stored as the report ``silver_funnel``.
    """
    lakehouse = Lakehouse.fresh(spark, f"silver-{name}")
    counts = refine(ParquetFolder(spark, folder).bronze(name), lakehouse, name)
    lakehouse.replace(spark.createDataFrame([tuple(counts.values())], FUNNEL_SCHEMA), "reports", "silver_funnel")
    return lakehouse


def run_silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The silver table of one entity, as written by :func:`refine_fresh`."""
    return refine_fresh(spark, folder, name).read("silver", name)


def run_quarantine(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The quarantine table of one entity, as written by :func:`refine_fresh`."""
    return refine_fresh(spark, folder, name).read("quarantine", name)


def silver_meetings_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "meetings")


def silver_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "sessions")


def silver_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "drivers")


def silver_laps_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "laps")


def silver_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "positions")


def silver_pit_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "pit_stops")


def silver_stints_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "stints")


def silver_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "weather")


def silver_race_control_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "race_control")


def silver_team_radio_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_silver(spark, folder, "team_radio")



def quarantine_meetings_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "meetings")

def quarantine_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "sessions")

def quarantine_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "drivers")

def quarantine_laps_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "laps")

def quarantine_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "positions")

def quarantine_pit_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "pit_stops")

def quarantine_stints_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "stints")

def quarantine_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "weather")

def quarantine_race_control_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "race_control")

def quarantine_team_radio_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quarantine(spark, folder, "team_radio")


# Expected rows as SQL: the silver rows of each entity.
SILVER_SQL = {name: silver_select(name) for name in ENTITIES}


def _quarantine_sql(name: str) -> str:
    e = entity(name)
    missing = " OR ".join(f"{c} IS NULL" for c in e.required)
    return (
        f"SELECT {cols(e.business_columns)}, kafka_partition, kafka_offset, kafka_timestamp, "
        f"ingested_at FROM {e.name} WHERE {missing} "
        f"QUALIFY row_number() OVER (PARTITION BY {cols(e.business_columns)} "
        f"ORDER BY kafka_partition, kafka_offset) = 1"
    )


# Expected rows as SQL: each quarantined tuple once, with the lineage of its earliest message.
QUARANTINE_SQL = {name: _quarantine_sql(name) for name in ENTITIES}
