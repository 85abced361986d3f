"""Settling corrections: of all versions of a record, the one that was sent last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.entities import Entity, entity
from lapstream.operators.refine import valid_rows

# The fields that name one record. Feeds without an entry have no corrections: each reading stands for itself.
RECORD_KEYS = {
    "meetings": ["meeting_key"],
    "sessions": ["session_key"],
    "drivers": ["session_key", "driver_number"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "pit_stops": ["session_key", "driver_number", "lap_number"],
    "stints": ["session_key", "driver_number", "stint_number"],
}


def current_versions(bronze: DataFrame, name: str | Entity) -> DataFrame:
    """The current version of each record: its business columns, ``n_versions`` and its first message.

    A version is a distinct record and counts from the first message that carried it, by time, partition and
    offset. The version that came up last is current; a late copy of an old one never brings it back. Both steps
    combine before they shuffle, so a record sent very many times costs no more than others.
    """
    e = entity(name)
    message = F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")).alias("_first")
    versions = valid_rows(bronze, e).groupBy(*e.business_columns).agg(message)
    latest = F.max_by(F.struct(*e.business_columns), "_first").alias("_record")
    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(RECORD_KEYS[e.name])]
    settled = versions.groupBy(*keys).agg(latest, F.count(F.lit(1)).alias("n_versions"), F.max("_first").alias("_first"))
    return settled.select("_record.*", "n_versions", "_first.kafka_partition", "_first.kafka_offset")


def version_report(current: DataFrame, name: str | Entity) -> DataFrame:
    """``entity, record_key, n_versions`` and the message of each current version; keys are joined by ``|``."""
    e = entity(name)
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in RECORD_KEYS[e.name]])
    return current.select(
        F.lit(e.name).alias("entity"), key.alias("record_key"), "n_versions", "kafka_partition", "kafka_offset"
    )
