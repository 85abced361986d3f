"""The entity registry: one place that describes every kind of timing record.

Each entry holds what the pipeline needs to know about an entity: its business schema (the
fields of one API record, in API order), the endpoint that serves it, the field used as message
key, the columns a record must carry to be valid, its time columns, and the staging projection
used by the warehouse models. Operators take an :class:`Entity` (or its name) and derive
everything else from it, so adding an entity is one new entry here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "array<int>": T.ArrayType(T.IntegerType(), containsNull=True),
}


def schema_of(columns: str) -> T.StructType:
    """Build an all-nullable StructType from ``"name type, name type, ..."`` text."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], nullable=True))
    return T.StructType(fields)


# Lineage columns added to every bronze row: where the message sat in the topic and when it landed.
LINEAGE_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp", "ingested_at")
LINEAGE_SCHEMA = schema_of(
    "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, ingested_at timestamp"
)


@dataclass(frozen=True)
class StagingColumn:
    """One output column of a staging view: its source column and whether it is a time text."""

    name: str
    source: str
    wall_time: bool = False


@dataclass(frozen=True)
class Entity:
    name: str
    schema: T.StructType
    endpoint: str
    key_field: str
    required: tuple[str, ...]
    staging: tuple[StagingColumn, ...]
    # Field giving the event time for replay, and the field used as replay key; None if untimed.
    event_time: str | None = None
    replay_key: str | None = None
    time_columns: tuple[str, ...] = field(default=())

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + LINEAGE_SCHEMA.fields)

    @property
    def array_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.ArrayType)]

    @property
    def warehouse_table(self) -> str:
        return self.name.upper()


def _staging(spec: str, times: tuple[str, ...] = ()) -> tuple[StagingColumn, ...]:
    """Staging columns from ``"out"`` or ``"out=source"`` items; names in ``times`` are cast."""
    cols = []
    for item in spec.split(","):
        item = item.strip()
        out, _, source = item.partition("=")
        cols.append(StagingColumn(out, source or out, wall_time=out in times))
    return tuple(cols)


MEETINGS = Entity(
    name="meetings",
    schema=schema_of(
        "meeting_key int, meeting_name string, meeting_official_name string, location string, "
        "country_key int, country_code string, country_name string, country_flag string, "
        "circuit_key int, circuit_short_name string, circuit_type string, circuit_info_url string, "
        "circuit_image string, gmt_offset string, date_start string, date_end string, year int, "
        "is_cancelled boolean"
    ),
    endpoint="meetings",
    key_field="meeting_key",
    required=("meeting_key",),
    staging=_staging(
        "meeting_key, meeting_name, meeting_official_name, location, country_code, country_name, "
        "circuit_key, circuit_short_name, circuit_type, date_start, date_end, year, is_cancelled",
        times=("date_start", "date_end"),
    ),
    time_columns=("date_start", "date_end"),
)

SESSIONS = Entity(
    name="sessions",
    schema=schema_of(
        "session_key int, session_type string, session_name string, date_start string, "
        "date_end string, meeting_key int, circuit_key int, circuit_short_name string, "
        "country_key int, country_code string, country_name string, location string, "
        "gmt_offset string, year int, is_cancelled boolean"
    ),
    endpoint="sessions",
    key_field="session_key",
    required=("session_key", "session_type"),
    staging=_staging(
        "session_key, session_type, session_name, date_start, date_end, meeting_key, circuit_key, "
        "circuit_short_name, country_code, country_name, location, year, is_cancelled",
        times=("date_start", "date_end"),
    ),
    time_columns=("date_start", "date_end"),
)

DRIVERS = Entity(
    name="drivers",
    schema=schema_of(
        "meeting_key int, session_key int, driver_number int, broadcast_name string, "
        "full_name string, name_acronym string, team_name string, team_colour string, "
        "first_name string, last_name string, headshot_url string, country_code string"
    ),
    endpoint="drivers",
    key_field="driver_number",
    required=("session_key", "driver_number"),
    staging=_staging(
        "meeting_key, session_key, driver_number, broadcast_name, full_name, name_acronym, "
        "team_name, team_colour, first_name, last_name, country_code"
    ),
)

LAPS = Entity(
    name="laps",
    schema=schema_of(
        "meeting_key int, session_key int, driver_number int, lap_number int, date_start string, "
        "duration_sector_1 double, duration_sector_2 double, duration_sector_3 double, "
        "i1_speed int, i2_speed int, is_pit_out_lap boolean, lap_duration double, st_speed int, "
        "segments_sector_1 array<int>, segments_sector_2 array<int>, segments_sector_3 array<int>"
    ),
    endpoint="laps",
    key_field="session_key",
    required=("session_key", "driver_number", "lap_number", "date_start"),
    staging=_staging(
        "meeting_key, session_key, driver_number, lap_number, date_start, duration_sector_1, "
        "duration_sector_2, duration_sector_3, i1_speed, i2_speed, is_pit_out_lap, lap_duration, "
        "st_speed",
        times=("date_start",),
    ),
    event_time="date_start",
    replay_key="driver_number",
    time_columns=("date_start",),
)

POSITIONS = Entity(
    name="positions",
    schema=schema_of(
        "date string, session_key int, meeting_key int, driver_number int, position int"
    ),
    endpoint="position",
    key_field="session_key",
    required=("session_key", "driver_number", "date"),
    staging=_staging(
        "session_key, meeting_key, driver_number, position, position_time=date",
        times=("position_time",),
    ),
    event_time="date",
    replay_key="driver_number",
    time_columns=("date",),
)

PIT_STOPS = Entity(
    name="pit_stops",
    schema=schema_of(
        "date string, session_key int, lap_number int, lane_duration double, "
        "stop_duration double, pit_duration double, meeting_key int, driver_number int"
    ),
    endpoint="pit",
    key_field="session_key",
    required=("session_key", "driver_number", "lap_number", "date"),
    staging=_staging(
        "session_key, meeting_key, driver_number, lap_number, lane_duration, stop_duration, "
        "pit_duration, pit_time=date",
        times=("pit_time",),
    ),
    event_time="date",
    replay_key="driver_number",
    time_columns=("date",),
)

STINTS = Entity(
    name="stints",
    schema=schema_of(
        "meeting_key int, session_key int, stint_number int, driver_number int, lap_start int, "
        "lap_end int, compound string, tyre_age_at_start int"
    ),
    endpoint="stints",
    key_field="session_key",
    required=("session_key", "driver_number", "stint_number"),
    staging=_staging(
        "meeting_key, session_key, driver_number, stint_number, lap_start, lap_end, compound, "
        "tyre_age_at_start"
    ),
)

WEATHER = Entity(
    name="weather",
    schema=schema_of(
        "date string, session_key int, rainfall double, humidity double, air_temperature double, "
        "pressure double, wind_direction int, meeting_key int, track_temperature double, "
        "wind_speed double"
    ),
    endpoint="weather",
    key_field="session_key",
    required=("session_key", "date"),
    staging=_staging(
        "session_key, meeting_key, weather_time=date, rainfall, humidity, air_temperature, "
        "track_temperature, pressure, wind_direction, wind_speed",
        times=("weather_time",),
    ),
    event_time="date",
    replay_key="session_key",
    time_columns=("date",),
)

RACE_CONTROL = Entity(
    name="race_control",
    schema=schema_of(
        "meeting_key int, session_key int, date string, driver_number int, lap_number int, "
        "category string, flag string, scope string, sector int, qualifying_phase string, "
        "message string"
    ),
    endpoint="race_control",
    key_field="session_key",
    required=("session_key", "date"),
    staging=_staging(
        "meeting_key, session_key, driver_number, lap_number, event_time=date, category, flag, "
        "scope, sector, qualifying_phase, message",
        times=("event_time",),
    ),
    event_time="date",
    replay_key="driver_number",
    time_columns=("date",),
)

TEAM_RADIO = Entity(
    name="team_radio",
    schema=schema_of(
        "meeting_key int, session_key int, driver_number int, date string, recording_url string"
    ),
    endpoint="team_radio",
    key_field="session_key",
    required=("session_key", "driver_number", "date"),
    staging=_staging(
        "meeting_key, session_key, driver_number, radio_time=date, recording_url",
        times=("radio_time",),
    ),
    event_time="date",
    replay_key="driver_number",
    time_columns=("date",),
)

# Registry order is the pipeline's processing order.
ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        MEETINGS, SESSIONS, DRIVERS, LAPS, POSITIONS, PIT_STOPS, STINTS, WEATHER, RACE_CONTROL,
        TEAM_RADIO,
    )
}

# Entities whose records carry an event time, in the order that breaks ties in a replay timeline.
TIMED_ENTITIES: tuple[str, ...] = (
    "laps", "positions", "pit_stops", "weather", "race_control", "team_radio",
)

# Endpoints whose name differs from the topic they feed.
ENDPOINT_TOPICS = {e.endpoint: e.name for e in ENTITIES.values()}

# Seasons the backfill selects.
BACKFILL_YEARS = (2023, 2024, 2025)


def entity(name_or_entity: str | Entity) -> Entity:
    if isinstance(name_or_entity, Entity):
        return name_or_entity
    try:
        return ENTITIES[name_or_entity]
    except KeyError:
        raise ValueError(f"unknown entity {name_or_entity!r}; known: {sorted(ENTITIES)}") from None

# Number fields of any entity that may hold NaN.
DOUBLE_FIELDS = sorted(
    {f.name for e in ENTITIES.values() for f in e.schema.fields if isinstance(f.dataType, T.DoubleType)}
)
