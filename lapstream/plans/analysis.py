"""Analysis jobs on silver: laps in their context, tyre wear, result sheets, settled corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstream.entities import ENTITIES
from lapstream.operators import laps as lp
from lapstream.operators.corrections import RECORD_KEYS, current_versions, version_report
from lapstream.operators.diagnostics import union_all
from lapstream.operators.overtakes import overtakes
from lapstream.operators.pace import clean_pace
from lapstream.operators.refine import valid_rows
from lapstream.plans.concurrent import run_each
from lapstream.plans.expected_sql import cols, silver_with
from lapstream.plans.silver import silver_tables
from lapstream.session import new_run_dir
from lapstream.sources.tables import Lakehouse, ParquetFolder


def lap_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver lap with its tyre, and the running position and weather when it began."""
    return lp.lap_context(**silver_tables(spark, folder, ["laps", "stints", "positions", "weather"]))


def tyre_degradation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and compound, how many seconds a lap gets slower with each lap of tyre age."""
    return lp.tyre_degradation(**silver_tables(spark, folder, ["laps", "stints"]))


def session_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's positions, laps, best lap and pit stops per session, with name and team."""
    source = ParquetFolder(spark, folder)
    names = ("positions", "laps", "pit_stops", "drivers")
    return lp.session_results({n: valid_rows(source.bronze(n), n) for n in names})


def lap_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The race chart: each driver's place after every lap, and the gaps to the first and to the car ahead."""
    source = ParquetFolder(spark, folder)
    return lp.lap_gaps(*[valid_rows(source.bronze(n), n) for n in ("laps", "sessions")])


def clean_pace_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pace sheet: each driver's typical lap in a session, without laps behind a safety car or a red flag."""
    return clean_pace(**silver_tables(spark, folder, ["laps", "race_control"]))


def overtakes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of order between two drivers of a session."""
    return overtakes(valid_rows(ParquetFolder(spark, folder).bronze("positions"), "positions"))


def settle(bronze_of, lakehouse: Lakehouse, names=None) -> DataFrame:
    """Replace the table of current versions of each entity; returns one report row per record."""

    def one(name: str) -> DataFrame:
        # The versions are found once; both the table and the report come from the stored rows.
        path = new_run_dir(lakehouse.spark, f"versions-{name}")
        current_versions(bronze_of(name), name).write.parquet(path)
        current = lakehouse.spark.read.parquet(path)
        lakehouse.replace(current.select(*ENTITIES[name].business_columns), "current", name)
        return version_report(current, name)

    lakehouse.ensure_namespace("current")
    return union_all(run_each(one, names or RECORD_KEYS))


def current_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The version of every record that was sent last; stored as tables in a fresh lakehouse."""
    return settle(ParquetFolder(spark, folder).bronze, Lakehouse.fresh(spark, "current"))


# Expected rows as SQL.
def _instant(column: str) -> str:
    return f"epoch_us(CAST(NULLIF({column}, '') AS TIMESTAMPTZ))"


_TYRES = """tyre_rows AS (
  SELECT DISTINCT l.session_key, l.driver_number, l.lap_number, s.stint_number, s.compound,
    s.tyre_age_at_start + l.lap_number - s.lap_start AS tyre_age
  FROM silver_laps l JOIN silver_stints s ON l.session_key = s.session_key
    AND l.driver_number = s.driver_number AND l.lap_number >= s.lap_start
    AND (s.lap_end IS NULL OR l.lap_number <= s.lap_end)
  QUALIFY rank() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number ORDER BY s.stint_number DESC) = 1
), tyres AS (
  SELECT session_key, driver_number, lap_number, max(compound) AS compound, max(tyre_age) AS tyre_age
  FROM tyre_rows GROUP BY ALL
)"""

LAP_CONTEXT_SQL = f"""{silver_with("laps", "stints", "positions", "weather")}, {_TYRES},
l AS (SELECT *, {_instant("date_start")} AS us FROM silver_laps),
p AS (
  SELECT session_key, driver_number, {_instant("date")} AS us, max(position) AS position
  FROM silver_positions WHERE date <> '' GROUP BY ALL
), w AS (
  SELECT session_key, {_instant("date")} AS us, max(air_temperature) AS air_temperature,
    max(track_temperature) AS track_temperature, max(rainfall) AS rainfall
  FROM silver_weather WHERE date <> '' GROUP BY ALL
)
SELECT l.session_key, l.driver_number, l.lap_number, make_timestamp(l.us) AS date_start, l.lap_duration,
  l.is_pit_out_lap, t.compound, t.tyre_age, p.position, w.air_temperature, w.track_temperature, w.rainfall
FROM l LEFT JOIN tyres t USING (session_key, driver_number, lap_number)
  ASOF LEFT JOIN p ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.us >= p.us
  ASOF LEFT JOIN w ON l.session_key = w.session_key AND l.us >= w.us"""

# The slope by another way: deviations from each driver's means, row by row.
TYRE_DEGRADATION_SQL = f"""{silver_with("laps", "stints")}, {_TYRES},
counted AS (
  SELECT l.session_key, upper(trim(t.compound)) AS compound, l.driver_number, t.tyre_age AS x, l.lap_duration AS y
  FROM silver_laps l JOIN tyres t USING (session_key, driver_number, lap_number)
  WHERE NOT l.is_pit_out_lap AND l.lap_duration BETWEEN 0 AND 600 AND t.compound IS NOT NULL AND t.tyre_age IS NOT NULL
), centred AS (
  SELECT *, x - avg(x) OVER d AS dx, y - avg(y) OVER d AS dy FROM counted
  WINDOW d AS (PARTITION BY session_key, compound, driver_number)
)
SELECT session_key, compound, CAST(count(*) AS BIGINT) AS n_laps, CAST(count(DISTINCT driver_number) AS BIGINT) AS n_drivers,
  avg(y) AS mean_lap, CASE WHEN sum(dx * dx) > 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS seconds_per_lap
FROM centred GROUP BY session_key, compound"""

SESSION_RESULTS_SQL = f"""{silver_with("positions", "laps", "pit_stops", "drivers")},
k AS (
  SELECT session_key, driver_number FROM silver_positions UNION
  SELECT session_key, driver_number FROM silver_laps UNION
  SELECT session_key, driver_number FROM silver_pit_stops
), p AS (
  SELECT session_key, driver_number, {_instant("date")} AS us, max(position) AS place
  FROM silver_positions WHERE date <> '' AND position BETWEEN 1 AND 30 GROUP BY ALL
), pp AS (
  SELECT session_key, driver_number, arg_min(place, us) AS first_position, arg_max(place, us) AS last_position
  FROM p GROUP BY ALL
), l AS (
  SELECT session_key, driver_number, count(DISTINCT lap_number) AS n_laps,
    min(lap_duration) FILTER (lap_duration BETWEEN 0 AND 600) AS best_lap FROM silver_laps GROUP BY ALL
), s AS (
  SELECT session_key, driver_number, count(DISTINCT lap_number) AS n_stops FROM silver_pit_stops GROUP BY ALL
), d AS (
  SELECT session_key, driver_number, max(full_name) AS full_name, max(team_name) AS team_name FROM silver_drivers GROUP BY ALL
)
SELECT k.session_key, k.driver_number, d.full_name, d.team_name, pp.first_position, pp.last_position,
  CAST(coalesce(l.n_laps, 0) AS BIGINT) AS n_laps, l.best_lap, CAST(coalesce(s.n_stops, 0) AS BIGINT) AS n_stops
FROM k LEFT JOIN pp USING (session_key, driver_number) LEFT JOIN l USING (session_key, driver_number)
  LEFT JOIN s USING (session_key, driver_number) LEFT JOIN d USING (session_key, driver_number)"""


LAP_GAPS_SQL = f"""{silver_with("laps", "sessions")},
l AS (
  SELECT session_key, driver_number, lap_number, min({_instant("date_start")}) AS begins,
    min({_instant("date_start")} + CASE WHEN lap_duration BETWEEN 0 AND 1e9 THEN CAST(round(lap_duration * 1e6) AS BIGINT) END) AS own
  FROM silver_laps WHERE session_key IN (SELECT session_key FROM silver_sessions WHERE session_type = 'Race') GROUP BY ALL
), e AS (
  SELECT l.session_key, l.driver_number, l.lap_number, coalesce(n.begins, l.own) AS us
  FROM l LEFT JOIN l n ON n.session_key = l.session_key AND n.driver_number = l.driver_number AND n.lap_number = l.lap_number + 1
)
SELECT e.session_key, e.driver_number, e.lap_number, make_timestamp(e.us) AS lap_end,
  CAST(1 + count(o.us) FILTER (o.us < e.us) AS INTEGER) AS place, (e.us - min(o.us)) / 1e6 AS gap_to_leader,
  (e.us - max(o.us) FILTER (o.us < e.us)) / 1e6 AS gap_ahead
FROM e JOIN e o ON o.session_key = e.session_key AND o.lap_number = e.lap_number AND o.us IS NOT NULL
WHERE e.us IS NOT NULL GROUP BY e.session_key, e.driver_number, e.lap_number, e.us"""


# Every lap against every neutral time of its session.
CLEAN_PACE_SQL = f"""{silver_with("laps", "race_control")},
c AS (
  SELECT session_key, {_instant("date")} AS us,
    coalesce(flag = 'RED', false) OR coalesce(category = 'SafetyCar' AND message LIKE '%DEPLOYED', false) AS begins,
    coalesce(flag IN ('GREEN', 'CHEQUERED'), false) OR coalesce(category = 'SafetyCar' AND message NOT LIKE '%DEPLOYED', false) AS ends
  FROM silver_race_control WHERE date <> ''
), n AS (
  SELECT s.session_key, s.us AS starts, min(e.us) AS stops
  FROM c s LEFT JOIN c e ON e.session_key = s.session_key AND e.ends AND e.us > s.us WHERE s.begins GROUP BY ALL
), l AS (
  SELECT row_number() OVER () AS id, session_key, driver_number, lap_duration, {_instant("date_start")} AS us,
    {_instant("date_start")} + CAST(round(lap_duration * 1e6) AS BIGINT) AS done
  FROM silver_laps WHERE NOT is_pit_out_lap AND lap_duration BETWEEN 0 AND 600 AND date_start <> ''
), d AS (
  SELECT l.id, l.session_key, l.driver_number, l.lap_duration, count(n.starts) > 0 AS disturbed
  FROM l LEFT JOIN n ON n.session_key = l.session_key AND n.starts < l.done AND (n.stops IS NULL OR l.us < n.stops) GROUP BY ALL
)
SELECT session_key, driver_number, count(*) FILTER (NOT disturbed) AS n_clean, count(*) FILTER (disturbed) AS n_disturbed,
  median(lap_duration) FILTER (NOT disturbed) AS median_lap
FROM d GROUP BY session_key, driver_number"""


# The position of every driver at every instant of the session, and the order of all pairs then.
OVERTAKES_SQL = f"""{silver_with("positions")},
p AS (
  SELECT session_key, driver_number, {_instant("date")} AS us, max(position) AS position
  FROM silver_positions WHERE date <> '' AND position BETWEEN 1 AND 30 GROUP BY ALL
), t AS (
  SELECT * FROM (SELECT DISTINCT session_key, us FROM p) JOIN (SELECT DISTINCT session_key, driver_number FROM p) USING (session_key)
), g AS (
  SELECT t.session_key, t.driver_number, t.us, p.position
  FROM t ASOF JOIN p ON t.session_key = p.session_key AND t.driver_number = p.driver_number AND t.us >= p.us
), o AS (
  SELECT a.session_key, a.us, a.driver_number, b.driver_number AS passed_driver, a.position, b.position AS other
  FROM g a JOIN g b ON a.session_key = b.session_key AND a.us = b.us AND a.position <> b.position
)
SELECT session_key, make_timestamp(us) AS passed_at, driver_number, passed_driver, position FROM o
QUALIFY position < other AND lag(position > other) OVER (PARTITION BY session_key, driver_number, passed_driver ORDER BY us)"""


def _current_sql(name: str) -> str:
    e, keys = ENTITIES[name], RECORD_KEYS[name]
    present = " AND ".join(f"{c} IS NOT NULL" for c in e.required)
    sent = "kafka_timestamp, kafka_partition, kafka_offset"
    key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""SELECT '{name}' AS entity, {key} AS record_key, n_versions, kafka_partition, kafka_offset FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY {cols(keys)}) AS BIGINT) AS n_versions FROM (
    SELECT * FROM {name} WHERE {present}
    QUALIFY row_number() OVER (PARTITION BY {cols(e.business_columns)} ORDER BY {sent}) = 1)
  QUALIFY row_number() OVER (PARTITION BY {cols(keys)}
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1)"""


CURRENT_RECORDS_SQL = "\nUNION ALL\n".join(_current_sql(n) for n in RECORD_KEYS)
