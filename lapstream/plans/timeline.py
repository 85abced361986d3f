"""Timeline jobs over silver: the ordered event sequence, its pacing, and a disturbed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstream.entities import TIMED_ENTITIES, entity
from lapstream.operators import timeline as tl
from lapstream.plans.expected_sql import silver_with
from lapstream.plans.silver import silver_tables
from lapstream.session import new_run_dir

FEED_COLUMNS = ("session_key", "arrival", "seq", "is_copy", "is_delayed")


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return silver_tables(spark, folder, TIMED_ENTITIES)


def event_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Timed records of six entities as one ordered event sequence per session."""
    return tl.event_timeline(_silver(spark, folder))


def event_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds to wait before each event at 60 times real speed."""
    return tl.event_gaps(tl.event_times(_silver(spark, folder)))


def disturbed_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline with ~3% of events delayed and ~2% of on-time events sent twice."""
    return tl.disturbed_feed(tl.event_numbers(_silver(spark, folder)), seed=0).select(*FEED_COLUMNS)


def delivery_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events sent, copies added and events delayed in the disturbed feed; no order of arrival is needed for it."""
    delayed = tl.delay_events(tl.event_numbers(_silver(spark, folder)), seed=0)
    return tl.delivery_counts(tl.inject_duplicates(delayed, seed=0))


def replay_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each delayed event of the disturbed feed arrived behind its place in the timeline."""
    path = new_run_dir(spark, "feed")  # read three times
    disturbed_feed_job(spark, folder).write.parquet(path)
    return tl.replay_lags(spark.read.parquet(path))


def timed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and entity: records that carry a usable time and those left out."""
    return tl.timed_records(_silver(spark, folder))


# Expected rows as SQL. Gaps depend only on the sorted event times of a session, so ties in the
# event order do not change them.
def _timed(name: str) -> str:
    col = entity(name).event_time
    return f"{col} IS NOT NULL AND {col} <> ''"


TIMED_RECORDS_SQL = f"""{silver_with(*TIMED_ENTITIES)}
""" + "\nUNION ALL\n".join(
    f"SELECT session_key, '{n}' AS entity, CAST(count_if({_timed(n)}) AS BIGINT) AS n_timed, "
    f"CAST(count_if(NOT ({_timed(n)})) AS BIGINT) AS n_untimed FROM silver_{n} GROUP BY session_key"
    for n in TIMED_ENTITIES
)

EVENT_GAPS_SQL = f"""{silver_with(*TIMED_ENTITIES)},
events AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT session_key, epoch_us(CAST({entity(n).event_time} AS TIMESTAMPTZ)) AS us "
    f"FROM silver_{n} WHERE {_timed(n)}"
    for n in TIMED_ENTITIES
) + """
), numbered AS (
  SELECT session_key, us, row_number() OVER (PARTITION BY session_key ORDER BY us) AS seq FROM events
), paired AS (
  SELECT *, lag(us) OVER (PARTITION BY session_key ORDER BY seq) AS prev FROM numbered
)
SELECT session_key, CAST(seq AS BIGINT) AS seq,
  CASE WHEN prev IS NULL THEN 0.0 ELSE greatest((us - prev) / 1e6 / 60.0, 0.0) END AS gap_seconds
FROM paired"""
