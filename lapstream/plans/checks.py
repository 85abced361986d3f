"""Jobs that check and explain the data: quality rules, accounting, triage and inventories.

Each job reads the bronze tables (or the topic log) of a folder and returns a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstream.entities import ENTITIES
from lapstream.operators import diagnostics as diag
from lapstream.operators import quality, refine
from lapstream.plans.expected_sql import cols, silver_with
from lapstream.plans.silver import silver_tables
from lapstream.sources.tables import ParquetFolder
from lapstream.sources.topics import FileTopicLog


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven range rules on silver: PASS or FAIL with the count of values outside range."""
    return quality.quality_report(silver_tables(spark, folder, quality.rule_tables()))


def quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checks run, failed and passed."""
    return quality.quality_summary(quality_report_job(spark, folder))


def failure_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and values above the limit for lap (600 s) and pit (300 s) durations."""
    silver = silver_tables(spark, folder, ["laps", "pit_stops"])
    return diag.failure_profile(silver["laps"], "laps", "lap_duration", 600).unionByName(
        diag.failure_profile(silver["pit_stops"], "pit_stops", "pit_duration", 300)
    )


def lap_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver laps longer than 600 seconds."""
    return diag.lap_outliers(silver_tables(spark, folder, ["laps"])["laps"])


def pit_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver pit stops with a pit-lane time above 300 seconds."""
    return diag.pit_outliers(silver_tables(spark, folder, ["pit_stops"])["pit_stops"])


def required_field_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null checks on the required columns of every entity, over distinct bronze tuples."""
    source = ParquetFolder(spark, folder)
    return diag.union_all([refine.required_field_nulls(source.bronze(n), n) for n in ENTITIES])


def bronze_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each bronze table, repeats and junk included."""
    source = ParquetFolder(spark, folder)
    return diag.union_all([diag.row_count(source.bronze(n), n) for n in ENTITIES])


def silver_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, distinct, clean and quarantined rows per entity."""
    source = ParquetFolder(spark, folder)
    return diag.union_all([refine.funnel(source.bronze(n), n) for n in ENTITIES])


def quarantine_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every quarantined tuple, identified by the earliest message that carried it."""
    source = ParquetFolder(spark, folder)
    return diag.union_all(
        [
            refine.quarantine(source.bronze(n), n).selectExpr(
                f"'{n}' AS entity", "kafka_partition", "kafka_offset", "n_copies"
            )
            for n in ENTITIES
        ]
    )


def field_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level fields each topic's messages carry, over the whole topic log."""
    log = FileTopicLog(spark, f"{folder.rstrip('/')}/topic_messages.parquet")
    return diag.field_inventory(log.read())


def bronze_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest bronze laps rows by message position."""
    return diag.preview(ParquetFolder(spark, folder).bronze("laps"))


def session_time_span_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sessions and meetings per year, and which years a backfill selects."""
    silver = silver_tables(spark, folder, ["sessions", "meetings"])
    return diag.session_time_span(silver["sessions"], silver["meetings"])


# Expected rows as SQL for the checks.
def _rule_sql(rule: quality.RangeRule) -> str:
    scope = f"({rule.scope}) AND " if rule.scope else ""
    outside = f"{scope}NOT ({rule.column} BETWEEN {rule.low} AND {rule.high})"
    return (
        f"SELECT '{rule.entity}' AS entity, '{rule.column}' AS column_name, "
        f"CASE WHEN c = 0 THEN 'PASS' ELSE 'FAIL' END AS status, c AS unexpected_count "
        f"FROM (SELECT CAST(count_if({outside}) AS BIGINT) AS c FROM silver_{rule.entity})"
    )


QUALITY_REPORT_SQL = (
    f"{silver_with(*quality.rule_tables())}\n"
    + "\nUNION ALL\n".join(_rule_sql(r) for r in quality.RULES)
)

QUALITY_SUMMARY_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS n_checks,
  CAST(count_if(status = 'FAIL') AS BIGINT) AS n_failed,
  CAST(count(*) - count_if(status = 'FAIL') AS BIGINT) AS n_passed
FROM ({QUALITY_REPORT_SQL})"""

FAILURE_PROFILE_SQL = f"""{silver_with("laps", "pit_stops")}
SELECT 'laps' AS entity, 'lap_duration' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count_if(lap_duration IS NULL) AS BIGINT) AS n_null,
  CAST(count_if(lap_duration > 600) AS BIGINT) AS n_above FROM silver_laps
UNION ALL
SELECT 'pit_stops', 'pit_duration', CAST(count(*) AS BIGINT),
  CAST(count_if(pit_duration IS NULL) AS BIGINT),
  CAST(count_if(pit_duration > 300) AS BIGINT) FROM silver_pit_stops"""

LAP_OUTLIERS_SQL = f"""{silver_with("laps")}
SELECT session_key, driver_number, lap_number, lap_duration, is_pit_out_lap
FROM silver_laps WHERE lap_duration > 600"""

PIT_OUTLIERS_SQL = f"""{silver_with("pit_stops")}
SELECT session_key, driver_number, lap_number, pit_duration, stop_duration
FROM silver_pit_stops WHERE pit_duration > 300"""

REQUIRED_FIELD_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.name}' AS entity, '{c}' AS column_name, "
    f"CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, n AS unexpected_count "
    f"FROM (SELECT CAST(count_if({c} IS NULL) AS BIGINT) AS n "
    f"FROM (SELECT DISTINCT {cols(e.business_columns)} FROM {e.name}))"
    for e in ENTITIES.values()
    for c in e.required
)

BRONZE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS entity, CAST(count(*) AS BIGINT) AS n_rows FROM {n}" for n in ENTITIES
)

SILVER_FUNNEL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e.name}' AS entity, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_bronze,
  CAST(count(*) AS BIGINT) AS n_deduped, CAST(count(*) - count_if(q) AS BIGINT) AS n_clean,
  CAST(count_if(q) AS BIGINT) AS n_quarantined
FROM (SELECT count(*) AS n, {" OR ".join(f"{c} IS NULL" for c in e.required)} AS q
      FROM {e.name} GROUP BY {cols(e.business_columns)})"""
    for e in ENTITIES.values()
)

QUARANTINE_LINEAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e.name}' AS entity, kafka_partition, kafka_offset, n_copies FROM (
  SELECT kafka_partition, kafka_offset, CAST(count(*) OVER w AS BIGINT) AS n_copies,
    row_number() OVER (w ORDER BY kafka_partition, kafka_offset) AS rn
  FROM {e.name} WHERE {" OR ".join(f"{c} IS NULL" for c in e.required)}
  WINDOW w AS (PARTITION BY {cols(e.business_columns)})) WHERE rn = 1"""
    for e in ENTITIES.values()
)

FIELD_INVENTORY_SQL = """SELECT topic, field, CAST(count(*) AS BIGINT) AS n_records FROM (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(v)) AS field FROM (
    SELECT topic, "partition", "offset", decode(value) AS v FROM topic_messages
    WHERE value IS NOT NULL)
  WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
GROUP BY topic, field"""

BRONZE_PREVIEW_SQL = """SELECT * EXCLUDE (ingested_at) FROM laps
ORDER BY kafka_partition, kafka_offset LIMIT 5"""

SESSION_TIME_SPAN_SQL = f"""{silver_with("sessions", "meetings")}
SELECT 'sessions' AS entity, year, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT session_key) AS BIGINT) AS n_keys,
  coalesce(year IN (2023, 2024, 2025), false) AS selected
FROM silver_sessions GROUP BY year
UNION ALL
SELECT 'meetings', year, CAST(count(*) AS BIGINT), CAST(count(DISTINCT meeting_key) AS BIGINT),
  coalesce(year IN (2023, 2024, 2025), false)
FROM silver_meetings GROUP BY year"""
