"""Live timing: each driver's current position and lap, kept up to date while messages arrive.

One streaming query reads the positions and laps topics. Its state, one row for each session and driver, is kept
in the checkpoint, so that a restart goes on where the last run stopped. There is no watermark: every value is a
maximum, by event time or lap number, so late, repeated and reordered messages settle to the same result.

Each micro-batch stores the drivers whose row it has touched, in a folder named after the batch. A batch that is
retried replaces its folder. The current table is the maximum over those rows too, so a reader never sees a driver
fall back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapstream.entities import schema_of
from lapstream.functions.payload import parse_payload
from lapstream.functions.times import utc_time
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import FileTopicLog

TOPICS = ("positions", "laps")
DRIVER = ["session_key", "driver_number"]
_FIELDS = schema_of("session_key int, driver_number int, date string, position int, lap_number int, date_start string")
STATE = "session_key int, driver_number int, place struct<at: timestamp_ntz, position: int>, last_lap int"


def standings(messages: DataFrame) -> DataFrame:
    """Latest position and highest lap per session and driver, over a batch or a stream of topic messages.

    Messages that lack a required field don't count. A position without a usable time, or a NULL one, leaves the
    driver listed but not placed; text that is no time must not stop a running stream. At one instant the greatest
    position counts.
    """
    fields = messages.select("topic", parse_payload(F.col("value"), _FIELDS).alias("record")).select("topic", "record.*")
    is_position, is_lap = F.col("topic") == "positions", F.col("topic") == "laps"
    complete = (is_position & F.col("date").isNotNull()) | (
        is_lap & F.col("lap_number").isNotNull() & F.col("date_start").isNotNull()
    )
    at = utc_time("date", strict=False)
    placed = is_position & F.col("position").isNotNull() & at.isNotNull()
    return (
        fields.filter(complete & F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
        .groupBy(*DRIVER)
        .agg(
            F.max(F.when(placed, F.struct(at.alias("at"), F.col("position")))).alias("place"),
            F.max(F.when(is_lap, F.col("lap_number"))).alias("last_lap"),
        )
    )


def follow(
    lakehouse: Lakehouse, topics, *, max_per_trigger: int | None = None, interval: str | None = None
) -> StreamingQuery:
    """Start keeping the live table up to date: every ``interval``, or once over what is there, then stop."""
    table = f"{lakehouse.root}/live/order"

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/{batch_id:012d}")

    stream = topics.read_stream(TOPICS, max_per_trigger) if max_per_trigger else topics.read_stream(TOPICS)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        standings(stream)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", lakehouse.checkpoint("live_order"))
        .trigger(**trigger)
        .start()
    )


def live_order(lakehouse: Lakehouse) -> DataFrame:
    """The live table as it stands: ``session_key, driver_number, position, position_time, last_lap``."""
    changes = lakehouse.spark.read.schema(STATE).option("recursiveFileLookup", "true").parquet(f"{lakehouse.root}/live/order")
    current = changes.groupBy(*DRIVER).agg(F.max("place").alias("place"), F.max("last_lap").alias("last_lap"))
    return current.select(*DRIVER, "place.position", F.col("place.at").alias("position_time"), "last_lap")


def live_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the topic log in ``folder`` to its end; returns each driver's current position and lap."""
    lakehouse = Lakehouse.fresh(spark, "live")
    follow(lakehouse, FileTopicLog(spark, f"{folder.rstrip('/')}/topic_messages.parquet")).awaitTermination()
    return live_order(lakehouse)


# Expected rows as SQL, over the whole log at once.
LIVE_ORDER_SQL = """WITH texts AS (
  SELECT topic, decode(value) AS v FROM topic_messages WHERE topic IN ('positions', 'laps') AND value IS NOT NULL
), objects AS (
  SELECT topic, v FROM texts WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
), fields AS (
  SELECT topic,
    CASE WHEN json_type(v, '$.session_key') IN ('UBIGINT', 'BIGINT') THEN CAST(v->>'$.session_key' AS INTEGER) END AS session_key,
    CASE WHEN json_type(v, '$.driver_number') IN ('UBIGINT', 'BIGINT') THEN CAST(v->>'$.driver_number' AS INTEGER) END AS driver_number,
    CASE WHEN json_type(v, '$.position') IN ('UBIGINT', 'BIGINT') THEN CAST(v->>'$.position' AS INTEGER) END AS position,
    CASE WHEN json_type(v, '$.lap_number') IN ('UBIGINT', 'BIGINT') THEN CAST(v->>'$.lap_number' AS INTEGER) END AS lap_number,
    v->>'$.date' AS date, v->>'$.date_start' AS date_start
  FROM objects
), counted AS (
  SELECT *, CASE WHEN topic = 'positions' AND position IS NOT NULL AND date <> ''
    THEN epoch_us(CAST(date AS TIMESTAMPTZ)) END AS us
  FROM fields
  WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND CASE topic WHEN 'positions' THEN date IS NOT NULL
    ELSE lap_number IS NOT NULL AND date_start IS NOT NULL END
), latest AS (
  SELECT session_key, driver_number, us, position FROM counted WHERE us IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY us DESC, position DESC) = 1
), laps_driven AS (
  SELECT session_key, driver_number, max(lap_number) FILTER (topic = 'laps') AS last_lap FROM counted GROUP BY ALL
)
SELECT session_key, driver_number, position, make_timestamp(us) AS position_time, last_lap
FROM laps_driven LEFT JOIN latest USING (session_key, driver_number)"""
