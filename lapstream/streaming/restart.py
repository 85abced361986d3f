"""Restart check of the ingest: every message of a topic lands in bronze exactly once.

The topic log arrives in two halves. The topics are drained after each, and once more when nothing is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapstream.entities import ENTITIES
from lapstream.operators.diagnostics import union_all
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import RECORD_COLUMNS, FileTopicLog
from lapstream.streaming.bronze import drain


def bronze_restart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: messages in the log, rows in bronze, and distinct message positions there."""
    lakehouse = Lakehouse.fresh(spark, "restart")
    given = FileTopicLog(spark, f"{folder.rstrip('/')}/topic_messages.parquet").read()
    log = FileTopicLog(spark, f"{lakehouse.root}/topics")
    middle = given.groupBy("topic", "partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("middle"))
    halves = given.join(middle, ["topic", "partition"])
    for half in (F.col("offset") <= F.col("middle"), F.col("offset") > F.col("middle")):
        halves.filter(half).select(*RECORD_COLUMNS).write.mode("append").parquet(log.path)
        drain(lakehouse, log, ENTITIES)
    drain(lakehouse, log, ENTITIES)

    landed = [
        lakehouse.bronze(name).agg(
            F.lit(name).alias("topic"),
            F.count(F.lit(1)).alias("n_bronze"),
            F.count_distinct("kafka_partition", "kafka_offset").alias("n_distinct_offsets"),
        )
        for name in ENTITIES
    ]
    sent = given.groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"))
    counts = union_all(landed).join(sent, "topic", "left").select(
        "topic", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "n_bronze", "n_distinct_offsets"
    )
    return counts.filter((F.col("n_messages") > 0) | (F.col("n_bronze") > 0))


# Expected rows as SQL: every message of a topic lands once, at its own position.
BRONZE_RESTART_SQL = """SELECT topic, CAST(count(*) AS BIGINT) AS n_messages,
  CAST(count(*) AS BIGINT) AS n_bronze, CAST(count(*) AS BIGINT) AS n_distinct_offsets
FROM topic_messages GROUP BY topic"""
