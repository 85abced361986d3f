"""Replay landed sessions as live feeds.

Each session's feed starts with its tyre stints, which have no time. Its timed records follow in order of time, but
for a few that come late and a few that come twice. Nothing is lost. The feeds are published to seven topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapstream.entities import ENDPOINT_TOPICS, TIMED_ENTITIES, entity
from lapstream.functions.times import utc_time
from lapstream.operators.backfill import record_key
from lapstream.operators.sequence import sequence_within
from lapstream.operators.timeline import delivery_counts, disturbed_feed, has_time
from lapstream.session import new_run_dir
from lapstream.sources.landing import counted_responses, response_records
from lapstream.sources.tables import ParquetFolder
from lapstream.sources.topics import FileTopicLog

# Endpoints in the order in which records of one instant are sent; stints come before all others.
ENDPOINTS = ["stints", *[entity(name).endpoint for name in TIMED_ENTITIES]]
RECORD = ["endpoint", "query", "ordinal"]


def _by_endpoint(values: dict[str, object]) -> Column:
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("endpoint")]


def replay_records(responses: DataFrame, sessions: list[int] | None = None) -> DataFrame:
    """The records to replay, of all sessions or the chosen ones: ``topic, key, value``, and ``ts`` (NULL for stints).

    Timed records without a time are left out. The key is the driver's number, or the session's for weather. Where a
    record lacks that field, the response's session stands in, but for stints, whose key is then NULL.
    """
    counted = counted_responses(responses).filter(F.col("endpoint").isin(ENDPOINTS) & F.col("session_key").isNotNull())
    if sessions is not None:
        counted = counted.filter(F.col("session_key").isin(list(sessions)))
    untimed = F.col("endpoint") == "stints"
    time = F.when(F.col("endpoint") == "laps", F.get_json_object("record", "$.date_start")).otherwise(
        F.get_json_object("record", "$.date")
    )
    records = response_records(counted).withColumns(
        {
            "_time": F.when(~untimed, time),
            "_field": F.when(F.col("endpoint") == "weather", "session_key").otherwise("driver_number"),
        }
    )
    return records.filter(untimed | has_time("_time")).select(
        *RECORD,
        "session_key",
        _by_endpoint({e: ENDPOINT_TOPICS[e] for e in ENDPOINTS}).alias("topic"),
        record_key("_field", F.when(~untimed, F.col("session_key"))).alias("key"),
        F.col("record").cast("binary").alias("value"),
        utc_time("_time").alias("ts"),
    )


def replay_order(records: DataFrame, seed: int = 0) -> DataFrame:
    """Every message of the feeds, repeats included, by its record: ``arrival`` in the session, and its flags."""
    rank = _by_endpoint({e: i for i, e in enumerate(ENDPOINTS)})
    narrow = records.select("session_key", *RECORD, "ts", rank.alias("_rank"))
    # Records without a time sort first.
    placed = sequence_within(narrow, ["session_key"], ["ts", "_rank", "ordinal", "query"], "_place")
    sizes = narrow.groupBy("session_key").agg(
        F.count("ts").alias("_n"), F.count_if(F.col("ts").isNull()).alias("_untimed")
    )
    timed = placed.filter("ts is not null").join(sizes, "session_key").withColumn("seq", F.col("_place") - F.col("_untimed"))
    feed = disturbed_feed(timed.select("session_key", "seq", "_n", "_untimed", *RECORD), seed)
    sent = feed.select(
        "session_key", *RECORD, (F.col("arrival") + F.col("_untimed")).alias("arrival"), "is_copy", "is_delayed"
    )
    first = placed.filter("ts is null").select(
        "session_key", *RECORD, F.col("_place").alias("arrival"), F.lit(False).alias("is_copy"), F.lit(False).alias("is_delayed")
    )
    return first.unionByName(sent)


@dataclass
class Replay:
    """The replayed records, and how many messages were sent, repeated and delayed."""

    records: DataFrame
    counts: DataFrame


def replay_sessions(responses: DataFrame, topics, sessions: list[int] | None = None, seed: int = 0) -> Replay:
    """Publish the feeds of all sessions, or of the chosen ones, to ``topics`` in order of arrival."""
    spark = responses.sparkSession
    run = new_run_dir(spark, "replay")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    records = stored(replay_records(responses, sessions), "records")
    sent = stored(replay_order(records, seed), "sent")
    topics.publish(sent.join(records.drop("session_key"), RECORD), order=["session_key", "arrival"])
    arrivals = sent.groupBy(*RECORD).agg(
        F.min("arrival").alias("arrival"), F.max("is_delayed").alias("is_delayed"), F.max("is_copy").alias("is_repeated")
    )
    return Replay(records.join(arrivals, RECORD), stored(delivery_counts(sent), "counts"))


def race_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed session of ``folder`` to fresh topics; returns each record with its place in the feed."""
    topics = FileTopicLog(spark, new_run_dir(spark, "topics"))
    return replay_sessions(ParquetFolder(spark, folder).table("api_responses"), topics).records
