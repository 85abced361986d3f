"""Dead letters: messages that lose data on their way into bronze, kept so that they can be mended and sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstream.operators.losses import with_losses
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import FileTopicLog


def store_dead_letters(messages: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Replace the quarantine table ``messages`` by the messages with losses; returns one row per message and lost field.

    The table has every such message once, as it was sent, with its ``losses``.
    """
    lakehouse.replace(with_losses(messages).filter("size(losses) > 0"), "quarantine", "messages")
    return lakehouse.read("quarantine", "messages").selectExpr(
        "topic", "cast(partition as int) kafka_partition", "cast(offset as bigint) kafka_offset", "inline(losses)"
    )


def decode_losses_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each message of the topic log loses on its way into bronze; the messages are stored in a fresh lakehouse."""
    log = FileTopicLog(spark, f"{folder.rstrip('/')}/topic_messages.parquet")
    return store_dead_letters(log.read(), Lakehouse.fresh(spark, "dead-letters"))
