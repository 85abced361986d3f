"""Topics: one append-only log of keyed JSON messages per entity.

Production reads and writes Kafka. :class:`FileTopicLog` is a drop-in stand-in that keeps the
same record columns (``key, value, topic, partition, offset, timestamp``) in parquet files, so the
same streaming plan runs where no broker exists. Consumers never depend on message order: bronze
keeps everything and silver is rebuilt from all of it.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapstream.sources.files import folders

# Columns of a topic record, as a Kafka source presents them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def _exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``, whether it names a file or a folder.

    The streaming file source lists a folder's files; a pattern lets it read a single file too.
    """
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


class FileTopicLog:
    """Topic records kept as parquet files under one path (a folder, or a single file).

    Each call of :meth:`publish` adds a folder of its own and counts as one partition of its topics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def _subscribe(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
        if topics is None:
            return df
        return df.filter(F.col("topic").isin(list(topics)))

    def read(self, topics: Iterable[str] | None = None) -> DataFrame:
        """All records of the given topics (all topics if None), as a batch."""
        reader = self.spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        df = reader.parquet(self.path)
        return self._subscribe(df, topics)

    def read_stream(
        self, topics: Iterable[str] | None = None, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """The records of the given topics as a stream that starts from the earliest record."""
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._subscribe(reader.parquet(_exact_glob(self.path)), topics)

    def publish(self, messages: DataFrame, order: list[str] | None = None) -> None:
        """Append messages (``topic, key, value``) to the log, in ``order`` when given.

        The number of the call is the messages' partition; their offsets rise in order and may have gaps. So
        (partition, offset) is unique and follows the order of arrival, and nothing published before is read.
        """
        number = len(folders(self.spark, self.path))
        if order:
            messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        rows = messages.select(
            F.col("key").cast("binary"),
            F.col("value").cast("binary"),
            "topic",
            F.lit(number).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        # Two publishers that find the same number can't mix their records: the later one fails.
        rows.write.mode("error").parquet(f"{self.path}/publish-{number:09d}")


class KafkaTopics:
    """Kafka topics reached through Spark's Kafka connector (which must be on the classpath).

    With ``max_offsets_per_trigger`` a stream reads at most so many messages per micro-batch, and a large
    backlog drains as a series of batches, each committed on its own; without it, as one.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def read(self, topics: Iterable[str]) -> DataFrame:
        return (
            self.spark.read.format("kafka").options(**self.options)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
            .load().select(*RECORD_COLUMNS)
        )

    def read_stream(self, topics: Iterable[str], max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (
            self.spark.readStream.format("kafka").options(**self.options)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*RECORD_COLUMNS)

    def publish(self, messages: DataFrame, order: list[str] | None = None) -> None:
        messages.select("topic", "key", "value").write.format("kafka").options(**self.options).save()
