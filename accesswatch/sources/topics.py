"""Message topic sources. Folder and Kafka topics share a schema, so jobs can read either interchangeably."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accesswatch.functions.periods import arrival_sec, floor_to
from accesswatch.sources.tables import MESSAGE_SCHEMA

KAFKA_SCHEME = "kafka://"
DEFAULT_BATCH_BYTES = 64 * 2**30
DEFAULT_BATCH_MESSAGES = 100_000_000

# Repartition in small chunks of consecutive rows to preserve locality.
_ROWS_PER_RUN = 256


def file_stream_options(max_bytes_per_batch: int | None) -> dict[str, str]:
    """Build file stream options. With the default ``maxFileAge``, Spark silently skips new files dated a week back."""
    rate_limit = (
        {"maxBytesPerTrigger": str(max_bytes_per_batch)} if max_bytes_per_batch else {}
    )
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Streaming reads pick up new files as they appear.

    ``parse_tasks`` repartitions each micro-batch into that many tasks, for when there are too few files to use all cores.
    """

    path: str
    max_bytes_per_batch: int | None = DEFAULT_BATCH_BYTES
    parse_tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        # The file stream source rejects a single file's path, but accepts a glob that matches only that file.
        path_glob = re.sub(r"([^/]+)/*$", r"{\1}", self.path)
        options = file_stream_options(self.max_bytes_per_batch)
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(path_glob)
        )
        chunk_key = floor_to("_metadata.row_index", _ROWS_PER_RUN)
        return (
            messages.repartition(self.parse_tasks, chunk_key)
            if self.parse_tasks
            else messages
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return from_kafka_columns(
            spark.read.format(self.connector).options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message. Any backlog is processed in micro-batches of bounded size."""
        options = {
            "maxOffsetsPerTrigger": str(DEFAULT_BATCH_MESSAGES),
            **self.reader_options(),
        }
        return from_kafka_columns(
            spark.readStream.format(self.connector).options(**options).load()
        )


Topic = FolderTopic | KafkaTopic


@dataclass(frozen=True)
class ArrivalRange:
    """A topic filtered to messages with an arrival time in ``[start_sec, end_sec)``. None means unbounded."""

    topic: Topic
    start_sec: int | None
    end_sec: int | None

    def stream(self, spark: SparkSession) -> DataFrame:
        is_out_of_range = (arrival_sec() < self.start_sec) | (
            arrival_sec() >= self.end_sec
        )
        return self.topic.stream(spark).filter(~is_out_of_range.eqNullSafe(True))


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to this library's message schema. Message keys are dropped."""
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        "value",
    )


def open_topic(uri: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other path."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri)
    servers, _, topic_name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {uri!r}")
    return KafkaTopic(servers, topic_name, kafka_options or {})
