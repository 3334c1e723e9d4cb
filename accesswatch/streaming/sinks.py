"""Output sinks for result messages. Both take a single ``value`` column and can be read back in order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.sources.topics import KafkaTopic, open_topic
from accesswatch.storage.changelog import Changelog


@dataclass(frozen=True)
class FolderSink:
    """Writes text files with one message per line and one folder per micro-batch, with exactly-once delivery."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(
            self._changelog(messages.sparkSession).write_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, with a ``sequence`` column that increases in publish order."""
        return self._changelog(spark).read().withColumnRenamed("batch_id", "sequence")

    def _changelog(self, spark: SparkSession) -> Changelog:
        return Changelog(spark, self.path, "value string", "text")


@dataclass(frozen=True)
class KafkaSink:
    """Writes unkeyed messages to a Kafka topic, with at-least-once delivery."""

    topic: KafkaTopic

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.topic.servers,
            "topic": self.topic.topic,
            **self.topic.options,
        }

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format(self.topic.connector).options(
            **self.writer_options()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, with a ``sequence`` column that increases in publish order."""
        sequence = struct("appended_at", "msg_partition", "msg_offset")
        return self.topic.read(spark).select("value", sequence.alias("sequence"))


Sink = FolderSink | KafkaSink


def open_sink(address: str, kafka_options: Mapping[str, str] | None = None) -> Sink:
    """Return a Kafka sink for ``kafka://host:port[,host:port]/name``, or a folder sink for any other path."""
    topic = open_topic(address, kafka_options)
    return KafkaSink(topic) if isinstance(topic, KafkaTopic) else FolderSink(address)
