"""Jobs that load the stream into tables with exactly-once semantics.

Jobs that deduplicate by position (topic, partition, offset) keep no streaming state. They compare each batch with the
target table, so duplicates are detected after a retry, a restart, or even a replay under a new checkpoint.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.archive.store import Archive, as_documents
from accesswatch.functions.periods import DAY, MINUTE, arrival_sec, floor_to
from accesswatch.session import cached
from accesswatch.sources.events import parse_events, parse_messages, cast_records
from accesswatch.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA
from accesswatch.storage.changelog import Changelog
from accesswatch.storage.positions import (
    append_new_positions,
    collect_offset_ranges,
    with_segment,
)
from accesswatch.storage.table import Table
from accesswatch.streaming.runtime import StreamJob

EVENT_SCHEMA = (
    "server string, client_ip string, method string, status int, request_time float, host string, country string,"
    " event_sec bigint, day_start bigint"
)


class ArchiveJob(StreamJob):
    """Archives every message, unparsed and unfiltered, as one document per position.

    The archive is at ``archive_dir``, by default in the job's folder. If ``retention_secs`` is set, documents that far
    behind the latest arrival time are expired between batches, in whole days.
    """

    name = "archive_documents"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_dir: str | None = None,
        retention_secs: int | None = None,
    ):
        super().__init__(spark, folder)
        self.archive = Archive(spark, archive_dir or f"{folder}/archive")
        self.retention_secs = retention_secs
        self._expired_before = float("-inf")

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.name: messages.writeStream.foreachBatch(self.store)}

    def store(self, messages: DataFrame, _batch_id: int) -> None:
        self.archive.add(as_documents(messages), origin="stream")
        if self.retention_secs is not None:
            (cutoff,) = messages.agg(
                floor_to(F.max(arrival_sec()) - self.retention_secs, DAY)
            ).first()
            if cutoff is not None and cutoff > self._expired_before:
                self.archive.expire(cutoff)
                self._expired_before = cutoff

    def results(self) -> DataFrame:
        return self.archive.read().select("doc_id", *POSITION_COLUMNS, "payload")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add a ``verdict``: ``ok``, or the first reason the monitors would drop the message."""
    verdict = (
        when(coalesce(length("value"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(col("event_sec").isNull(), "bad_time")
        .when(col("status").isNull(), "bad_status")
        .otherwise("ok")
    )
    return parse_messages(messages).withColumn("verdict", verdict)


class IngestJob(StreamJob):
    """Loads valid messages into a typed table partitioned by day, and quarantines the rest with their raw bytes."""

    name = "ingest"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(
            spark,
            f"{folder}/events",
            f"{POSITION_SCHEMA}, {EVENT_SCHEMA}",
            "day_start",
            POSITION_COLUMNS,
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{MESSAGE_SCHEMA}, verdict string, segment bigint",
            "segment",
            POSITION_COLUMNS,
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_messages(messages).withColumn(
            "value", when(col("verdict") != "ok", col("value"))
        )
        return {self.name: validated_df.writeStream.foreachBatch(self.store)}

    def store(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            is_valid = col("verdict") == "ok"
            # The quarantine table has no day column. Use zero as the placeholder: it is cheaper to group by than null.
            day_start = when(is_valid, floor_to("event_sec", DAY)).otherwise(0)
            keyed_df = with_segment(batch_df).withColumn("day_start", day_start)
            spans = collect_offset_ranges(
                keyed_df.withColumn("sound", is_valid), "sound", "day_start", "segment"
            )
            for table, expects_valid in ((self.events, True), (self.quarantine, False)):
                table_spans = [span for span in spans if span.sound == expects_valid]
                append_new_positions(
                    table, keyed_df.filter(is_valid == expects_valid), spans=table_spans
                )

    def results(self) -> DataFrame:
        """Return the validation result for each position, with the day partition for valid messages."""
        valid_df = (
            self.events.refresh()
            .read()
            .select(*POSITION_COLUMNS, lit("ok").alias("verdict"), "day_start")
        )
        invalid_df = (
            self.quarantine.refresh().read().select(*POSITION_COLUMNS, "verdict")
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)


class ResendFilterJob(StreamJob):
    """Deduplicates messages with identical payloads, regardless of how far apart they arrived.

    The streaming state is the set of digests seen, so a batch costs one lookup per message and never scans the output.
    """

    name = "resend_filter"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.requests = Changelog(
            spark,
            f"{folder}/requests",
            f"{MESSAGE_SCHEMA}, host string, event_sec bigint",
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Deduplicate within each Arrow batch before the shuffle to limit skew.

            Streaming ``dropDuplicates`` runs only after the shuffle, where one heavily repeated message overloads a task.
            """
            for batch in batches:
                yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

        hashed_df = messages.dropna(subset=["value"]).withColumn(
            "digest", unhex(sha2("value", 256))
        )
        deduplicated_df = hashed_df.mapInArrow(
            deduplicate_batches, hashed_df.schema
        ).dropDuplicates(["digest"])
        requests = parse_events(deduplicated_df, ["host"]).select(
            *messages.columns, "host", "event_sec"
        )
        return {self.name: requests.writeStream.foreachBatch(self.requests.write_batch)}

    def results(self) -> DataFrame:
        """Count distinct requests per minute and host."""
        window_start = floor_to("event_sec", MINUTE).alias("window_start")
        return (
            self.requests.read()
            .groupBy(window_start, "host")
            .agg(count("*").alias("requests"))
        )


class LogFileJob(StreamJob):
    """Loads records from :class:`~accesswatch.sources.log_files.LogFiles` into a typed table partitioned by day.

    Lines have no offsets, and identical lines are separate requests, so this job relies on the checkpoint to track
    which files have been loaded. Records without a timestamp are kept in the null day partition.
    """

    name = "log_files"

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        events = cast_records(messages).withColumn(
            "day_start", floor_to("event_sec", DAY)
        )
        writer = (
            events.hint("rebalance", "day_start")
            .writeStream.format("parquet")
            .partitionBy("day_start")
        )
        return {self.name: writer.option("path", f"{self.folder}/events")}

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.folder}/events")

    def results(self) -> DataFrame:
        """Count loaded records, non-null statuses, non-null request times and distinct hosts per day and server."""
        return (
            self.events()
            .groupBy("day_start", "server")
            .agg(
                count("*").alias("records"),
                count("status").alias("with_status"),
                count("request_time").alias("with_request_time"),
                count_distinct("host").alias("hosts"),
            )
        )
