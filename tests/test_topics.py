"""Tests for resolving sources and sinks by URI. No Kafka broker is used; the broker names are placeholders."""

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from accesswatch.monitors.rules import COUNTRY_SUCCESSES
from accesswatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from accesswatch.streaming.monitors import MonitorJob, create_standard_jobs
from accesswatch.streaming.runtime import run, running
from accesswatch.streaming.sinks import FolderSink, KafkaSink, open_sink
from tests.support import (
    SMALL_STATE_OPTIONS,
    T0,
    assert_rows_equal,
    make_log_line,
    to_utc_datetime,
)


def test_path_resolves_to_folder_topic_or_sink():
    assert open_topic("hdfs:///logs/access") == FolderTopic("hdfs:///logs/access")
    assert open_sink("/results") == FolderSink("/results")


def test_kafka_topic_reads_from_earliest_offset():
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/access", {"maxOffsetsPerTrigger": "1000"}
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "access",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_sink_options_include_topic():
    options = open_sink("kafka://a.example:9092/alerts").writer_options()
    assert options == {"kafka.bootstrap.servers": "a.example:9092", "topic": "alerts"}


def test_invalid_settings_are_rejected(spark, job_dir):
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://a.example:9092")
    with pytest.raises(ValueError, match="no such monitor: bursts"):
        create_standard_jobs(spark, job_dir, {"bursts": FolderSink("/results")})


def test_splitting_topic_across_tasks_and_batches_loses_no_messages(
    spark, inbox, job_dir
):
    for _ in range(2):
        inbox.deliver([make_log_line(0)] * 600)
    job = MonitorJob(spark, job_dir, COUNTRY_SUCCESSES)
    run(
        [job],
        FolderTopic(inbox.topic.path, max_bytes_per_batch=1, parse_tasks=3),
        SMALL_STATE_OPTIONS,
    )
    assert_rows_equal(
        job.updates().select("count"), [(600,), (inbox.topic.read(spark).count(),)]
    )


def make_fake_kafka_source(values):
    """Return a data source class that serves ``values`` using the Kafka connector's options and columns."""
    appended_at = to_utc_datetime(0)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(values)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [
                    (None, values[offset], "access", 3, offset, appended_at)
                    for offset in offsets
                ]
            )

    class FakeBatchReader(DataSourceReader):
        def read(self, partition):
            return FakeStreamReader().read({"next": 0})[0]

    class StandIn(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return {"access": FakeBatchReader()}[self.options["subscribe"]]

        def simpleStreamReader(self, schema):
            assert int(self.options["maxOffsetsPerTrigger"]) > 0
            return {"access": FakeStreamReader()}[self.options["subscribe"]]

    return StandIn


def test_jobs_run_from_kafka_source_to_kafka_sink(spark, job_dir):
    spark.dataSource.register(
        make_fake_kafka_source([make_log_line(0), None, make_log_line(1)])
    )
    source = KafkaTopic("a.example:9092", "access", connector="StandIn")
    sink = KafkaSink(KafkaTopic("a.example:9092", "successes", connector="memory"))
    monitors, archive = create_standard_jobs(
        spark, job_dir, {COUNTRY_SUCCESSES.name: sink}, monitors=[COUNTRY_SUCCESSES]
    )

    with running([*monitors, archive], source, SMALL_STATE_OPTIONS) as queries:
        for query in queries:
            query.awaitTermination()

    ((published,),) = spark.table(queries[0].name).collect()
    assert published.endswith('"country":"XA","count":2}')
    assert_rows_equal(
        archive.results().select("doc_id"),
        [(f"access+3+{offset}",) for offset in range(3)],
    )


def test_kafka_topic_supports_batch_reads_and_sink_returns_latest_update(
    spark, job_dir
):
    window = (
        '"window":{"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T00:01:00.000Z"}'
    )
    updates = [
        f'{{{window},"country":"XA","count":{count}}}'.encode() for count in (9, 4)
    ]
    spark.dataSource.register(make_fake_kafka_source(updates))
    topic = KafkaTopic("a.example:9092", "access", connector="StandIn")
    assert_rows_equal(
        topic.read(spark).drop("appended_at"),
        [("access", 3, *update) for update in enumerate(updates)],
    )
    assert_rows_equal(
        MonitorJob(spark, job_dir, COUNTRY_SUCCESSES, KafkaSink(topic)).results(),
        [(T0, T0 + 60, "XA", 4)],
    )
