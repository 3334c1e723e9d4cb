"""Shared runtime for starting, supervising and replaying streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Protocol
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from accesswatch.functions.periods import HOUR, arrival_sec, floor_to
from accesswatch.operators.joins import count_distinct_rows
from accesswatch.session import settings
from accesswatch.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA
from accesswatch.sources.topics import FolderTopic
from accesswatch.storage.files import Location

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECS = 1


class Source(Protocol):
    """A topic, or anything else that can be read as a stream."""

    def stream(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state store options for a streaming job.

    ``interval_secs`` is the trigger interval; without it a job processes all available data and stops.
    ``state_partitions`` is fixed when a job first starts. It defaults to the session's shuffle partitions, or to
    the number of cores if a local session sets none. State is stored in RocksDB unless the session sets a provider.
    """

    interval_secs: float | None = None
    state_partitions: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval_secs is None:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.interval_secs * 1000)} milliseconds"}

    def session_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the config overrides for a query to inherit from the session when it starts."""
        overrides = {
            name: value
            for name, value in _ROCKSDB_STATE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        sc = spark.sparkContext
        if self.state_partitions or (
            sc.master.startswith("local")
            and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
        ):
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(
                self.state_partitions or sc.defaultParallelism
            )
        return overrides


class StreamJob(ABC):
    """Base class for jobs that process messages and store results. Restarts on a folder resume from its checkpoint."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, configured except for trigger and checkpoint location."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Read the job's current results from its outputs."""


@contextmanager
def running(
    jobs: Sequence[StreamJob], source: Source, options: RunOptions
) -> Iterator[list[StreamingQuery]]:
    """Start jobs as independent queries over one source, and stop them all when the context exits for any reason."""
    with ExitStack() as cleanup:
        queries = []
        for job in jobs:
            with settings(job.spark, options.session_settings(job.spark)):
                for name, writer in job.writers(source.stream(job.spark)).items():
                    query = (
                        writer.queryName(f"{name}_{crc32(job.folder.encode()):08x}")
                        .option(
                            "checkpointLocation", f"{job.folder}/checkpoints/{name}"
                        )
                        .trigger(**options.trigger())
                        .start()
                    )
                    cleanup.callback(query.stop)
                    queries.append(query)
        yield queries


def run(
    jobs: Sequence[StreamJob], source: Source, options: RunOptions = RunOptions()
) -> None:
    """Run jobs until all have terminated. The first failure stops the others and is raised."""
    with running(jobs, source, options) as queries:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECS)
            ]


def replay(
    job: StreamJob,
    messages: DataFrame,
    period_secs: int = HOUR,
    options: RunOptions = RunOptions(),
) -> None:
    """Replay the stored messages not yet delivered to a job, in arrival order, one micro-batch per period.

    Tables are unordered, but some jobs need ordered input, so messages are staged by period alongside their
    positions. A single rename publishes a period's messages and positions together. After the job stops, the messages
    of committed batches are deleted; the positions are retained so that later calls can identify new messages.
    """
    deliveries = Location(job.spark, f"{job.folder}/deliveries")
    source = FolderTopic(
        f"{deliveries.path}/delivery-*/part=messages", max_bytes_per_batch=None
    )
    pending = _filter_undelivered(messages, deliveries).withColumn(
        "period", floor_to(arrival_sec(), period_secs)
    )
    pending = pending.hint("rebalance", "period").withColumn(
        "part", explode(lit(["messages", "positions"]))
    )
    content_cols = {
        name: when(col("part") == "messages", col(name))
        for name in ("appended_at", "value")
    }
    with deliveries.draft() as staging_dir, ExitStack() as cleanup:
        pending.withColumns(content_cols).write.partitionBy("period", "part").parquet(
            staging_dir.path
        )
        with running([job], source, replace(options, interval_secs=0)) as queries:
            _process_all_available(queries)
            for period_dir in sorted(
                staging_dir.children(),
                key=lambda folder: int(folder.name.partition("=")[2]),
            ):
                period_dir.publish_as(delivery := deliveries.new_child("delivery-"))
                _process_all_available(queries)
                cleanup.callback((delivery / "part=messages").remove)


def _filter_undelivered(messages: DataFrame, deliveries: Location) -> DataFrame:
    """Return undelivered messages. Rows sharing a position are duplicates, and each occurrence is delivered once."""
    if not any(deliveries.names()):
        return messages
    reader = messages.sparkSession.read.schema(POSITION_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    delivered = (
        reader.parquet(f"{deliveries.path}/delivery-*/part=positions")
        .groupBy(*POSITION_COLUMNS)
        .count()
    )
    pending_count = (col("copies") - coalesce("count", lit(0))).cast("int")
    pending = (
        count_distinct_rows(messages, *POSITION_COLUMNS)
        .join(delivered, list(POSITION_COLUMNS), "left")
        .filter(pending_count > 0)
    )
    deduplicated = messages.join(pending, list(POSITION_COLUMNS)).dropDuplicates(
        list(POSITION_COLUMNS)
    )
    return deduplicated.withColumn(
        "copy", explode(sequence(lit(1), pending_count))
    ).select(*messages.columns)


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Call ``processAllAvailable`` twice per query, as the first call may return based on a stale source poll."""
    for query in (*queries, *queries):
        query.processAllAvailable()
