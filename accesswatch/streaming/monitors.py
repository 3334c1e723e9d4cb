"""Streaming monitor jobs that publish the results updated by each micro-batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.monitors.messages import decode_results, encode_results
from accesswatch.monitors.rules import MONITORS, Monitor
from accesswatch.operators.ranks import latest_per_key
from accesswatch.sources.events import apply_watermark, parse_events
from accesswatch.streaming.ingest import ArchiveJob
from accesswatch.streaming.runtime import StreamJob
from accesswatch.streaming.sinks import FolderSink, Sink


class MonitorJob(StreamJob):
    """Publishes one monitor's updates as JSON messages, by default to the job's ``results`` folder.

    Without ``lateness_secs``, arbitrarily late events update their windows and state grows without bound. Setting it
    applies a watermark: windows that far behind the latest event are evicted, and late events for them are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        monitor: Monitor,
        sink: Sink | None = None,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder)
        self.name = monitor.name
        self.monitor = monitor
        self.sink = sink or FolderSink(f"{folder}/results")
        self.lateness_secs = lateness_secs

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        if self.monitor.statuses:
            messages = messages.filter(self.monitor.statuses.may_be_in(col("value")))
        events = self.monitor.watched(parse_events(messages, self.monitor.fields))
        updates = encode_results(
            self.monitor.evaluate(apply_watermark(events, self.lateness_secs)),
            self.monitor,
        )
        return {self.name: self.sink.writer(updates).outputMode("update")}

    def updates(self) -> DataFrame:
        """Return all published messages decoded into the monitor's columns, with the sink's ``sequence``."""
        key = self.monitor.key
        measures = self.monitor.measures
        measure_cols = [
            col(measure.column).cast(measure.data_type) for measure in measures
        ]
        decoded = decode_results(self.sink.read(self.spark), [key], measures)
        return decoded.select(
            "window_start", "window_end", key, *measure_cols, "sequence"
        )

    def last_updates(self) -> DataFrame:
        """Return the latest row of :meth:`updates` for each window and key."""
        return latest_per_key(
            self.updates(), ["window_start", self.monitor.key], ["sequence"]
        )

    def results(self) -> DataFrame:
        """Return the current results, which match a batch run on the same messages unless late events were dropped."""
        return self.last_updates().drop("sequence")


def create_standard_jobs(
    spark: SparkSession,
    folder: str,
    sinks: Mapping[str, Sink] | None = None,
    lateness_secs: int | None = None,
    monitors: Sequence[Monitor] = MONITORS,
) -> tuple[list[MonitorJob], ArchiveJob]:
    """Create the monitor and raw archive jobs, each in its own subfolder. ``sinks`` overrides sinks by monitor name."""
    sinks = sinks or {}
    if unknown_names := set(sinks) - {monitor.name for monitor in monitors}:
        raise ValueError(f"no such monitor: {', '.join(sorted(unknown_names))}")
    jobs = [
        MonitorJob(
            spark,
            f"{folder}/{monitor.name}",
            monitor,
            sinks.get(monitor.name),
            lateness_secs,
        )
        for monitor in monitors
    ]
    return jobs, ArchiveJob(spark, f"{folder}/{ArchiveJob.name}")
