"""Finalized per-minute metrics, for consumers that can't handle updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.functions.periods import MAX_CLOCK_LEAD_SECS, lag_secs
from accesswatch.monitors.rules import HOST_MINUTES
from accesswatch.sources.events import parse_events
from accesswatch.sources.tables import MESSAGE_SCHEMA
from accesswatch.streaming.runtime import StreamJob


class ClosedMinutesJob(StreamJob):
    """Emits each per-host minute window once, ``close_after_secs`` behind the latest event, and evicts its state.

    An event is accepted based only on its own lag, and the watermark delay covers the lag of any accepted event.
    So for a topic in arrival order, Spark never drops an event and results don't depend on batch boundaries.
    Rejected events go to a side output.
    """

    name = "closed_minutes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lag_secs: int = 300,
        close_after_secs: int = 600,
    ):
        if close_after_secs < max_lag_secs + MAX_CLOCK_LEAD_SECS:
            raise ValueError(
                "minutes would close while their events are still accepted"
            )
        super().__init__(spark, folder)
        self.max_lag_secs = max_lag_secs
        self.close_after_secs = close_after_secs

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_events(messages, HOST_MINUTES.fields)
        is_on_time = lag_secs().between(-MAX_CLOCK_LEAD_SECS, self.max_lag_secs)
        on_time_events = events.filter(is_on_time).withWatermark(
            "event_time", f"{self.close_after_secs} seconds"
        )
        outputs = {
            "minutes": HOST_MINUTES.evaluate(on_time_events).drop("window_end"),
            "rejected": parse_events(messages, [])
            .filter(~is_on_time)
            .select(*messages.columns, "event_sec"),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in outputs.items()
        }

    def results(self) -> DataFrame:
        schema = (
            "window_start bigint, host string, count bigint, avg_request_time double"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/minutes")

    def rejected(self) -> DataFrame:
        """Read the raw messages that were rejected for arriving too late or too early."""
        return self.spark.read.schema(f"{MESSAGE_SCHEMA}, event_sec bigint").parquet(
            f"{self.folder}/rejected"
        )
