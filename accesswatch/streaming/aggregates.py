"""Streaming aggregations in addition to the four monitors. Each writes all of its updates to a Parquet changelog."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.analyses.sketches import client_sketch
from accesswatch.functions.periods import MINUTE, arrival_sec, floor_to, lag_secs
from accesswatch.monitors.rules import CLIENT_BURSTS, COUNTRY_SUCCESSES
from accesswatch.operators.windows import Windows, window_aggregate
from accesswatch.sources.events import apply_watermark, parse_events
from accesswatch.storage.changelog import Changelog
from accesswatch.streaming.runtime import StreamJob

ACTIVITY_WINDOWS = Windows(size=5 * MINUTE, hop=MINUTE)


class ChangelogJob(StreamJob):
    """Base class for update-mode queries whose result is the latest update for each combination of ``keys``."""

    schema: str
    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, lateness_secs: int | None = None
    ):
        super().__init__(spark, folder)
        self.changelog = Changelog(spark, f"{folder}/updates", self.schema)
        self.lateness_secs = lateness_secs

    def events(self, messages: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Parse messages into events, applying a watermark if ``lateness_secs`` is set."""
        return apply_watermark(parse_events(messages, fields), self.lateness_secs)

    @abstractmethod
    def updates(self, messages: DataFrame) -> DataFrame:
        """Build the streaming query. Its columns must match ``schema``."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.updates(messages).writeStream.outputMode("update")
        return {self.name: writer.foreachBatch(self.changelog.write_batch)}

    def results(self) -> DataFrame:
        return self.changelog.latest(self.keys)


class SuccessHistoryJob(ChangelogJob):
    """Records every update to the per-country success counts, labelled with the arrival period that triggered it."""

    name = "success_history"
    schema = "batch_start bigint, window_start bigint, country string, count bigint"
    keys = ("window_start", "country")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_secs: int = 900,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder, lateness_secs)
        self.period_secs = period_secs

    def updates(self, messages: DataFrame) -> DataFrame:
        successes = COUNTRY_SUCCESSES.watched(
            self.events(messages, COUNTRY_SUCCESSES.fields)
        )
        latest_arrival_period = F.max(floor_to(arrival_sec(), self.period_secs))
        return window_aggregate(
            successes,
            ["country"],
            COUNTRY_SUCCESSES.windows,
            count=count("*"),
            batch_start=latest_arrival_period,
        ).drop("window_end")

    def results(self) -> DataFrame:
        """Return the full update history, not just the latest row per minute and country."""
        return self.changelog.read().drop("batch_id")


class LateAlertsJob(ChangelogJob):
    """Tracks burst alerts updated by late events. ``needs_late`` flags those that on-time events alone would miss."""

    name = "late_alerts"
    schema = "window_start bigint, client_ip string, count bigint, late_count bigint, needs_late boolean"
    keys = ("window_start", "client_ip")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_secs: int = MINUTE,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder, lateness_secs)
        self.late_secs = late_secs

    def updates(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, CLIENT_BURSTS.fields)
        return (
            CLIENT_BURSTS.evaluate(
                events, subcounts={"late_count": lag_secs() > self.late_secs}
            )
            .filter(col("late_count") > 0)
            .withColumn(
                "needs_late",
                col("count") - col("late_count") <= CLIENT_BURSTS.threshold,
            )
            .drop("window_end")
        )


class ActiveClientsJob(ChangelogJob):
    """Estimates distinct clients per country over five-minute windows. A window's state is a fixed-size HLL sketch."""

    name = "active_clients"
    schema = (
        "window_start bigint, country string, requests bigint, approx_clients bigint"
    )
    keys = ("window_start", "country")

    def updates(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, ["client_ip", "country"]).dropna(
            subset=["client_ip"]
        )
        approx_clients = hll_sketch_estimate(client_sketch())
        return window_aggregate(
            events,
            ["country"],
            ACTIVITY_WINDOWS,
            requests=count("*"),
            approx_clients=approx_clients,
        ).drop("window_end")
