"""Throttle burst alerts to one notification per client per cooldown period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    try_element_at,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.functions.periods import HOUR, arrival_sec, floor_to
from accesswatch.monitors.rules import CLIENT_BURSTS, CountMonitor
from accesswatch.operators.joins import null_safe_join
from accesswatch.session import cached, empty_dataframe
from accesswatch.sources.events import apply_watermark, parse_events
from accesswatch.storage.table import Table
from accesswatch.streaming.runtime import StreamJob


def count_by_arrival(events: DataFrame, monitor: CountMonitor) -> DataFrame:
    """Compute window ``counts`` per client, block and arrival second. Rows with a null ``arrival`` hold the totals."""
    windows = monitor.windows
    return (
        windows.in_blocks(events)
        .withColumn("arrival", explode(array(lit(None), arrival_sec())))
        .groupBy("client_ip", "block", "arrival")
        .agg(windows.each("sum(int({holds}))").alias("counts"))
        .filter(col("arrival").isNotNull() | (array_max("counts") > monitor.threshold))
        .withColumn("block", unix_seconds("block.start"))
    )


def find_triggering_arrivals(
    updated_counts: DataFrame, monitor: CountMonitor
) -> DataFrame:
    """Return the arrival seconds in a batch at which a client's event fell in a window exceeding the threshold.

    ``updated_counts`` is the output of :func:`count_by_arrival` after the batch. Subtracting the batch's later
    arrivals gives the count as of each arrival, which makes the result independent of batch boundaries.
    """
    # A block has at most one row per arrival second. Its total sorts first, so both window functions share one sort.
    over_clause = "OVER (PARTITION BY client_ip, block ORDER BY arrival DESC NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    later_count = f"sum(counts[{{i}}]) {over_clause} - counts[{{i}}]"
    exceeds_threshold = monitor.windows.each(
        f"counts[{{i}}] > 0 AND final[{{i}}] - ({later_count}) > {monitor.threshold}"
    )
    return (
        updated_counts.withColumn(
            "final", expr(f"first(if(arrival IS NULL, counts, NULL)) {over_clause}")
        )
        .filter("arrival IS NOT NULL AND final IS NOT NULL")
        .withColumn("trips", exceeds_threshold)
        .filter(array_contains("trips", True))
        .select("client_ip", "arrival")
    )


def throttle_notifications(
    breaches: DataFrame, previous_notifications: DataFrame, cooldown_secs: int
) -> DataFrame:
    """Return a new notification for each threshold breach at least ``cooldown_secs`` after the client's last one.

    The set of arrivals collected per client has at most one entry for each second that the batch spans.
    """

    def append_if_due(acc: Column, arrival: Column) -> Column:
        last_notified = coalesce(try_element_at(acc, lit(-1)), col("last_sec"))
        return when(arrival < last_notified + cooldown_secs, acc).otherwise(
            array_append(acc, arrival)
        )

    latest = previous_notifications.groupBy("client_ip").agg(
        F.max("notified_sec").alias("last_sec")
    )
    arrivals = breaches.groupBy("client_ip").agg(
        sort_array(collect_set("arrival")).alias("arrivals")
    )
    notified_sec = explode(
        aggregate("arrivals", array().cast("array<bigint>"), append_if_due)
    )
    return null_safe_join(arrivals, latest, ["client_ip"], "left").select(
        "client_ip", notified_sec.alias("notified_sec")
    )


class NotificationJob(StreamJob):
    """Emits at most one burst notification per client per cooldown, by arrival time. Needs a topic in arrival order.

    Cooldowns are derived from the stored notifications, and a batch reads only those whose cooldown overlaps it.
    Retries are idempotent, because all breaches in a retried batch fall within the cooldowns of its first attempt.
    """

    name = "alert_notifications"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause_secs: int = 300,
        monitor: CountMonitor = CLIENT_BURSTS,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder)
        self.pause_secs = pause_secs
        self.monitor = monitor
        self.lateness_secs = lateness_secs
        schema = "client_ip string, notified_sec bigint, hour_start bigint"
        self.notices = Table(
            spark, f"{folder}/notices", schema, "hour_start", ["notified_sec"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        events = apply_watermark(
            self.monitor.watched(parse_events(messages, self.monitor.fields)),
            self.lateness_secs,
        )
        updated_counts = count_by_arrival(events, self.monitor)
        return {
            self.name: updated_counts.writeStream.outputMode("update").foreachBatch(
                self.store
            )
        }

    def store(self, updated_counts: DataFrame, _batch_id: int) -> None:
        with cached(find_triggering_arrivals(updated_counts, self.monitor)) as breaches:
            # This is the only pass over the batch. It updates the streaming state and materializes the cache.
            (first_breach_sec,) = breaches.agg(F.min("arrival")).first()
            if first_breach_sec is None:
                # Initialize the table so that readers can open it before the first notification.
                if not self.notices.refresh().version:
                    self.notices.append(
                        empty_dataframe(self.spark, self.notices.schema)
                    )
                return
            cutoff_sec = first_breach_sec - self.pause_secs
            hours = [
                hour
                for hour in self.notices.refresh().partitions()
                if hour + HOUR > cutoff_sec
            ]
            recent_notifications = self.notices.read(hours).filter(
                col("notified_sec") > cutoff_sec
            )
            new_notifications = throttle_notifications(
                breaches, recent_notifications, self.pause_secs
            )
            self.notices.append(
                new_notifications.withColumn(
                    "hour_start", floor_to("notified_sec", HOUR)
                )
            )

    def results(self) -> DataFrame:
        """Return all notifications, numbered per client."""
        notice_no = (
            row_number()
            .over(Window.partitionBy("client_ip").orderBy("notified_sec"))
            .cast("bigint")
        )
        return (
            self.notices.refresh()
            .read()
            .select("client_ip", "notified_sec", notice_no.alias("notice_no"))
        )
