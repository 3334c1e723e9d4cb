"""Per-minute latency aggregates over overlapping message batches (deliveries), deduplicated by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from accesswatch.functions.periods import HOUR, MINUTE, floor_to
from accesswatch.sources.events import parse_messages
from accesswatch.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA
from accesswatch.storage.positions import append_new_positions, with_segment
from accesswatch.storage.table import Table

FIRST_DELIVERY = 1

_LEDGER_SCHEMA = f"{POSITION_SCHEMA}, event_sec bigint, host string, request_time float, delivery int, segment bigint"
_TOTALS_SCHEMA = (
    "topic string, window_start bigint, host string, count bigint, latency_sum double, latency_count bigint,"
    " first_delivery int, last_delivery int, hour_start bigint"
)
_APPLIED_DELIVERY = "applied_delivery"


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("topic", "window_start", "host", "hour_start").agg(
        *[
            F.sum(name).alias(name)
            for name in ("count", "latency_sum", "latency_count")
        ],
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


class LatencyMetrics:
    """Incrementally maintained event counts and mean request times per topic, minute and host.

    A merge has two atomic steps. First, new positions are appended to a ledger as a numbered delivery. Then all
    deliveries above the totals' high-water mark are merged into the totals. If a run fails between the steps, the
    next run completes the merge. Only one run may use a folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Table(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, "segment", POSITION_COLUMNS
        )
        self.totals = Table(spark, f"{folder}/totals", _TOTALS_SCHEMA, "hour_start")

    def merge(self, documents: DataFrame) -> int:
        """Merge documents at new positions into the totals and return the latest delivery number."""
        self.record(documents)
        return self.apply_pending()

    def record(self, documents: DataFrame) -> None:
        """Append new positions to the ledger. Documents already recorded are skipped before parsing."""

        def build_ledger_entries(new_documents: DataFrame) -> DataFrame:
            delivery = lit(FIRST_DELIVERY + self.ledger.version)
            return parse_messages(
                new_documents, ["host", "request_time"], "payload"
            ).withColumn("delivery", delivery)

        append_new_positions(self.ledger, with_segment(documents), build_ledger_entries)

    def apply_pending(self) -> int:
        """Merge unapplied deliveries from the ledger into the totals and return the latest delivery number."""
        last_applied = self.totals.refresh().marks.get(_APPLIED_DELIVERY, 0)
        latest_delivery = self.ledger.refresh().version
        if last_applied < latest_delivery:
            pending = self.ledger.read().filter(
                (col("delivery") > last_applied) & col("event_sec").isNotNull()
            )
            changes = pending.groupBy(
                "topic", floor_to("event_sec", MINUTE).alias("window_start"), "host"
            ).agg(
                count("*").alias("count"),
                F.sum("request_time").alias("latency_sum"),
                count("request_time").alias("latency_count"),
                F.min("delivery").alias("first_delivery"),
                F.max("delivery").alias("last_delivery"),
            )
            changes = changes.withColumn("hour_start", floor_to("window_start", HOUR))
            self.totals.merge(
                changes, _merge_totals, marks={_APPLIED_DELIVERY: latest_delivery}
            )
        return latest_delivery

    def read(self, since_delivery: int = 0) -> DataFrame:
        """Return the metrics. ``action`` marks each row as inserted, updated or unchanged after ``since_delivery``."""
        action = (
            when(col("first_delivery") > since_delivery, "inserted")
            .when(col("last_delivery") > since_delivery, "updated")
            .otherwise("unchanged")
        )
        mean = try_divide("latency_sum", "latency_count").alias("avg_request_time")
        totals = self.totals.refresh().read()
        return totals.select(
            "topic", "window_start", "host", "count", mean, action.alias("action")
        )
