"""Upsert jobs that keep the latest row per key. Rows hold their sort keys, so retries and replays are idempotent."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.functions.documents import document_id, message_text
from accesswatch.functions.periods import DAY, floor_to
from accesswatch.monitors.messages import decode_results
from accesswatch.monitors.rules import COUNT, MEAN_REQUEST_TIME
from accesswatch.operators.ranks import latest_per_key
from accesswatch.sources.events import parse_events
from accesswatch.sources.tables import (
    DOCUMENT_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from accesswatch.storage.table import Table
from accesswatch.streaming.runtime import StreamJob

# Part of the storage layout: changing this would put a client's old and new rows in different buckets.
_CLIENT_BUCKETS = 8


class UpsertJob(StreamJob):
    """Upserts each batch into a table, deduplicating on ``keys`` and keeping the row with the greatest ``order``.

    Write cost depends only on the batch size. Superseded rows are filtered out on read and removed by compaction.
    """

    schema: str
    partition_by: str
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/table", self.schema, self.partition_by)

    @abstractmethod
    def candidates(self, messages: DataFrame) -> DataFrame:
        """Return the stream of rows to upsert, with the columns of ``schema``."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        candidates = self.candidates(messages).select(*self.table.schema.names)
        return {self.name: candidates.writeStream.foreachBatch(self.store)}

    def store(self, candidates: DataFrame, _batch_id: int) -> None:
        self.table.refresh().upsert(candidates, self._newest)

    def compact(self) -> None:
        """Compact the table, removing all superseded rows."""
        self.table.compact(self._newest)

    def rows(self) -> DataFrame:
        """Return the latest stored row for each key, with all columns."""
        return self.table.refresh().read_combined(self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)


class LatestResultsJob(UpsertJob):
    """Reads the monitors' result topics and keeps the latest value per window and key for dashboards."""

    name = "latest_results"
    schema = (
        f"{POSITION_SCHEMA}, appended_at timestamp, window_start bigint, window_end bigint, group_key string,"
        " measure double, day_start bigint"
    )
    partition_by = "day_start"
    keys = ("topic", "window_start", "window_end", "group_key")
    order = ("appended_at", "msg_partition", "msg_offset")

    def candidates(self, messages: DataFrame) -> DataFrame:
        key_fields = ["client_ip", "host", "country"]
        return decode_results(
            messages, key_fields, [COUNT, MEAN_REQUEST_TIME]
        ).withColumns(
            {
                "group_key": coalesce(*key_fields),
                "measure": coalesce(COUNT.column, MEAN_REQUEST_TIME.column),
                "day_start": floor_to("window_start", DAY),
            }
        )

    def results(self) -> DataFrame:
        return self.rows().select(*self.keys, "measure")


class ClientDocumentsJob(UpsertJob):
    """Keeps each client's latest request by event time, with its raw payload."""

    name = "client_documents"
    schema = f"{DOCUMENT_SCHEMA}, client_ip string, event_sec bigint, host string, status int, bucket bigint"
    partition_by = "bucket"
    keys = ("client_ip",)
    order = ("event_sec", "appended_at", *POSITION_COLUMNS)

    def candidates(self, messages: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64("client_ip"), lit(_CLIENT_BUCKETS))
        requests = parse_events(messages, ["client_ip", "host", "status"]).dropna(
            subset=["client_ip"]
        )
        return requests.withColumns(
            {"payload": message_text(col("value")), "bucket": bucket}
        )

    def results(self) -> DataFrame:
        return self.rows().select(
            "client_ip", document_id().alias("doc_id"), "event_sec", "host", "status"
        )
