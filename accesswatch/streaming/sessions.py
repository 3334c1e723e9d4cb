"""Client sessionization in which arbitrarily late events can extend or merge sessions.

Spark's ``session_window`` is unsuitable here. Without a watermark it re-emits every session after every batch, and
it shuffles all of a client's events, and the set of its hosts, to a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from accesswatch.functions.periods import DAY, floor_to
from accesswatch.functions.statuses import ANY_ERROR
from accesswatch.operators.spans import join_spans, merge_spans, merge_spans_within
from accesswatch.session import cached, get_streaming_query_id
from accesswatch.sources.events import parse_events
from accesswatch.storage.table import Table
from accesswatch.streaming.runtime import StreamJob

_VISITS_SCHEMA = "client_ip string, host string, first_sec bigint, last_sec bigint, requests bigint, errors bigint, day_start bigint"


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("requests", "errors")]


class SessionJob(StreamJob):
    """Groups each client's events into sessions, which end after more than ``gap_secs`` of inactivity.

    The table has one *visit* per session and host, with the session's first and last second. Stored sessions are
    split at midnight, so a batch updates only the day partitions of its own events; they are merged again on read.
    """

    name = "client_sessions"

    def __init__(self, spark: SparkSession, folder: str, gap_secs: int = 300):
        super().__init__(spark, folder)
        self.gap_secs = gap_secs
        self.visits = Table(spark, f"{folder}/visits", _VISITS_SCHEMA, "day_start")

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        fields = ["client_ip", "host", "status"]
        events = (
            parse_events(messages, fields)
            .dropna(subset=["client_ip"])
            .select(*fields, "event_sec")
        )
        return {self.name: events.writeStream.foreachBatch(self.store)}

    def store(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a batch, unless the batch ID recorded in the table shows that it was already committed."""
        query_id = get_streaming_query_id(events.sparkSession)
        last_batch_ids = self.visits.refresh().marks
        if last_batch_ids and query_id not in last_batch_ids:
            raise RuntimeError(
                f"{self.folder} was written under another checkpoint; its events would count twice"
            )
        if last_batch_ids.get(query_id, -1) >= batch_id:
            return
        # Events in the same gap-sized slot always share a session, so they can be pre-aggregated before sorting.
        day = floor_to("event_sec", DAY).alias("day_start")
        slot = floor_to("event_sec", self.gap_secs).alias("slot")
        visits = events.groupBy("client_ip", "host", day, slot).agg(
            F.min("event_sec").alias("first_sec"),
            F.max("event_sec").alias("last_sec"),
            count("*").alias("requests"),
            ANY_ERROR.tally().alias("errors"),
        )
        with cached(visits):
            self.visits.upsert(visits, self._link_within_days, {query_id: batch_id})

    def results(self) -> DataFrame:
        visits = self.visits.refresh().read()
        sessions = merge_spans(
            self._reaches(visits), ["client_ip"], overhang=self.gap_secs, block=DAY
        )
        return (
            self._in_sessions(visits, sessions, ["client_ip"])
            .groupBy(
                "client_ip",
                col("first_sec").alias("session_start"),
                col("last_sec").alias("session_end"),
            )
            .agg(*_sum_aggregates(), count_distinct("host").alias("hosts"))
        )

    def _link_within_days(self, visits: DataFrame) -> DataFrame:
        keys = ["client_ip", "day_start"]
        daily_sessions = merge_spans_within(self._reaches(visits), keys)
        return (
            self._in_sessions(visits, daily_sessions, keys)
            .groupBy(*keys, "host", "first_sec", "last_sec")
            .agg(*_sum_aggregates())
        )

    def _reaches(self, visits: DataFrame) -> DataFrame:
        """Return the intervals in which a new event would continue a session, at most one per client, day and slot."""
        return visits.groupBy(
            "client_ip", "day_start", floor_to("first_sec", self.gap_secs).alias("slot")
        ).agg(
            F.min("first_sec").alias("start"),
            (F.max("last_sec") + self.gap_secs).alias("end"),
        )

    def _in_sessions(
        self, visits: DataFrame, sessions: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Range-join visits to sessions and set each visit's first and last second to those of its session."""
        joined = join_spans(
            visits, sessions, keys, "first_sec", block=4 * self.gap_secs
        )
        return joined.withColumns(
            {"first_sec": col("start"), "last_sec": col("end") - self.gap_secs}
        )
