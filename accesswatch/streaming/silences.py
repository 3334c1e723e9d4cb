"""Detect servers that stop sending logs. Count thresholds cannot catch this, because no events arrive."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from accesswatch.functions.periods import arrival_sec, floor_to
from accesswatch.sources.events import decode_records
from accesswatch.streaming.aggregates import ChangelogJob

# The watermark lags the latest arrival, so that rows from a second split across two batches aren't treated as late.
_WATERMARK_SECS = 1


class SilenceJob(ChangelogJob):
    """Reports each gap longer than ``max_gap_secs`` in a server's messages.

    Stream time is ``max_lag_secs`` behind the latest arrival from any server. That is the allowed consumer lag of one
    topic partition relative to the others; older messages are dropped. An ongoing gap is re-emitted after every batch,
    with a null ``heard_again``, until the server resumes sending.
    """

    name = "silent_servers"
    schema = "server string, last_heard bigint, heard_again bigint, silent_secs bigint"
    keys = ("server", "last_heard")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_secs: int = 120,
        max_lag_secs: int = 0,
    ):
        super().__init__(spark, folder)
        self.max_gap_secs = max_gap_secs
        self.max_lag_secs = max_lag_secs

    def updates(self, messages: DataFrame) -> DataFrame:
        arrivals = decode_records(messages, ["server"]).select(
            "server",
            floor_to(arrival_sec(), self.max_gap_secs).alias("slot"),
            arrival_sec().alias("first_sec"),
            arrival_sec().alias("last_sec"),
        )
        return (
            arrivals.mapInArrow(_make_slot_summariser(), arrivals.schema)
            .withColumn("heard_at", timestamp_seconds("last_sec"))
            .withWatermark("heard_at", f"{self.max_lag_secs + _WATERMARK_SECS} seconds")
            .groupBy("server")
            .applyInPandasWithState(
                _make_silence_tracker(self.max_gap_secs),
                self.schema,
                "spells array<array<bigint>>",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )


def _make_slot_summariser() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that pre-aggregates a partition to the first and last arrival per server and slot.

    A slot is too short to contain a reportable gap. Spark allows no aggregation before an arbitrary stateful
    operator, and without one all rows of a busy server would be shuffled to a single task. This function and the
    tracker are closures, so they are serialized by value and executors don't need this package installed.
    """

    def aggregate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            grouped = pa.Table.from_batches([*summary, batch]).group_by(
                ["server", "slot"], use_threads=False
            )
            slot_bounds = grouped.aggregate([("first_sec", "min"), ("last_sec", "max")])
            summary = (
                slot_bounds.rename_columns(batch.schema.names)
                .cast(batch.schema)
                .to_batches()
            )
        yield from summary

    return aggregate_slots


def _make_silence_tracker(max_gap_secs: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """Return the state update function that detects gaps for one server.

    The state holds the server's activity intervals from the current stream time onward. An event-time timeout
    invokes the function when no messages arrive.
    """

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slots = [
            slot
            for pdf in pdf_iter
            for slot in pdf[["first_sec", "last_sec"]].dropna().to_numpy().tolist()
        ]
        (server,) = key
        if server is None:
            return
        watermark_ms = state.getCurrentWatermarkMs()
        stream_time_sec = watermark_ms // 1000 + _WATERMARK_SECS
        intervals = []
        for first_sec, last_sec in sorted(
            map(list, [*slots, *(state.get[0] if state.exists else ())])
        ):
            if intervals and first_sec - intervals[-1][1] <= max_gap_secs:
                intervals[-1][1] = max(intervals[-1][1], last_sec)
            else:
                intervals.append([first_sec, last_sec])
        gaps = []
        while len(intervals) > 1 and intervals[1][0] <= stream_time_sec:
            (_, last_seen_sec), (resumed_sec, _) = intervals.pop(0), intervals[0]
            gaps.append(
                (server, last_seen_sec, resumed_sec, resumed_sec - last_seen_sec)
            )
        last_seen_sec = intervals[0][1]
        if stream_time_sec - last_seen_sec > max_gap_secs:
            gaps.append((server, last_seen_sec, None, stream_time_sec - last_seen_sec))
        state.update((intervals,))
        # A timeout fires once the watermark is strictly past it.
        timeout_ms = (last_seen_sec + max_gap_secs - _WATERMARK_SECS) * 1000
        state.setTimeoutTimestamp(max(timeout_ms, watermark_ms))
        if gaps:
            yield pd.DataFrame(
                gaps, columns=["server", "last_heard", "heard_again", "silent_secs"]
            )

    return update_state
