"""Monitor definitions shared by batch and streaming jobs.

Monitors are frozen dataclasses; create a variant with ``dataclasses.replace(CLIENT_BURSTS, threshold=50)``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from accesswatch.functions.periods import MINUTE
from accesswatch.functions.statuses import CLIENT_ERROR, SUCCESS, StatusRange
from accesswatch.operators.windows import (
    Windows,
    prefilter_events,
    window_aggregate,
    window_counts,
)


class Measure(NamedTuple):
    """A metric reported by a monitor: its column name, data type and field name in result messages."""

    column: str
    data_type: str
    message_field: str


COUNT = Measure("count", "bigint", "count")
MEAN_REQUEST_TIME = Measure("avg_request_time", "double", "avg(request_time)")


@dataclass(frozen=True)
class Monitor(ABC):
    """Base class for monitors that aggregate events by window and ``key``, optionally filtered by ``statuses``."""

    name: str
    key: str
    windows: Windows
    statuses: StatusRange | None = None

    @property
    @abstractmethod
    def measures(self) -> tuple[Measure, ...]:
        """The measures in each result row. The last is the primary measure."""

    @property
    def value(self) -> Column:
        """The primary measure, cast to DOUBLE so that all monitors share one type."""
        return col(self.measures[-1].column).cast("double")

    @property
    def fields(self) -> tuple[str, ...]:
        """The log fields that this monitor reads, excluding the event time."""
        return (
            (self.key, "status")
            if self.statuses and self.key != "status"
            else (self.key,)
        )

    def watched(self, events: DataFrame) -> DataFrame:
        """Filter events to this monitor's status range, if it has one."""
        return events.filter(self.statuses.matches()) if self.statuses else events

    def thinned(self, events: DataFrame) -> DataFrame:
        """Optionally prefilter events, retaining every event that contributes to a result."""
        return events

    @abstractmethod
    def evaluate(self, events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return ``window_start, window_end, within, key, measures``, using ``within`` as extra grouping columns."""


@dataclass(frozen=True)
class CountMonitor(Monitor):
    """Counts events and reports windows whose count is strictly above ``threshold``."""

    threshold: int = 0

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (COUNT,)

    def thinned(self, events: DataFrame) -> DataFrame:
        return prefilter_events(
            self.watched(events), [self.key], self.windows, self.threshold
        )

    def evaluate(
        self,
        events: DataFrame,
        within: Sequence[str] = (),
        subcounts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        return window_counts(
            self.watched(events),
            [*within, self.key],
            self.windows,
            self.threshold,
            subcounts,
        )


@dataclass(frozen=True)
class LatencyMonitor(Monitor):
    """Averages non-null request times. A window with only null request times yields a row with a null mean."""

    with_count: bool = False

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (COUNT, MEAN_REQUEST_TIME) if self.with_count else (MEAN_REQUEST_TIME,)

    @property
    def fields(self) -> tuple[str, ...]:
        return (*super().fields, "request_time")

    def evaluate(self, events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        count_agg = {"count": count("*")} if self.with_count else {}
        keys = [*within, self.key]
        mean = avg("request_time")
        return window_aggregate(
            self.watched(events), keys, self.windows, **count_agg, avg_request_time=mean
        )


CLIENT_BURSTS = CountMonitor(
    "client_burst_alerts", "client_ip", Windows(size=20, hop=1), threshold=10
)
HOST_ERRORS = CountMonitor(
    "host_error_alerts", "host", Windows(size=30, hop=1), CLIENT_ERROR, threshold=15
)
COUNTRY_SUCCESSES = CountMonitor(
    "country_success_per_minute", "country", Windows.tumbling(MINUTE), SUCCESS
)
HOST_LATENCY = LatencyMonitor(
    "host_latency_per_minute", "host", Windows.tumbling(MINUTE)
)
HOST_MINUTES = replace(HOST_LATENCY, name="host_minutes", with_count=True)

MONITORS = (CLIENT_BURSTS, HOST_ERRORS, COUNTRY_SUCCESSES, HOST_LATENCY)


def to_common_schema(
    results: DataFrame, monitor: Monitor, within: Sequence[str] = ()
) -> DataFrame:
    """Project a monitor's results onto the schema shared by all monitors so that they can be unioned."""
    return results.select(
        *within,
        lit(monitor.name).alias("monitor"),
        "window_start",
        "window_end",
        col(monitor.key).alias("group_key"),
        monitor.value.alias("measure"),
    )
