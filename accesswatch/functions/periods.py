"""Helpers for epoch seconds. Integer arithmetic keeps time buckets in UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, unix_seconds

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Clock skew tolerance: an event time further ahead of its arrival time than this indicates a faulty clock.
MAX_CLOCK_LEAD_SECS = 60


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(step))


def arrival_sec() -> Column:
    """Return the message's broker append time in epoch seconds."""
    return unix_seconds("appended_at")


def lag_secs() -> Column:
    """Return the lag from event time to arrival time in seconds. Negative when the sender's clock runs ahead."""
    return arrival_sec() - col("event_sec")


def epoch_of(iso_time: str) -> int:
    """Epoch seconds of an ISO 8601 time. It must state its offset, as in ``2025-11-03T00:00:00Z``."""
    parsed_time = datetime.fromisoformat(iso_time)
    if parsed_time.tzinfo is None:
        raise ValueError(f"{iso_time!r} has no UTC offset")
    return int(parsed_time.timestamp())
