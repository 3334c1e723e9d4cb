"""Parse raw messages into typed events. Every step supports batch and streaming and tolerates malformed input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    struct,
    timestamp_seconds,
    when,
)

from accesswatch.functions.documents import (
    flat_object,
    flat_parts,
    json_object,
    message_text,
    protect_numbers,
    restore_numbers,
    string_fields,
)
from accesswatch.functions.numbers import epoch_second, finite_number, status_code
from accesswatch.functions.periods import MAX_CLOCK_LEAD_SECS, lag_secs

# The fields of a log record as web servers send them. All are strings.
FIELDS = ("server", "client_ip", "method", "status", "request_time", "host", "country")
TIME_FIELD = "@timestamp"

_CONVERSIONS = {"status": status_code, "request_time": finite_number}


def decode_records(
    messages: DataFrame, fields: Sequence[str] = FIELDS, column: str = "value"
) -> DataFrame:
    """Extract ``fields`` and the timestamp (``ts_text``) from each JSON message as strings, and add ``is_object``.

    Messages that aren't a single JSON object yield null fields. Invalid UTF-8 bytes become U+FFFD. Flat objects, which
    is what web servers log, take a fast path; all other messages go through the JSON parser.
    """
    field_names = [*fields, TIME_FIELD]
    flat_record = col("flat_record")
    record = col("record")
    parsed = json_object(
        protect_numbers(message_text(col(column))), string_fields(field_names)
    )
    field_exprs = {
        name: coalesce(flat_record[name], restore_numbers(record[name]))
        for name in field_names
    }
    decoded = struct(
        *[field_exprs[name].alias(name) for name in fields],
        field_exprs[TIME_FIELD].alias("ts_text"),
        (flat_record.isNotNull() | record.isNotNull()).alias("is_object"),
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the message again.
    return (
        messages.withColumn(
            "flat_record", flat_parts(col(column).cast("string"), field_names)
        )
        .withColumn("flat_record", flat_object(flat_record, field_names))
        .withColumn("record", when(flat_record.isNull(), parsed))
        .select(*messages.columns, inline(array(decoded)))
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast ``status`` and ``request_time`` where present, and convert ``ts_text`` to ``event_sec``.

    No rows are dropped: unparseable values become null.
    """
    retained_cols = [name for name in records.columns if name != "ts_text"]
    # Nearly every job filters on event time. The generator ensures it is parsed once, not once per reference.
    return records.select(
        *retained_cols, explode(array(epoch_second("ts_text"))).alias("event_sec")
    ).withColumns(
        {
            name: convert(name)
            for name, convert in _CONVERSIONS.items()
            if name in retained_cols
        }
    )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = FIELDS, column: str = "value"
) -> DataFrame:
    """Decode messages and cast their fields, returning one row per message."""
    return cast_records(decode_records(messages, fields, column))


def timed(records: DataFrame) -> DataFrame:
    """Drop typed records with a null ``event_sec`` and add an ``event_time`` timestamp for windows and watermarks."""
    return records.filter(col("event_sec").isNotNull()).withColumn(
        "event_time", timestamp_seconds("event_sec")
    )


def parse_events(
    messages: DataFrame, fields: Sequence[str] = FIELDS, column: str = "value"
) -> DataFrame:
    """Parse raw messages into timestamped events, decoding only the requested ``fields``."""
    return timed(parse_messages(messages, fields, column))


def apply_watermark(events: DataFrame, lateness_secs: int | None) -> DataFrame:
    """Bound streaming state with a watermark that evicts windows ``lateness_secs`` behind the latest event.

    Late events for evicted windows are dropped. With None, events of any age are accepted and state is unbounded.
    """
    if lateness_secs is None:
        return events
    # A single far-future timestamp would advance the watermark past every valid event.
    return events.filter(lag_secs() >= -MAX_CLOCK_LEAD_SECS).withWatermark(
        "event_time", f"{lateness_secs} seconds"
    )
